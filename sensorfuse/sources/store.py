"""A Parquet table store with atomic multi-table commits.

A commit writes its files to a new directory under ``data`` and then publishes a small manifest under
``commits`` listing the directories that make up each table. Nothing is overwritten, so an interrupted
job leaves the previous snapshot readable. A store supports one writer at a time.

A table consists of numbered parts. An append-only table gains one part per commit. A bucketed table
has one part per bucket, and a commit rewrites only the affected buckets.

A writer deletes the parts it wrote once no retained commit references them. Parts written by an
earlier process are not deleted.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorfuse.sources.folders import Location, OwnFolder
from sensorfuse.sources.scratch import cached, create_local_df, write_and_read

BucketKey = Sequence[Column | str]

RETAINED_COMMITS = 4


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, root: Location, manifest: dict) -> None:
        self._root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["last_batch"]

    def has(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def parts(self, table: str) -> list[int]:
        """Return the table's part numbers in ascending order."""
        return (
            sorted(map(int, self._manifest["tables"][table]["parts"]))
            if self.has(table)
            else []
        )

    def folders(self) -> set[str]:
        """Return the directories of all parts, relative to the store root."""
        return {
            folder
            for entry in self._manifest["tables"].values()
            for folder in entry["parts"].values()
        }

    def read(
        self,
        table: str,
        parts: Iterable[int] | None = None,
        empty: StructType | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the given parts.

        For a missing table, return an empty DataFrame with the schema ``empty``, or raise ``KeyError`` if it is unset.
        """
        spark = self._root.spark
        if not self.has(table):
            if empty is None:
                raise KeyError(f"the store at {self._root.path} has no table {table!r}")
            return create_local_df(spark, [], empty)
        entry = self._manifest["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        selected_parts = (
            entry["parts"].keys()
            if parts is None
            else entry["parts"].keys() & map(str, parts)
        )
        paths = [
            (self._root / entry["parts"][part]).path for part in sorted(selected_parts)
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )

    def buckets_of(self, rows: DataFrame, key: BucketKey) -> list[int]:
        """Return the distinct bucket IDs that the rows hash to."""
        return [row[0] for row in rows.select(self.bucket(key)).distinct().collect()]

    def bucket(self, key: BucketKey) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self._manifest["buckets"])).cast("int")


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until published."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base._root, copy.deepcopy(base._manifest))
        self._manifest["version"] += 1
        self._name = f"data/{self.version}-{uuid.uuid4().hex[:8]}"
        self.folder = OwnFolder.create(self._root / self._name)
        self.changed = False
        self.written: set[str] = set()

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append the rows as a part numbered with this commit's version, and read them back."""
        stored_rows = write_and_read(rows, self.folder / table)
        self._name_part(self._parts(table, rows.schema), self.version, table)
        return stored_rows

    def merge_last(self, table: str, n_commits: int, sort_column: str) -> None:
        """Compact the parts from the last ``n_commits`` commits into this commit's part.

        The output files cover disjoint ranges of ``sort_column``.
        """
        parts_to_compact = [
            part for part in self.parts(table) if part > self.version - n_commits
        ]
        rows = self.read(table, parts_to_compact)
        rows.orderBy(sort_column).write.parquet((self.folder / f"{table}-merged").path)
        parts = self._parts(table, rows.schema)
        for part in parts_to_compact:
            del parts[str(part)]
        self._name_part(parts, self.version, f"{table}-merged")

    def replace(
        self,
        table: str,
        rows: DataFrame,
        key: BucketKey,
        buckets: Iterable[int] | None = None,
    ) -> None:
        """Overwrite the given buckets of a bucketed table with ``rows``. Defaults to all buckets."""
        folder = self.folder / table
        bucketed_rows = rows.withColumn("bucket", self.bucket(key)).hint(
            "rebalance", "bucket"
        )
        bucketed_rows.write.partitionBy("bucket").parquet(folder.path)
        written_buckets = {
            name.removeprefix("bucket=")
            for name in folder.names()
            if name.startswith("bucket=")
        }
        parts = self._parts(table, rows.schema)
        target_buckets = (
            parts.keys() | written_buckets
            if buckets is None
            else set(map(str, buckets))
        )
        if not written_buckets <= target_buckets:
            raise ValueError(
                f"rows for {table!r} lie outside the buckets being replaced"
            )
        for bucket in target_buckets - written_buckets:
            parts.pop(bucket, None)
        for bucket in written_buckets:
            self._name_part(parts, bucket, f"{table}/bucket={bucket}")

    def fold(
        self,
        table: str,
        changes: DataFrame,
        key: BucketKey,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected buckets by applying ``merge_fn`` to the union of their rows and ``changes``."""
        with cached(changes):
            buckets = self.buckets_of(changes, key)
            existing_rows = self.read(table, buckets, empty=changes.schema)
            self.replace(
                table, merge_fn(existing_rows.unionByName(changes)), key, buckets
            )

    def _name_part(
        self, parts: dict[str, str], part_number: int | str, folder: str
    ) -> None:
        parts[str(part_number)] = f"{self._name}/{folder}"
        self.written.add(parts[str(part_number)])

    def _parts(self, table: str, schema: StructType) -> dict[str, str]:
        self.changed = True
        return self._manifest["tables"].setdefault(
            table, {"schema": schema.jsonValue(), "parts": {}}
        )["parts"]


class Store:
    """A directory of versioned tables. ``buckets`` is fixed by the first commit; aim for about 1 GB per bucket.

    Snapshots from the last ``kept_commits`` commits remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        kept_commits: int = RETAINED_COMMITS,
    ) -> None:
        self.root = Location(spark, path)
        self._own_parts: set[str] = set()
        self._kept: deque[set[str]] = deque(maxlen=max(kept_commits, 1))
        buckets = buckets or spark.sparkContext.defaultParallelism
        self._known = Snapshot(
            self.root,
            {"version": 0, "last_batch": -1, "buckets": buckets, "tables": {}},
        )

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so an exponential search finds it in a few probes."""
        version, step = self._known.version, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            self._known = Snapshot(
                self.root, json.loads(self._manifest_file(version).read_text())
            )
        return self._known

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Publish the block's writes on success, or roll back by deleting its files on failure."""
        commit = Commit(self.latest())
        try:
            yield commit
        except BaseException:
            commit.folder.remove()
            raise
        if commit.changed or batch_id is not None:
            self._publish(commit, batch_id)
            self._reclaim(commit)
        else:
            commit.folder.remove()

    def _publish(self, commit: Commit, batch_id: int | None) -> None:
        manifest = (
            commit._manifest
            if batch_id is None
            else commit._manifest | {"last_batch": batch_id}
        )
        staged_manifest = commit.folder / "_manifest.json"
        staged_manifest.write_text(json.dumps(manifest))
        (self.root / "commits").make()
        staged_manifest.move_to(self._manifest_file(commit.version))

    def _reclaim(self, commit: Commit) -> None:
        self._own_parts |= commit.written
        self._kept.append(commit.folders())
        for part in self._own_parts.difference(*self._kept):
            OwnFolder(self.root.spark, (self.root / part).path).remove()
            self._own_parts.remove(part)

    def _manifest_file(self, version: int) -> Location:
        return self.root / f"commits/{version:010d}.json"
