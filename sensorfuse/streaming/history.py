"""Persist a stream's full history for joins and deduplication across micro-batches."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_of
from sensorfuse.sources.store import Commit

# Maximum number of zones to push down as an IN filter, which skips whole files and pages. Larger sets use a semi join.
MOST_NAMED_ZONES = 64

# Tiered compaction factor: this many parts at one level are compacted into one part at the next.
MERGED_PARTS = 8


def _filter_by_zones(
    rows: DataFrame, zones: DataFrame, zone_ids: list[int]
) -> DataFrame:
    if len(zone_ids) > MOST_NAMED_ZONES:
        return rows.join(zones.select("_zone"), "_zone", "left_semi")
    return rows.filter(F.col("_zone").isin(zone_ids))


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table sorted by zone, with a small index of the zones written by each commit.

    ``zone`` is the clustering key, and rows that can match must share it. A batch reads only its own zones from the
    parts that contain them, so a few late rows stay cheap however long the stream has run. Compaction keeps the part
    count and write amplification logarithmic in the number of batches.
    """

    table: str
    zone: Sequence[Column | str]

    def add(self, commit: Commit, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append the rows, and return the newly stored rows and the previous rows in the same zones."""
        index_table = f"{self.table}_zones"
        parts = commit.parts(self.table)
        previous_zones = commit.read(index_table) if commit.has(index_table) else None
        stored_rows = commit.append(
            self.table,
            rows.withColumn("_zone", F.xxhash64(*self.zone)).sortWithinPartitions(
                "_zone"
            ),
        )
        zones = commit.append(
            index_table,
            stored_rows.select(
                "_zone", F.lit(commit.version).alias("version")
            ).distinct(),
        )
        previous_rows = commit.read(self.table, [])
        if previous_zones is not None:
            zone_ids = [
                row["_zone"] for row in zones.limit(MOST_NAMED_ZONES + 1).collect()
            ]
            versions = (
                _filter_by_zones(previous_zones, zones, zone_ids)
                .select("version")
                .distinct()
                .collect()
            )
            # A compacted part is numbered with the version of its last commit.
            previous_rows = _filter_by_zones(
                commit.read(
                    self.table, {parts[bisect_left(parts, row[0])] for row in versions}
                ),
                zones,
                zone_ids,
            )
        commits_to_compact = 1
        while commit.version % (commits_to_compact * MERGED_PARTS) == 0:
            commits_to_compact *= MERGED_PARTS
        if commits_to_compact > 1:
            for table in (self.table, index_table):
                commit.merge_last(table, commits_to_compact, "_zone")
        return stored_rows.drop("_zone"), previous_rows.drop("_zone")

    def first_seen(
        self, commit: Commit, rows: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Deduplicate the rows on ``key_columns``, append them, and return those not seen in earlier batches.

        Key comparison is null-safe.
        """
        stored_rows, previous_rows = self.add(
            commit, rows.dropDuplicates(list(key_columns))
        )
        seen_keys = previous_rows.select(
            *(F.col(name).alias(f"seen_{name}") for name in key_columns)
        )
        is_duplicate = all_of(
            F.col(name).eqNullSafe(F.col(f"seen_{name}")) for name in key_columns
        )
        return stored_rows.join(seen_keys, is_duplicate, "left_anti")
