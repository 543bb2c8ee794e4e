"""Salted joins on reading keys that may be skewed on either side, or on both.

Adaptive query execution (AQE) detects skew from a task's input size in bytes. It misses both large numbers of identical
rows, which compress very well, and keys whose m left and n right rows produce m * n pairs. Each such key is salted
over a two-dimensional grid: every left row is assigned to one grid row and every right row to one grid column, so each
pair is joined in exactly one cell (salt bucket).

``HotKeys`` affects only partitioning, never the join result. Hot keys can therefore be estimated from a sample, and
those of two full tables can be reused to join any subsets of them. They are detected once and cached for as long as
the tables are unchanged.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present
from sensorfuse.schema import READING_KEY
from sensorfuse.sources.scratch import create_local_df

SAMPLE_FRACTION = 0.01
PAIRS_PER_CELL = 250_000
SALT_BUCKETS_PER_TASK = 8
MAX_CACHED_INPUTS = 256
SALT_COLUMN = "_salt"

# Hash of the reading key, independent of the key columns' storage types.
KEY_ID = "xxhash64(bigint(sample_idx), string(subject), string(model), string(device))"

_remembered: dict[tuple, HotKeys] = {}
_cache_lock = threading.Lock()


def _max_salt_buckets(rows: DataFrame) -> int:
    spark = rows.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return SALT_BUCKETS_PER_TASK * n_tasks


@dataclass(frozen=True)
class HotKeys:
    """The ``KEY_ID`` and salt grid dimensions (rows, columns) of each key that produces too many join pairs."""

    grids: tuple[tuple[int, int, int], ...] = ()

    @classmethod
    def among(cls, key_counts: DataFrame) -> HotKeys:
        """Select hot keys from the exact or estimated ``left_rows`` and ``right_rows`` of each ``key_id``.

        Only the top ``SALT_BUCKETS_PER_TASK`` keys per task are kept, which bounds the broadcast size. Any other key
        has less than ``1 / SALT_BUCKETS_PER_TASK`` of a task's share of the pairs, so salting it would not help.
        """
        n_pairs = F.col("left_rows") * F.col("right_rows")
        max_buckets = _max_salt_buckets(key_counts)
        top_keys = (
            key_counts.filter(n_pairs > PAIRS_PER_CELL)
            .orderBy(n_pairs.desc())
            .limit(max_buckets)
            .collect()
        )
        grids = {}
        for key in top_keys:
            n_cells = min(
                math.ceil(key.left_rows * key.right_rows / PAIRS_PER_CELL), max_buckets
            )
            n_columns = min(
                max(round(math.sqrt(n_cells * key.right_rows / key.left_rows)), 1),
                n_cells,
            )
            grids.setdefault(
                key.key_id, (key.key_id, math.ceil(n_cells / n_columns), n_columns)
            )
        return cls(tuple(grids.values()))

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._match(rows, "left_anti") if self.grids else rows

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Return the hot-key rows with a ``SALT_COLUMN`` that distributes even identical rows uniformly.

        Spark sorts a task's rows before round-robin repartitioning, so a retried task assigns the same salts regardless
        of input order. A salt based on row position would drop some pairs and duplicate others on retry.
        """
        return (
            self._match(rows, "left_semi")
            .repartition(_max_salt_buckets(rows))
            .withColumn(SALT_COLUMN, F.spark_partition_id())
        )

    def join_on_grids(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join hot-key rows on their salt grids. Both sides must have a ``SALT_COLUMN``."""
        salted_keys = [*READING_KEY, "_row", "_column"]

        def replicate_across_grid(
            rows: DataFrame, salt_axis: str, replica_axis: str
        ) -> DataFrame:
            salted = self._match(rows, "inner").withColumn(
                salt_axis, F.pmod(SALT_COLUMN, f"{salt_axis}s").cast("int")
            )
            replicated = salted.withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )
            # An explicit partition count stops AQE from coalescing the cells, which are small in bytes.
            return replicated.drop(
                "_key_id", "_rows", "_columns", SALT_COLUMN
            ).repartition(_max_salt_buckets(rows), *salted_keys)

        joined = replicate_across_grid(left, "_row", "_column").join(
            replicate_across_grid(right, "_column", "_row").hint("merge"), salted_keys
        )
        # Block predicate pushdown: a label equality filter would become a join key and undo the partitioning above.
        return joined.filter(F.spark_partition_id() >= 0).drop("_row", "_column")

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str] = READING_KEY
    ) -> DataFrame:
        """Inner join on the reading key. ``keys`` sets the column order that a sort-merge join sorts by."""
        joined = self.ordinary(left).join(self.ordinary(right), list(keys))
        return (
            joined.unionByName(self.join_on_grids(self.dealt(left), self.dealt(right)))
            if self.grids
            else joined
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        grids = create_local_df(
            rows.sparkSession, self.grids, "_key_id bigint, _rows int, _columns int"
        )
        return rows.join(F.broadcast(grids), F.expr(KEY_ID) == grids["_key_id"], how)


def _probe(sides: Sequence[DataFrame]) -> HotKeys:
    def sample_keys(side: int) -> DataFrame:
        keys = sides[side].filter(all_present(*READING_KEY)).selectExpr(*READING_KEY)
        return keys.sample(SAMPLE_FRACTION, seed=side).selectExpr(
            f"{KEY_ID} AS key_id", f"{side} AS side"
        )

    def estimate_count(side: int, name: str) -> Column:
        return F.expr(
            f"greatest(count_if(side = {side}) / {SAMPLE_FRACTION}D, 1) AS {name}"
        )

    sample = sample_keys(0).union(sample_keys(1)) if len(sides) > 1 else sample_keys(0)
    return HotKeys.among(
        sample.groupBy("key_id").agg(
            estimate_count(0, "left_rows"), estimate_count(1, "right_rows")
        )
    )


def _plan_fingerprint(rows: DataFrame) -> tuple[int, str]:
    """Return the query plan's semantic hash and size statistics. The statistics change when files are added."""
    return (
        rows.semanticHash(),
        rows._jdf.queryExecution().optimizedPlan().stats().toString(),
    )


def find_hot_keys(left: DataFrame, right: DataFrame | None = None) -> HotKeys:
    """Detect hot keys by sampling the inputs, unless this process already has a cached result for them.

    Omit ``right`` if it has at most one row per key.
    """
    sides = [left] if right is None else [left, right]
    cache_key = tuple(map(_plan_fingerprint, sides))
    hot_keys = _remembered.get(cache_key) or _probe(sides)
    with _cache_lock:
        _remembered[cache_key] = hot_keys
        if len(_remembered) > MAX_CACHED_INPUTS:
            del _remembered[next(iter(_remembered))]
    return hot_keys
