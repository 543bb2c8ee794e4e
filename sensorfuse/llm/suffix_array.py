"""Build a suffix array over many documents' symbol sequences and find the longest previous match at each location.

A location is a document ``doc`` and a position ``pos`` in it; a suffix runs from there to the first missing position.
Suffixes are sorted by prefix doubling (Manber and Myers): the order by the first ``2h`` symbols follows from the ranks
by the first ``h`` at ``pos`` and at ``pos + h``. Distributed sorts are expensive, so each round does several doublings
in one sort by ranking the tuple of ranks at ``pos``, ``pos + h``, ``pos + 2h`` and so on (Dementiev et al., "Better
external memory suffix array construction"). Equal suffixes share one array entry, so duplicates add no entries.

Every step is a join, an aggregation or a range sort. Only per-partition entry counts are collected to the driver, and
the occurrences of a very frequent suffix are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.llm.frames import skew_aware_join
from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    create_local_df,
    write_and_read,
)

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition id in the upper bits.
ROW_BITS = 33
DOUBLINGS_PER_ROUND = 4
BLOCK_ENTRIES = 256
ENTRY_COLUMNS = ("head", "block", "entry", "lcp", "id", "version", "pos", "copied")
ENTRY_SCHEMA = ", ".join(f"{name} long" for name in ENTRY_COLUMNS)


def _rank_tuples(suffixes: DataFrame) -> DataFrame:
    """Return the distinct ``tuple`` values, each with its count ``n_rows`` and an order-preserving ``rank``.

    The sort keys are unique, so the order is deterministic across task retries.
    """
    counts = suffixes.groupBy("tuple").agg(F.count("*").alias("n_rows"))
    return counts.orderBy("tuple").withColumn("rank", F.monotonically_increasing_id())


def _with_dense_ranks(ranked: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``entry``, a dense version of ``rank`` with the gaps between sort partitions removed."""
    part_id = F.shiftright("rank", ROW_BITS)
    sizes = dict(sorted(ranks.groupBy(part_id).count().collect()))
    offsets = accumulate(sizes.values(), initial=0)
    shifts = [
        (partition, offset - (partition << ROW_BITS))
        for partition, offset in zip(sizes, offsets)
    ]
    shifts = F.broadcast(
        create_local_df(ranked.sparkSession, shifts, "part long, shift long")
    )
    return (
        ranked.withColumn("part", part_id)
        .join(shifts, "part")
        .withColumn("entry", F.col("rank") + F.col("shift"))
    )


def _with_suffix_lengths(locations: DataFrame) -> DataFrame:
    """Add each suffix's ``length``: the distance to the first missing position."""
    doc_window = Window.partitionBy("doc")
    run_id = F.col("pos") - F.row_number().over(doc_window.orderBy("pos"))
    last_pos = F.max("pos").over(Window.partitionBy("doc", "stretch"))
    return (
        locations.withColumn("stretch", run_id)
        .withColumn("length", last_pos - F.col("pos") + 1)
        .drop("stretch")
    )


def _with_rank_tuples(ranked: DataFrame, step: int, width: int) -> DataFrame:
    """Replace ``rank`` with a ``tuple`` of up to ``width`` ranks, ``step`` symbols apart, until the suffix ends."""
    lookahead = (
        Window.partitionBy("doc", F.col("pos") % step)
        .orderBy("pos")
        .rowsBetween(0, width - 1)
    )
    max_ranks = F.ceil(F.col("length") / step).cast("int")
    return ranked.withColumn(
        "tuple", F.slice(F.collect_list("rank").over(lookahead), 1, max_ranks)
    ).drop("rank")


def sort_suffixes(
    symbols: DataFrame, doublings: int = DOUBLINGS_PER_ROUND
) -> tuple[DataFrame, int]:
    """Sort the suffixes of (doc, pos, symbol) rows with integer symbols. Return them and the number of rounds.

    Each row gets its ``length``, its zero-based ``entry`` in the array, and the ``tuples`` used as its sort key in each
    round. Each round doubles the sorted prefix length ``doublings`` times, until it covers the longest suffix.
    """
    if doublings < 1:
        raise ValueError("a round must make at least one doubling")
    spark = symbols.sparkSession
    width = 1 << doublings
    no_tuples = F.array().cast("array<array<long>>").alias("tuples")
    ranked = _with_suffix_lengths(
        symbols.select(
            "doc", "pos", F.col("symbol").cast("long").alias("rank"), no_tuples
        )
    )
    rounds = 0
    max_length = None
    previous_folder = None
    while max_length is None or width**rounds < max_length:
        folder = scratch_folder(spark)
        suffixes = write_and_read(
            _with_rank_tuples(ranked, width**rounds, width), folder / "suffixes"
        )
        if previous_folder:
            previous_folder.remove()
        else:
            max_length = suffixes.agg(F.max("length")).first()[0] or 0
        ranks = write_and_read(_rank_tuples(suffixes), folder / "ranks")
        ranked = skew_aware_join(suffixes, ranks, "tuple")
        ranked = ranked.withColumn(
            "tuples", F.array_append("tuples", F.col("tuple"))
        ).drop("tuple")
        rounds, previous_folder = rounds + 1, folder
    sorted_suffixes = materialize(
        _with_dense_ranks(ranked, ranks).select(
            "doc", "pos", "length", "tuples", "entry"
        )
    )
    previous_folder.remove()
    return sorted_suffixes, rounds


def _lcp_lower_bound(left: Column, right: Column, width: int) -> Column:
    """Return a lower bound on the longest common prefix (LCP) of two distinct suffixes, from their rank tuples.

    The bound is exact below ``width``. Otherwise it is rounded down to the step of the first round where they differ.
    """

    def prefix_length(xs: Column, ys: Column) -> Column:
        return (
            F.array_position(F.zip_with(xs, ys, lambda a, b: ~a.eqNullSafe(b)), True)
            - 1
        )

    per_round = F.transform(
        F.zip_with(left, right, prefix_length), lambda count, i: count * F.pow(width, i)
    )
    return F.greatest(F.array_max(per_round).cast("long"), F.lit(0))


def compute_lcp_array(
    suffixes: DataFrame, first_occurrences: DataFrame, rounds: int, doublings: int
) -> DataFrame:
    """Return (entry, lcp) for each entry that shares a non-empty prefix with the previous entry.

    The LCP is accumulated from the largest step down, by advancing both suffixes and comparing their tuples again.
    """
    width = 1 << doublings

    def select_side(side: str, entry: Column) -> DataFrame:
        return first_occurrences.select(
            entry.alias("entry"),
            *(F.col(name).alias(f"{side}_{name}") for name in ("doc", "pos", "tuples")),
        )

    def join_next_tuples(pairs: DataFrame, side: str) -> DataFrame:
        # Only pairs that advanced by at least a full tuple are looked up, so earlier positions cannot match.
        lookup = suffixes.filter(F.col("pos") >= width).select(
            F.col("doc").alias(f"{side}_doc"),
            F.col("pos").cast("long").alias("ahead"),
            F.col("tuples").alias(f"{side}_tuples"),
        )
        advanced = pairs.withColumn("ahead", F.col(f"{side}_pos") + F.col("lcp"))
        return advanced.join(lookup, [f"{side}_doc", "ahead"], "left").drop("ahead")

    def extend_lcp(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn(
            "jump", _lcp_lower_bound(F.col("left_tuples"), F.col("right_tuples"), width)
        )
        return pairs.withColumn("lcp", F.col("lcp") + F.col("jump")).drop(
            "left_tuples", "right_tuples"
        )

    adjacent_pairs = select_side("left", F.col("entry") + 1).join(
        select_side("right", F.col("entry")), "entry"
    )
    pairs, resolved = extend_lcp(adjacent_pairs.withColumn("lcp", F.lit(0))), []
    for _ in range(rounds - 1):
        pairs = materialize(pairs)
        resolved.append(pairs.filter(F.col("jump") < width))
        pairs = extend_lcp(
            join_next_tuples(
                join_next_tuples(pairs.filter(F.col("jump") >= width), "left"), "right"
            )
        )
    return reduce(
        DataFrame.union, (df.select("entry", "lcp") for df in [*resolved, pairs])
    ).filter("lcp > 0")


def close_lcp_intervals(entries: Iterator[tuple], complete: bool) -> Iterator[tuple]:
    """Scan consecutive (entry, lcp, location) tuples and close their LCP intervals, innermost first.

    When two adjacent entries share an interval, the later location is yielded with the interval's depth as its match
    length, and the earlier location represents both from then on. Entries still open at the end are yielded with match
    length 0; if ``complete`` is false, there are at most two of these per depth.
    """
    stack: list[tuple] = []

    def pop_intervals(next_lcp: int) -> Iterator[tuple]:
        while len(stack) > 1 and stack[-1][1] >= max(next_lcp, stack[-2][1]):
            (_, depth, right), (entry, lcp, left) = stack.pop(), stack.pop()
            stack.append((entry, lcp, min(left, right)))
            yield entry, lcp, max(left, right), depth

    for entry in entries:
        yield from pop_intervals(entry[1])
        stack.append(entry)
    if complete:
        yield from pop_intervals(0)
    yield from ((*entry, 0) for entry in stack)


def _scan_lcp_intervals(
    entries: DataFrame, span: int, complete: bool, batch_size: int = 65_536
) -> DataFrame:
    """Stream entries through ``close_lcp_intervals``, grouped by ``head`` and by block of ``span`` entries."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer = []
        for (head, _), group in groupby(rows, lambda row: row[:2]):
            for entry, lcp, location, length in close_lcp_intervals(
                ((*row[2:4], row[4:7]) for row in group), complete
            ):
                buffer.append((head, 0, entry, lcp, *location, length))
                if len(buffer) == batch_size:
                    yield pa.record_batch(list(map(list, zip(*buffer))), ENTRY_COLUMNS)
                    buffer = []
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), ENTRY_COLUMNS)

    blocks = entries.withColumn("block", F.expr(f"entry div {span}"))
    ordered = blocks.repartition("head", "block").sortWithinPartitions(
        "head", "block", "entry"
    )
    return ordered.select(
        *(F.col(name).cast("long") for name in ENTRY_COLUMNS[:-1])
    ).mapInArrow(scan, ENTRY_SCHEMA)


def find_longest_previous_matches(
    symbols: DataFrame,
    block_entries: int = BLOCK_ENTRIES,
    doublings: int = DOUBLINGS_PER_ROUND,
) -> DataFrame:
    """Return (doc, pos, copied), where ``copied`` is the length of the longest match starting at an earlier location.

    Locations with no match are omitted. ``doc`` is a ``document_key``. Entries are grouped by first symbol (``head``)
    and scanned in blocks of ``block_entries``. Entries left open are rescanned in blocks that grow by that factor on
    each pass, so no task receives all entries of a frequent symbol. Must be called inside a scratch scope.
    """
    if block_entries < 2:
        raise ValueError("a block must hold at least two entries")
    suffixes, rounds = sort_suffixes(symbols, doublings)
    location = F.struct("doc", "pos")
    earliest = suffixes.groupBy("entry").agg(
        F.min(F.struct("doc", "pos", "tuples")).alias("first"),
        F.count("*").alias("n_rows"),
    )
    earliest = materialize(earliest.select("entry", "first.*", "n_rows"))
    full_matches = (
        skew_aware_join(
            suffixes,
            earliest.select("entry", location.alias("first"), "n_rows"),
            "entry",
        )
        .filter(location != F.col("first"))
        .select("doc", "pos", F.col("length").cast("long").alias("copied"))
    )
    entries = earliest.join(
        compute_lcp_array(suffixes, earliest, rounds, doublings), "entry", "left"
    ).select(
        F.col("tuples")[0][0].alias("head"),
        "entry",
        F.coalesce("lcp", F.lit(0)).alias("lcp"),
        "doc.*",
        "pos",
    )
    scans = []
    span = block_entries
    n_entries = earliest.count()
    while span < n_entries:
        scans.append(materialize(_scan_lcp_intervals(entries, span, complete=False)))
        entries = scans[-1].filter("copied = 0")
        span = span * block_entries
    closed = reduce(
        DataFrame.union, [*scans, _scan_lcp_intervals(entries, span, complete=True)]
    ).filter("copied > 0")
    return full_matches.union(
        closed.select(
            F.struct("id", "version").alias("doc"), F.col("pos").cast("int"), "copied"
        )
    )
