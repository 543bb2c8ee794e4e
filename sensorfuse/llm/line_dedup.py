"""Deduplicate repeated runs of lines, keeping the first occurrence.

Each non-blank line is hashed, so each document becomes a sequence of hashes. A unique line cannot be part of a
duplicate run and only acts as a separator. A suffix array over the other lines gives the longest previous match at each
position, and matches that are long enough are removed. The text is shuffled only once, for the removal step.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.frames import (
    left_join_replacing_columns,
    document_key,
    skew_aware_join,
    text_bytes,
    with_arrow_results,
    working_name,
)
from sensorfuse.llm.suffix_array import BLOCK_ENTRIES, find_longest_previous_matches
from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_and_read,
)

INLINE_WHITE_SPACE = " \t\r\v\f"
RESULT_SCHEMA = (
    "removed_lines int, removed_runs array<struct<first_line: int, last_line: int>>"
)


def _find_repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return (doc, pos, symbol) for lines that occur more than once; ``pos`` is the index among non-blank lines."""
    trimmed = F.transform(
        F.split(text_bytes(text_col).cast("string"), "\n"),
        lambda line: F.btrim(line, F.lit(INLINE_WHITE_SPACE)),
    )
    # Use two 64-bit hashes so that the collision risk is negligible even for a trillion lines.
    line_hashes = F.transform(
        F.filter(trimmed, lambda line: line != ""),
        lambda line: F.struct(
            F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        ),
    )
    sequences = docs.select(
        document_key(id_col, text_col).alias("doc"), line_hashes.alias("ids")
    ).distinct()
    lines = materialize(sequences).select(
        "doc", F.posexplode("ids").alias("pos", "line")
    )
    repeated_lines = (
        lines.groupBy("line").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    # Symbol ids can be arbitrary, but must be materialized to stay stable.
    alphabet = materialize(
        repeated_lines.withColumn("symbol", F.monotonically_increasing_id())
    )
    return skew_aware_join(lines, alphabet, "line").drop("line")


def remove_line_runs(
    text: bytes, matches: list[tuple[int, int]], min_chars: int
) -> tuple[bytes, int, list[dict]]:
    """Remove the (position, length) matches that contain at least ``min_chars`` characters.

    Returns the remaining text, the number of lines removed and their inclusive line ranges.
    """
    lines = text.split(b"\n")
    whitespace = INLINE_WHITE_SPACE.encode()
    line_numbers = [i for i, line in enumerate(lines) if line.strip(whitespace)]
    char_offsets = [
        0,
        *accumulate(
            len(lines[i].strip(whitespace).decode(errors="replace"))
            for i in line_numbers
        ),
    ]
    runs: list[list[int]] = []
    for start, length in sorted(matches):
        if char_offsets[start + length] - char_offsets[start] < min_chars:
            continue
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + length)
        else:
            runs.append([start, start + length])
    ranges = [(line_numbers[start], line_numbers[stop - 1]) for start, stop in runs]
    removed_lines = {i for first, last in ranges for i in range(first, last + 1)}
    deduped_text = b"\n".join(
        line for i, line in enumerate(lines) if i not in removed_lines
    )
    return (
        deduped_text,
        len(removed_lines),
        [{"first_line": first, "last_line": last} for first, last in ranges],
    )


def remove_duplicate_line_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 50,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Remove duplicate runs of lines that total at least ``min_chars`` characters.

    A long line can be removed on its own, a short one only as part of a longer run. The first occurrence, ordered by
    id and then line number, is always kept, and a fully duplicated document becomes empty. Lines are trimmed before
    comparison. Blank lines are ignored when matching and removed only inside a run. Adds the ``removed_lines`` count
    and ``removed_runs``, the zero-based line range of each removed run.

    Null text stays null. Rows with the same id and text are treated as one document rather than as duplicates, and
    get the same result. Null ids sort last.
    """
    matches_location = scratch_folder(docs.sparkSession) / "copies"
    matches_col = working_name("earlier")
    deduped_col = working_name("remaining")
    with scratch_scope():
        matches = find_longest_previous_matches(
            _find_repeated_lines(docs, id_col, text_col), block_entries
        )
        matches_by_doc = matches.groupBy(F.col("doc").alias("key")).agg(
            F.collect_list(F.struct("pos", "copied")).alias(matches_col)
        )
        matches_by_doc = write_and_read(matches_by_doc, matches_location)

    def dedup_text(text: pa.Scalar, doc_matches: list[dict] | None) -> tuple:
        if not doc_matches:
            return None, 0, []
        return remove_line_runs(
            text.as_py(),
            [(match["pos"], match["copied"]) for match in doc_matches],
            min_chars,
        )

    def dedup_batch(texts: pa.Array, batch_matches: pa.Array) -> dict:
        results = map(dedup_text, texts, batch_matches.to_pylist())
        return dict(zip((deduped_col, "removed_lines", "removed_runs"), zip(*results)))

    joined = left_join_replacing_columns(
        docs, document_key(id_col, text_col), matches_by_doc
    )
    # Avoid sending text to the Python worker when it has no duplicate lines.
    text_to_dedup = F.when(F.col(matches_col).isNotNull(), text_bytes(text_col))
    deduped = with_arrow_results(
        joined,
        dedup_batch,
        f"{deduped_col} binary, {RESULT_SCHEMA}",
        text_to_dedup,
        F.col(matches_col),
    )
    text = F.coalesce(F.col(deduped_col).cast("string"), F.col(text_col))
    return deduped.withColumn(text_col, text).drop(deduped_col, matches_col)
