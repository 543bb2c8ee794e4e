"""Extract collocations: phrases of strongly associated words, such as names and fixed expressions.

``mine_frequent_phrases`` computes the n-gram counts. This module works on that much smaller result, which also contains
every subphrase, since a subphrase is at least as frequent as the phrase containing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.llm.frames import text_bytes
from sensorfuse.llm.frequent_phrases import (
    SHARD_BYTES,
    BLOOM_FILTER_BYTES,
    mine_frequent_phrases,
)
from sensorfuse.llm.language import UNDETERMINED
from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_and_read,
)

SCORE_SCALE = 1_000_000
# Maximum number of partial top-k results merged by one task.
FAN_IN = 8


def _words(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _add_min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each candidate's minimum split ``score`` and that split's left and right counts. Ties use the first split."""
    split_pos = F.col("cut")
    n_words = F.col("n_words")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    for side, subphrase in (
        ("left", _words(1, split_pos)),
        ("right", _words(split_pos + 1, n_words)),
    ):
        side_counts = counts.toDF("grouping", "part", f"{side}_count")
        splits = materialize(
            splits.withColumn("part", subphrase)
            .join(side_counts, ["grouping", "part"])
            .drop("part")
        )
    n_phrase, n_left, n_right = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("n", "left_count", "right_count")
    )
    score = F.call_function("div", n_phrase * n_phrase * SCORE_SCALE, n_left * n_right)
    min_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    return (
        splits.groupBy("grouping", "phrase", "n")
        .agg(min_split)
        .select("*", "weakest.*")
        .drop("weakest")
    )


def _find_subsumed_phrases(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return candidates where a single longer candidate accounts for at least ``min_percent`` of the occurrences."""
    n_words = F.col("n_words")
    length = F.col("length")
    subphrases = (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy("grouping", _words(F.col("first"), length).alias("phrase"))
        .agg(F.max("n").alias("longer"))
    )
    return subphrases.join(candidates, ["grouping", "phrase"]).filter(
        100 * F.col("longer") >= min_percent * F.col("n")
    )


def _top_k_per_group(rows: DataFrame, order: Sequence[Column], top: int) -> DataFrame:
    """Return the first ``top`` rows per group with their ``rank``. ``rows`` should already be materialized.

    Rows are ranked within progressively fewer hash buckets so that no task sorts an entire large group.
    """
    n_buckets = rows.count() // top
    while True:
        n_buckets = max(1, -(-n_buckets // FAN_IN))
        window = Window.partitionBy(
            "grouping", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        ).orderBy(*order)
        rows = rows.withColumn("rank", F.row_number().over(window).cast("long")).filter(
            F.col("rank") <= top
        )
        if n_buckets == 1:
            return rows


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    top: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    sieve_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words with at least ``min_count`` occurrences, per ``lang``.

    Each two-way split of a phrase scores ``SCORE_SCALE * phrase_count**2 / (left_count * right_count)``, rounded down,
    and ``score`` is the minimum over all splits. A phrase is dropped if a single longer phrase accounts for at least
    ``subsumed_percent`` of its occurrences. ``lang_words`` is the language's total word count. If ``top`` is set, that
    many phrases are kept per language, with a ``rank`` by descending score, descending count, then phrase byte order.

    A null language maps to ``und``, null and empty texts contribute no words, and duplicate rows are each counted.
    Texts are not truncated, and no other columns are read. Empty input produces empty output.
    """
    if top is not None and top < 1:
        raise ValueError("top must be at least 1")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(
        lang.cast("binary").alias("grouping"), text_bytes(text_col).alias("text")
    )
    output_path = scratch_folder(docs.sparkSession) / "collocations"
    with scratch_scope():
        counts = materialize(
            mine_frequent_phrases(texts, max_words, min_count, shard_bytes, sieve_bytes)
        )
        candidates = counts.withColumn(
            "n_words", F.size(F.split("phrase", " "))
        ).filter("n_words > 1")
        unsubsumed = candidates.join(
            _find_subsumed_phrases(candidates, subsumed_percent),
            ["grouping", "phrase"],
            "left_anti",
        )
        scored = _add_min_split_scores(unsubsumed, counts)
        if top:
            scored = _top_k_per_group(
                materialize(scored),
                [F.desc("score"), F.desc("n"), F.asc("phrase")],
                top,
            )
        totals = counts.filter("phrase = ''").select(
            "grouping", F.col("n").alias("lang_words")
        )
        collocations = scored.join(totals, "grouping").withColumnsRenamed(
            {"grouping": "lang", "n": "phrase_count"}
        )
        metric_cols = (
            "phrase_count",
            "left_count",
            "right_count",
            "lang_words",
            "score",
        )
        return write_and_read(
            collocations.select(
                "lang", *(["rank"] if top else []), "phrase", *metric_cols
            ),
            output_path,
        )
