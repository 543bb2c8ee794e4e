"""Baseline unigram language model: exact word counts with additive smoothing.

A text is tokenised into ASCII-lowercased words followed by one end-of-text token. The most frequent tokens are
broadcast, up to a fixed limit, because they make up most of any text and would be skewed join keys. The remaining
tokens are joined against the full count table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.frames import (
    aggregate_counts,
    text_bytes,
    with_arrow_results,
    working_name,
)
from sensorfuse.llm.texts import WHITE_SPACE, PackedTexts, byte_lookup_table, chunks
from sensorfuse.sources.scratch import materialize

SMOOTHING = 0.1
IS_WORD_BYTE = ~byte_lookup_table(WHITE_SPACE)
MAX_BROADCAST_WORD_LENGTH = 64


def _tokenise(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in order and the token count per text. The end-of-text token is empty, since no word can be."""
    packed = PackedTexts.of([text.lower() for text in texts])
    starts, ends = packed.runs(IS_WORD_BYTE)
    words_before = np.searchsorted(starts, packed.offsets)
    offsets = np.concatenate(
        ([0], np.cumsum(np.insert(ends - starts, words_before[1:], 0)))
    ).astype(np.int32)
    data = packed.data.tobytes().translate(None, WHITE_SPACE)
    tokens = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return tokens, np.diff(words_before) + 1


@dataclass(frozen=True)
class UnigramModel:
    """Model fitted on ``n_tokens`` tokens. ``counts`` has a (token, n) row for each of ``n_types`` distinct tokens."""

    counts: DataFrame
    n_tokens: int
    n_types: int

    def _commonest(self, limit: int) -> pa.Table:
        """Collect at most ``limit`` of the most frequent short tokens, taking only whole log-scale count buckets."""
        eligible = self.counts.filter(F.length("token") <= MAX_BROADCAST_WORD_LENGTH)
        bucket = F.floor(8 * F.log2("n"))
        min_bucket, remaining = math.inf, limit
        for bucket_id, bucket_size in sorted(
            eligible.groupBy(bucket).count().collect(), reverse=True
        ):
            if (remaining := remaining - bucket_size) >= 0:
                min_bucket = bucket_id
        return eligible.filter(bucket >= min_bucket).toArrow().combine_chunks()

    def score(
        self, docs: DataFrame, text_col: str = "text", broadcast_tokens: int = 1 << 18
    ) -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_log10``.

        A null or empty text consists of just the end-of-text token.
        """
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self._commonest(broadcast_tokens)
        )
        row_id, rare_tokens, n_rare, rare_gain = map(
            working_name, ("row", "rare", "n", "gain")
        )
        unknown_log10 = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_types + 1))
        )

        def score_chunk(
            tokens: pa.Array,
            n_tokens: np.ndarray,
            vocab_idx: pa.ChunkedArray,
            gains: np.ndarray,
        ) -> tuple:
            vocab_idx = vocab_idx.fill_null(-1).to_numpy()
            doc_starts = np.cumsum(n_tokens) - n_tokens
            rare_idx = np.flatnonzero(vocab_idx < 0)
            offsets = np.searchsorted(rare_idx, np.append(doc_starts, len(tokens)))
            log10 = n_tokens * unknown_log10 + np.add.reduceat(
                gains.take(vocab_idx), doc_starts
            )
            return (
                n_tokens,
                n_tokens - np.diff(offsets),
                log10,
                pa.ListArray.from_arrays(offsets, tokens.take(rare_idx)),
            )

        def score_batch(batch: pa.Array) -> dict:
            tokens, doc_lengths = zip(*map(_tokenise, chunks(batch)))
            # Look up the whole batch at once, since each call rebuilds the hash table of broadcast tokens.
            vocab_idx = pc.index_in(
                pa.chunked_array(tokens),
                broadcast_counts.value["token"].cast(pa.binary()),
            )
            gains = np.append(
                np.log10(broadcast_counts.value["n"].to_numpy() / SMOOTHING + 1), 0
            )
            parts = zip(tokens, doc_lengths, np.cumsum([0, *map(len, tokens)]))
            *metrics, rare = zip(
                *(
                    score_chunk(chunk, n, vocab_idx.slice(start, len(chunk)), gains)
                    for chunk, n, start in parts
                )
            )
            metric_columns = dict(
                zip(
                    ("n_tokens", "n_known", "unigram_log10"),
                    map(np.concatenate, metrics),
                )
            )
            return metric_columns | {rare_tokens: pa.concat_arrays(rare)}

        schema = f"n_tokens long, n_known long, unigram_log10 double, {rare_tokens} array<binary>"
        partial_scores = with_arrow_results(
            docs, score_batch, schema, text_bytes(text_col)
        ).drop(text_col)
        partial_scores = materialize(
            partial_scores.withColumn(row_id, F.monotonically_increasing_id())
        )
        rare_scores = (
            partial_scores.select(row_id, F.explode(rare_tokens).alias("token"))
            .join(self.counts.hint("shuffle_hash"), "token")
            .groupBy(row_id)
            .agg(
                F.count("*").alias(n_rare),
                F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias(rare_gain),
            )
        )
        totals = {
            "n_known": F.col("n_known") + F.coalesce(n_rare, F.lit(0)),
            "unigram_log10": F.col("unigram_log10") + F.coalesce(rare_gain, F.lit(0.0)),
        }
        return (
            partial_scores.join(rare_scores, row_id, "left")
            .withColumns(totals)
            .drop(row_id, rare_tokens, n_rare, rare_gain)
        )


def fit_unigrams(docs: DataFrame, text_col: str = "text") -> UnigramModel:
    """Fit a unigram model by counting the tokens in all texts. Rows are not deduplicated."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.chunked_array(
                [_tokenise(texts)[0] for texts in chunks(batch["text"])], pa.binary()
            )
            yield pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "n"])

    counts = materialize(
        aggregate_counts(
            docs.select(text_bytes(text_col).alias("text")), count_tokens, "token"
        )
    )
    n_tokens, n_types = counts.agg(F.sum("n"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_types)
