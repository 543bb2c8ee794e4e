"""Score texts with a context-mixing language model; see ``bit_model`` for the model itself.

Training counts every binary decision in every training text: each task builds a local count table, and the tables are
summed by slice in a shuffle. The table size is configurable, which bounds the broadcast. Scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.llm.bit_model import (
    ContextHuffmanCode,
    Mixer,
    LogitTable,
    add_counts,
    allocate_count_table,
    texts_to_streams,
)
from sensorfuse.llm.frames import arrow_struct_column, text_bytes, with_struct_fields
from sensorfuse.llm.texts import chunks

SLICE_SIZE = 1 << 14
SLICE_SCHEMA = "start long, counts binary"
# Buffer size for grouping texts by length; a larger buffer gives more uniform groups.
SORT_BUFFER_BYTES = 4 << 20
# Each task flushes its 32-bit counts after this many bytes of text, well before they could overflow.
COUNTED_BYTES = 1 << 28
WARM_UP_SEGMENT_BYTES = 4096
# Maximum fraction of the corpus held out for warm-up, since the remainder must predict the held-out segments.
WARM_UP_FRACTION = 0.1
TABLE_BITS = 22


@dataclass(frozen=True)
class ContextMixingModel:
    predictors: LogitTable
    mixer: Mixer

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``log10_probability`` and ``bits_per_byte`` columns.

        Scores are computed on normalised text: ASCII lowercased, whitespace collapsed and an end marker appended. A
        null or empty text is scored as the end marker alone. Each row is scored independently.
        """
        return with_struct_fields(docs, self.column(docs.sparkSession, text_col))

    def column(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the ``score`` outputs as a struct column, which can be computed in one pass with other text UDFs."""
        mixer = self.mixer
        table_bits = self.predictors.table_bits
        code_bc = spark.sparkContext.broadcast(vars(self.predictors.code))
        logits_bc = spark.sparkContext.broadcast(self.predictors.logits)

        def score_batch(batch: pa.Array) -> dict:
            predictors = LogitTable(
                ContextHuffmanCode(**code_bc.value), table_bits, logits_bc.value
            )
            chunk_scores = (
                mixer.bits(predictors, texts)
                for texts in chunks(batch, SORT_BUFFER_BYTES)
            )
            bits, n_bytes = map(np.concatenate, zip(*chunk_scores))
            return {
                "log10_probability": -bits * math.log10(2),
                "bits_per_byte": bits / n_bytes,
            }

        return arrow_struct_column(
            score_batch,
            "log10_probability double, bits_per_byte double",
            text_bytes(text_col),
        )


def _serialise_slices(
    slices: Iterator[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Serialise each slice using the smallest dtype that fits, prefixed with the item size in bytes."""
    for start, counts in slices:
        downcast = counts.astype(np.min_scalar_type(counts.max()))
        yield pa.record_batch(
            {
                "start": [start],
                "counts": [bytes([downcast.itemsize]) + downcast.tobytes()],
            }
        )


def _deserialise_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, packed in zip(batch["start"].to_pylist(), batch["counts"]):
            data = packed.as_py()
            yield start, np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def count_decisions(
    texts: DataFrame, code: ContextHuffmanCode, table_bits: int
) -> np.ndarray:
    """Build the decision count table from all rows of the binary ``text`` column."""
    state_bc = texts.sparkSession.sparkContext.broadcast(
        {"code": vars(code), "tables": []}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers cache broadcasts across tasks, so a task can reuse the table that the previous one zeroed.
        table_pool = state_bc.value["tables"]
        local_code = ContextHuffmanCode(**state_bc.value["code"])
        n_bytes = 0
        counts = (
            table_pool.pop()
            if table_pool
            else allocate_count_table(table_bits, np.uint32)
        )

        def flush_counts() -> Iterator[pa.RecordBatch]:
            slices = (
                (start, counts[start : start + SLICE_SIZE])
                for start in range(0, len(counts), SLICE_SIZE)
            )
            yield from _serialise_slices(
                (start, slice_counts)
                for start, slice_counts in slices
                if slice_counts.any()
            )
            counts.fill(0)

        for batch in batches:
            for chunk in chunks(batch["text"], SORT_BUFFER_BYTES):
                streams = texts_to_streams(chunk)
                add_counts(counts, streams, local_code, table_bits)
                n_bytes += sum(map(len, streams))
                if n_bytes >= COUNTED_BYTES:
                    yield from flush_counts()
                    n_bytes = 0
        yield from flush_counts()
        table_pool.append(counts)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for start, slice_counts in _deserialise_slices(batches):
            totals[start] = totals.get(start, 0) + slice_counts
        yield from _serialise_slices(iter(totals.items()))

    summed = (
        texts.mapInArrow(count_partition, SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(sum_slices, SLICE_SCHEMA)
    )
    counts = allocate_count_table(table_bits)
    for start, slice_counts in _deserialise_slices(summed.toArrow().to_batches()):
        counts[start : start + len(slice_counts)] = slice_counts
    return counts


def sample_text_segments(texts: DataFrame, max_segments: int) -> list[bytes]:
    """Sample up to ``max_segments`` segments of the distinct texts by hash.

    The sampling fraction is capped at ``WARM_UP_FRACTION``, but non-empty input always yields at least one segment.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(WARM_UP_SEGMENT_BYTES)
    )
    segments = texts.select("text", F.xxhash64("text").alias("hash")).select(
        "*", F.explode(starts).alias("start")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("hash", "start"), 11) / 2.0**53
    segment_text = F.first(
        F.substring("text", F.col("start"), WARM_UP_SEGMENT_BYTES)
    ).alias("stretch")

    def take_sample(limit: int, fraction: float) -> list[bytes]:
        sampled = (
            segments.filter(sample_key < fraction)
            .groupBy(sample_key.alias("draw"))
            .agg(segment_text)
        )
        return [
            bytes(row.stretch) for row in sampled.orderBy("draw").limit(limit).collect()
        ]

    # Oversample by a small factor to limit the shuffle; raise the fraction if most texts turn out to be duplicates.
    fraction = 4 * max_segments / max(texts.count(), 1)
    while (
        len(sample := take_sample(max_segments, min(fraction, WARM_UP_FRACTION)))
        < max_segments
        and fraction < WARM_UP_FRACTION
    ):
        fraction *= 32
    return sample or take_sample(1, 1.0)


def fit_context_mixing(
    docs: DataFrame,
    text_col: str = "text",
    table_bits: int = TABLE_BITS,
    warm_up_stretches: int = 400,
) -> ContextMixingModel:
    """Fit a model with ``2**table_bits`` slots on the full text of every row, including duplicates.

    A slot takes 8 bytes in a training task and 1 in the broadcast; for a large corpus, use as many as memory allows.
    The mixer's initial state and the Huffman code are fitted on ``warm_up_stretches`` segments of up to 4 KB, sampled
    uniformly regardless of position or text length. Their counts are held out during warm-up so that the mixer learns
    how to weight each context on unseen text. The model is untrained only if the input is empty.
    """
    if not 8 <= table_bits <= 29 or warm_up_stretches < 1:
        raise ValueError(
            "table_bits must be from 8 to 29, and warm_up_stretches at least 1"
        )
    texts = docs.select(text_bytes(text_col).alias("text"))
    streams = texts_to_streams(sample_text_segments(texts, warm_up_stretches))
    code = ContextHuffmanCode.of(streams)
    counts = count_decisions(texts, code, table_bits)
    predictors = LogitTable.of(counts, code, table_bits)
    # Subtract the warm-up counts by adding to the negated table, which avoids a second table. Segments that start
    # mid-text begin in different contexts than they were counted in, so a count may drop below zero.
    np.negative(counts, out=counts)
    add_counts(counts, streams, code, table_bits)
    holdout_predictors = LogitTable.of(
        np.negative(counts, out=counts).clip(0, out=counts), code, table_bits
    )
    return ContextMixingModel(
        predictors, Mixer.untrained().trained_on(holdout_predictors, streams)
    )
