"""Language-independent, document-level text statistics for quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorfuse.llm.frames import text_bytes, with_arrow_results
from sensorfuse.llm.texts import (
    WHITE_SPACE,
    PackedTexts,
    SpanHasher,
    byte_lookup_table,
    chunks,
    run_starts,
    mix_hash_bits,
)

BYTE_RATIO_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": rb"#$%&*+<=>@[\]^_`{|}~",
}
STATISTICS = (
    "n_words",
    "word_length",
    "line_words",
    *BYTE_RATIO_CLASSES,
    "letterless_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

IS_WORD_BYTE = ~byte_lookup_table(WHITE_SPACE)
IS_LINE_BYTE = ~byte_lookup_table(b"\r\n")
IS_LETTER = byte_lookup_table(string.ascii_letters.encode() + bytes(range(128, 256)))
IS_TERMINAL_PUNCTUATION = byte_lookup_table(b".!?\"')")


def _distinct_and_max_counts(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys = np.sort((text_ids.astype(np.uint64) << 44) | (hashes >> 20))
    starts = run_starts(keys)
    run_text_ids = (keys[starts] >> 44).astype(np.intp)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, np.diff(starts, append=len(keys)))
    return np.bincount(run_text_ids, minlength=n_texts), max_counts


def _compute_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    packed = PackedTexts.of(texts)
    hasher = SpanHasher(packed.data)
    n_texts = len(texts)

    def sum_by(text_ids: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_ids, values, minlength=n_texts)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    starts, ends = packed.runs(IS_WORD_BYTE)
    word_hashes = hasher(starts, ends)
    text_ids = packed.owners(starts)
    n_words = sum_by(text_ids)
    word_bytes = sum_by(text_ids, ends - starts)
    distinct_words, top_word_count = _distinct_and_max_counts(
        word_hashes, text_ids, n_texts
    )
    has_letter = np.logical_or.reduceat(IS_LETTER.take(packed.data), starts)
    repeats_previous = (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )

    same_text = text_ids[2:] == text_ids[:-2]
    trigrams = mix_hash_bits(
        mix_hash_bits(mix_hash_bits(word_hashes[2:]) + word_hashes[1:-1])
        + word_hashes[:-2]
    )[same_text]
    n_trigrams = sum_by(text_ids[2:][same_text])
    distinct_trigrams, _ = _distinct_and_max_counts(
        trigrams, text_ids[2:][same_text], n_texts
    )

    line_starts, line_ends = packed.runs(IS_LINE_BYTE)
    line_text_ids = packed.owners(line_starts)
    n_lines = sum_by(line_text_ids)
    distinct_lines, _ = _distinct_and_max_counts(
        hasher(line_starts, line_ends), line_text_ids, n_texts
    )

    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return {
        "n_words": n_words,
        "word_length": safe_divide(word_bytes, n_words),
        "line_words": safe_divide(n_words, n_lines),
        **{
            name: safe_divide(histograms[:, list(chars)].sum(axis=1), word_bytes)
            for name, chars in BYTE_RATIO_CLASSES.items()
        },
        "letterless_word_share": safe_divide(sum_by(text_ids, ~has_letter), n_words),
        "doubled_word_share": safe_divide(
            sum_by(text_ids[1:], repeats_previous), n_words
        ),
        "distinct_word_share": safe_divide(distinct_words, n_words),
        "top_word_share": safe_divide(top_word_count, n_words),
        "repeated_trigram_share": safe_divide(
            n_trigrams - distinct_trigrams, n_trigrams
        ),
        "repeated_line_share": safe_divide(n_lines - distinct_lines, n_lines),
        "finished_line_share": safe_divide(
            sum_by(line_text_ids, IS_TERMINAL_PUNCTUATION[packed.data[line_ends - 1]]),
            n_lines,
        ),
    }


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a double column for each of ``STATISTICS``. All are 0 for a null or empty text."""

    def compute(texts: pa.Array) -> dict:
        chunk_stats = [_compute_statistics(chunk) for chunk in chunks(texts)]
        return {
            name: np.concatenate(
                [stats[name] for stats in chunk_stats], dtype=np.float64
            )
            for name in STATISTICS
        }

    return with_arrow_results(
        docs,
        compute,
        ", ".join(f"{name} double" for name in STATISTICS),
        text_bytes(text_col),
    )
