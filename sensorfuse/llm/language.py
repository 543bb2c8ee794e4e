"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams in the labelled texts are counted per partition and then aggregated. The resulting log-probability matrix is
broadcast; its size depends only on the number of languages and buckets. Scoring needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.frames import text_bytes, with_arrow_results
from sensorfuse.llm.texts import chunks

UNDETERMINED = "und"
SPACE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _to_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercase code points with single spaces around words, plus per-text start offsets and has-letter flags."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    starts = np.cumsum([0, *map(len, padded[:-1])])
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_map = np.full(alphabet[-1] + 1, SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    normalised = lowercase_map.take(code_points)
    keep_mask = normalised != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    positions = np.flatnonzero(keep_mask)
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), starts)
    return normalised.take(positions), np.searchsorted(positions, starts), has_letter


def _ngram_buckets(
    code_points: np.ndarray, starts: np.ndarray, max_order: int, bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each position, or ``1 << bits`` if incomplete."""
    hashes = np.zeros(len(code_points), np.uint32)
    is_incomplete = np.zeros(len(code_points), bool)
    for order in range(max_order):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + code_points) * HASH_MULTIPLIER
        buckets = (hashes >> (32 - bits)).astype(np.intp)
        buckets[is_incomplete] = 1 << bits
        yield buckets
        is_incomplete[np.minimum(starts + order, len(code_points) - 1)] = True


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bits: int

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its posterior probability as ``lang_score``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first.
        """
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        log_priors = self.log_priors
        max_order = self.max_order
        bits = self.bits
        log_probabilities_bc = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def classify(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            if not len(log_priors):
                return np.full(len(texts), -1), np.zeros(len(texts))
            code_points, starts, has_letter = _to_code_points(texts)
            # ``buckets`` and ``starts`` form a CSR sparse matrix; multiply it by the model's weight matrix.
            log_likelihoods = np.zeros((len(log_priors), len(texts)))
            for buckets in _ngram_buckets(code_points, starts, max_order, bits):
                for totals, weights in zip(log_likelihoods, log_probabilities_bc.value):
                    totals += np.add.reduceat(
                        weights.take(buckets), starts, dtype=np.float64
                    )
            # The n-gram orders overlap, so each character has been counted once per order.
            log_joint = log_likelihoods / max_order + log_priors[:, None]
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            return (
                np.where(has_letter, log_joint.argmax(axis=0), -1),
                posterior * has_letter,
            )

        def predict_batch(texts: pa.Array) -> dict:
            label_ids, scores = map(np.concatenate, zip(*map(classify, chunks(texts))))
            return {"lang_pred": labels[label_ids], "lang_score": scores}

        return with_arrow_results(
            docs,
            predict_batch,
            "lang_pred string, lang_score double",
            text_bytes(text_col),
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_order: int = 4,
    bits: int = 17,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit the model on all rows with a non-null language, including duplicates.

    The model uses ``4 << bits`` bytes per language, so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), text_bytes(text_col).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    class_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(class_counts) > max_languages:
        raise ValueError(
            f"{lang_col} has more than max_languages={max_languages} values"
        )
    languages = sorted(class_counts)
    n_buckets = (1 << bits) + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for code, language in enumerate(labels.dictionary.to_pylist()):
                totals = counts.setdefault(
                    languages.index(language), np.zeros(n_buckets, np.int64)
                )
                for texts in chunks(
                    batch["text"].filter(labels.indices.to_numpy() == code)
                ):
                    for buckets in _ngram_buckets(
                        *_to_code_points(texts)[:2], max_order, bits
                    ):
                        totals += np.bincount(buckets, minlength=n_buckets)
        for language, totals in counts.items():
            nonzero_buckets = np.flatnonzero(totals[:-1])
            yield pa.record_batch(
                {
                    "cell": language * n_buckets + nonzero_buckets,
                    "n": totals[nonzero_buckets],
                }
            )

    cells = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    # Out-of-vocabulary n-grams carry no evidence for any language, so they get zero weight.
    in_vocabulary = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + smoothing * max(
        in_vocabulary.sum(), 1
    )
    log_probabilities = (
        np.log(counts + smoothing) - np.log(totals).astype(np.float32)
    ) * in_vocabulary
    log_priors = np.log(
        [class_counts[language] / sum(class_counts.values()) for language in languages]
    )
    return LanguageModel(languages, log_priors, log_probabilities, max_order, bits)
