"""Toxicity scoring with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence gets a logistic score from its word and word-prefix features. A document's score is the noisy-OR of its
sentence scores, with a leak term for toxicity that no sentence explains. A sentence with no known features scores
exactly 0, so length alone does not make a text toxic. Only documents are labelled; training infers which sentences are
toxic, and scoring returns their spans.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.frames import (
    sample_labelled_documents,
    text_bytes,
    with_arrow_results,
)
from sensorfuse.llm.texts import (
    WHITE_SPACE,
    PackedTexts,
    SpanHasher,
    byte_lookup_table,
    chunks,
    run_starts,
)
from sensorfuse.sources.scratch import materialize, scratch_scope

PREFIX_BYTES = (4, 6)
IS_WORD_BYTE = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
IS_SENTENCE_END = byte_lookup_table(b".!?")
IS_WHITE_SPACE = byte_lookup_table(WHITE_SPACE)
PREFILTER_BITS = 20
# Intercept of the sentence-level logistic model, in log-odds.
BIAS = -10.0
SCORE_SCHEMA = "toxicity_score double, toxic_sentences array<struct<start: int, end: int, score: double, text: string>>"


@dataclass(frozen=True)
class Sentences:
    """Sentence spans and hashed features for a batch of texts.

    A sentence contains at least one word and ends at a newline or at ``.!?`` followed by whitespace.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    feature_sentences: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Sentences:
        packed = PackedTexts.of([text.lower() for text in texts])
        data = packed.data
        hasher = SpanHasher(packed.data)
        starts, ends = packed.runs(IS_WORD_BYTE)
        breaks = np.flatnonzero(
            (data == ord("\n"))
            | (IS_WHITE_SPACE.take(data) & np.roll(IS_SENTENCE_END.take(data), 1))
        )
        next_break = np.searchsorted(breaks, starts)
        first_word_idx = run_starts(next_break)
        sentence_idx = np.repeat(
            np.arange(len(first_word_idx)), np.diff(first_word_idx, append=len(starts))
        )
        features = [hasher(starts, ends)]
        feature_sentences = [sentence_idx]
        for prefix_len in PREFIX_BYTES:
            long_word_idx = np.flatnonzero(ends - starts > prefix_len)
            features.append(
                hasher(starts[long_word_idx], starts[long_word_idx] + prefix_len)
                + np.uint64(prefix_len)
            )
            feature_sentences.append(sentence_idx[long_word_idx])
        doc_idx = packed.owners(starts[first_word_idx])
        doc_offsets = packed.offsets[doc_idx]
        return cls(
            doc_idx,
            starts[first_word_idx] - doc_offsets,
            breaks[next_break[first_word_idx]] - doc_offsets,
            np.concatenate(features).view(np.int64),
            np.concatenate(feature_sentences),
        )

    def cues(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, vocabulary index) pairs. ``vocabulary`` holds sorted feature hashes."""
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[vocabulary >> (64 - PREFILTER_BITS)] = True
        candidates = np.flatnonzero(prefilter[self.features >> (64 - PREFILTER_BITS)])
        vocab_idx = np.searchsorted(vocabulary, self.features[candidates]).clip(
            max=len(vocabulary) - 1
        )
        pairs = (self.feature_sentences[candidates] << 32 | vocab_idx)[
            vocabulary[vocab_idx] == self.features[candidates]
        ]
        return np.divmod(np.unique(pairs), 1 << 32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hazards(logits: np.ndarray) -> np.ndarray:
    """Return each sentence's negative log-probability of being non-toxic, relative to one with no known features."""
    return np.logaddexp(0, logits) - np.logaddexp(0, BIAS)


def _spans_to_sentences(text: bytes, spans: list[tuple[int, int, float]]) -> list[dict]:
    """Convert spans sorted by byte offset into sentence records with decoded text and character offsets."""
    records, byte_pos, char_pos = [], 0, 0
    for start, end, score in spans:
        char_pos += len(text[byte_pos:start].decode(errors="replace"))
        sentence = text[start:end].decode(errors="replace")
        byte_pos = start
        records.append(
            {
                "start": char_pos,
                "end": char_pos + len(sentence),
                "score": score,
                "text": sentence,
            }
        )
    return records


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. ``leak`` is the negative log-probability that a document with no sentences is non-toxic."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def score(
        self, docs: DataFrame, text_col: str = "text", sentence_threshold: float = 0.3
    ) -> DataFrame:
        """Add ``toxicity_score`` (0 to 1) and the ``toxic_sentences`` that score at least ``sentence_threshold``.

        Sentence offsets are zero-based, end-exclusive character positions. A text with no words is scored from the
        leak term alone.
        """

        def score_batch(batch: pa.Array) -> dict:
            scores, toxic_sentences = [], []
            for texts in chunks(batch):
                sentences = Sentences.of(texts)
                sentence_idx, vocab_idx = sentences.cues(self.features)
                hazards = _hazards(
                    BIAS
                    + np.bincount(
                        sentence_idx,
                        self.weights[vocab_idx],
                        minlength=len(sentences.owners),
                    )
                )
                scores.append(
                    -np.expm1(
                        -self.leak
                        - np.bincount(sentences.owners, hazards, minlength=len(texts))
                    )
                )
                spans = [[] for _ in texts]
                probabilities = -np.expm1(-hazards)
                for i in np.flatnonzero(probabilities >= sentence_threshold):
                    spans[sentences.owners[i]].append(
                        (sentences.starts[i], sentences.ends[i], probabilities[i])
                    )
                toxic_sentences += map(_spans_to_sentences, texts, spans)
            return {
                "toxicity_score": np.concatenate(scores),
                "toxic_sentences": toxic_sentences,
            }

        return with_arrow_results(docs, score_batch, SCORE_SCHEMA, text_bytes(text_col))


def _select_candidate_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that are significantly more frequent in toxic documents, and their prior weights.

    A frequent feature that occurs almost exclusively in toxic documents gets a prior large enough to flag a sentence
    on its own. A borderline feature gets a prior near 0, since spurious features would accumulate over a long text.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in chunks(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    sentences = Sentences.of(texts)
                    doc_idx = sentences.owners[sentences.feature_sentences]
                    order = np.lexsort((doc_idx, sentences.features))
                    features = sentences.features[order]
                    doc_idx = doc_idx[order]
                    deduplicated = features[run_starts(features + doc_idx)]
                    starts = run_starts(deduplicated)
                    n = np.diff(starts, append=len(deduplicated))
                    yield pa.record_batch(
                        {
                            "feature": deduplicated[starts],
                            "toxic": n * label,
                            "clean": n * (1 - label),
                        }
                    )

    n_toxic, n_clean = sample.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    toxic = F.col("toxic") + 0.5
    clean = F.col("clean") + 0.5
    # Lower confidence bound: the log rate ratio minus 1.5 standard errors.
    lower_bound = F.log(toxic / clean * (n_clean + 1) / (n_toxic + 1)) - 1.5 * F.sqrt(
        1 / toxic + 1 / clean
    )
    selected = (
        sample.mapInArrow(count_doc_frequencies, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= 2) & (lower_bound > 1))
        .select(
            "feature",
            F.least(-BIAS * toxic / (toxic + clean + 1), 3 * (lower_bound - 1)).alias(
                "prior"
            ),
        )
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["prior"].to_numpy()


def _build_sentence_bags(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect one bag per document: its label and the feature indices of each sentence that has a known feature."""

    def build_bags(batch: pa.Array) -> dict:
        bags = []
        for texts in chunks(batch):
            sentences = Sentences.of(texts)
            sentence_idx, vocab_idx = sentences.cues(features)
            starts = run_starts(sentence_idx)
            instances = [[] for _ in texts]
            for doc_idx, instance in zip(
                sentences.owners[sentence_idx[starts]], np.split(vocab_idx, starts[1:])
            ):
                instances[doc_idx].append(instance.tolist())
            bags += instances
        return {"instances": bags}

    bags = with_arrow_results(
        sample, build_bags, "instances array<array<int>>", F.col("text")
    )
    return (
        bags.select("id", "label", "instances").toArrow().sort_by("id").combine_chunks()
    )


def _fit_noisy_or(
    bags: pa.Table, features: np.ndarray, priors: np.ndarray, penalty: float, steps: int
) -> ToxicityModel:
    """Maximise the likelihood of the document labels with Adam, constraining the weights to be non-negative.

    The weights are regularised towards their priors rather than 0. Otherwise an insult that usually co-occurs with
    others would be explained away, and missed when it appears alone.
    """
    if not bags.num_rows:
        return ToxicityModel(features, priors, 0.0)
    is_toxic = bags["label"].to_numpy() == 1
    instances = bags["instances"].chunk(0)
    bag_idx = instances.value_parent_indices().to_numpy()
    feature_lists = instances.flatten()
    instance_idx = feature_lists.value_parent_indices().to_numpy()
    vocab_idx = feature_lists.flatten().to_numpy()

    # The parameter vector holds the feature weights followed by log(leak).
    params = np.append(priors, -4.0)
    lower_bounds = np.append(np.zeros(len(features)), -14.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, leak = params[:-1], np.exp(params[-1])
        logits = BIAS + np.bincount(
            instance_idx, weights[vocab_idx], minlength=len(bag_idx)
        )
        hazards = leak + np.bincount(bag_idx, _hazards(logits), len(is_toxic))
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        weight_grad = np.bincount(
            vocab_idx,
            (hazard_grad[bag_idx] * _sigmoid(logits))[instance_idx],
            minlength=len(features),
        )
        gradient = np.append(
            weight_grad + penalty * (weights - priors), hazard_grad.sum() * leak
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - 0.3 * (1 - step / (steps + 1)) * direction, lower_bounds
        )
    is_active = params[:-1] > 0
    return ToxicityModel(
        features[is_active], params[:-1][is_active], float(np.exp(params[-1]))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fit_rows: int = 50_000,
    penalty: float = 0.1,
    steps: int = 400,
) -> ToxicityModel:
    """Fit the model on at most ``max_fit_rows`` labelled documents, selected by ``sample_labelled_documents``.

    Spark selects the features associated with toxicity and filters each document to the sentences that contain one;
    only those are collected to the driver. ``penalty`` is the strength of the L2 regularisation towards the priors.
    Without toxic examples, every text scores close to 0.
    """
    with scratch_scope():
        sample = materialize(
            sample_labelled_documents(
                docs, labels, label_col, max_fit_rows, id_col, text_col
            )
        )
        features, priors = _select_candidate_features(sample)
        return _fit_noisy_or(
            _build_sentence_bags(sample, features), features, priors, penalty, steps
        )
