import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorfuse.llm import bit_model
from sensorfuse.llm.context_mixing import fit_context_mixing
from sensorfuse.llm.queries import context_mixing_scores
from sensorfuse.llm.texts import normalise_to_lines
from sensorfuse.llm.unigrams import fit_unigrams
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_prose,
)


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def reference_unigram_scores(training: list, texts: list) -> list[tuple]:
    counts = Counter(token for text in training for token in tokens(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = ([counts[token] for token in tokens(text)] for text in texts)
    return [
        (
            len(row),
            sum(map(bool, row)),
            sum(math.log10((n + 0.1) / denominator) for n in row),
        )
        for row in token_counts
    ]


def reference_decisions(stream: bytes, predictors: bit_model.LogitTable):
    """Yield each byte's mixer gate and the (table slots, bit) pair for each of its binary decisions."""
    code = predictors.code
    next_byte_by_hash = {}
    hits = []
    padded = bit_model.CONTEXT_PADDING + stream

    def hash_context(value: bytes | int, multiplier: int, bits: int) -> int:
        number = value if isinstance(value, int) else int.from_bytes(value, "little")
        return number * int(multiplier) % 2**64 >> 64 - bits

    for pos, byte in enumerate(stream):
        history = padded[pos : pos + 8]
        match_hash = hash_context(
            history[1:], bit_model.HASH_MULTIPLIER, bit_model.REPEAT_BITS
        )
        tree = int(code.trees[256 * history[7] + history[6]])
        predicted = next_byte_by_hash.get(match_hash, 256)
        recent_hits = sum(hits[-lag] for lag in (1, 2, 4, 8)) if pos >= 8 else 0
        contexts = (
            history[5:],
            history[3:],
            history[1:].rpartition(b" ")[2].rjust(7, b"\0"),
            tree << 12 | recent_hits << 9 | predicted,
        )
        slots = np.array(
            [
                hash_context(*pair, predictors.table_bits)
                for pair in zip(contexts, bit_model.HASH_MULTIPLIERS)
            ]
        )
        path = code.edges[code.starts[256 * tree + byte] :][
            : code.lengths[256 * tree + byte]
        ].tolist()
        gate = 2 * (predictors.logits[slots[2]] % 2) + (
            predicted < 256 and recent_hits >= 3
        )
        yield gate, [(slots + edge // 2, edge % 2) for edge in path]
        next_byte_by_hash[match_hash] = byte
        hits.append(predicted == byte)


def reference_bits(model, stream: bytes) -> float:
    """Compute the stream's code length in bits, one binary decision at a time."""
    weights = model.mixer.weights.astype(float)
    corrections = model.mixer.corrections.astype(float)
    bits = 0.0
    gradients = defaultdict(list)
    residuals = defaultdict(list)
    for pos, (gate, decisions) in enumerate(
        reference_decisions(stream, model.predictors)
    ):
        if math.sqrt(pos % bit_model.SPAN_BYTES / 256).is_integer():
            n_decisions = sum(map(len, residuals.values()))
            for used_gate, terms in gradients.items():
                weights[used_gate] += np.clip(
                    sum(terms) / (len(terms) + 250), -0.1, 0.1
                )
            for bucket, terms in residuals.items():
                corrections[bucket] += np.clip(
                    8 * sum(terms) / (n_decisions + 800), -0.5, 0.5
                )
            gradients = defaultdict(list)
            residuals = defaultdict(list)
            corrections = corrections.clip(-8, 8)
        for slots, bit in decisions:
            inputs = model.predictors.logits[slots] / 16
            mixed_logit = min(max(float(weights[gate] @ inputs), -12), 12)
            bucket = int(mixed_logit * 32 / 24.1 + 16)
            prob_one = 1 / (
                1 + math.exp(-round(256 * (mixed_logit + corrections[bucket])) / 256)
            )
            bits -= math.log2(prob_one if bit else 1 - prob_one)
            gradients[gate].append((bit - prob_one) * inputs)
            residuals[bucket].append(bit - prob_one)
    return bits


@pytest.fixture(scope="module")
def training():
    """Return training texts, some with repeated content so that the model also learns to predict repeats."""
    rng = random.Random(1)
    return [" ".join([make_prose(rng)] * rng.choice([1, 1, 2])) for _ in range(400)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_context_mixing(
        make_documents(spark, training).repartition(3), table_bits=18
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZÉ \t\n\v\f\r\x1c\x85\0").map(str.encode)))
def test_batch_normalisation_matches_per_text_normalisation(texts):
    assert normalise_to_lines(texts) == [
        b" ".join(text.lower().split()) + b"\n" for text in texts
    ]


def test_distributed_counts_match_single_pass(model, training):
    counts = bit_model.allocate_count_table(18)
    code = model.predictors.code
    bit_model.add_counts(
        counts,
        bit_model.texts_to_streams([text.encode() for text in training]),
        code,
        18,
        1000,
    )
    assert np.array_equal(
        bit_model.LogitTable.of(counts, code, 18).logits, model.predictors.logits
    )


@pytest.mark.parametrize(
    "prefix", [b"", b"ta ko", b"takomi rane takomi rane takomi r" * 30]
)
def test_next_byte_probabilities_sum_to_one(model, prefix):
    prefix_bits = model.mixer.code_group(model.predictors, [prefix])[0] if prefix else 0
    extended_bits, _ = model.mixer.code_group(
        model.predictors, [prefix + bytes([byte]) for byte in range(256)]
    )
    assert (2 ** (prefix_bits - extended_bits)).sum() == pytest.approx(1, abs=2e-3)


def test_in_domain_and_repeated_text_need_fewer_bits_per_byte(spark, model):
    rng = random.Random(2)
    in_domain = make_prose(rng, 8)
    out_of_domain = make_prose(rng, 8, "bb")
    results = sorted(
        model.score(
            make_documents(
                spark,
                [
                    in_domain,
                    out_of_domain,
                    f"{in_domain} {in_domain}",
                    in_domain.upper(),
                ],
            )
        ).collect()
    )
    assert results[0].bits_per_byte < 2 < 4 < results[1].bits_per_byte
    assert (
        1.5 * results[0].log10_probability
        < results[2].log10_probability
        < results[0].log10_probability
    )
    assert results[3].log10_probability == results[0].log10_probability


def test_long_text_counts_and_code_length_match_reference(model):
    passage = make_prose(random.Random(4), 240).encode()
    predictors = model.predictors
    streams = bit_model.texts_to_streams(
        [passage + "Ünknown words ".encode() * 40 + passage, b"", b"ta ko " * 20]
    )
    assert len(streams[0]) > bit_model.SPAN_BYTES
    assert model.mixer.bits(predictors, streams)[0] == pytest.approx(
        [reference_bits(model, s) for s in streams], rel=1e-4
    )
    counts = bit_model.allocate_count_table(18)
    expected = bit_model.allocate_count_table(18)
    bit_model.add_counts(counts, streams, predictors.code, 18)
    decisions = (
        d
        for s in streams
        for _, byte_decisions in reference_decisions(s, predictors)
        for d in byte_decisions
    )
    np.add.at(expected, [2 * slots + bit for slots, bit in decisions], 1)
    assert np.array_equal(counts, expected)


def test_detects_repeats_across_multiple_spans(model):
    passage = random.Random(5).randbytes(3 * bit_model.SPAN_BYTES + 5)
    spans = bit_model.iter_spans([passage * 2], model.predictors.code)
    is_repeat = np.concatenate([span.repeating for span in spans])
    assert (
        not is_repeat[: len(passage)].any() and is_repeat[len(passage) :].mean() > 0.95
    )


def test_fits_mixer_and_byte_code_from_long_texts_only(spark, model, training):
    long_text_model = fit_context_mixing(
        make_documents(spark, [" ".join(training)] * 2), table_bits=18
    )
    unseen = [make_prose(random.Random(6), 30).encode()]
    assert not np.allclose(
        long_text_model.mixer.weights, bit_model.Mixer.untrained().weights, atol=0.05
    )
    assert (
        long_text_model.mixer.bits(long_text_model.predictors, unseen)[0]
        < 1.05 * model.mixer.bits(model.predictors, unseen)[0]
    )


def test_weights_adapt_online_within_a_text(model, monkeypatch):
    out_of_domain = [make_prose(random.Random(3), 40, "bb").encode()]
    adaptive_bits, _ = model.mixer.bits(model.predictors, out_of_domain)
    monkeypatch.setattr(bit_model, "MIXER_RATE", 0)
    monkeypatch.setattr(bit_model, "MAP_RATE", 0)
    assert adaptive_bits < 0.95 * model.mixer.bits(model.predictors, out_of_domain)[0]


def test_scores_are_independent_of_batching(model, training):
    texts = [
        b"",
        b"ta",
        b"ta ko ta ko ta ko",
        *(text.encode() for text in training[:5]),
        b"ta ko",
    ]
    unbatched_bits = [
        model.mixer.bits(model.predictors, [text])[0][0] for text in texts
    ]
    assert model.mixer.bits(model.predictors, texts)[0] == pytest.approx(
        unbatched_bits, rel=1e-6
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    untrained_model = fit_context_mixing(make_documents(spark, []), table_bits=10)
    for scorer in (model, untrained_model):
        results = scorer.score(
            make_edge_case_documents(spark, "bits_per_byte")
        ).collect()
        assert len(results) == 10 and all(
            -math.inf < row.log10_probability < 0 for row in results
        )
        assert (
            len({row.log10_probability for row in results if row.doc_id in (0, 1, 2)})
            == 1
        )
    assert model.score(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_training", [0, 30])
def test_unigram_counts_are_exact_beyond_broadcast_limit(spark, training, n_training):
    train_texts = (
        [*training, "É é x" + "y" * 100, None, " \x1c  "][-n_training:]
        if n_training
        else []
    )
    texts = [*EDGE_CASE_TEXTS, *training[-40:], "é É \x1c \vX" + "Y" * 100]
    docs = make_documents(spark, texts).selectExpr(
        "*", "1 AS unigram_row", "2 AS unigram_rare", "3 AS token"
    )
    result_df = fit_unigrams(make_documents(spark, train_texts)).score(
        docs, broadcast_tokens=20
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, 1, 2, 3, *row)
            for doc_id, row in enumerate(reference_unigram_scores(train_texts, texts))
        ],
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_study):
    ids, texts = zip(
        *fetch_sql_rows(
            small_study, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    )
    train_texts = [
        text
        for doc_id, text in zip(ids, texts)
        if zlib.crc32(str(doc_id).encode()) % 10
    ]
    results = sorted(context_mixing_scores(spark, small_study).collect())
    assert_same_rows(
        [(row.n_tokens, row.n_known, row.base_score) for row in results],
        reference_unigram_scores(train_texts, texts),
    )
    assert {row.train_tokens for row in results} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    held_out = [row for row in results if row.held_out]
    assert len(held_out) == len(texts) - len(train_texts)
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )
