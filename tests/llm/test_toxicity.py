import math
import random
import re

import pytest

from sensorfuse.llm.queries import toxic_sentences
from sensorfuse.llm.toxicity import BIAS, Sentences, fit_toxicity_model
from sensorfuse.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    make_sentence,
)

# Made-up insults.
INSULTS = ["grobnak", "fizzlewit", "zorp"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_sentence(rng: random.Random) -> str:
    return f"{make_sentence(rng)[:-1]} {rng.choice(INSULTS)}!"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{make_prose(rng, 2)} {make_toxic_sentence(rng) if doc_id % 4 == 0 else ''}\n{make_prose(rng, 2)}"
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        make_documents(spark, [*texts, None]),
        spark.createDataFrame([*labels, (400, 0)], LABELS_SCHEMA),
    )


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    rng = random.Random(2)
    injected_sentences = [make_toxic_sentence(rng) for _ in range(12)]
    texts = [
        f"{make_prose(rng, 2, 'cc')} {sentence} {make_prose(rng, 3)}"
        for sentence in injected_sentences
    ]
    for row, sentence in zip(
        sorted(model.score(make_documents(spark, texts)).collect()),
        injected_sentences,
        strict=True,
    ):
        (span,) = row.toxic_sentences
        assert span.text == row.text[span.start : span.end] == sentence
        assert 0.5 < span.score <= row.toxicity_score


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = model.score(
        make_documents(spark, ["Ta zorp. Ko mi. Zorp ne!"]), sentence_threshold=0
    ).collect()
    first, second, third = (1 - span.score for span in row.toxic_sentences)
    assert 1 - row.toxicity_score == pytest.approx(
        first * second * third * 2.718281828**-model.leak
    )


def test_scores_match_word_by_word_reference(spark, model):
    rng = random.Random(4)
    weights = dict(zip(model.features, model.weights))
    texts = [
        " ".join(
            rng.choices(["grobnaks", "fizz", "Fizzle.", "ta", "ko?", "zorp\n"], k=n)
        )
        for n in range(12)
    ]
    for text, row in zip(
        texts, sorted(model.score(make_documents(spark, texts)).collect())
    ):
        non_toxic_prob = math.exp(-model.leak)
        for sentence in re.split(r"\n|(?<=[.!?]) ", text):
            features = {
                feature
                for word in re.findall(r"\w+", sentence)
                for feature in Sentences.of([word.encode()]).features
            }
            non_toxic_prob *= (1 + math.exp(BIAS)) / (
                1
                + math.exp(BIAS + sum(weights.get(feature, 0) for feature in features))
            )
        assert row.toxicity_score == pytest.approx(1 - non_toxic_prob)


def test_long_document_scores_low_until_toxic_sentence_is_appended(spark, model):
    rng = random.Random(3)
    long_text = make_prose(rng, 50_000)
    clean, toxic = sorted(
        model.score(
            make_documents(
                spark, [long_text, f"{long_text} {make_toxic_sentence(rng)}"]
            )
        ).collect()
    )
    assert clean.toxicity_score < 0.3 < toxic.toxicity_score


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    edge_case_df = make_edge_case_documents(
        spark, "toxicity_score", "toxic_sentences", "label"
    )
    degenerate_models = [
        fit_toxicity_model(edge_case_df, spark.createDataFrame(rows, LABELS_SCHEMA))
        for rows in ([], [(0, 0), (7, 0)])
    ]
    for scorer in (model, *degenerate_models):
        scored_rows = scorer.score(edge_case_df).collect()
        assert len(scored_rows) == 10 and all(
            0 <= row.toxicity_score < 0.1 and not row.toxic_sentences
            for row in scored_rows
        )
    assert model.score(make_documents(spark, [])).count() == 0


def test_held_out_accuracy(spark, small_study):
    predictions_df = toxic_sentences(spark, small_study).join(
        read_table(spark, small_study, "labels"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted)
        for row in predictions_df.filter("held_out").collect()
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) < 0.05 * len(outcomes)
