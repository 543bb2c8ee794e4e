import math
import random

import pytest

from sensorfuse.llm.quality import (
    Condition,
    Rule,
    fit_rule_ensemble,
    extract_tree_rules,
)
from sensorfuse.llm.queries import quality_rules
from sensorfuse.llm.text_statistics import STATISTICS, with_statistics
from sensorfuse.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_documents, make_prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_corpus(seed: int, size: int) -> tuple[list[str], list[int]]:
    """Return texts and quality labels. Every third text is low quality: all uppercase or one repeated word."""
    rng, texts = random.Random(seed), []
    for i in range(size):
        text = make_prose(rng, rng.randint(1, 6))
        texts.append(
            text if i % 3 else rng.choice([text.upper(), f"{text.split()[0]} " * 40])
        )
    return texts, [int(i % 3 > 0) for i in range(size)]


@pytest.fixture(scope="module")
def ensemble(spark):
    texts, labels = make_synthetic_corpus(1, 300)
    labels_df = spark.createDataFrame(
        [*enumerate(labels), (1, 1), (2, None), (None, 0)], LABELS_SCHEMA
    )
    return fit_rule_ensemble(make_documents(spark, texts), labels_df, trees=10)


def test_computes_text_statistics(spark):
    rows = sorted(
        with_statistics(
            make_documents(spark, ["Go go go 42!\nGo go go 42!\n\n# a", None])
        ).collect()
    )
    expected = [
        10,
        2,
        10 / 3,
        0.1,
        0.2,
        0,
        0.1,
        0.05,
        0.3,
        0.2,
        0.5,
        0.4,
        0.25,
        1 / 3,
        2 / 3,
    ]
    assert [rows[0][name] for name in STATISTICS] == pytest.approx(expected)
    assert {rows[1][name] for name in STATISTICS} == {0}


def test_extracts_one_rule_per_path_with_tightest_bounds():
    forest = """  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 2.0E-4)
      Predict: 0.0
     Else (feature 0 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0
"""
    root_left = Condition("n_words", False, 9.5)
    child_left = Condition("n_words", False, 0.0002)
    child_right = Condition("n_words", True, 0.0002)
    root_right = Condition("n_words", True, 9.5)
    assert set(extract_tree_rules(forest)) == {
        Rule((root_left,)),
        Rule((child_left,)),
        Rule((root_left, child_right)),
        Rule((root_right,)),
    }


def test_classifies_unseen_texts_with_readable_rules(spark, ensemble):
    texts, labels = make_synthetic_corpus(2, 90)
    assert [
        int(row.quality_score >= 0.5)
        for row in sorted(ensemble.score(make_documents(spark, texts)).collect())
    ] == labels
    assert ensemble.weights and " if " in str(ensemble)


def test_compiled_expression_matches_per_rule_evaluation(spark, ensemble):
    docs = make_documents(spark, [*make_synthetic_corpus(3, 40)[0], None])
    for stats, scored in zip(
        sorted(with_statistics(docs).collect()), sorted(ensemble.score(docs).collect())
    ):
        logit = ensemble.intercept
        for rule, weight in ensemble.weights.items():
            logit += weight * all(
                (stats[cond.statistic] > cond.threshold) == cond.above
                for cond in rule.conditions
            )
        assert scored.quality_score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_handles_edge_case_rows_and_empty_tables(spark, ensemble):
    edge_case_df = make_edge_case_documents(spark, "quality_score", "n_words", "label")
    scored_rows = ensemble.score(edge_case_df).collect()
    assert len(scored_rows) == 10 and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert ensemble.score(make_documents(spark, [])).count() == 0
    for rows, expected_score in (
        ([], 0.5),
        ([(0, 1), (1, 1)], 0.75),
        ([(0, 1), (1, 0)], 0.5),
    ):
        constant_model = fit_rule_ensemble(
            edge_case_df, spark.createDataFrame(rows, LABELS_SCHEMA), trees=2
        )
        assert [
            row.quality_score for row in constant_model.score(edge_case_df).collect()
        ] == pytest.approx([expected_score] * 10)


def test_held_out_accuracy(spark, small_study):
    predictions_df = quality_rules(spark, small_study).join(
        read_table(spark, small_study, "labels"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out)
        > 0.95 * len(held_out)
        > 50
    )
