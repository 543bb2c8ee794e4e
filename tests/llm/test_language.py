import math
import random
import re
from collections import Counter

import pytest

from sensorfuse.llm.language import fit_language_model
from sensorfuse.llm.queries import language_id
from sensorfuse.sources.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    make_prose,
    make_sentence,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(make_prose(rng, lang=lang), lang) for lang in SYLLABLES for _ in range(20)]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (None, "aa"), ("no label", None)], LABELLED_SCHEMA
        )
    )


def test_identifies_language_of_unseen_sentences_regardless_of_case(spark, model):
    rng = random.Random(2)
    expected_langs = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [make_sentence(rng, lang) for lang in expected_langs]
    results = sorted(
        model.identify(
            make_documents(spark, [*texts, *map(str.upper, texts)])
        ).collect()
    )
    assert [row.lang_pred for row in results] == expected_langs * 2
    assert all(0.9 < row.lang_score <= 1 for row in results)


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {' '.join(re.findall('[a-zü]+', text.lower()))} "
        return [
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        ]

    rows = [("Tako mira, ne!", "aa"), ("sulo ta", "aa"), ("Über geta 12 keit", "bb")]
    texts = ["ta ge", "Keira?", "xq"]
    counts = [
        Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in ("aa", "bb")
    ]
    vocab = counts[0].keys() | counts[1].keys()
    fitted_model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_order=3, bits=20
    )
    for text, prediction in zip(
        texts, sorted(fitted_model.identify(make_documents(spark, texts)).collect())
    ):
        ngrams = [ngram for ngram in extract_ngrams(text) if ngram in vocab]
        joint = [
            prior
            * math.prod(
                (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
                for ngram in ngrams
            )
            ** (1 / 3)
            for prior, lang_counts in zip((2, 1), counts)
        ]
        assert prediction.lang_pred == ("aa", "bb")[joint[1] > joint[0]]
        assert prediction.lang_score == pytest.approx(max(joint) / sum(joint), rel=1e-4)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = make_prose(rng, 500, "aa") + make_prose(rng, 5000, "cc")
    assert model.identify(make_documents(spark, [text])).first().lang_pred == "cc"


def test_scores_are_independent_of_partitioning(spark, model):
    docs = make_documents(spark, ["ko", "", "geko", "a", "ei ta"])
    coalesced, repartitioned = (
        sorted(model.identify(df).collect())
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert coalesced == repartitioned


def test_texts_without_letters_are_undetermined(spark, model):
    results = model.identify(
        make_edge_case_documents(spark, "lang_pred", "LANG_SCORE")
    ).collect()
    assert len(results) == 10 and all(row["dotted.name"] == "extra" for row in results)
    assert {
        row.doc_id for row in results if (row.lang_pred, row.lang_score) == ("und", 0)
    } == {0, 1, 2, 3, 6}


def test_handles_empty_input(spark, model):
    assert model.identify(make_documents(spark, [])).count() == 0
    untrained_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        untrained_model.identify(make_documents(spark, ["ta ko"])).first().lang_pred
        == "und"
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = spark.createDataFrame([("same", "zz"), ("same", "yy")], LABELLED_SCHEMA)
    assert fit_language_model(tied_df).identify(
        make_documents(spark, ["same"])
    ).first()[2:] == ("yy", 0.5)
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(tied_df, max_languages=1)


def test_held_out_accuracy(spark, small_study):
    result_df = language_id(spark, small_study).join(
        read_table(spark, small_study, "documents"), "doc_id"
    )
    held_out = result_df.filter("held_out").select("lang", "lang_pred").collect()
    assert (
        sum(row.lang == row.lang_pred for row in held_out) > 0.98 * len(held_out) > 100
    )
