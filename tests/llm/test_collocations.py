import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorfuse.llm import collocations
from sensorfuse.llm.collocations import mine_collocations
from sensorfuse.llm.frequent_phrases import (
    Shard,
    find_candidates,
    mine_frequent_phrases,
)
from sensorfuse.llm.queries import phrase_collocations
from sensorfuse.llm.queries_sql import PHRASE_COLLOCATIONS
from sensorfuse.sources.scratch import create_local_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose

DOCUMENTS_SCHEMA = "lang string, text string"


def reference_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    return counts


def reference_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts = reference_counts(rows, max_words)
    results = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start : start + size])
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 2 * count >= counts[lang, words[start : start + size]]
    }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, _, part_counts = min(
            (10**6 * count**2 // (a * b), i, (a, b))
            for i, (a, b) in enumerate(split_counts)
        )
        results.append(
            (lang, " ".join(words), count, *part_counts, counts[lang, ()], score)
        )
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    prose_rows = [
        (lang, make_prose(rng, lang=lang or "cc"))
        for lang in ["aa", "aa", "bb", None, ""] * 40
    ]
    tokeniser_cases = [
        "New\tYork  CITY. new york, city",
        "É É é é",
        "a a a a a",
        "x\vy\fz",
        "\U0001f600 ￮ z",
    ]
    repeated_rows = [
        (lang, text) for lang in ("aa", None, "und") for text in tokeniser_cases * 3
    ]
    return prose_rows + repeated_rows + [("bb", text) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("shard_bytes", "sieve_bytes", "partitions"),
    [(1 << 23, 1 << 20, 1), (30_000, 1 << 20, 2), (2_000, 1 << 20, 3), (30_000, 16, 2)],
    ids=["one shard", "lowered support", "support of one", "overfull sieve"],
)
def test_counts_are_exact_regardless_of_sharding(
    spark, rows, shard_bytes, sieve_bytes, partitions
):
    rows = [(lang or "und", text) for lang, text in rows if text and len(text) < 10_000]
    texts_df = create_local_df(
        spark,
        ([part.encode() for part in row] for row in rows),
        "grouping binary, text binary",
    )
    result_df = mine_frequent_phrases(
        texts_df.repartition(partitions), 3, 9, shard_bytes, sieve_bytes
    )
    assert_same_rows(
        result_df,
        [
            (lang, " ".join(w), n)
            for (lang, w), n in reference_counts(rows, 3).items()
            if n >= 9
        ],
    )


def test_rare_phrases_are_pruned_even_with_local_support_of_one(spark):
    texts = [f"thinly spread. once{i} only{i}".encode() for i in range(400)]
    table = pa.table({"grouping": [b"aa"] * len(texts), "text": texts})
    candidate_filter = find_candidates(
        spark.createDataFrame(table), 2, 10, shard_bytes=100, sieve_bytes=1 << 20
    )
    is_candidate = [
        candidate_filter.may_hold(hashes[valid])
        for hashes, valid in Shard.of(table).phrase_hashes(2)
    ]
    assert is_candidate[1][::2].all() and np.mean(is_candidate[1][1::2]) < 0.05


def test_scores_and_subsumption_match_reference(spark, rows):
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS phrase", "2 AS n", "3 AS grouping", "4 AS score"
    )
    result_df = mine_collocations(docs, max_words=4, min_count=3, shard_bytes=20_000)
    assert_same_rows(result_df, reference_collocations(rows, 4, 3))


def test_multi_stage_top_k_preserves_ranks_and_breaks_ties_by_byte_order(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(collocations, "FAN_IN", 3)
    ranks, expected = Counter(), []
    for lang, *rest in sorted(
        reference_collocations(rows, 3, 2),
        key=lambda row: (-row[-1], -row[2], row[1].encode()),
    ):
        ranks[lang] += 1
        expected += [(lang, ranks[lang], *rest)] * (ranks[lang] <= 30)
    assert_same_rows(
        mine_collocations(
            create_local_df(spark, rows, DOCUMENTS_SCHEMA), min_count=2, top=30
        ),
        expected,
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 4 * 10**13 + 1
    left_count = 4 * 10**13 + 2
    right_count = 4 * 10**13 + 1
    rows = [
        ("aa", "a b", phrase_count),
        ("aa", "a", left_count),
        ("aa", "b", right_count),
    ]
    counts_df = create_local_df(spark, rows, "grouping string, phrase string, n long")
    scored_df = collocations._add_min_split_scores(
        counts_df.filter("phrase = 'a b'").selectExpr("*", "2 AS n_words"), counts_df
    )
    assert scored_df.first().score == 999_999


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("aa", " .")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_no_phrases(spark, rows):
    assert (
        mine_collocations(create_local_df(spark, rows, DOCUMENTS_SCHEMA), top=5).count()
        == 0
    )


def test_phrase_collocations_job_matches_sql(spark, small_study):
    assert_matches_sql(
        phrase_collocations(spark, small_study),
        small_study,
        PHRASE_COLLOCATIONS,
        at_least=500,
    )
