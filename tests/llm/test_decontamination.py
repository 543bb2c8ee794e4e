import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorfuse.llm.decontamination import (
    Item,
    BenchmarkMatcher,
    FuzzyPattern,
    normalise_text,
    find_leaks,
)
from sensorfuse.llm.queries import benchmark_leaks
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import make_documents, make_edge_case_documents, make_prose

ITEMS_SCHEMA = "item_id long, text string"


def substring_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), text[pos] + rng.choice(alphabet)])
            + text[pos + 1 :]
        )
    return text


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abcd", max_size=200))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert FuzzyPattern(pattern).distance_within(text) == substring_distance(
        pattern, text
    )


def test_finds_all_and_only_matches_within_max_edit_distance():
    rng, n_matches = random.Random(1), 0
    for _ in range(600):
        alphabet = rng.choice(["ab", "abcdef"])
        text = "".join(rng.choices(alphabet, k=rng.randint(12, 70)))
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(2)
        )
        document = (
            prefix
            + apply_random_edits(rng, text, rng.randint(0, 10), alphabet)
            + suffix
        )
        distance = substring_distance(text, document)
        expected = (
            [{"item_id": 7, "distance": distance}]
            if distance <= int(len(text) * 0.12)
            else []
        )
        assert BenchmarkMatcher([Item(7, text, 0.12)]).leaks(document) == expected
        n_matches += len(expected)
    assert 150 < n_matches < 550


def test_finds_injected_items_regardless_of_sharding(spark):
    rng = random.Random(2)
    items = [make_prose(rng, 1) for _ in range(6)]
    texts = [
        make_prose(rng),
        f"{make_prose(rng, 3000)} {items[0]}",
        items[1].upper().replace(" ", "\n  "),
        f"{items[2][:40]}###{items[2][43:]} and {items[3]}",
        items[4][: len(items[4]) // 2],
    ]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (0, items[0]), (8, None), (9, "ta")], ITEMS_SCHEMA
    )
    for shard_bytes in (1 << 20, 400):
        results = sorted(
            find_leaks(
                make_documents(spark, texts),
                benchmark,
                min_chars=3,
                shard_bytes=shard_bytes,
            ).collect()
        )
        assert [list(map(tuple, row.leaks)) for row in results] == [
            [],
            [(0, 0)],
            [(1, 0)],
            [(2, 3), (3, 0)],
            [],
        ]
        assert [row.contaminated for row in results] == [False, True, True, True, False]


def test_short_items_require_exact_match_on_word_boundaries(spark):
    texts = ["What is two plus?", "so: what  is two\nplus, then"]
    texts += ["somewhat is two plus", "what is two plush", "what is too plus"]
    benchmark = spark.createDataFrame([(1, "what is two plus")], ITEMS_SCHEMA)
    results = sorted(find_leaks(make_documents(spark, texts), benchmark).collect())
    assert [row.contaminated for row in results] == [True, True, False, False, False]


def test_handles_edge_case_rows_and_empty_input(spark):
    benchmark = spark.createDataFrame(
        [(None, "word word word word word"), (1, "")], ITEMS_SCHEMA
    )
    results = find_leaks(
        make_edge_case_documents(spark, "leaks", "contaminated"), benchmark
    ).collect()
    assert len(results) == 10 and [
        row.doc_id for row in results if row.contaminated
    ] == [7]
    assert find_leaks(make_documents(spark, []), benchmark).count() == 0
    assert (
        not find_leaks(make_documents(spark, ["text"]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_flags_every_verbatim_item_in_corpus(spark, small_study):
    verbatim = fetch_sql_rows(
        small_study,
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    flagged = dict(
        benchmark_leaks(spark, small_study)
        .filter("contaminated")
        .select("doc_id", "leaks")
        .collect()
    )
    assert (
        verbatim
        and {doc_id for (doc_id,) in verbatim} <= flagged.keys()
        and len(flagged) < 2 * len(verbatim)
    )
    texts, items = (
        {
            row_id: normalise_text(text.encode())
            for row_id, text in fetch_sql_rows(
                small_study, f"SELECT {id_col}, text FROM {table}"
            )
        }
        for id_col, table in (("doc_id", "documents"), ("item_id", "benchmark"))
    )
    for doc_id, leaks in flagged.items():
        for item_id, distance in leaks:
            assert (
                distance
                == FuzzyPattern(items[item_id]).distance_within(texts[doc_id])
                <= 0.08 * len(items[item_id])
            )
