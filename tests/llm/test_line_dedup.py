import random

import pytest
from pyspark.sql import functions as F

from sensorfuse.llm.line_dedup import remove_duplicate_line_runs
from sensorfuse.llm.queries import deduplicated_lines
from sensorfuse.llm.suffix_array import find_longest_previous_matches, sort_suffixes
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.test_skew import measure_max_task_shuffle_rows, scaled_down

__all__ = ["scaled_down"]

LONG_LINE = "This line is long enough to be deleted on its own, once it repeats."


def make_symbols(spark, sequences: list[str]):
    """Create a DataFrame with one symbol per letter. A dot marks a missing position."""
    rows = [
        ((doc_id, 0), pos, ord(char))
        for doc_id, text in enumerate(sequences)
        for pos, char in enumerate(text)
    ]
    df = spark.createDataFrame(
        rows, "doc struct<id: long, version: long>, pos int, symbol long"
    )
    return df.filter(F.col("symbol") != ord("."))


def reference_longest_matches(sequences: list) -> dict[tuple, int]:
    """Compute the longest previous match length at each position by checking all earlier occurrences of its symbol."""
    occurrences, match_lengths = {}, {}
    for doc_id, sequence in enumerate(sequences):
        for pos, symbol in enumerate(sequence):
            for other, start in occurrences.get(symbol, []) if symbol != "." else []:
                length = 0
                while pos + length < len(sequence) and sequence[pos + length] != ".":
                    if (
                        other[start + length : start + length + 1]
                        != sequence[pos + length : pos + length + 1]
                    ):
                        break
                    length += 1
                match_lengths[doc_id, pos] = max(
                    length, match_lengths.get((doc_id, pos), 0)
                )
            occurrences.setdefault(symbol, []).append((sequence, pos))
    return match_lengths


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(1)
    base = "".join(rng.choices("abc", k=40))
    random_sequences = [
        "".join(rng.choices("aab.", k=rng.randint(1, 25))) for _ in range(25)
    ]
    return [
        "a" * 23,
        base,
        *random_sequences,
        base,
        base[:29] + "d" + base[30:],
        "ab" * 9,
    ]


@pytest.mark.parametrize(("doublings", "expected_rounds"), [(1, 6), (4, 2)])
def test_suffix_array_entries_are_in_lexicographic_order(
    spark, sequences, doublings, expected_rounds
):
    suffixes, rounds = sort_suffixes(make_symbols(spark, sequences), doublings)
    assert rounds == expected_rounds
    entries = {
        (row.entry, sequences[row.doc.id][row.pos :].split(".")[0])
        for row in suffixes.collect()
    }
    assert sorted(entries) == list(enumerate(sorted({suffix for _, suffix in entries})))


@pytest.mark.parametrize("doublings", [2, 4])
def test_finds_longest_previous_matches_across_small_blocks(
    spark, sequences, doublings
):
    result_df = find_longest_previous_matches(
        make_symbols(spark, sequences), 5, doublings
    ).select("doc.id", "pos", "copied")
    assert_same_rows(
        result_df,
        [
            (*key, length)
            for key, length in reference_longest_matches(sequences).items()
        ],
    )


def test_removes_later_duplicate_runs_but_keeps_isolated_short_lines(spark):
    menu = "Home and garden\nSports and leisure\nBooks and music\nContact"
    texts = [
        f"first\n{LONG_LINE}\n{menu}",
        f"second\n\n  {LONG_LINE}\r\nown line\nContact",
        f"{menu.replace('Books', chr(10) + 'Books')}\nthird",
        f"first\n{LONG_LINE}\n{menu}",
        "Home and garden\nSports and leisure\nfifth",
        "\n".join(["again and again"] * 20),
    ]
    results = sorted(remove_duplicate_line_runs(make_documents(spark, texts)).collect())
    assert [row.text for row in results] == [
        texts[0],
        "second\n\nown line\nContact",
        "third",
        "",
        texts[4],
        "again and again",
    ]
    assert [list(map(tuple, row.removed_runs)) for row in results] == [
        [],
        [(2, 2)],
        [(0, 4)],
        [(0, 5)],
        [],
        [(1, 19)],
    ]
    assert [row.removed_lines for row in results] == [0, 1, 5, 6, 0, 19]


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicates_df = spark.createDataFrame(
        [(8, LONG_LINE), (8, LONG_LINE), (None, LONG_LINE)], "doc_id long, text string"
    )
    edge_case_df = make_edge_case_documents(
        spark, "removed_lines", "doc", "pos", "remaining_text", "earlier_copies"
    )
    docs = edge_case_df.unionByName(duplicates_df, allowMissingColumns=True)
    expected = [
        (
            row.doc_id,
            "" if (row.doc_id, row.text) == (None, LONG_LINE) else row.text,
            row.key,
        )
        for row in docs.collect()
    ]
    result_df = remove_duplicate_line_runs(docs)
    assert_same_rows(result_df.select("doc_id", "text", "key"), expected)
    assert set(result_df.columns) == {*docs.columns, "removed_runs"}
    assert remove_duplicate_line_runs(make_documents(spark, [])).count() == 0


def test_deduplicated_lines_job_matches_reference(spark, small_study):
    texts = [
        text
        for (text,) in fetch_sql_rows(
            small_study, "SELECT text FROM documents ORDER BY doc_id"
        )
    ]
    sequences = [
        [line.strip() for line in text.split("\n") if line.strip()] for text in texts
    ]
    removed = {
        (doc_id, pos + offset)
        for (doc_id, pos), length in reference_longest_matches(sequences).items()
        if sum(map(len, sequences[doc_id][pos : pos + length])) >= 50
        for offset in range(length)
    }
    expected = [
        [line for pos, line in enumerate(lines) if (doc_id, pos) not in removed]
        for doc_id, lines in enumerate(sequences)
    ]
    results = sorted(deduplicated_lines(spark, small_study).collect())
    assert (
        removed
        and [
            [line.strip() for line in row.text.split("\n") if line.strip()]
            for row in results
        ]
        == expected
    )


def test_line_shared_by_all_documents_does_not_cause_skew(spark, scaled_down, tmp_path):
    docs = spark.range(0, 12_000, 1, 8).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(f"{LONG_LINE}\n"), F.md5(F.col("id").cast("string"))).alias(
            "text"
        ),
    )

    def run_dedup():
        assert (
            remove_duplicate_line_runs(docs).agg(F.sum("removed_lines")).first()[0]
            == 11_999
        )

    assert 0 < measure_max_task_shuffle_rows(spark, tmp_path, run_dedup) < 6_000
