import random
import re
from itertools import combinations

import pytest
import xxhash

from sensorfuse.llm import simhash
from sensorfuse.llm.components import connected_components
from sensorfuse.llm.queries import simhash_groups
from sensorfuse.llm.simhash import (
    find_near_duplicate_pairs,
    group_near_duplicates,
    select_representatives,
)
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    words,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    ]
    group_ids = {doc_id: doc_id for doc_id in fingerprints}
    while unmerged_edges := [
        (left, right) for left, right in edges if group_ids[left] != group_ids[right]
    ]:
        for left, right in unmerged_edges:
            group_ids[left] = group_ids[right] = min(group_ids[left], group_ids[right])
    return [
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in fingerprints
    ]


@pytest.mark.parametrize(("max_distance", "parity_bits"), [(2, 5), (3, 4), (1, 6)])
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_distance, parity_bits):
    rng, fingerprints = random.Random(1), set()
    for centre in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(8))]:
        for _ in range(60):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    expected = [
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_distance
    ]
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame([(value,) for value in signed], "simhash long"),
        max_distance,
        parity_bits,
    )
    assert (
        len(expected) > 100
        and sorted(tuple(sorted(row)) for row in pairs_df.collect()) == expected
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (201, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 300), 500]),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("most_residents", [16, 0], ids=["short code", "long code"])
def test_groups_match_brute_force_comparison(spark, monkeypatch, most_residents):
    monkeypatch.setattr(simhash, "MOST_RESIDENTS", most_residents)
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS[:-1], "Two words", "two\tWORDS", "É a b", "é a b"]
    for _ in range(4):
        tokens = words(rng, 600)
        for _ in range(12):
            tokens[rng.randrange(600)] = "changed"
            texts += [" ".join(tokens)] * rng.randint(1, 2)
    expected = reference_groups(dict(enumerate(texts)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    actual = group_near_duplicates(make_documents(spark, texts)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint & ALL_BITS, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = group_near_duplicates(
        make_edge_case_documents(spark, "simhash", "component_id")
    ).collect()
    assert len(rows) == 10
    assert {row.doc_id: row.component_id for row in rows} == {
        0: 0,
        1: 0,
        2: 0,
        None: None,
    } | {n: n for n in range(3, 8)}
    assert group_near_duplicates(make_documents(spark, [])).count() == 0


def test_keeps_one_row_per_group_including_duplicates_hidden_by_trimming(spark):
    shared_text = " ".join(words(random.Random(4), 3000))
    original_df = make_documents(
        spark, [shared_text, f"{shared_text}\nown end", shared_text, "same", "same"]
    )
    trimmed_df = make_documents(
        spark, [shared_text, "own end", "another text under that id", "same", "same"]
    )
    deduplicated_df = select_representatives(
        trimmed_df.union(trimmed_df), uncut=original_df
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


def test_simhash_groups_query_matches_reference(spark, small_study):
    expected = reference_groups(
        dict(fetch_sql_rows(small_study, "SELECT doc_id, text FROM documents"))
    )
    assert_same_rows(
        simhash_groups(spark, small_study),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
