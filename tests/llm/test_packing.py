import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorfuse.llm import tokenising
from sensorfuse.llm.packing import best_fit_decreasing, pack_documents
from sensorfuse.llm.queries import TOKENIZER_FILE, packed_sequences
from sensorfuse.llm.tokenising import Encoder
from sensorfuse.sources.scratch import create_local_df
from sensorfuse.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_documents, make_prose


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
@settings(deadline=None)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    bin_totals = []
    for length in sorted(lengths, reverse=True):
        candidates = [total for total in bin_totals if total + length <= capacity]
        if candidates:
            bin_totals.remove(max(candidates))
        bin_totals.append(max(candidates, default=0) + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(piece for members in bins for piece in members) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[piece] for piece in members) for members in bins
    ) == sorted(bin_totals)


def test_encoding_by_word_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenising, "MOST_REMEMBERED_WORDS", 50)
    encoder = Encoder(Path(tokenizer_path()).read_text("utf-8"), by_word=True)
    edge_cases = st.sampled_from(
        [*" \n\v\x1c\xa0\u0301Σİe~", "'s", "<|endoftext|>", "12"]
    )

    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @settings(deadline=None)
    def assert_encodings_match(texts):
        encoded = [text.encode() for text in texts]
        assert encoder.encode(encoded) == encoder._encode_whole(encoded)

    assert_encodings_match()
    with pytest.raises(ValueError, match="white space"):
        Encoder(
            Path(tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"), by_word=True
        )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, name, by_word):
    docs = make_edge_case_documents(spark, "lot", "draw", "start", "ids")
    rows, seq_len = docs.collect(), 1000
    sequences = pack_documents(
        docs, tokenizer_path(name), 2, seq_len, 7, by_word=by_word, group_bytes=100_000
    ).collect()
    packed = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        assert ids[sequence.n_tokens :] == [7] * (seq_len - sequence.n_tokens)
        for piece in sequence.pieces:
            assert piece.offset == offset
            packed[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                tuple(ids[offset : offset + piece.length]),
            ] += 1
            offset += piece.length
        assert offset == sequence.n_tokens
    assert packed == Counter(
        (row.doc_id, start, len(ids), tuple(ids[start : start + seq_len]))
        for row, ids in zip(rows, reference_token_ids([row.text for row in rows], name))
        for start in range(0, len(ids), seq_len)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs = make_documents(
        spark, [make_prose(rng, rng.randint(1, 6)) for _ in range(200)]
    )
    first, second = (
        pack_documents(
            docs.repartition(n),
            tokenizer_path(),
            2,
            256,
            by_word=True,
            group_bytes=20_000,
        )
        for n in (1, 3)
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_duplicate_rows_do_not_skew_groups(spark):
    docs = create_local_df(
        spark, [(1, "the same again")] * 3000, "doc_id long, text string"
    )
    sequences = pack_documents(
        docs, tokenizer_path(), 2, 64, by_word=True, group_bytes=4500
    ).collect()
    group_sizes = Counter(
        sequence.sequence_id >> 32 for sequence in sequences for _ in sequence.pieces
    )
    assert group_sizes.total() == 3000 and max(group_sizes.values()) < 600


def test_handles_empty_input_and_unpadded_powers_of_two(spark):
    for texts, sizes in (([], []), (["a b c"], [4]), (["a b"], [16])):
        sequences = pack_documents(
            make_documents(spark, texts),
            tokenizer_path(),
            2,
            16,
            pad_powers_of_two=False,
        )
        assert [len(row.token_ids) // 4 for row in sequences.collect()] == sizes


def test_packed_sequences_query_packs_all_tokens_with_little_padding(
    spark, small_study
):
    docs = read_table(spark, small_study, "documents").collect()
    tokens_by_doc = dict(
        zip(
            (doc.doc_id for doc in docs),
            reference_token_ids([doc.text for doc in docs]),
        )
    )
    pieces = packed_sequences(spark, small_study).collect()
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= sum(seq_lengths.values()) / 4096 + 2
    )
