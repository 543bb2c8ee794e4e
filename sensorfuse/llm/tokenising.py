"""Turn texts into token ids inside a task, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sensorfuse.llm.texts import (
    WHITE_SPACE,
    PackedTexts,
    to_bytes_list,
    split_at_offsets,
)

# A remembered word takes about 150 bytes.
MOST_REMEMBERED_WORDS = 1 << 20

# New words go to the tokenizer this many at a time, as one text with a mark after each.
WORD_BATCH_SIZE = 64
SENTINEL = b"~"

_PROBE_TEXT = "It's  2024:\tthe Café's ÖL, \u0301 x\r\n\nreopens… Σ. ".encode()


class Encoder:
    """Gives each text's ids, without special tokens, as the bytes of integers of ``id_type``.

    Most of a corpus is words seen before. If the tokenizer never looks across white space, ``by_word`` gives the same
    ids several times faster, by encoding each word once. A tokenizer that fails a trial of that is refused.
    """

    def __init__(self, definition: str, by_word: bool = False, end_id: int = 0):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self.end = self.id_type.type(end_id).tobytes()
        self._by_word, self._remembered, self._mark_ids = (
            by_word,
            {},
            self._ids([SENTINEL])[0],
        )
        if by_word and self._encode_words([_PROBE_TEXT]) != self._encode_whole(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                "this tokenizer looks across white space, so it cannot be applied by word"
            )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([text.decode(errors="replace")], add_special_tokens=False)[0].ids
            for text in texts
        ]

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        return [np.array(ids, self.id_type).tobytes() for ids in self._ids(texts)]

    def _encode_marked(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, in few calls; but one by one if the marks cannot be told from the words' own ids."""
        groups = (
            words[at : at + WORD_BATCH_SIZE]
            for at in range(0, len(words), WORD_BATCH_SIZE)
        )
        texts = [(b" %s " % SENTINEL).join([*group, b""]) for group in groups]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), self.id_type)
        marks = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(self._mark_ids) != 1 or len(marks) != len(words):
            return self._encode_whole(words)
        return to_bytes_list(
            split_at_offsets(
                np.delete(ids, marks), np.append(0, marks - np.arange(len(marks)))
            )
        )

    def _encode_words(self, texts: list[bytes]) -> list[bytes]:
        packed = PackedTexts.of(texts)
        remembered = self._remembered
        words, starts = packed.words(WHITE_SPACE)
        different = to_bytes_list(words.dictionary)
        encoded = list(map(remembered.get, different))
        missing = [at for at, ids in enumerate(encoded) if ids is None]
        for has_mark, encode in (
            (False, self._encode_marked),
            (True, self._encode_whole),
        ):
            places = [
                at for at in missing if (SENTINEL[0] in different[at]) == has_mark
            ]
            for at, ids in zip(places, encode([different[at] for at in places])):
                encoded[at] = remembered[different[at]] = ids
        if len(remembered) > MOST_REMEMBERED_WORDS:
            self._remembered = dict(zip(different, encoded))
        _, offsets, ids = pa.array(encoded, pa.binary()).take(words.indices).buffers()
        cuts = np.frombuffer(offsets, np.int32)[np.searchsorted(starts, packed.offsets)]
        return to_bytes_list(split_at_offsets(np.frombuffer(ids, np.uint8), cuts))
