"""Work on a batch of texts inside a task, as one array of bytes."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
WHITE_SPACE = b" \t\n\v\f\r"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_NORMALISATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that says of each byte value whether it is a member."""
    return np.isin(np.arange(256), list(members))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``size`` bytes: by default so few that work stays in the CPU's cache."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 16)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1), len(texts)]
    return (
        texts[start:stop].to_pylist()
        for start, stop in zip(cuts, cuts[1:])
        if stop > start
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Like ``to_pylist``, but several times faster for many short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_at_offsets(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values from each cut to the next."""
    offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(values)]
    )


def normalise_to_lines(texts: list[bytes]) -> list[bytes]:
    """Each text with A to Z in lower case, one space between words and a line break at its end."""
    lines = [text.translate(_NORMALISATION_TABLE).strip() for text in texts]
    data = np.frombuffer(b"\n".join([*lines, b""]), np.uint8)
    kept = data != ord(" ")
    kept[1:] |= kept[:-1].copy()
    return io.BytesIO(data[kept]).readlines()


def gather(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]``, read-only, for many places that are known to lie inside. Arrow need not widen them first."""
    return pc.take(table, places, boundscheck=False).to_numpy()


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high bits make a good hash."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= HASH_MULTIPLIER
    return values


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)]
    )


@dataclass(frozen=True)
class PackedTexts:
    """Texts laid end to end, each followed by a line break; text ``i`` begins at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> PackedTexts:
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(np.frombuffer(b"\n".join([*texts, b""]), np.uint8), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of the ascending positions lies in."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes from a ``byte_set`` that leaves out the line break."""
        inside = np.frombuffer(self.data.tobytes().translate(members.tobytes()), bool)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return edges[::2], edges[1::2]

    def words(self, separators: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The runs between ``separators``, which must include the line break, and where each of them starts."""
        starts, ends = self.runs(~byte_lookup_table(separators))
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.tobytes().translate(None, separators)),
        ]
        return (
            pa.Array.from_buffers(
                pa.binary(), len(starts), buffers
            ).dictionary_encode(),
            starts,
        )


class SpanHasher:
    """Hashes any span of an array of bytes in constant time, from the prefix sums of a polynomial hash."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data), HASH_MULTIPLIER))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(powers * data)))
        self._shifts = powers[::-1]
        self._unshift = np.uint64(pow(int(HASH_MULTIPLIER), -len(data), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts])
            * self._shifts[starts]
            * self._unshift
        )
