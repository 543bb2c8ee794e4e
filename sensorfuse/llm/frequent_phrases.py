"""Count frequent phrases exactly with the two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A shard is the unit of text that a task processes at once. A globally frequent phrase is frequent in at least one shard
when the support threshold is scaled to that shard's size. The first pass therefore mines all locally frequent phrases
from each shard, and the second counts the union of these candidates over the whole corpus.

With many shards the local threshold drops to 1, and a naive union would contain every phrase. Each shard therefore also
reports by how much each phrase exceeded its threshold, so candidates that cannot reach the global one are pruned.
Phrases are represented as hashes until the second pass counts them by their words, so collisions only add candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorfuse.llm.frames import aggregate_counts, total_bytes
from sensorfuse.llm.texts import (
    PackedTexts,
    to_bytes_list,
    split_at_offsets,
    byte_lookup_table,
    run_starts,
    mix_hash_bits,
)

PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = PHRASE_DELIMITERS + b" \t"
SHARD_BYTES = 2 << 20
SHARDS_PER_SLICE = 2
BLOOM_FILTER_BYTES = 64 << 20
CANDIDATES_PER_CELL = 4
# Small enough for the working set to fit in the CPU cache.
PROBE_BATCH_SIZE = 1 << 14


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, to_bytes_list(values)), np.uint64, len(values)
    )


def _slice_indices(hashes: np.ndarray, n_slices: int) -> np.ndarray:
    """Map each hash to a slice by its high 32 bits; the low 32 bits are its fingerprint within that slice."""
    return ((hashes >> 32) * np.uint64(n_slices) >> 32).view(np.int64)


@dataclass(frozen=True)
class Shard:
    """Tokenised texts. Each token has an index into ``words``, an index into ``groups`` and an end-of-clause flag."""

    n_bytes: int
    words: pa.Array
    groups: pa.Array
    word_ids: np.ndarray
    group_ids: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Shard:
        packed = PackedTexts.of([text.lower() for text in table["text"].to_pylist()])
        words, starts = packed.words(WORD_DELIMITERS)
        groups = table["grouping"].combine_chunks().dictionary_encode()
        is_first = np.zeros(len(starts) + 1, bool)
        is_first[
            np.searchsorted(
                starts, packed.runs(~byte_lookup_table(PHRASE_DELIMITERS))[1]
            )
        ] = True
        word_ids = words.indices.to_numpy()
        group_ids = groups.indices.to_numpy()[packed.owners(starts)]
        return cls(
            len(packed.data),
            words.dictionary,
            groups.dictionary,
            word_ids,
            group_ids,
            is_first[1:],
        )

    def phrase_hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, yield the phrase hash at each start word and a mask of phrases within one clause."""
        word_hashes = _hash_values(self.words)[self.word_ids]
        hashes = _hash_values(self.groups)[self.group_ids]
        is_valid = np.ones(len(word_hashes), bool)
        for offset in range(min(max_words, len(word_hashes))):
            hashes = mix_hash_bits(
                hashes[: len(is_valid)] * np.uint64(3) + word_hashes[offset:]
            )
            yield hashes, is_valid
            is_valid = (is_valid & ~self.is_last[offset:])[:-1]

    def locally_frequent(
        self, max_words: int, min_support: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of phrases with at least ``min_support`` local occurrences, and their counts."""
        all_hashes = np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(hashes[mask] for hashes, mask in self.phrase_hashes(max_words)),
            ]
        )
        all_hashes.sort()
        starts = run_starts(all_hashes)
        counts = np.diff(starts, append=len(all_hashes))
        return all_hashes[starts[counts >= min_support]], counts[counts >= min_support]

    def count(
        self, max_words: int, candidates: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Yield (grouping, phrase, n) for this shard's candidates, plus an empty phrase with each group's word count."""
        groups = self.groups
        phrases = pa.array([b""] * len(self.groups), pa.binary())
        positions = np.arange(len(self.word_ids))
        phrase_ids = self.group_ids
        yield pa.record_batch(
            {
                "grouping": groups,
                "phrase": phrases,
                "n": np.bincount(phrase_ids, None, len(groups)),
            }
        )
        for offset, (hashes, is_valid) in enumerate(self.phrase_hashes(max_words)):
            # Apriori pruning: extend only candidates, since every prefix of a frequent phrase is also frequent.
            positions = positions[positions < len(is_valid)]
            match_indices = np.flatnonzero(
                is_valid[positions] & candidates.may_hold(hashes[positions])
            )
            positions = positions[match_indices]
            pairs = pa.array(
                phrase_ids[match_indices].astype(np.int64) << 32
                | self.word_ids[positions + offset]
            ).dictionary_encode()
            prefix_ids, last_word_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix_ids), self.words.take(last_word_ids), b" "[:offset]
            )
            groups = groups.take(prefix_ids)
            phrase_ids = pairs.indices.to_numpy()
            yield pa.record_batch(
                {"grouping": groups, "phrase": phrases, "n": np.bincount(phrase_ids)}
            )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[Shard]:
    """Group consecutive texts into shards, closing each once it reaches ``shard_bytes``. Texts are never split."""
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
            )
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - end_offsets[n_rows - 1]
            if remaining_bytes <= 0:
                yield Shard.of(pa.Table.from_batches(buffer))
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield Shard.of(pa.Table.from_batches(buffer))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of candidates. Each slice has its own 64-bit cells; a fingerprint sets four bits in one."""

    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def _locate(
        fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix_hash_bits(fingerprints)
        one = np.uint64(1)
        bitmasks = reduce(
            np.bitwise_or, (one << (mixed >> shift & 63) for shift in (40, 46, 52, 58))
        )
        return (fingerprints * sizes >> 32).view(np.int64), bitmasks

    @classmethod
    def cells_for(cls, fingerprints: np.ndarray, max_cells: int) -> bytes:
        cells = np.zeros(
            min(len(fingerprints) // CANDIDATES_PER_CELL + 1, max_cells), np.uint64
        )
        np.bitwise_or.at(cells, *cls._locate(fingerprints, np.uint64(len(cells))))
        return cells.tobytes()

    @classmethod
    def of(cls, slices: pa.Table, n_slices: int) -> BloomFilter:
        """Build a filter from (slice, cells) rows. Missing slices point to the first cell, which is always empty."""
        slice_ids = slices["slice"].to_numpy()
        lengths = pc.binary_length(slices["cells"]).to_numpy() // 8
        starts = np.zeros(n_slices, np.int32)
        sizes = np.zeros(n_slices, np.uint32)
        starts[slice_ids], sizes[slice_ids] = np.cumsum(lengths) - lengths + 1, lengths
        return cls(
            np.frombuffer(
                b"".join([bytes(8), *slices["cells"].to_pylist()]), np.uint64
            ),
            starts,
            sizes,
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self._probe(batch)
                for batch in np.array_split(hashes, len(hashes) // PROBE_BATCH_SIZE + 1)
            ]
        )

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        slice_ids = _slice_indices(hashes, len(self.starts))
        cell_offsets, bitmasks = self._locate(
            hashes & 0xFFFFFFFF, self.sizes.take(slice_ids)
        )
        return (
            self.cells.take(cell_offsets + self.starts.take(slice_ids)) & bitmasks
            == bitmasks
        )


def find_candidates(
    texts: DataFrame, max_words: int, min_count: int, shard_bytes: int, sieve_bytes: int
) -> BloomFilter:
    """Run the first pass: mine each shard map-side, then merge the candidates by hash slice into a Bloom filter."""
    corpus_bytes = total_bytes(texts, "text")
    n_slices = max(
        1,
        min(
            math.ceil(corpus_bytes / shard_bytes / SHARDS_PER_SLICE), sieve_bytes // 16
        ),
    )
    max_cells = max(1, sieve_bytes // 8 // n_slices - 1)
    surplus_dtype = np.min_scalar_type(min_count)

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            min_support = -(-min_count * shard.n_bytes // corpus_bytes)
            hashes, counts = shard.locally_frequent(max_words, min_support)
            # An unreported phrase can occur up to ``slack`` times in this shard, so send nonzero slack to every slice.
            slack = min_support - 1
            fingerprints = hashes.astype(np.uint32)
            surplus = np.minimum(counts - slack, min_count).astype(surplus_dtype)
            slice_ids = _slice_indices(hashes, n_slices)
            target_slices = (
                np.arange(n_slices) if slack else slice_ids[run_starts(slice_ids)]
            )
            offsets = np.append(
                np.searchsorted(slice_ids, target_slices), len(slice_ids)
            )
            payload = {
                "marks": split_at_offsets(fingerprints, offsets),
                "surplus": split_at_offsets(surplus, offsets),
            }
            yield pa.record_batch(
                {
                    "slice": target_slices,
                    "slack": np.full(len(target_slices), slack),
                    **payload,
                }
            )

    def merge_slice(partials: pa.Table) -> pa.Table:
        fingerprints = np.frombuffer(b"".join(partials["marks"].to_pylist()), np.uint32)
        entries = fingerprints.astype(np.uint64) << 32 | np.frombuffer(
            b"".join(partials["surplus"].to_pylist()), surplus_dtype
        )
        entries.sort()
        starts = run_starts(entries >> 32)
        upper_bounds = np.add.reduceat(entries & 0xFFFFFFFF, starts) + np.uint64(
            pc.sum(partials["slack"]).as_py()
        )
        cells = BloomFilter.cells_for(
            entries[starts[upper_bounds >= min_count]] >> 32, max_cells
        )
        return pa.table({"slice": partials["slice"][:1], "cells": [cells]})

    local_candidates = texts.mapInArrow(
        mine_partition, "slice long, slack long, marks binary, surplus binary"
    )
    return BloomFilter.of(
        local_candidates.groupBy("slice")
        .applyInArrow(merge_slice, "slice long, cells binary")
        .toArrow(),
        n_slices,
    )


def mine_frequent_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    shard_bytes: int = SHARD_BYTES,
    sieve_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return (grouping, phrase, n) for phrases of 1 to ``max_words`` words seen at least ``min_count`` times in a group.

    ``texts`` must have non-null binary columns ``grouping`` and ``text``. ASCII letters are lowercased, and phrases
    never span ``PHRASE_DELIMITERS``. The result also includes the empty phrase, which holds the group's word count.

    ``sieve_bytes`` caps the size of the broadcast Bloom filter of candidates. An undersized filter only causes more
    phrases to be counted; neither it nor ``shard_bytes`` affects the result.
    """
    if max_words < 1 or not 1 <= min_count < 2**32:
        raise ValueError(
            "max_words must be at least 1, and min_count from 1 to 2**32 - 1"
        )
    texts = texts.select("grouping", "text")
    candidates = find_candidates(texts, max_words, min_count, shard_bytes, sieve_bytes)
    candidates_bc = texts.sparkSession.sparkContext.broadcast(vars(candidates))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from shard.count(max_words, BloomFilter(**candidates_bc.value))

    totals = aggregate_counts(texts, count_partition, "grouping", "phrase").filter(
        F.col("n") >= min_count
    )
    return totals.withColumns(
        {name: F.col(name).cast("string") for name in ("grouping", "phrase")}
    )
