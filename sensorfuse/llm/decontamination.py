"""Detect benchmark contamination in documents using approximate string matching.

An item that may differ by ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle, any match contains
at least one segment unchanged, so a single Aho-Corasick scan for all segments has no false negatives. Each candidate is
verified with Myers' bit-parallel edit distance: first on the segment and its neighbour, which rejects nearly all false
positives, then on progressively larger spans up to the whole item (Navarro and Baeza-Yates' hierarchical verification).

The benchmark is broadcast in shards of bounded size, one at a time; a single shard needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.frames import (
    left_join_replacing_columns,
    text_bytes,
    with_arrow_results,
)
from sensorfuse.llm.texts import chunks
from sensorfuse.sources.scratch import materialize

LEAKS_SCHEMA = "array<struct<item_id: long, distance: int>>"


def normalise_text(text: bytes) -> str:
    """Decode and lowercase the text for matching, collapsing each run of whitespace to a single space."""
    return " ".join(text.decode(errors="replace").lower().split())


class FuzzyPattern:
    """A pattern compiled for approximate matching, using arbitrary-precision bitmasks with one bit per character."""

    def __init__(self, text: str):
        self.length = len(text)
        self.positions: dict[str, int] = {}
        for index, character in enumerate(text):
            self.positions[character] = self.positions.get(character, 0) | 1 << index

    def distance_within(self, text: str) -> int:
        """Return the minimum Levenshtein distance between this pattern and any substring of ``text``."""
        mask = (1 << self.length) - 1
        high_bit = 1 << (self.length - 1)
        vert_pos = mask
        vert_neg = 0
        distance = self.length
        min_distance = self.length
        for character in text:
            match_mask = self.positions.get(character, 0)
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            if horiz_pos & high_bit:
                distance += 1
            elif horiz_neg & high_bit:
                distance -= 1
                min_distance = min(min_distance, distance)
            horiz_pos <<= 1
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & mask
            vert_neg = horiz_pos & diag_zero & mask
        return min_distance


class Item:
    """A benchmark item split into ``k + 1`` segments, where ``k`` is the maximum number of edits allowed."""

    def __init__(self, item_id: int | None, text: str, error_rate: float):
        self.item_id, self.text = item_id, text
        self.n_pieces = math.floor(len(text) * error_rate) + 1
        self.cuts = [
            len(text) * segment // self.n_pieces for segment in range(self.n_pieces + 1)
        ]
        self._patterns: dict[tuple[int, int], FuzzyPattern] = {}

    def parts_around(self, segment: int) -> list[tuple[int, int]]:
        """The ranges of pieces that hold this one when the item is halved again and again, smallest first."""
        start, stop, spans = 0, self.n_pieces, []
        while stop - start > 1:
            spans.append((start, stop))
            middle = (start + stop) // 2
            start, stop = (start, middle) if segment < middle else (middle, stop)
        return spans[::-1] or [(0, 1)]

    def distance(self, span: tuple[int, int], document: str, offset: int) -> int | None:
        """Return the edit distance between a span and the document, with the item aligned to start at ``offset``.

        A span of ``n`` segments allows ``n - 1`` edits; return None above that limit. If a span is within its limit,
        so is one of its halves, so verifying bottom-up from each exact segment match finds every occurrence.
        """
        start = self.cuts[span[0]]
        end = self.cuts[span[1]]
        max_edits = span[1] - span[0] - 1
        window = document[max(offset + start - max_edits, 0) : offset + end + max_edits]
        if self.text[start:end] in window:
            return 0
        if span not in self._patterns:
            self._patterns[span] = FuzzyPattern(self.text[start:end])
        distance = self._patterns[span].distance_within(window)
        return distance if distance <= max_edits else None


class ExactPattern(Item):
    """An item too short for reliable fuzzy matching, which must match exactly and on word boundaries."""

    def __init__(self, item_id: int | None, text: str):
        super().__init__(item_id, text, error_rate=0)

    def distance(self, span: tuple[int, int], document: str, offset: int) -> int | None:
        boundaries = (
            pos for pos in (offset, offset + len(self.text)) if 0 < pos < len(document)
        )
        return (
            None
            if any(document[pos - 1 : pos + 1].isalnum() for pos in boundaries)
            else 0
        )


class BenchmarkMatcher:
    """Matches all items in a benchmark shard in a single pass over a document."""

    def __init__(self, items: Iterable[Item]):
        entries_by_text: dict[str, list] = {}
        for item in items:
            for segment, (start, end) in enumerate(zip(item.cuts, item.cuts[1:])):
                entries_by_text.setdefault(item.text[start:end], []).append(
                    (item, end, item.parts_around(segment))
                )
        self._automaton = ahocorasick.Automaton()
        for text, entries in entries_by_text.items():
            self._automaton.add_word(text, entries)
        self._automaton.make_automaton()

    def leaks(self, document: str) -> list[dict]:
        min_distances: dict[Item, int] = {}
        distance_cache: dict[tuple, int | None] = {}
        for match_end, entries in (
            self._automaton.iter(document) if len(self._automaton) else ()
        ):
            for item, end, spans in entries:
                if min_distances.get(item) == 0:
                    continue
                for span in spans:
                    cache_key = (item, span, match_end + 1 - end)
                    if cache_key not in distance_cache:
                        distance_cache[cache_key] = item.distance(
                            span, document, cache_key[2]
                        )
                    if (distance := distance_cache[cache_key]) is None:
                        break
                else:
                    min_distances[item] = min(
                        distance, min_distances.get(item, distance)
                    )
        return [
            {"item_id": item.item_id, "distance": distance}
            for item, distance in min_distances.items()
        ]


def _broadcast_items(items: DataFrame, min_chars: int) -> Broadcast:
    """Broadcast a shard's distinct (id, normalised text) pairs, dropping empty texts and those under ``min_chars``."""
    deduplicated = dict.fromkeys(
        (row.id, normalise_text(bytes(row.text))) for row in items.collect()
    )
    return items.sparkSession.sparkContext.broadcast(
        [item for item in deduplicated if len(item[1]) >= max(min_chars, 1)]
    )


def _with_leaks(
    docs: DataFrame,
    shard_bc: Broadcast,
    text_col: str,
    error_rate: float,
    short_chars: int,
) -> DataFrame:
    """Add a ``leaks`` column with the matches from one benchmark shard."""
    matcher_cache: list[BenchmarkMatcher] = []

    def build_item(item_id: int | None, text: str) -> Item:
        return (
            ExactPattern(item_id, text)
            if len(text) < short_chars
            else Item(item_id, text, error_rate)
        )

    def match_batch(batch: pa.Array) -> dict:
        if not matcher_cache:
            matcher_cache.append(
                BenchmarkMatcher(build_item(*item) for item in shard_bc.value)
            )
        return {
            "leaks": [
                matcher_cache[0].leaks(normalise_text(text))
                for texts in chunks(batch)
                for text in texts
            ]
        }

    return with_arrow_results(
        docs, match_batch, f"leaks {LEAKS_SCHEMA}", text_bytes(text_col)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.08,
    short_chars: int = 20,
    min_chars: int = 1,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the matched items and their minimum edit distances, sorted by item id.

    An item of ``n`` characters allows ``floor(n * error_rate)`` edits, after normalising case and whitespace. Items
    shorter than ``short_chars`` must match exactly and on word boundaries. Items that are null, empty or shorter than
    ``min_chars`` are ignored, and the rest are deduplicated. A null or empty text is never contaminated. The
    documents are scanned once per ``shard_bytes`` of benchmark data.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    items = benchmark.select(
        F.col(item_id_col).cast("long").alias("id"),
        text_bytes(item_text_col).alias("text"),
    )
    items = items.distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text") + 8)).first()[0] or 0) / shard_bytes
    )
    if n_shards <= 1:
        annotated = _with_leaks(
            docs, _broadcast_items(items, min_chars), text_col, error_rate, short_chars
        )
    else:
        # Matches are rare, so aggregate them separately and use the text digest as the join key.
        digest = F.sha2(text_bytes(text_col), 256)
        texts = docs.select(digest.alias("key"), F.col(text_col).alias("text"))

        def match_shard(shard_id: int) -> DataFrame:
            shard_bc = _broadcast_items(
                items.filter(F.pmod(F.xxhash64("id", "text"), n_shards) == shard_id),
                min_chars,
            )
            scanned = _with_leaks(texts, shard_bc, "text", error_rate, short_chars)
            shard_matches = materialize(
                scanned.select("key", F.explode("leaks").alias("leak"))
            )
            shard_bc.destroy()
            return shard_matches

        matches = reduce(DataFrame.union, map(match_shard, range(n_shards)))
        annotated = left_join_replacing_columns(
            docs,
            digest,
            materialize(
                matches.groupBy("key").agg(F.collect_set("leak").alias("leaks"))
            ),
        )
    leaks = F.array_sort(F.coalesce("leaks", F.array().cast(LEAKS_SCHEMA)))
    return annotated.withColumn("leaks", leaks).withColumn(
        "contaminated", F.size("leaks") > 0
    )
