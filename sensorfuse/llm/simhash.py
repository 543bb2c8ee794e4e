"""Near-duplicate detection with SimHash and an anchor-point join (Afrati et al., "Anchor-points algorithms").

The anchors are the codewords of a Hamming code, which has covering radius 1: every fingerprint has exactly one home
anchor at most one bit away. Any fingerprint within ``d`` bits of it is at most ``1 + d`` bits from that anchor. Each
fingerprint is therefore replicated to every anchor within ``1 + d`` bits and compared with the fingerprints that have
that home anchor. There are no false negatives.

Fingerprints are first XOR-folded to the code length. Folding never increases Hamming distance, and keeps the
replication factor near 156 for 2**26 anchors. Corpora with too many fingerprints per anchor use the next longer code,
with 2**57 anchors. Fingerprints are deduplicated first, so any number of exact duplicates counts as one.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorfuse.llm.components import connected_components
from sensorfuse.llm.frames import (
    MAX_ID,
    document_key,
    text_bytes,
    with_arrow_results,
    working_name,
)
from sensorfuse.llm.texts import chunks
from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_and_read,
)

SEED = 42
COVERING_RADIUS = 1
# Above this many fingerprints per home anchor, comparisons cost more than the longer code's extra replication.
MOST_RESIDENTS = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer: a bitwise majority vote over the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``simhash`` column computed from lower-cased word shingles.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words hashes to 0.
    """

    def hash_batch(batch: pa.Array) -> dict:
        return {
            "simhash": [
                fingerprint(text, shingle_words)
                for texts in chunks(batch)
                for text in texts
            ]
        }

    return with_arrow_results(docs, hash_batch, "simhash long", text_bytes(text_col))


@dataclass(frozen=True)
class HammingCode:
    """A perfect Hamming code of length ``2**parity_bits - 1``. Bit ``i`` contributes ``i + 1`` to the syndrome."""

    parity_bits: int

    @property
    def length(self) -> int:
        return (1 << self.parity_bits) - 1

    def fold(self, bits: Column) -> Column:
        slices = (
            F.shiftrightunsigned(bits, shift) for shift in range(0, 64, self.length)
        )
        return reduce(Column.bitwiseXOR, slices).bitwiseAND((1 << self.length) - 1)

    def syndrome(self, word: Column) -> Column:
        masks = [
            sum(1 << i for i in range(self.length) if (i + 1) >> row & 1)
            for row in range(self.parity_bits)
        ]
        return reduce(
            operator.add,
            (
                F.bit_count(word.bitwiseAND(mask)) % 2 * 2**row
                for row, mask in enumerate(masks)
            ),
        )

    def flips(self, radius: int) -> list[tuple[int, int]]:
        """Return (syndrome, mask) for every mask with at most ``radius`` bits set.

        XORing the mask with a word that has the same syndrome gives an anchor.
        """
        bit_sets = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(self.length), count)
        )
        return [
            (reduce(operator.xor, (i + 1 for i in bits), 0), sum(1 << i for i in bits))
            for bits in bit_sets
        ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, parity_bits: int = 5
) -> DataFrame:
    """Return each pair of distinct ``simhash`` values within Hamming distance ``max_distance`` exactly once.

    Using 6 parity bits gives 2**57 anchors at about four times the replication factor.
    """
    code = HammingCode(parity_bits)
    spark = fingerprints.sparkSession
    word, syndrome = F.col("word"), F.col("syndrome")
    correction = F.when(syndrome == 0, 0).otherwise(
        F.expr("shiftleft(1L, syndrome - 1)")
    )
    points = (
        fingerprints.select("simhash", code.fold(F.col("simhash")).alias("word"))
        .withColumn("syndrome", code.syndrome(word))
        .withColumn("home", word.bitwiseXOR(correction))
    )
    syndromes, masks = zip(*code.flips(COVERING_RADIUS + max_distance))
    flip_masks = spark.createDataFrame(
        pa.table({"syndrome": pa.array(syndromes, pa.int32()), "mask": masks})
    )
    probe_side = (
        points.join(F.broadcast(flip_masks), "syndrome")
        .withColumn("anchor", word.bitwiseXOR(F.col("mask")))
        # A pair would match at both home anchors. Matching only at the larger one halves the shuffle.
        .filter(F.col("anchor") >= F.col("home"))
        .select(
            "anchor",
            F.col("simhash").alias("visitor"),
            (F.col("anchor") == F.col("home")).alias("at_home"),
        )
    )
    build_side = points.select(
        F.col("home").alias("anchor"), F.col("simhash").alias("resident")
    )
    probe_hash = F.col("visitor")
    build_hash = F.col("resident")
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .filter(F.bit_count(probe_hash.bitwiseXOR(build_hash)) <= max_distance)
        .filter(~F.col("at_home") | (probe_hash < build_hash))
        .select("visitor", "resident")
    )


def choose_parity_bits(n_fingerprints: int) -> int:
    """Choose the shorter code unless it has too many fingerprints per anchor. Both codes find the same pairs."""
    return 5 if n_fingerprints <= MOST_RESIDENTS << 26 else 6


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    """Return (key, simhash) for each row."""
    keyed = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    return with_fingerprints(keyed, "text", shingle_words).drop("text")


def _compute_original_fingerprints(
    docs: DataFrame, uncut: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    """Return (key, simhash) for rows that had lines removed, hashing their original text from ``uncut``.

    An original has the same id, has more lines, and contains all of the row's lines. No text is shuffled.
    """
    line_hashes = F.transform(
        F.split(text_bytes(text_col).cast("string"), "\n"),
        lambda line: F.xxhash64(line),
    )
    current = docs.select(
        document_key(id_col, text_col).alias("key"), line_hashes.alias("lines")
    ).distinct()
    original = uncut.select(F.col(id_col).cast("long"), line_hashes, text_col).toDF(
        "id", "all_lines", "text"
    )
    original = (
        with_fingerprints(original, "text", shingle_words).drop("text").distinct()
    )
    has_removed_lines = (F.size("lines") < F.size("all_lines")) & (
        F.size(F.array_except("lines", "all_lines")) == 0
    )
    return (
        current.join(original, F.col("key.id") == F.col("id"))
        .filter(has_removed_lines)
        .select("key", "simhash")
    )


def _find_component_roots(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, ...]:
    """Return the materialized (key, simhash) rows, and (simhash, leader) for each distinct fingerprint.

    ``leader`` is the minimum key in the fingerprint's connected component.
    """
    hashed = materialize(fingerprints)
    distinct = materialize(hashed.groupBy("simhash").agg(F.min("key").alias("first")))
    # Repartition evenly, since each row is about to be replicated to many anchors.
    n_partitions = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = distinct.select("simhash").repartition(n_partitions, "simhash")
    roots = connected_components(
        find_near_duplicate_pairs(
            hashes, max_distance, choose_parity_bits(distinct.count())
        )
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "simhash"), "simhash", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "simhash"))
    # Materialize, since Spark only splits a skewed component in the join if the other side is not an aggregate.
    min_keys = materialize(members.groupBy("root").agg(F.min("first").alias("leader")))
    return hashed, materialize(
        members.join(min_keys, "root").select("simhash", "leader")
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each input row's id, ``simhash`` and ``component_id``, the smallest id in its connected component.

    Texts with no words share fingerprint 0 and are matched like any other. Matching uses only the text, so rows with
    the same id may be in different components. ``component_id`` is null if every id in the component is null.
    """
    output_path = scratch_folder(docs.sparkSession) / "groups"
    with scratch_scope():
        hashed, roots = _find_component_roots(
            _compute_fingerprints(docs, id_col, text_col, shingle_words), max_distance
        )
        doc_id, root_id = (
            F.nullif(F.col(f"{name}.id"), F.lit(MAX_ID)) for name in ("key", "leader")
        )
        groups = hashed.join(roots, "simhash").select(
            doc_id.alias(id_col), "simhash", root_id.alias("component_id")
        )
        return write_and_read(groups, output_path)


def select_representatives(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id (nulls last). A row hash breaks ties.

    Removing shared lines from the later of two near duplicates changes its fingerprint. Pass the original documents as
    ``uncut`` to also drop rows that, before line removal, were near duplicates of a document still in ``docs``.
    """
    output_path = scratch_folder(docs.sparkSession) / "kept"
    fingerprints = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    if uncut is not None:
        fingerprints = fingerprints.union(
            _compute_original_fingerprints(docs, uncut, id_col, text_col, shingle_words)
        )
    with scratch_scope():
        hashed, roots = _find_component_roots(fingerprints, max_distance)
        min_roots = (
            hashed.join(roots, "simhash")
            .groupBy("key")
            .agg(F.min("leader").alias("leader"))
        )
        root_keys = write_and_read(
            min_roots.filter("key = leader").select("key"), output_path
        )
    key_col = working_name("key")
    rank_col = working_name("place")
    keyed = docs.select(
        "*",
        document_key(id_col, text_col).alias(key_col),
        F.xxhash64(F.struct("*").cast("string")).alias(rank_col),
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(root_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, rank_col)
    )
