"""Pack documents into training sequences by best-fit decreasing (Ding et al., "Fewer truncations", 2024).

Only documents longer than the context window are split, into full-window chunks and a remainder. Chunks are
hash-partitioned into groups of bounded size, which is the only shuffle. Each group is packed longest chunk first, into
the bin (sequence) with the least remaining capacity that fits. A group holds hundreds of bins, so its last partial bin
adds little padding.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from sensorfuse.llm.frames import text_bytes, total_bytes
from sensorfuse.llm.texts import chunks
from sensorfuse.llm.tokenising import Encoder

ID_BYTES = 4
GROUP_BYTES = 8 << 20
ENCODE_BATCH_BYTES = 1 << 20
CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens")
CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, draw long, ids binary"
)
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class CapacitySegmentTree:
    """Segment tree of open bins with one leaf per remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._waiting: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_index: int, capacity: int) -> None:
        self._waiting[capacity].append(bin_index)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return (bin index, capacity), or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        bin_index = self._waiting[capacity].pop()
        self._update(capacity)
        return bin_index, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._waiting[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Return the chunk indices assigned to each bin. Lengths must be in [1, ``window``]; ties keep input order."""
    bins: list[list[int]] = []
    open_bins = CapacitySegmentTree(window)
    for chunk_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_index, capacity = open_bins.take_tightest(lengths[chunk_index]) or (
            len(bins),
            window,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(chunk_index)
        if capacity > lengths[chunk_index]:
            open_bins.add(bin_index, capacity - lengths[chunk_index])
    return bins


def tokenise_and_chunk(
    texts: DataFrame, tokenizer_json: str, by_word: bool, end_id: int, window: int
) -> DataFrame:
    """Tokenise (doc_id, text) rows and split them into ``CHUNK_SCHEMA`` rows of at most ``window`` tokens.

    ``draw`` is a document hash, salted so that duplicate rows within a task get different values.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder in one preserves its word cache.
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], by_word, end_id
            )
        encoder = broadcast_state.value["encoder"]
        occurrences = Counter()
        id_size = encoder.id_type.itemsize
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for text_batch in chunks(batch["text"], ENCODE_BATCH_BYTES):
                rows = []
                for ids, doc_id in zip(encoder.encode(text_batch), doc_ids):
                    ids += encoder.end
                    n_tokens = len(ids) // id_size
                    doc_hash = xxh3_64_intdigest(ids, (doc_id or 0) % 2**64) >> 2
                    # Duplicates are interchangeable, so a retried task emits the same chunks regardless of row order.
                    occurrences[doc_hash] += 1
                    for start in range(0, n_tokens, window):
                        chunk = ids[id_size * start : id_size * (start + window)]
                        rows.append(
                            (
                                doc_id,
                                start,
                                len(chunk) // id_size,
                                n_tokens,
                                doc_hash + occurrences[doc_hash],
                                chunk,
                            )
                        )
                yield pa.record_batch(list(map(list, zip(*rows))), schema)

    return texts.mapInArrow(tokenise_partition, CHUNK_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence, with ``n_tokens``, padded ``token_ids`` and chunk metadata in ``pieces``.

    Each document is tokenised and terminated with ``end_id``; see ``Encoder`` for ``by_word``. Token ids are
    little-endian 32-bit integers, readable with ``numpy.frombuffer(token_ids, "<u4")``. A chunk holds ``length`` of its
    document's ``doc_tokens`` tokens, beginning at ``start`` in the document and at ``offset`` in the sequence.
    Sequences are padded to ``window`` with ``pad_id``; if ``pad_powers_of_two`` is false, those whose length is a power
    of two are left unpadded. Sequence ids are unique but not consecutive. Each task packs the chunks from about
    ``group_bytes`` of text.

    Null or empty text encodes to just ``end_id``. Chunks of a very long document are distributed across groups. Every
    row is packed, including duplicates and rows with a null id. Other columns are ignored, and empty input produces no
    sequences.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text")
    )
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    id_type = Encoder(tokenizer_json, by_word, end_id).id_type
    doc_chunks = tokenise_and_chunk(texts, tokenizer_json, by_word, end_id, window)
    n_groups = max(1, math.ceil(total_bytes(texts, "text") / group_bytes))
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    pad_bytes = pad_id.to_bytes(ID_BYTES, "little")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "draw", "start")]
        )
        metadata = group.select(CHUNK_FIELDS).to_pylist()
        ids = group["ids"].to_pylist()
        sequences = []
        bins = best_fit_decreasing(group["length"].to_pylist(), window)
        for sequence_id, chunk_indices in enumerate(
            bins, group["lot"][0].as_py() << 32
        ):
            n_tokens = 0
            for i in chunk_indices:
                metadata[i]["offset"], n_tokens = (
                    n_tokens,
                    n_tokens + metadata[i]["length"],
                )
            padding = (
                pad_bytes * (window - n_tokens)
                if pad_powers_of_two or n_tokens.bit_count() > 1
                else b""
            )
            narrow_ids = np.frombuffer(b"".join(ids[i] for i in chunk_indices), id_type)
            token_ids = narrow_ids.astype("<u4").tobytes() + padding
            sequences.append(
                (sequence_id, n_tokens, token_ids, [metadata[i] for i in chunk_indices])
            )
        return pa.table(list(map(list, zip(*sequences))), schema=schema)

    keyed_chunks = doc_chunks.withColumn(
        "lot", F.pmod(F.xxhash64("draw", "start"), F.lit(n_groups))
    )
    return (
        keyed_chunks.repartition(n_groups, "lot")
        .groupBy("lot")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )
