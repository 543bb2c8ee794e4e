"""NumPy kernels for context mixing, run within one task on a group of byte streams, one per text.

Each byte is encoded as the binary decisions on its path through a Huffman tree selected by the previous two bytes,
which takes under three decisions instead of eight. For each decision, every context looks up a logit in a shared hash
table. A gate selects one of several weight vectors to mix the logits, and an adaptive calibration map corrects the
result. The weights and map are updated online: each stream starts from the trained state and takes a gradient step
after every block, so streams are independent. Blocks start small for fast adaptation and then grow.

Long streams are processed one span at a time to bound memory. Weights, map and repeat history persist across spans.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sensorfuse.llm.texts import HASH_MULTIPLIER, gather, normalise_to_lines, run_starts

END = b"\n"
# Left padding that provides context for the first bytes of a stream.
CONTEXT_PADDING = b" " * 8
# The top PAIR_TREES byte pairs seen at least PAIR_COUNT times get their own tree; the rest use their last byte's tree.
PAIR_TREES, PAIR_COUNT = 768, 32
SPAN_BYTES = 1 << 16
GROUP_BYTES = 1 << 18
GROUP_STREAMS = 512
# Block index of each byte in a span. Block boundaries fall at 256 * k**2 bytes, for k = 1, 2, 3, ...
BLOCK_INDEX_BY_POSITION = np.sqrt(np.arange(SPAN_BYTES) / 256).astype(np.uint8)
# Last 3 bytes; last 5 bytes; up to 7 bytes of the current word; the byte that last followed these 7 in this stream.
CONTEXTS = ("order 3", "order 5", "word", "repeat")
HASH_MULTIPLIERS = np.cumprod(np.full(len(CONTEXTS), HASH_MULTIPLIER))
REPEAT_ORDER = 7
REPEAT_BITS = 22
NOTHING_EXPECTED = 256
# The gate encodes whether the word prefix reached FAMILIAR_COUNT in training, and whether the stream is repeating.
FAMILIAR_COUNT, GATES = 40, 4
CALIBRATION_BINS = 32
LOGIT_STEP = 1 / 16
# Clipping bounds for the mixed logit and the calibration correction. Their sum is quantised to FINAL_STEP.
MOST_MIXED = 12
MOST_CORRECTION = 8
FINAL_STEP = 1 / 256
# Each update is the learning rate times the block's mean gradient; damping adds that many zero-error decisions.
MIXER_RATE, MIXER_DAMPING = 1.0, 250
MAP_RATE, MAP_DAMPING = 8.0, 800

_POSITION_BITS, _SIEVE_BITS = 20, 2
_PATH_BATCH_SIZE = 1 << 15
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def texts_to_streams(texts: list[bytes]) -> list[bytes]:
    """Normalise each text and append the end marker."""
    return normalise_to_lines(texts)


def group_streams_by_length(streams: list[bytes]) -> Iterator[list[int]]:
    """Yield stream indices grouped by similar length for batching. Streams longer than a span get their own group."""
    order = sorted(range(len(streams)), key=lambda idx: -len(streams[idx]))
    offset = 0
    while offset < len(order):
        max_length = len(streams[order[offset]])
        group_size = (
            1
            if max_length > SPAN_BYTES
            else min(GROUP_STREAMS, GROUP_BYTES // max_length)
        )
        yield order[offset : offset + group_size]
        offset += group_size


def _huffman_paths(weights: np.ndarray) -> list[list[int]]:
    """Return each byte's root-to-leaf edges, encoded as ``2 * node + bit``. Higher-weight nodes get lower ids."""
    heap = sorted((weight, [byte]) for byte, weight in enumerate(weights.tolist()))
    paths: list[list[int]] = [[] for _ in range(256)]
    for node in reversed(range(255)):
        children = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, leaves) in enumerate(children):
            for byte in leaves:
                paths[byte].insert(0, 2 * node + bit)
        heapq.heappush(
            heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
        )
    return paths


def _extract_byte_contexts(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte after a span's first eight, and its preceding eight bytes as a little-endian uint64."""
    symbols = np.concatenate(
        [np.frombuffer(span, np.uint8, offset=8) for span in spans], dtype=np.uint16
    )
    return symbols, np.concatenate(
        [np.ndarray(len(span) - 8, "<u8", span, strides=1) for span in spans]
    )


@dataclass(frozen=True)
class ContextHuffmanCode:
    """Huffman trees selected by the preceding byte pair, with flattened paths. Each tree covers all 256 byte values."""

    trees: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, streams: list[bytes]) -> ContextHuffmanCode:
        symbols, prev_bytes = _extract_byte_contexts(
            [CONTEXT_PADDING + stream for stream in (END, *streams)]
        )
        pairs, pair_ids, pair_counts = np.unique(
            (prev_bytes >> 48).view(np.int64), return_inverse=True, return_counts=True
        )
        order1_counts = np.bincount(
            (prev_bytes >> 56).view(np.int64) * 256 + symbols, minlength=1 << 16
        ).reshape(256, 256)
        order2_counts = np.bincount(
            pair_ids * 256 + symbols, minlength=256 * len(pairs)
        ).reshape(-1, 256)
        trees = np.zeros((256, 256), np.uint16)
        weights = [order1_counts.sum(axis=0) / len(symbols) + 1 / 4096]
        for byte in np.flatnonzero(order1_counts.any(axis=1)):
            trees[byte] = len(weights)
            weights.append(order1_counts[byte] + 4 * weights[0])
        # Every context must determine its tree, and at the start of a word the word context only implies the space.
        pair_counts[pairs >> 8 == ord(" ")] = 0
        for pair_id in np.argsort(-pair_counts, kind="stable")[
            : min(PAIR_TREES, np.count_nonzero(pair_counts >= PAIR_COUNT))
        ]:
            backoff_weights, trees.flat[pairs[pair_id]] = weights[
                trees.flat[pairs[pair_id]]
            ], len(weights)
            weights.append(
                order2_counts[pair_id] + 4 * backoff_weights / backoff_weights.sum()
            )
        paths = [
            array("h", path).tobytes()
            for tree_weights in weights
            for path in _huffman_paths(tree_weights)
        ]
        lengths = np.array([len(path) // 2 for path in paths], np.uint8)
        # Short paths are accessed most often, so store them contiguously to fit in the CPU cache.
        order = np.argsort(lengths, kind="stable")
        starts = np.empty(len(paths), np.int32)
        starts[order] = np.cumsum(lengths[order], dtype=np.int32) - lengths[order]
        return cls(
            trees.ravel(),
            lengths,
            starts,
            np.frombuffer(b"".join(paths[idx] for idx in order), np.int16),
        )

    def decisions(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand paths into ordered decisions. Return each decision's path position and edge, and path end offsets."""
        lengths = gather(self.lengths, paths)
        ends = np.cumsum(lengths, dtype=np.int32)
        positions = np.arange(len(paths), dtype=np.int32).repeat(lengths)
        edge_indices = np.arange(len(positions), dtype=np.int32)
        edge_indices += gather(gather(self.starts, paths) - ends + lengths, positions)
        return positions, gather(self.edges, edge_indices), ends

    def tree_after(self, prev_bytes: np.ndarray) -> np.ndarray:
        return self.trees.take((prev_bytes >> 48).view(np.int64), mode="clip").astype(
            np.uint32
        )


@dataclass
class RepeatHistory:
    """State carried across a stream's spans: the byte that last followed each context, and the last eight hit flags."""

    followers: np.ndarray
    hits: np.ndarray | None = None


def _find_repeat_candidates(contexts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the positions of all contexts that repeat in their stream, plus false positives from hash collisions."""
    # Each stream gets its own power-of-two segment of the hash table, which stays in the CPU cache while in use.
    capacities = (1 << np.frexp(sizes)[1] + _SIEVE_BITS).astype(np.int32)
    slots = contexts.astype(np.int32) & (capacities - 1).repeat(sizes)
    slots += (capacities.cumsum(dtype=np.int32) - capacities).repeat(sizes)
    positions = np.arange(len(slots), dtype=np.int32)
    hash_table = np.empty(capacities.sum(), np.int32)
    hash_table[slots] = positions
    stored_positions = gather(hash_table, slots)
    has_collision = stored_positions != positions
    has_collision[stored_positions.compress(has_collision)] = True
    return np.flatnonzero(has_collision)


def _predict_repeat_bytes(
    prev_bytes: np.ndarray,
    symbols: np.ndarray,
    sizes: np.ndarray,
    history: RepeatHistory | None,
) -> np.ndarray:
    """Predict each byte as the one that last followed the same context hash in the same stream."""
    hashes = (
        (prev_bytes >> (64 - 8 * REPEAT_ORDER)) * HASH_MULTIPLIER >> (64 - REPEAT_BITS)
    ).view(np.int64)
    positions = (
        np.arange(len(hashes)) if history else _find_repeat_candidates(hashes, sizes)
    )
    candidate_counts = np.diff(np.searchsorted(positions, np.cumsum(sizes)), prepend=0)
    keys = hashes.take(positions, mode="clip") | np.repeat(
        np.arange(len(sizes)) << REPEAT_BITS, candidate_counts
    )
    keys <<= _POSITION_BITS
    keys |= positions
    # Sorting by stream, context and position puts each byte right after the previous one with the same context.
    keys.sort()
    contexts = keys >> _POSITION_BITS
    positions = keys & ((1 << _POSITION_BITS) - 1)
    sorted_symbols = symbols.take(positions, mode="clip")
    is_repeat = np.diff(contexts, prepend=-1) == 0
    fallback = np.uint16(NOTHING_EXPECTED)
    predicted = np.full_like(symbols, NOTHING_EXPECTED)
    if history:
        fallback = history.followers.take(contexts)
        is_last = ~np.roll(is_repeat, -1)
        history.followers[contexts[is_last]] = sorted_symbols[is_last]
    predicted[positions] = fallback + is_repeat * (
        np.roll(sorted_symbols, 1) - fallback
    )
    return predicted


def _count_recent_hits(
    hits: np.ndarray, sizes: np.ndarray, history: RepeatHistory | None
) -> np.ndarray:
    """Count correct repeat predictions at lags 1, 2, 4 and 8. The count is 0 for a stream's first eight bytes."""
    prev_hits = history and history.hits
    hits = np.concatenate(
        (np.zeros(8, bool) if prev_hits is None else prev_hits, hits)
    ).astype(np.uint16)
    hit_counts = sum(hits[8 - lag : -lag] for lag in (1, 2, 4, 8))
    if prev_hits is None:
        ends = np.cumsum(sizes)
        hit_counts[
            np.minimum((ends - sizes)[:, None] + np.arange(8), ends[:, None] - 1)
        ] = 0
    if history:
        history.hits = hits[-8:]
    return hit_counts


def _extract_word_context(prev_bytes: np.ndarray) -> np.ndarray:
    """Return the last seven context bytes, zeroing the most recent space and everything before it."""
    mask = (prev_bytes.view(np.uint8) == ord(" ")).view(np.uint64)
    for shift in (8, 16, 32):
        mask |= mask >> shift
    mask ^= _BYTE_LSB_MASK
    mask *= 0xFF
    mask &= prev_bytes
    return mask >> 8


def _compute_context_values(prev_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the values of the first three ``CONTEXTS``."""
    return prev_bytes >> 40, prev_bytes >> 24, _extract_word_context(prev_bytes)


def _hash_to_base_slots(
    values: np.ndarray, context_idx: int, table_bits: int
) -> np.ndarray:
    slots = values * HASH_MULTIPLIERS[context_idx]
    slots >>= 64 - table_bits
    return slots.astype(np.int32)


@dataclass(frozen=True)
class Span:
    """Per-byte features for a span of streams: previous eight bytes, Huffman path, repeat context and repeat flag."""

    sizes: np.ndarray
    last: np.ndarray
    paths: np.ndarray
    repeats: np.ndarray
    repeating: np.ndarray

    @classmethod
    def of(
        cls,
        spans: list[bytes],
        code: ContextHuffmanCode,
        history: RepeatHistory | None = None,
    ) -> Span:
        """Build the features from one span per stream, each prefixed with its eight preceding bytes."""
        sizes, (symbols, prev_bytes) = np.array(
            [len(span) - 8 for span in spans]
        ), _extract_byte_contexts(spans)
        trees = code.tree_after(prev_bytes)
        predicted = _predict_repeat_bytes(prev_bytes, symbols, sizes, history)
        recent_hits = _count_recent_hits(predicted == symbols, sizes, history)
        is_repeating = (predicted != NOTHING_EXPECTED) & (recent_hits >= 3)
        return cls(
            sizes,
            prev_bytes,
            trees << 8 | symbols,
            trees << 12 | (recent_hits << 9 | predicted),
            is_repeating,
        )


def iter_spans(streams: list[bytes], code: ContextHuffmanCode) -> Iterator[Span]:
    """Yield the spans of one group from ``group_streams_by_length``."""
    padded = [CONTEXT_PADDING + stream for stream in streams]
    if len(streams[0]) <= SPAN_BYTES:
        yield Span.of(padded, code)
        return
    (stream,), history = padded, RepeatHistory(
        np.full(1 << REPEAT_BITS, NOTHING_EXPECTED, np.uint16)
    )
    for start in range(len(CONTEXT_PADDING), len(stream), SPAN_BYTES):
        yield Span.of(
            [stream[start - len(CONTEXT_PADDING) : start + SPAN_BYTES]], code, history
        )


def allocate_count_table(table_bits: int, kind: type = np.int64) -> np.ndarray:
    """Allocate 0-bit and 1-bit counters for each slot. A context uses up to 255 slots starting at its base slot."""
    return np.zeros(2 * ((1 << table_bits) + 256), kind)


def _count_spans(
    counts: np.ndarray, spans: list[Span], code: ContextHuffmanCode, table_bits: int
) -> None:
    """Add the spans' decisions to ``counts``, sorting so that identical (byte, context) pairs are counted together."""

    def accumulate(
        context_idx: int, values: np.ndarray, paths: np.ndarray, starts: np.ndarray
    ) -> None:
        frequencies = np.diff(starts, append=len(events)).astype(counts.dtype)
        for batch in (
            slice(offset, offset + _PATH_BATCH_SIZE)
            for offset in range(0, len(paths), _PATH_BATCH_SIZE)
        ):
            positions, edges, _ = code.decisions(paths[batch])
            count_indices = (
                gather(
                    2 * _hash_to_base_slots(values[batch], context_idx, table_bits),
                    positions,
                )
                + edges
            )
            np.add.at(
                counts,
                count_indices.astype(np.intp),
                gather(frequencies[batch], positions),
            )

    # Sort by byte, then by preceding bytes (most recent first), so one sort covers all suffix contexts.
    events = np.concatenate(
        [span.paths.astype(np.uint64) << 56 | span.last >> 8 for span in spans]
    )
    events.sort()
    run_offsets = run_starts(events)
    prev_bytes = events.take(run_offsets, mode="clip")
    symbols = (prev_bytes >> 56).astype(np.uint8)
    prev_bytes = prev_bytes << 8
    paths = code.tree_after(prev_bytes) << 8 | symbols
    is_new_path = paths[1:] != paths[:-1]
    for context_idx, values in enumerate(_compute_context_values(prev_bytes)):
        starts = np.flatnonzero(
            np.append(True, is_new_path | (values[1:] != values[:-1]))
        )
        accumulate(
            context_idx,
            *(arr.take(starts, mode="clip") for arr in (values, paths, run_offsets)),
        )

    events = np.concatenate([span.repeats << 8 | span.paths & 0xFF for span in spans])
    events.sort()
    run_offsets = run_starts(events)
    unique_events = events.take(run_offsets)
    accumulate(
        CONTEXTS.index("repeat"),
        unique_events >> 8,
        unique_events >> 20 << 8 | unique_events & 0xFF,
        run_offsets,
    )


def add_counts(
    counts: np.ndarray,
    streams: list[bytes],
    code: ContextHuffmanCode,
    table_bits: int,
    batch_bytes: int = 1 << 20,
) -> None:
    """Add the streams' decisions in every context to ``counts``, in place."""
    spans = (
        span
        for group in group_streams_by_length(streams)
        for span in iter_spans([streams[idx] for idx in group], code)
    )
    for first_span in spans:
        batch = [first_span]
        while sum(len(span.last) for span in batch) < batch_bytes and (
            next_span := next(spans, None)
        ):
            batch.append(next_span)
        _count_spans(counts, batch, code, table_bits)


@dataclass(frozen=True)
class Block:
    """One block across all streams long enough to have it, with decisions grouped into runs by stream and gate.

    ``inputs`` holds each context's logit for a 1 bit, and ``bits`` holds the observed decisions.
    """

    streams: np.ndarray
    gates: np.ndarray
    lengths: np.ndarray
    inputs: np.ndarray
    bits: np.ndarray


@dataclass(frozen=True)
class LogitTable:
    """Per-slot logits for a 1 bit, in ``LOGIT_STEP`` units. The low bit flags slots that reached ``FAMILIAR_COUNT``."""

    code: ContextHuffmanCode
    table_bits: int
    logits: np.ndarray

    @classmethod
    def of(
        cls, counts: np.ndarray, code: ContextHuffmanCode, table_bits: int
    ) -> LogitTable:
        zeros = counts[::2].astype(np.float32)
        ones = counts[1::2].astype(np.float32)
        raw_logits = np.log((ones + 0.3) / (zeros + 0.3)) / LOGIT_STEP
        is_frequent = zeros + ones >= FAMILIAR_COUNT
        return cls(
            code,
            table_bits,
            2 * np.rint((raw_logits - is_frequent) / 2).clip(-63, 63).astype(np.int8)
            + is_frequent,
        )

    def blocks(self, span: Span) -> Iterator[Block]:
        """Yield a span's blocks in order. The model is fixed within a block, so its bytes can be grouped by gate."""
        contexts = enumerate((*_compute_context_values(span.last), span.repeats))
        base_slots = [
            _hash_to_base_slots(values, context_idx, self.table_bits)
            for context_idx, values in contexts
        ]
        sizes = span.sizes
        n_runs = len(span.sizes) * GATES
        n_blocks = int(BLOCK_INDEX_BY_POSITION[sizes.max() - 1]) + 1
        run_ids = (
            np.concatenate(
                [BLOCK_INDEX_BY_POSITION[:size] for size in sizes],
                dtype=np.min_scalar_type(n_blocks * n_runs),
            )
            * n_runs
        )
        run_ids += np.repeat(np.arange(0, n_runs, GATES, dtype=run_ids.dtype), sizes)
        is_frequent = (
            gather(self.logits, base_slots[CONTEXTS.index("word")]).view(np.uint8) & 1
        )
        run_ids += 2 * is_frequent + span.repeating
        order = np.argsort(run_ids, kind="stable")
        positions, edges, ends = self.code.decisions(gather(span.paths, order))
        byte_indices = gather(order.astype(np.int32), positions)
        nodes = (edges >> 1).astype(np.int32)
        inputs = np.stack(
            [
                gather(self.logits, gather(slots, byte_indices) + nodes)
                for slots in base_slots
            ]
        )
        offsets = np.searchsorted(
            gather(run_ids, order),
            np.arange(n_blocks * n_runs + 1, dtype=run_ids.dtype),
        )
        offsets = np.where(offsets > 0, ends[offsets - 1], 0).astype(np.intp)
        for start, stop, lengths in zip(
            offsets[::n_runs],
            offsets[n_runs::n_runs],
            np.diff(offsets).reshape(n_blocks, n_runs),
        ):
            (nonempty_runs,), block_inputs = lengths.nonzero(), inputs[
                :, start:stop
            ].astype(np.float32)
            yield Block(
                *np.divmod(nonempty_runs, GATES),
                lengths[nonempty_runs],
                block_inputs,
                edges[start:stop] & 1,
            )


@dataclass(frozen=True)
class Mixer:
    """Initial state for every stream: a weight per gate and context, and a correction per calibration bin."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        return cls(
            np.full((GATES, len(CONTEXTS)), 0.35, np.float32),
            np.zeros(CALIBRATION_BINS, np.float32),
        )

    def code_group(
        self, logit_table: LogitTable, streams: list[bytes]
    ) -> tuple[np.ndarray, Mixer]:
        """Return each stream's code length in bits, and the mean of the streams' final states."""
        n = len(streams)
        weights = np.tile(self.weights, (n, 1, 1))
        corrections = np.tile(self.corrections, (n, 1))
        nats = np.zeros(n)
        for span in iter_spans(streams, logit_table.code):
            for block in logit_table.blocks(span):
                nats += np.bincount(
                    block.streams,
                    _score_and_update_block(block, weights, corrections),
                    n,
                )
        return nats / np.log(2), Mixer(weights.mean(axis=0), corrections.mean(axis=0))

    def bits(
        self, logit_table: LogitTable, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalised length in bytes, including the end marker."""
        streams = texts_to_streams(texts)
        bits = np.zeros(len(texts))
        for group in group_streams_by_length(streams):
            bits[group], _ = self.code_group(
                logit_table, [streams[idx] for idx in group]
            )
        return bits, np.array([len(stream) for stream in streams])

    def trained_on(self, logit_table: LogitTable, streams: list[bytes]) -> Mixer:
        """Train sequentially on mini-batches of short streams and return the mean of the second half of the states."""
        states = [self]
        for offset in range(0, len(streams), 4):
            states.append(
                states[-1].code_group(logit_table, streams[offset : offset + 4])[1]
            )
        tail_states = states[len(states) // 2 :]
        weights, corrections = zip(
            *((state.weights, state.corrections) for state in tail_states)
        )
        return Mixer(np.mean(weights, axis=0), np.mean(corrections, axis=0))


def _build_loss_tables(max_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of prediction error and log loss in nats, ordered by quantised logit, then observed bit."""
    signs = np.array([-1, 1])
    nats = np.logaddexp(
        0, np.arange(-max_steps, max_steps + 1)[:, None] * FINAL_STEP * -signs
    )
    return (np.expm1(-nats) * -signs).astype(np.float32).ravel(), nats.astype(
        np.float32
    ).ravel()


_MAX_LOGIT_STEPS = round((MOST_MIXED + MOST_CORRECTION) / FINAL_STEP)
_ERRORS, _NATS = _build_loss_tables(_MAX_LOGIT_STEPS)


def _score_and_update_block(
    block: Block, weights: np.ndarray, corrections: np.ndarray
) -> np.ndarray:
    """Return each run's pre-update log loss in nats, and update ``weights`` and ``corrections`` in place."""
    lengths = block.lengths
    starts = block.lengths.cumsum() - block.lengths
    weight_idx = (block.streams, block.gates)
    run_weights = weights[weight_idx].T
    logits = np.einsum(
        "cd,cd->d", (run_weights * LOGIT_STEP).repeat(lengths, axis=1), block.inputs
    )
    logits.clip(-MOST_MIXED, MOST_MIXED, out=logits)
    bins = (
        logits * (CALIBRATION_BINS / (2 * MOST_MIXED + 0.1)) + CALIBRATION_BINS / 2
    ).astype(np.intp)
    bins += (block.streams * CALIBRATION_BINS).repeat(lengths)
    logits += corrections.take(bins, mode="clip")
    loss_indices = (logits * (1 / FINAL_STEP) + (_MAX_LOGIT_STEPS + 0.5)).astype(
        np.int16
    )
    loss_indices = (2 * loss_indices + block.bits).astype(np.intp)
    errors = _ERRORS.take(loss_indices, mode="clip")

    gradients = np.add.reduceat(block.inputs * errors, starts, axis=1)
    weights[weight_idx] = (
        run_weights
        + (gradients * (MIXER_RATE * LOGIT_STEP / (lengths + MIXER_DAMPING))).clip(
            -0.1, 0.1
        )
    ).T
    bin_gradients = np.bincount(bins, errors, corrections.size).reshape(
        corrections.shape
    )
    decision_counts = np.bincount(block.streams, lengths, len(corrections))[:, None]
    corrections += (MAP_RATE * bin_gradients / (decision_counts + MAP_DAMPING)).clip(
        -0.5, 0.5
    )
    corrections.clip(-MOST_CORRECTION, MOST_CORRECTION, out=corrections)
    return np.add.reduceat(_NATS.take(loss_indices, mode="clip"), starts)
