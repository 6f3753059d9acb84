"""Range coder for blocks of token ids, using an adaptive mixture of order-0, order-1 and order-2 context models.

A block is split into equal-length lanes. Each lane has its own coder state, and all lanes share one model, which is
reset for every block and updated after every step. This vectorizes each coding step across thousands of lanes with
NumPy and lets every block be decoded independently.

Block layout (little-endian): the magic bytes ``TKR1``; the vocabulary size, id count, lane count and CRC-32 of the ids
as 32-bit integers; each lane's length in 32-bit words; the encoded words; and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from lotlens.llm.arrays import lengths_to_offsets

_MAGIC = b"TKR1"
_HEADER_FORMAT = "<4sIIII"
_MAX_LANES = 4096
_MIN_LANE_IDS = 1024

# Order-0 frequencies sum to at most 2**20, and the three mixture weights sum to 2**10.
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# A prediction packs an id into the low bits and a confidence counter into the high bits. A hit raises the confidence
# and a miss lowers it; a miss at confidence 0 replaces the id.
_ID_BITS = 19
_ID_MASK = (1 << _ID_BITS) - 1
_N_CONFIDENCE_LEVELS = 16
_HIT_REWARD = 4
_ORDER2_SLOTS = 1 << 18
_REFRESH_STEPS = 64

MAX_VOCABULARY = 1 << _ID_BITS


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, corrupted or in an unrecognized format."""


class _Predictor:
    """Predicts the next id for each context, based on its most consistent recent successor."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._table.take(contexts)
        self.ids, self.confidence = entries & _ID_MASK, entries >> _ID_BITS

    def learn(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        confidence = self.confidence + is_hit * np.int32(_HIT_REWARD + 1) - 1
        entries = np.where(
            confidence < 0,
            ids,
            np.minimum(confidence, _N_CONFIDENCE_LEVELS - 1) << _ID_BITS | self.ids,
        )
        # When lanes share a context, keep the highest-confidence entry regardless of NumPy's write order.
        self._table[self._contexts] = 0
        np.maximum.at(self._table, self._contexts, entries)


class _MixtureModel:
    """Mixture model: P(id) = w0 * frequency(id) + w1 * [id == order-1 prediction] + w2 * [id == order-2 prediction].

    Weights are learned separately for each pair of confidence levels and for whether the two predictions agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._order1 = _Predictor(vocab_size)
        self._order2 = _Predictor(_ORDER2_SLOTS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._id_counts = np.zeros(vocab_size, np.int64)
        self._outcome_counts = np.tile(
            np.array([14, 1, 1]), (2 * _N_CONFIDENCE_LEVELS**2, 1)
        )
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Recompute frequencies and weights from the counts, using integer math for cross-platform determinism."""
        smoothed = 16 * self._id_counts + 1
        frequencies = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        )
        self._frequency, self._below = frequencies.astype(np.int32), lengths_to_offsets(
            frequencies
        ).astype(np.int32)
        self._id_at: np.ndarray | None = None
        weights = (
            self._outcome_counts
            * ((1 << _WEIGHT_BITS) - 1)
            // self._outcome_counts.sum(1, keepdims=True)
        )
        self._masses = np.ascontiguousarray(weights.T[1:] << _FREQUENCY_BITS, np.int32)

    def predict(self) -> None:
        """Compute the distribution of the next id for each lane."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 40_503 + self._last * 2_654_435_761 >> 5)
            & (_ORDER2_SLOTS - 1)
        )
        self._state = (
            order1.confidence * _N_CONFIDENCE_LEVELS + order2.confidence
        ) * 2 + (order1.ids == order2.ids)
        self._mass1, self._mass2 = self._masses.take(self._state, axis=1)
        self._weight0 = (1 << _WEIGHT_BITS) - (
            self._mass1 + self._mass2 >> _FREQUENCY_BITS
        )

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``points``.

        Subtracting the probability mass of the two predictions reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._frequency), dtype=np.int32), self._frequency
            )
        order1_ids = self._order1.ids
        order2_ids = self._order2.ids
        start1 = self._weight0 * self._below.take(order1_ids) + self._mass2 * (
            order2_ids < order1_ids
        )
        start2 = self._weight0 * self._below.take(order2_ids) + self._mass1 * (
            order1_ids <= order2_ids
        )
        prediction_mass = np.minimum(np.maximum(points - start1, 0), self._mass1)
        prediction_mass += np.minimum(np.maximum(points - start2, 0), self._mass2)
        return self._id_at.take(
            ((points - prediction_mass) / self._weight0).astype(np.int64), mode="clip"
        )

    def code(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, then update the model with the ids."""
        order1 = self._order1
        order2 = self._order2
        indices = ids.astype(np.int64)
        hit1, hit2 = order1.ids == ids, order2.ids == ids
        start = self._weight0 * self._below.take(indices) + self._mass1 * (
            order1.ids < ids
        )
        start += self._mass2 * (order2.ids < ids)
        width = (
            self._weight0 * self._frequency.take(indices)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        order1.learn(ids, hit1)
        order2.learn(ids, hit2)
        self._before_last, self._last = self._last, indices
        self._recent.append((indices, self._state * 3 + hit2 + (hit1 | hit2)))
        self._n_steps += 1
        if self._n_steps % _REFRESH_STEPS == 0 or self._n_steps in (1, 4, 16):
            recent_ids, outcomes = map(np.concatenate, zip(*self._recent))
            self._id_counts += np.bincount(recent_ids, minlength=len(self._id_counts))
            self._outcome_counts += np.bincount(
                outcomes, minlength=self._outcome_counts.size
            ).reshape(-1, 3)
            self._recent = []
            self._refresh()
        return start.astype(np.uint64), width.astype(np.uint64)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids into one block. All ids must be less than ``vocab_size``."""
    if not 0 < vocab_size <= MAX_VOCABULARY or ids.max(initial=0) >= vocab_size:
        raise ValueError(
            f"ids must be below the vocabulary size {vocab_size}, which may be at most {MAX_VOCABULARY}"
        )
    n_lanes = min(max(len(ids) // _MIN_LANE_IDS, 1), _MAX_LANES)
    lanes = np.pad(ids.astype(np.int32), (0, -len(ids) % n_lanes)).reshape(n_lanes, -1)
    ids_by_step = np.ascontiguousarray(lanes.T)

    # At each step, record every lane's high word, its pending carry, and whether the word was emitted.
    shape = (len(ids_by_step) + 2, n_lanes)
    words = np.empty(shape, np.uint32)
    carries = np.zeros(shape, bool)
    is_emitted = np.ones(shape, bool)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(n_lanes, bool)
    model = _MixtureModel(vocab_size, n_lanes)
    for step, step_ids in enumerate(ids_by_step):
        model.predict()
        start, width = model.code(step_ids)
        scale = span >> _TOTAL_BITS
        start *= scale
        low += start
        span = scale * width
        carry |= low < start
        needs_renorm = span < 1 << 32
        words[step], carries[step], is_emitted[step] = low >> 32, carry, needs_renorm
        shift = needs_renorm * np.uint64(32)
        low <<= shift
        span <<= shift
        carry &= ~needs_renorm
    words[-2], words[-1], carries[-2] = low >> 32, low & 0xFFFFFFFF, carry

    stream = words.T[is_emitted.T]
    carry_indices = np.flatnonzero(carries.T[is_emitted.T])
    while len(carry_indices):
        carry_indices -= 1
        stream[carry_indices] += 1
        carry_indices = carry_indices[stream[carry_indices] == 0]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, vocab_size, len(ids), n_lanes, _checksum(ids)
    )
    body = (
        header
        + is_emitted.sum(0).astype("<u4").tobytes()
        + stream.astype("<u4").tobytes()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 token ids, verifying both checksums."""
    if not block.startswith(_MAGIC) or block[-4:] != struct.pack(
        "<I", zlib.crc32(block[:-4])
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, vocab_size, n_tokens, n_lanes, checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    payload = np.frombuffer(block[struct.calcsize(_HEADER_FORMAT) : -4], "<u4")
    stream = payload[n_lanes:].astype(np.uint64)
    read_offsets = lengths_to_offsets(payload[:n_lanes])[:-1] + 2

    ids_by_step = np.empty((-(-n_tokens // n_lanes), n_lanes), "<u4")
    value = stream[read_offsets - 2] << 32 | stream[read_offsets - 1]
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(vocab_size, n_lanes)
    for step in range(len(ids_by_step)):
        model.predict()
        scale = span >> _TOTAL_BITS
        ids_by_step[step] = step_ids = model.id_at((value // scale).astype(np.int32))
        start, width = model.code(step_ids)
        value -= scale * start
        span = scale * width
        renorm_lanes = np.flatnonzero(span < 1 << 32)
        word_offsets = read_offsets.take(renorm_lanes)
        value[renorm_lanes] = value.take(renorm_lanes) << 32 | stream.take(
            word_offsets, mode="clip"
        )
        span[renorm_lanes] = span.take(renorm_lanes) << 32
        read_offsets[renorm_lanes] = word_offsets + 1

    ids = ids_by_step.T.ravel()[:n_tokens]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
