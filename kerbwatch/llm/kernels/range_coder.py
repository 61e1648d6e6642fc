"""An adaptive, context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder and all lanes
share one model, so each iteration codes one id per lane with vectorised operations. The model is
reset for every block and uses only integer arithmetic, so decoding is platform-independent.

Block layout, in little-endian 32-bit words: the magic number ``CMR1``, the alphabet size, the id
count, the CRC-32 of the ids in that word format, the payload, and the CRC-32 of all prior bytes.
"""

import struct
import zlib

import numpy as np

from kerbwatch.llm.kernels.arrays import lengths_to_offsets

MAX_ALPHABET_SIZE = 1 << 19

_MAGIC = b"CMR1"
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")

_IDS_PER_LANE = 512
_WORD_BITS = 32
_MIN_RANGE = 1 << 30

_ORDER0_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _ORDER0_BITS + _WEIGHT_BITS
_ORDER2_SLOTS = 1 << 18
_CONFIDENCE_BITS = 5
_CONFIDENCE_GAIN = 8
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_FREQUENCY_UPDATE_INTERVAL = 128
_WEIGHT_UPDATE_INTERVAL = 16


class CorruptBlock(ValueError):
    """A block's bytes, or the ids decoded from them, do not match their checksum."""


def encode_block(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress ``ids``, which must all be in ``[0, alphabet_size)``."""
    if (
        not 0 < alphabet_size <= MAX_ALPHABET_SIZE
        or ((ids < 0) | (ids >= alphabet_size)).any()
    ):
        raise ValueError(f"ids must lie in an alphabet of at most {MAX_ALPHABET_SIZE}")
    lanes, steps = _compute_lane_shape(len(ids))
    grid = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps).T.copy()
    model = _MixtureModel(alphabet_size, lanes)
    width = np.full(lanes, 1 << _WORD_BITS)
    updates = []
    for row in grid:
        model.predict()
        start, size = model.observe(row.astype(np.int64))
        scale = width >> _TOTAL_BITS
        width = scale * size
        updates.append((scale * start, _renormalise(width)))

    # Accumulate the lower-bound increments in reverse so that all carries propagate in one pass.
    low, words = np.zeros(lanes, np.int64), []
    for increment, rescaled in reversed(updates):
        words.append(low[rescaled].astype("<u4"))
        low[rescaled] >>= _WORD_BITS
        low += increment
    words.append(low.astype("<u4"))
    header = _HEADER.pack(
        _MAGIC, alphabet_size, len(ids), zlib.crc32(ids.astype("<u4"))
    )
    body = header + np.concatenate(words[::-1]).tobytes()
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block and return its ids as little-endian unsigned 32-bit integers."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(_MAGIC) or _TRAILER.pack(zlib.crc32(body)) != trailer:
        raise CorruptBlock("the block's bytes do not match their checksum")
    _, alphabet_size, num_ids, checksum = _HEADER.unpack_from(body)
    lanes, steps = _compute_lane_shape(num_ids)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size)
    model = _MixtureModel(alphabet_size, lanes)
    width = np.full(lanes, 1 << _WORD_BITS)
    code = words[:lanes].astype(np.int64)
    offset = lanes
    grid = np.empty((steps, lanes), "<u4")
    for step in range(steps):
        model.predict()
        scale = width >> _TOTAL_BITS
        grid[step] = row = model.find(code // scale)
        start, size = model.observe(row)
        code -= scale * start
        width = scale * size
        rescaled = _renormalise(width)
        code[rescaled] = (
            code[rescaled] << _WORD_BITS | words[offset : offset + len(rescaled)]
        )
        offset += len(rescaled)
    ids = grid.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return lanes, -(-num_ids // lanes)


def _renormalise(width: np.ndarray) -> np.ndarray:
    """Left-shift ranges below ``_MIN_RANGE`` by one word in place and return their lane indices."""
    narrow_lanes = (width < _MIN_RANGE).nonzero()[0]
    width[narrow_lanes] <<= _WORD_BITS
    return narrow_lanes


class _FrequencyModel:
    """Order-0 model: smoothed id frequencies, scaled to sum to at most ``2 ** _ORDER0_BITS``."""

    def __init__(self, alphabet_size: int) -> None:
        self._counts = np.zeros(alphabet_size, np.int64)
        self.recount(np.zeros(0, np.int64))

    def recount(self, ids: np.ndarray) -> None:
        self._counts += np.bincount(ids, minlength=len(self._counts))
        smoothed = 32 * self._counts + 1
        sizes = 1 + smoothed * ((1 << _ORDER0_BITS) - len(smoothed)) // smoothed.sum()
        self.sizes, self.starts = sizes.astype(np.int32), lengths_to_offsets(
            sizes
        ).astype(np.int32)
        self._holders = None

    def holders(self, points: np.ndarray) -> np.ndarray:
        if self._holders is None:
            ids = np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes)))
            self._holders = np.repeat(ids, self.sizes)
        return self._holders.take(points).astype(np.int64)


class _ContextModel:
    """Order-1 or order-2 model: a predicted next id and a confidence counter for each context.

    A hit raises the confidence, a miss lowers it, and a miss at zero confidence replaces the id.
    """

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._entries = self._table.take(contexts)
        self.guess = self._entries >> _CONFIDENCE_BITS
        self.confidence = self._entries & _MAX_CONFIDENCE

    def observe(self, ids: np.ndarray) -> np.ndarray:
        hits = self.guess == ids
        gain = hits * np.minimum(_CONFIDENCE_GAIN, _MAX_CONFIDENCE - self.confidence)
        decayed = self._entries - 1
        replacement = (self.confidence == 0) * ((ids << _CONFIDENCE_BITS) - decayed)
        # When several lanes share a context, the last write wins.
        self._table[self._contexts] = decayed + replacement + gain
        return hits


class _MixtureModel:
    """A weighted mixture of the order-0, order-1 and order-2 predictions.

    Weights are selected by the two context models' quantised confidences and by whether their
    predictions agree. Each set of weights is learnt by online expectation-maximisation.
    """

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        self._order0 = _FrequencyModel(alphabet_size)
        self._order1 = _ContextModel(alphabet_size)
        self._order2 = _ContextModel(_ORDER2_SLOTS)
        self._last = self._before_last = np.zeros(lanes, np.int64)
        self._uncounted, self._steps = [], 0
        self._credit = np.tile(
            [[6 << _WEIGHT_BITS], [1 << _WEIGHT_BITS], [1 << _WEIGHT_BITS]], 128
        )
        self._set_weights()

    def predict(self) -> None:
        """Compute the distribution of the next id for each lane."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict((self._before_last * 162_013 + self._last) & (_ORDER2_SLOTS - 1))
        confidences = (order1.confidence >> 2) << 4 | (order2.confidence >> 2) << 1
        self._state = (confidences | (order1.guess == order2.guess)).astype(np.int64)
        self._mass1, self._mass2 = (masses.take(self._state) for masses in self._masses)
        self._weight0 = ((1 << _TOTAL_BITS) - self._mass1 - self._mass2) >> _ORDER0_BITS

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``points``."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        points = points.astype(np.int32)
        # Each prediction adds a point mass at the start of its id's interval. Subtracting these
        # masses leaves the order-0 distribution.
        mass1_start = self._start0(pred1) + self._mass2 * (pred2 < pred1)
        mass2_start = self._start0(pred2) + self._mass1 * (pred1 <= pred2)
        mass1_below = np.minimum(np.maximum(points - mass1_start, 0), self._mass1)
        mass2_below = np.minimum(np.maximum(points - mass2_start, 0), self._mass2)
        return self._order0.holders(
            (points - mass1_below - mass2_below) // self._weight0
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return their pre-update interval starts and sizes."""
        ids_int32 = ids.astype(np.int32)
        start = (
            self._start0(ids)
            + self._mass1 * (self._order1.guess < ids_int32)
            + self._mass2 * (self._order2.guess < ids_int32)
        )
        contributions = (
            self._weight0 * self._order0.sizes.take(ids),
            self._mass1 * self._order1.observe(ids_int32),
            self._mass2 * self._order2.observe(ids_int32),
        )
        size = contributions[0] + contributions[1] + contributions[2]

        self._before_last, self._last = self._last, ids
        self._uncounted.append(ids)
        self._steps += 1
        if self._is_due(_WEIGHT_UPDATE_INTERVAL):
            self._reweigh(contributions, size)
        if self._is_due(_FREQUENCY_UPDATE_INTERVAL):
            self._order0.recount(np.concatenate(self._uncounted))
            self._uncounted.clear()
        return start, size

    def _start0(self, ids: np.ndarray) -> np.ndarray:
        return self._weight0 * self._order0.starts.take(ids)

    def _is_due(self, period: int) -> bool:
        return self._steps % period == 0 or self._steps.bit_count() == 1

    def _reweigh(self, contributions: tuple[np.ndarray, ...], size: np.ndarray) -> None:
        self._credit -= self._credit >> 3
        for soft_counts, mass in zip(self._credit, contributions):
            np.add.at(
                soft_counts,
                self._state,
                (mass.astype(np.int64) << _WEIGHT_BITS) // size,
            )
        self._set_weights()

    def _set_weights(self) -> None:
        weights = 1 + self._credit[1:] * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(
            axis=0
        )
        self._masses = (weights << _ORDER0_BITS).astype(np.int32)
