"""Vectorised word splitting for batches of texts, with words stored as spans of a shared buffer.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from kerbwatch.llm.kernels.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

MAX_PACKED_LENGTH = 23

_PACKED_BYTES = MAX_PACKED_LENGTH + 1
# Row n is a bitmask that selects the first n bytes of three 64-bit integers.
_PREFIX_MASKS = (np.tri(_PACKED_BYTES, k=-1, dtype=np.uint8) * np.uint8(255)).view(
    "<u8"
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``buffer``. Spans ``bounds[i]:bounds[i + 1]`` belong to text i."""

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the spans at ``indices``."""
        buffer = self.buffer
        starts = self.starts[indices]
        ends = self.ends[indices]
        return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def to_arrow(self) -> pa.Array:
        """Return the bytes of all spans as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.buffer))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.buffer)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def packed(self, selection: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Pack each span into three uint64s; return the keys and the indices of truncated spans."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        packed_lengths = np.minimum(lengths, MAX_PACKED_LENGTH)
        num_windows = len(self.buffer) - MAX_PACKED_LENGTH
        windows = np.ndarray(num_windows, f"V{_PACKED_BYTES}", self.buffer, strides=1)
        keys = windows[starts].view("<u8").reshape(-1, 3)
        keys &= _PREFIX_MASKS.take(packed_lengths, axis=0)
        keys.view(np.uint8)[:, -1] = packed_lengths
        return keys, np.flatnonzero(lengths > MAX_PACKED_LENGTH)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full content."""
        keys, overlong = self.packed()
        hashes = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
        digests = map(xxhash.xxh64_intdigest, self.take(overlong))
        hashes[overlong] = np.fromiter(digests, np.uint64, len(overlong))
        return hashes


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ASCII characters ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def compute_text_offsets(texts: list[bytes]) -> np.ndarray:
    """Return each text's start offset in the :func:`split_words` buffer, plus a trailing offset."""
    return lengths_to_offsets([len(text) + 1 for text in texts]) + 1


def split_words(texts: list[bytes]) -> Spans:
    """Split UTF-8 ``texts`` into word spans on ASCII whitespace."""
    buffer = b" ".join([b"", *texts, b" " * _PACKED_BYTES])
    data = np.frombuffer(buffer, np.uint8)
    is_whitespace = (data == ord(" ")) | in_range(data, "\t", "\r")
    transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = transitions[0::2] + 1
    ends = transitions[1::2] + 1
    return Spans(
        buffer, starts, ends, np.searchsorted(starts, compute_text_offsets(texts))
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, in about ``log2(width)`` passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes
