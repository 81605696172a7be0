"""Elias-Fano encoding of a non-decreasing sequence; see Vigna, "Quasi-succinct indices" (2013).

Each of n values up to u is split into low and high bits. The low log2(u / n) bits are stored
verbatim. For the high part h, the value at index i sets bit h + i of a bit vector. This takes about
2 + log2(u / n) bits per value. Value i is decoded by selecting the i-th set bit, starting the scan
from the sampled position of every 256th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SAMPLE_STEP = 256
# Value count, bit width of the low parts, and bit vector size in bytes.
_HEADER = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of fewer than a billion uint64 values, in little-endian bit order."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence."""
        values = values.astype("<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_width = max(mean_gap.bit_length() - 1, 0)
        low_bits = _unpack(values.view(np.uint8)).reshape(-1, 64)[:, :low_width]
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high_bits = np.zeros(set_bits.max(initial=0) + 1, np.uint8)
        high_bits[set_bits] = 1
        samples = set_bits[::SAMPLE_STEP].astype("<u4")
        return cls(len(values), low_width, _pack(low_bits), _pack(high_bits), samples)

    @classmethod
    def read(cls, source: BinaryIO) -> EliasFano:
        """Deserialize a sequence written by ``to_bytes`` from a binary stream."""
        count, low_width, high_bytes = struct.unpack(
            _HEADER, source.read(struct.calcsize(_HEADER))
        )
        low = np.frombuffer(source.read(-(-count * low_width // 8)), np.uint8)
        high = np.frombuffer(source.read(high_bytes), np.uint8)
        samples = np.frombuffer(source.read(4 * -(-count // SAMPLE_STEP)), "<u4")
        return cls(count, low_width, low, high, samples)

    def to_bytes(self) -> bytes:
        """Serialize the header, the low parts, the bit vector and the select samples."""
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)`` without decoding the rest."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"values {start} to {stop} of {self.count}")
        if start == stop:
            return np.empty(0, np.uint64)
        sample, offset = divmod(start, SAMPLE_STEP)
        next_sample = -(-stop // SAMPLE_STEP)
        start_bit = int(self.samples[sample])
        stop_bit = (
            self.samples[next_sample]
            if next_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.high, start_bit, int(stop_bit)))[
                offset:
            ][: stop - start]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64)

        width = self.low_width
        low_bits = np.zeros((stop - start, 64), np.uint8)
        low_bits[:, :width] = _unpack_bit_range(
            self.low, start * width, stop * width
        ).reshape(len(high), width)
        return high << np.uint64(width) | _pack(low_bits).view("<u8")


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return _unpack(packed[start // 8 : -(-stop // 8)])[start % 8 :][: stop - start]


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")
