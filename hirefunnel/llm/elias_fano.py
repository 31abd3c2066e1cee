"""Elias-Fano encoding of a non-decreasing sequence of unsigned 64-bit integers, with random access.

For n values up to u, the low log2(u / n) bits of each value are bit-packed. The remaining high part of the i-th value
sets bit `high + i` in a bit vector of fewer than 3n bits, so it can be recovered from the position of the i-th set bit
(*select*). The position of every 256th set bit is stored, so select only scans a short range. The encoding uses about
2 + log2(u / n) bits per value. See Vigna, "Quasi-succinct indices" (2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_SIZE = 256
_HEADER = struct.Struct("<IBI")
_SAMPLE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Binary layout: count, low bit width, high vector byte size, lows, highs, select samples."""

    count: int
    low_width: int
    lows: bytes
    highs: bytes
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values, count = np.asarray(values, np.uint64), len(values)
        if count >= 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError("Expected fewer than 2^30 values that never decrease")
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        all_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(count, 64)
        positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(positions[-1] + 1 if count else 0, bool)
        high_bits[positions] = True
        samples = positions[::_BLOCK_SIZE].astype(_SAMPLE_DTYPE)
        return cls(
            count,
            low_width,
            _pack_bits(all_bits[:, :low_width]),
            _pack_bits(high_bits),
            samples,
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        count, low_width, num_high_bytes = _HEADER.unpack(stream.read(_HEADER.size))
        lows = stream.read(-(-count * low_width // 8))
        highs = stream.read(num_high_bytes)
        samples = np.frombuffer(
            stream.read(-(-count // _BLOCK_SIZE) * _SAMPLE_DTYPE.itemsize),
            _SAMPLE_DTYPE,
        )
        return cls(count, low_width, lows, highs, samples)

    def __bytes__(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.highs))
        return header + self.lows + self.highs + self.samples.tobytes()

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at positions [`start`, `stop`) without decoding the rest of the sequence."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"Positions {start} to {stop} are not within {self.count} values"
            )
        if start == stop:
            return np.empty(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bits(
            self.lows, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        lows = low_bits.astype(np.uint64) @ (
            np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        )
        return highs << np.uint64(self.low_width) | lows

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions in the high vector of the set bits with ranks in [`start`, `stop`)."""
        start_block = start // _BLOCK_SIZE
        stop_block = -(-stop // _BLOCK_SIZE)
        start_bit = int(self.samples[start_block])
        stop_bit = (
            int(self.samples[stop_block])
            if stop_block < len(self.samples)
            else 8 * len(self.highs)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, stop_bit))[
                start - start_block * _BLOCK_SIZE : stop - start_block * _BLOCK_SIZE
            ]
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack_bits(packed: bytes, start_bit: int, stop_bit: int) -> np.ndarray:
    byte_slice = np.frombuffer(packed[start_bit // 8 : -(-stop_bit // 8)], np.uint8)
    return np.unpackbits(byte_slice, bitorder="little")[
        start_bit % 8 : start_bit % 8 + stop_bit - start_bit
    ]
