"""Compact byte strings for sorted hashes and positions, to keep shuffles small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def squeeze(values: np.ndarray) -> bytes:
    """Non-negative numbers as compressed byte planes, which costs little where most are small."""
    if not len(values):
        return b""
    values = values.astype(np.uint64)
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return len(values).to_bytes(7, "little") + bytes([width]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    if not len(data):
        return np.zeros(0, np.uint64)
    count, width = int.from_bytes(data[:7], "little"), data[7]
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=count * width, codec="zstd"), np.uint8)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = planes.reshape(width, count).T
    return values.view(np.uint64).ravel()


def pack(values: np.ndarray) -> bytes:
    """Sorted non-negative numbers as their differences, close to the entropy of random ones."""
    return squeeze(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data), dtype=np.uint64)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Which of ``shards`` equal ranges of 64-bit numbers each hash lies in; rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)

