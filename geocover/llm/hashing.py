"""Word and n-gram hashes of whole texts, computed on Arrow buffers without making Python strings.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``; in UTF-8 these bytes never
occur inside another character.  Each word gets a polynomial hash of its bytes modulo 2**64, scrambled by
a bijection; an n-gram's hash is a polynomial of its words' hashes.  Different sequences share a 64-bit
hash with a chance of about 2**-64 per pair; callers that must not confuse two sequences compare two
hashes made with different ``base`` values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 15  # a block's arrays fit into a core's cache
_WORD_BASE = 0x9E3779B97F4A7C15
GRAM_BASE = 0xD1342543DE82EF95
OTHER_BASE = 0xAF251AF3B0F025B5

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, kept between calls up to one block's length."""
    have = _TABLES.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = (_powers(base, size), _powers(pow(base, -1, 1 << 64), size))
        if size <= 4 * BLOCK_BYTES:
            _TABLES[base] = have
    return have


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the whole result."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's end offset in them (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends[1:] - ends[0]


class Words:
    """All words of a column of texts: hash, byte span and the first word index of every text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.raw, self.ends = text_bytes(texts)
        raw, n = self.raw, len(self.raw)
        space = _IS_SPACE[raw]
        # A word also ends where its text ends, so mark the first byte of every text as a possible start.
        first = np.zeros(n + 1, dtype=bool)
        first[0] = True
        first[self.ends] = True
        before = np.ones(n, dtype=bool)
        before[1:] = space[:-1]
        self.start = np.flatnonzero(~space & (before | first[:n]))
        after = np.ones(n, dtype=bool)
        after[:-1] = space[1:]
        self.stop = np.flatnonzero(~space & (after | first[1:])) + 1
        self.offsets = np.concatenate([[0], np.searchsorted(self.start, self.ends, side="left")]).astype(np.int64)
        self.hashes = np.empty(len(self.start), dtype=np.uint64)
        at = 0
        while at < len(self.start):
            begin = self.start[at]
            upto = max(at + 1, int(np.searchsorted(self.stop, begin + BLOCK_BYTES, side="right")))
            piece = raw[begin:self.stop[upto - 1]]
            piece = (_LOWER[piece] if lower else piece).astype(np.uint64)
            power, inverse = _power_table(_WORD_BASE, len(piece))
            piece += np.uint64(1)
            piece *= power[:len(piece)]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)])
            a, b = self.start[at:upto] - begin, self.stop[at:upto] - begin
            self.hashes[at:upto] = scramble((total[b] - total[a]) * inverse[a])
            at = upto

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def gram_hashes(words: np.ndarray, n: int, base: int = GRAM_BASE) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words of one sequence (none if it is shorter)."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(base)
        out += words[k:k + size]
    return scramble(out)


def gram_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Word indices at which a run of ``n`` words lies inside one text, for ``Words.offsets``."""
    total = int(offsets[-1]) if len(offsets) else 0
    inside = np.ones(max(0, total - n + 1), dtype=bool)
    for k in range(1, n):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return np.flatnonzero(inside)


def small_parts(column: pa.Array, limit: int = 8 << 20) -> list[pa.Array]:
    """The column cut into runs of rows with at most ``limit`` bytes of text each, or one longer row."""
    _, ends = text_bytes(column)
    parts, at = [], 0
    while at < len(column):
        begin = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, begin + limit, side="right")))
        parts.append(column.slice(at, upto - at))
        at = upto
    return parts
