"""Hashes of the words of many texts at once, with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, taken from the texts' UTF-8 form.  A word's hash is
a polynomial in its bytes modulo 2**64, read off a running sum, so a whole
Arrow batch is hashed with a few array operations and no Python loop over
words.  The same trick gives the hashes of all runs of k words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space, for use inside a set of a
#: regular expression.
WHITE_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Bytes hashed per step; bounds the temporary arrays.
PIECE = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    size = 1 << max(n, 2 * PIECE).bit_length()
    if size not in _cache:
        if size > 8 * PIECE:  # an exceptional text: not worth keeping
            return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        _cache[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _cache[size]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _pieces(data: np.ndarray, cuts: np.ndarray):
    """Bounds of pieces of about PIECE bytes that split no word."""
    begin = 0
    while begin < len(data):
        end = begin + PIECE
        while end < len(data):
            near = np.flatnonzero(is_space(data[end : end + PIECE]))
            cut = cuts[np.searchsorted(cuts, end)]
            end = min(end + int(near[0]) if len(near) else end + PIECE, int(cut))
            if len(near) or end == cut:
                break
        end = min(end, len(data))
        yield begin, end
        begin = end


def is_mark(data: np.ndarray) -> np.ndarray:
    """ASCII characters that are neither letters nor digits."""
    return (data < 128) & ((data | np.uint8(32)) - np.uint8(97) >= 26) & (data - np.uint8(48) >= 10)


def word_spans(data: np.ndarray, offsets: np.ndarray, fold: bool = False, marks: bool = True):
    """Start, end and hash of every word, and where each text's words start.

    fold: A-Z count as a-z.  marks: ASCII marks belong to words; without
    them they separate words like white space.
    """
    table = _FOLDED if fold else _BYTE
    starts, ends, hashes = [], [], []
    for begin, end in _pieces(data, offsets):
        part = data[begin:end]
        n = len(part)
        power, inverse = _tables(n + 1)
        word = ~(is_space(part) if marks else is_mark(part))
        edge = np.zeros(n + 1, dtype=bool)  # a text starts here
        edge[offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, "right")] - begin] = True
        edge[0] = edge[n] = True
        first = word & edge[:n]
        first[1:] |= word[1:] & ~word[:-1]
        last = word & edge[1:]
        last[:-1] |= word[:-1] & ~word[1:]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(table[part] * power[:n], out=total[1:])
        starts.append(s + begin)
        ends.append(e + begin)
        hashes.append(mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)))
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    s = np.concatenate(starts)
    return s, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(s, offsets)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k consecutive words, by its first word."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    step = max(PIECE, 2 * k)
    for begin in range(0, n, step):
        part = words[begin : begin + step + k - 1]
        power, inverse = _tables(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * power[: len(part)], out=total[1:])
        m = len(part) - k + 1
        out[begin : begin + m] = mix((total[k:] - total[:m]) * inverse[:m])
    return out


def runs_within(starts: np.ndarray, k: int, total: int) -> np.ndarray:
    """Which runs of k words lie within one text; starts: word offsets of the texts."""
    inside = np.ones(max(0, total - k + 1), dtype=bool)
    if k > 1 and len(inside):
        ends = np.unique(starts[(starts > 0) & (starts < total)])
        at = (ends[:, None] - np.arange(1, k)[None, :]).ravel()
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def bounded_sample(df, rows: int, id_col: str):
    """About ``rows`` rows of a table, chosen by a hash of the id; all, if it has fewer."""
    share = min(1.0, rows / max(1, df.count()))
    return df if share == 1 else df.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)) < int(share * 1_000_003))
