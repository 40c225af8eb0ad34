"""Document fingerprints that tell how much of two texts is the same and in the same order (order MinHash).

A text is a sequence of five-word shingles (with fewer words, the whole text is one), each numbered by how often it has occurred before. For each
coordinate of the fingerprint, a hash function of its own picks the ``PICKED`` least of them; they are put back in text order and hashed together.
Two texts agree in a coordinate if the same shingles were picked and stand in the same order, so the share of equal coordinates falls with
the number of edits, moved passages and changed numbers of repetitions included, which a MinHash of sets doesn't see (Marçais and others,
"Locality-sensitive hashing for the edit distance", 2019).

Words lie between white space, A-Z count as a-z. Null, empty and blank texts have an empty fingerprint; it equals itself and is unlike all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from skyframe.llm.word_hashes import by_pieces, hashed_words, mix

WORDS = 5
COORDINATES = 64
PICKED = 2
#: Hexadecimal digits of a coordinate.
DIGITS = 4

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_NONE = np.uint64((1 << 64) - 1)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's shingles in order, and their bounds by text."""
    n = np.diff(bounds)
    sizes = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(n)), sizes)
    at = np.arange(starts[-1]) - starts[text] + bounds[text]
    out = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        inside = at + k < bounds[text + 1]
        out[inside] = mix(out[inside] * _BASE + words[at[inside] + k])
    return out, starts


def _numbered(shingles: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each shingle's hash together with the number of its occurrences before it in the text."""
    keys = shingles ^ mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    at = np.arange(len(order))
    times = np.empty(len(order), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return mix(shingles + times * _BASE)


def coordinates(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``COORDINATES`` values for each text that has shingles."""
    begin, end = starts[:-1][np.diff(starts) > 0], starts[1:][np.diff(starts) > 0]
    out = np.empty((len(begin), COORDINATES), np.uint16)
    if not len(begin):
        return out
    numbered = _numbered(shingles, np.repeat(np.arange(len(begin)), end - begin))
    first = 0
    while first < len(begin):  # so many texts at a time that their hashes stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(end, begin[first] + 65_536, "right")))
        own, low = slice(begin[first], end[last - 1]), begin[first:last] - begin[first]
        place = np.arange(own.stop - own.start, dtype=np.uint64)
        places = np.uint64((1 << len(place).bit_length()) - 1)
        for i in range(COORDINATES):
            order = numbered[own] * _FACTORS[i]
            order &= ~places
            order |= place  # the place makes equal hashes differ and tells where the least one stands
            picked = np.empty((PICKED, len(low)), np.uint64)
            for k in range(PICKED):
                least = np.minimum.reduceat(order, low)
                picked[k] = np.where(least == _NONE, _NONE, least & places)
                order[picked[k][least != _NONE].astype(np.int64)] = _NONE
            picked.sort(axis=0)
            value = np.zeros(len(low), np.uint64)
            for at in picked:  # texts with fewer shingles end with places that stand for none
                there = at != _NONE
                value[there] = mix(value[there] * _BASE + shingles[own][at[there].astype(np.int64)])
            out[first:last, i] = value >> np.uint64(64 - 4 * DIGITS)
        first = last
    return out


def _fingerprints(texts: pa.Array) -> pa.Array:
    shingles, starts = _shingles(*hashed_words(texts))
    values = coordinates(shingles, starts)
    digits = _HEX[(values[:, :, None] >> np.arange(4 * DIGITS - 4, -1, -4, dtype=np.uint16)) & np.uint16(15)]
    bounds = np.concatenate([[0], np.cumsum((np.diff(starts) > 0) * (COORDINATES * DIGITS))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(digits))])


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: ``COORDINATES`` values of ``DIGITS`` hexadecimal digits."""
    return by_pieces(_fingerprints, texts)


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of coordinates in which two fingerprints agree, from 0 to 1."""
    both = pc.and_(pc.greater(pc.binary_length(left), 0), pc.greater(pc.binary_length(right), 0)).to_numpy(zero_copy_only=False)
    out = pc.equal(left, right).to_numpy(zero_copy_only=False).astype(np.float64)
    a, b = (np.frombuffer("".join(x.filter(pa.array(both)).to_pylist()).encode(), f"S{DIGITS}").reshape(-1, COORDINATES) for x in (left, right))
    out[both] = (a == b).mean(1)
    return pa.array(out)
