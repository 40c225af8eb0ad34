"""Words and word shingles of text columns as 64-bit hashes, computed on whole Arrow batches.

A batch's texts lie in one UTF-8 buffer. The functions here find its words and hash them with numpy over
that buffer, so no Python object is made per word. Work proceeds in windows of fixed size, so a very
long text costs eight bytes per word and not a multiple of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, WINDOW), _powers(_INVERSE, WINDOW)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


#: Stands for every separator; UTF-8 has no such byte.
_SEPARATOR = 255


def byte_classes(separators: bytes) -> np.ndarray:
    """A table from byte to byte: A-Z to lower case, ``separators`` to one value that no text has, every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = _SEPARATOR
    return table


#: Words end at white space only.
SPACED = byte_classes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def pieces(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Start and number of texts for parts of about ``size`` bytes, so that a batch of long texts isn't worked on at once."""
    _, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to - at
        at = to


def by_pieces(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """``function`` of all texts, part by part."""
    return pa.concat_arrays([function(texts.slice(at, n)) for at, n in pieces(texts)] or [function(texts)])


def hashed_words(
    texts: pa.Array, classes: np.ndarray = SPACED, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    With ``stem``, only the first ``stem`` bytes of each word count.
    """
    data, offsets = text_buffer(texts)
    hashes, starts, _ = hashed_spans(data, offsets, classes, stem)
    return hashes, np.searchsorted(starts, offsets)


def hashed_spans(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACED, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that ``offsets`` bounds in ``data``, and where each word begins and ends there."""
    hashes, starts, ends = [], [], []
    at, end, size = (int(offsets[0]), int(offsets[-1]), WINDOW) if len(offsets) > 1 else (0, 0, WINDOW)
    while at < end:
        stop = min(at + size, end)
        piece = classes[data[at:stop]]
        edge = np.zeros(len(piece) + 1, bool)  # where a text begins or ends
        edge[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop, "right")] - at] = True
        inside = np.concatenate([[False], piece != _SEPARATOR, [False]])
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        if stop < end and inside[-2] and not edge[-1]:  # the last word may go on
            stop = at + int(first[-1])
            first, last = first[:-1], last[:-1]
            if stop == at:
                size *= 2
                continue
        if stem:
            last = np.minimum(last, first + stem)
        up, down = (_UP, _DOWN) if size == WINDOW else (_powers(_BASE, size), _powers(_INVERSE, size))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * up[: len(piece)], out=total[1:])
        hashes.append((total[last] - total[first]) * down[first])
        starts.append(first + at)
        ends.append(last + at)
        at, size = stop, WINDOW
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(starts), np.concatenate(ends)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, and their bounds by text.

    A text of fewer words has its whole word sequence as the one shingle; a text without words has none.
    """
    rolling = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        rolling = rolling * np.uint64(_BASE) + hashes[k : k + len(rolling)]
    rolling = mix(rolling)
    sets, sizes = [], np.zeros(len(bounds), np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a >= width:
            own = rolling[a : b - width + 1].copy()
            own.sort()
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            whole = b - a
            for h in hashes[a:b].tolist():
                whole = (whole * _BASE + h) & _MASK
            own = mix(np.array([whole], np.uint64))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)
