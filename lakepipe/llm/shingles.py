"""Word shingles of a text as 64-bit numbers, computed with numpy inside a task.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased.
A word's number comes from a prefix sum over the text's bytes, so hashing
costs a few vector operations a text, not a Python call a word.  The same text gives the
same numbers in every process.
"""

from __future__ import annotations

import numpy as np

# Texts are hashed in pieces of about this many bytes, cut at white space, so
# that the working arrays stay small however long a text is.
PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**64 - 1, size=256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``length`` of each."""
    known = _powers.get("up")
    if known is None or len(known) < length:
        size = 1 << max(12, (length - 1).bit_length())
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _piece_word_hashes(piece: bytes) -> np.ndarray:
    codes = np.frombuffer(piece, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One number for each word of ``text`` in order; none for NULL or blank text."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) <= PIECE_BYTES:
        return _piece_word_hashes(data)
    out, start = [], 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        out.append(_piece_word_hashes(data[start:end]))
        start = end
    return np.concatenate(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of ``text``, sorted.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives an empty set.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.full(count, min(len(words), width), dtype=np.uint64)
    for i in range(min(len(words), width)):
        total = mix(total * np.uint64(_MULTIPLIER) + words[i:i + count])
    return np.unique(total)
