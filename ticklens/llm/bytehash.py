"""Vectorised word hashing over UTF-8 texts with numpy.

A text is handled as one byte array. ``H[i] = sum(T[b_j] * P**j for j < i)``
modulo 2**64 gives the hash of any byte range from two entries of ``H``, so a
text of a hundred thousand words costs a few array operations and no loop.
All arithmetic wraps modulo 2**64; ``P`` is odd, hence invertible there.
"""

from __future__ import annotations

import numpy as np

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
SHINGLE_WORDS = 5


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A 64-bit value per byte; upper-case ASCII letters share their lower-case value."""
    table = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    table[65:91] = table[97:123]
    return table


_VALUES = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NOT_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``P**i`` and ``P**-i`` for ``i <= n``, grown on demand and kept by the worker."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, base in (("up", _P), ("down", _P_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def word_hashes(text: str | None, bare: bool = False) -> np.ndarray:
    """Hashes of a text's words in order, with A-Z lower-cased.

    Words are split at ASCII white space or, if ``bare``, at every ASCII
    character that is neither a letter nor a digit.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    edge = np.diff(np.concatenate(([True], (_NOT_WORD if bare else _SPACE)[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _power_tables(len(data))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=prefix[1:])
    return mix64((prefix[ends] - prefix[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, sorted.

    A shorter text counts as one run; a text without words has none.
    """
    if not len(words):
        return words
    if len(words) < width:
        width = len(words)
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix64(runs ^ words[k:len(words) - width + 1 + k])
    return np.unique(runs)


def trigram_counts(texts: list[str | None], dims: int, letters_only: bool = False) -> np.ndarray:
    """Counts of each text's byte trigrams, hashed into ``dims`` columns (a power of two).

    With ``letters_only``, texts are lower-cased and runs of ASCII characters
    other than letters count as one space; otherwise case and marks stay.
    """
    out = np.zeros((len(texts), dims), np.float32)
    for row, text in enumerate(texts):
        if not text:
            continue
        if letters_only:
            data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
        else:
            data = text.encode("utf-8", "replace")
        code = np.frombuffer(data, np.uint8).astype(np.uint32)
        if len(code) >= 3:
            code = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out[row] = np.bincount(code >> np.uint32(32 - dims.bit_length() + 1), minlength=dims)
    return out


_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
