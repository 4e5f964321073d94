"""Hashed word shingles of whole texts, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words are runs of letters, digits and non-ASCII characters, after lower-casing.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)] = True
_IN_WORD[128:] = True
_TOKEN_KIND = np.where(np.arange(256) <= 32, 0, 2).astype(np.int8)
_TOKEN_KIND[_IN_WORD] = 1
_TOKEN_KIND[ord("A") : ord("Z") + 1] = 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def counted(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For [2, 0, 3]: which entry, [0, 0, 2, 2, 2], and which time, [0, 1, 0, 1, 2]."""
    which = np.repeat(np.arange(len(times)), times)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0 .. base ** (length - 1) modulo 2 ** 64; tables up to a million entries are kept."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, 1 << 14), base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if length <= 1 << 20:
            _powers[base] = table
    return table[:length]


def hashed_runs(parts: list[bytes], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of bytes of one kind, as ``kinds`` has it for each byte (0: no part of any), and the number of each run's text.

    Hashes are differences of one prefix sum of a polynomial over the bytes.
    """
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    kind = np.zeros(len(data) + 2, np.int8)
    kind[1:-1] = kinds[data]
    edges = np.flatnonzero(np.diff(kind))
    runs = np.flatnonzero(kind[edges + 1])
    starts, ends = edges[runs], edges[runs + 1] if len(runs) else edges[:0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(a 64-bit hash for each word of all ``texts``, the number of its text)."""
    return hashed_runs([text.lower().encode("utf-8", "replace") for text in texts], _IN_WORD.astype(np.int8))


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``word_hashes``, but case counts, and runs of punctuation are tokens too."""
    return hashed_runs([text.encode("utf-8", "replace") for text in texts], _TOKEN_KIND)


def _runs(hashes: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for i in range(words):
        total = total * np.uint64(_BASE) + hashes[starts + i]
    return mix(total)


def shingles(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all runs of ``words`` words, distinct and sorted within each text; bounds of each text's part).

    A text with fewer words is one shingle, one without words has none.
    """
    hashes, text = word_hashes(texts)
    begin = np.searchsorted(text, np.arange(len(texts) + 1))
    counts = np.diff(begin)
    starts = np.flatnonzero(text[: len(text) - words + 1] == text[words - 1 :]) if len(text) >= words else np.zeros(0, np.int64)
    found, owner = [_runs(hashes, starts, words)], [text[starts]]
    for size in range(1, words):
        short = np.flatnonzero(counts == size)
        found.append(_runs(hashes, begin[short], size))
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(len(texts) + 1))


def in_chunks(texts: list[str], characters: int = 1 << 18, most: int = 512) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about so many characters and at most so many texts; a longer text comes alone."""
    chunk: list[str] = []
    held = 0
    for text in texts:
        if chunk and (held + len(text) > characters or len(chunk) == most):
            yield chunk
            chunk, held = [], 0
        chunk.append(text)
        held += len(text)
    if chunk:
        yield chunk
