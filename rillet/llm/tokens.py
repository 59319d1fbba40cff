"""Word and shingle hashes of many texts at once, on byte arrays.

A word is a run of letters and digits; every character outside ASCII counts as
a letter. Case is folded first.
"""

from __future__ import annotations

import numpy as np

# Texts are hashed in slices of about this many bytes, which stay in the CPU's cache.
SLICE_BYTES = 1 << 19

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_powers = np.ones(1, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_of_root(n: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64; odd numbers have inverses there."""
    global _powers
    if len(_powers) < n:
        step = np.full(1 << int(n - 1).bit_length(), _ROOT, np.uint64)
        step[0] = 1
        _powers = np.multiply.accumulate(step)
    return _powers[:n]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    hashes, counts, at = [], [], 0
    while at < len(texts):
        size, end = 0, at
        while end < len(texts) and (size < SLICE_BYTES or end == at):
            size += len(texts[end])
            end += 1
        h, n = _hash_slice([t.lower().encode("utf-8", "replace") for t in texts[at:end]])
        hashes.append(h)
        counts.append(n)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _hash_slice(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = _powers_of_root(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    # A word's sum starts at its own power; bring all words to a common one.
    h = (sums[ends] - sums[starts]) * powers[len(data) - starts]
    length = ends - starts
    h = mixed(h * _inverse_of_power(len(data)) + length.astype(np.uint64))
    lines = np.cumsum([0] + [len(t) + 1 for t in texts]) + 1
    return h, np.diff(np.searchsorted(starts, lines))


def _inverse_of_power(n: int) -> np.uint64:
    return np.uint64(pow(int(_ROOT), -n, 1 << 64))


def shingles(words: np.ndarray, begins: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n = np.diff(begins)
    runs = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    out_begins = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(begins[:-1] - out_begins[:-1], runs) + np.arange(out_begins[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.repeat((n < size) & (n > 0), runs)
    end = np.repeat(begins[1:], runs)
    h = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = padded[first + k]
        if short.any():
            word = np.where(short & (first + k >= end), np.uint64(0), word)
        h = h * _ROOT + word
    return mixed(h), out_begins


def sequence_hashes(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for the word sequence of each text."""
    place = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words + mixed(place.astype(np.uint64) + _ROOT)))])
    return mixed(sums[begins[1:]] - sums[begins[:-1]])
