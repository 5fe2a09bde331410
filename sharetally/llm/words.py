"""Word positions and hashes of many texts at once, by array operations."""

from __future__ import annotations

import hashlib

import numpy as np

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  # ASCII signs; other bytes belong to letters
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 40


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits, one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def find_words(data: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than those ``between`` marks
    (by default ASCII white space)."""
    edges = np.diff(np.concatenate(([True], between[data], [True])).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _FACTOR
    active = np.arange(len(starts))
    for i in range(_LONG_WORD):
        active = active[lengths[active] > i]
        if not len(active):
            break
        hashes[active] = hashes[active] * _FACTOR + _BYTE[_LOWER[data[starts[active] + i]]]
    for word in np.flatnonzero(lengths > _LONG_WORD):  # few: hash these whole
        whole = data[starts[word]:ends[word]].tobytes().lower()
        hashes[word] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest())
    return mix(hashes)
