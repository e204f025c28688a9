"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

BASES = tuple(np.random.default_rng(5).integers(1, 2**63, size=3).tolist())  # made odd below
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base and of its inverse, modulo 2^64."""
    if which not in _powers or len(_powers[which][0]) < n:
        base = 2 * BASES[which] + 1 & 2**64 - 1
        steps = [np.full(max(n, 1 << 16), b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        _powers[which] = np.cumprod(steps[0]), np.cumprod(steps[1])
    up, down = _powers[which]
    return up[:n], down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (parted by ASCII white space) in a row, and how many words each text has."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data), 0)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up)])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    ends_of_texts = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, ends_of_texts + 1), prepend=0)


def run_hashes(hashes: np.ndarray, length: int, which: int = 1) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring word hashes; ``which`` (1 or 2) picks one of two independent ones."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    up, down = powers(len(hashes), which)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
    return mix((sums[length:] - sums[:n]) * down[:n]).view(np.int64)
