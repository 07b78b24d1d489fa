"""Content-defined cells of byte strings: where equal long strings are bound to meet.

For every string of ``length`` bytes the ``gram``-byte gram with the least hash
inside it is its anchor. Equal strings have equal anchors at the same place,
wherever they stand. Neighbouring starts mostly share an anchor and form a
cell, so a text has few cells (about one in ``(length - gram) / 2`` bytes).
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

#: Starts handled at once; it bounds the memory a text of any length takes, and keeps it in the processor's cache.
BLOCK = 1 << 16
_POSITION_BITS = 32
_BASE = 0x9E3779B97F4A7C15 | 1


class Cells(NamedTuple):
    """``text`` numbers the input text; ``start`` and ``count`` give the cell's string starts in it."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


@cache
def _constants(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd base and of its inverse modulo 2^64."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    powers = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64).repeat(size + 1, axis=1)
    powers[:, 0] = 1
    return values, *powers.cumprod(axis=1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads the hash of any span from it."""
    values, powers, _ = _constants(2 * BLOCK)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
    return mix((sums[last] - sums[first]) * _constants(2 * BLOCK)[2][first])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _block_cells(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(first start, starts, anchor position, anchor, content) in ``data``, texts that end at ``ends``."""
    sums = prefix_sums(data)
    hashes = span_hash(sums, slice(0, len(data) - gram + 1), slice(gram, None))
    place = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    anchor = low - (sliding_least((hashes & ~low) | (low - place), length - gram + 1) & low)
    inside = np.ones(len(anchor) + 1, bool)
    for end in ends[:-1]:
        inside[max(end - length + 1, 0):end] = False
    inside[-1] = False
    new = inside[:-1].copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-2]
    first = np.flatnonzero(new)
    stop = np.flatnonzero(inside[:-1] & (np.append(new[1:], True) | ~inside[1:])) + 1
    at = anchor[first].astype(np.int64)
    content = span_hash(sums, first, stop + length - 1) ^ mix((stop - first).astype(np.uint64))
    return first, stop - first, at, hashes[at], content


def find_cells(texts: list[memoryview], length: int, gram: int) -> Cells:
    """Cells of all ``texts``; texts shorter than ``length`` have none."""
    found, pieces, size = [], [], 0

    def flush() -> None:
        nonlocal pieces, size
        if pieces:
            ends = np.cumsum([len(p) for _, _, p in pieces])
            first, count, at, anchor, content = _block_cells(
                np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8), ends, length, gram)
            which = np.searchsorted(ends, first, side="right")
            shift = (np.array([o for _, o, _ in pieces]) - np.concatenate([[0], ends[:-1]]))[which]
            found.append((np.array([t for t, _, _ in pieces])[which], first + shift, count, at - first,
                          anchor.view(np.int64), content.view(np.int64)))
        pieces, size = [], 0

    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BLOCK):
            piece = text[offset:offset + BLOCK + length - 1]
            if size + len(piece) > BLOCK + length - 1:
                flush()
            pieces.append((number, offset, piece))
            size += len(piece)
    flush()
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 6
    return Cells(*columns)
