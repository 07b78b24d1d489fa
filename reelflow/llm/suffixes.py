"""Blockwise suffix sorting that finds equal strings of a fixed length.

The suffixes to compare come in buckets: all those whose first ``length``
bytes have the same anchor gram. One run of buckets is sorted at a time, so
memory follows the block, not the corpus. Ties as long as these strings are
not settled byte by byte but by ranks of cover samples, computed beforehand:
every ``WORD`` bytes from the anchor there is a sample, ranked by its next
words through prefix doubling. Two suffixes that can be equal are equally far
from their anchors, hence the samples after them are at the same offset in
both, which is all that a difference cover has to ensure.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows by ``keys``, the first one weighing most."""
    order = np.lexsort(keys[::-1])
    change = np.zeros(len(order), np.int64)
    for key in keys:
        ordered = key[order]
        change[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = change.cumsum()
    return ranks


def repeated_starts(bucket: np.ndarray, snippets: list[bytes], lead: np.ndarray, count: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """(snippet, start) of every string that occurs at least twice.

    ``snippets[i]`` belongs to ``bucket[i]``, has its anchor ``lead[i]`` bytes
    from its start, and its first ``count[i]`` positions start strings of
    ``length`` bytes, a multiple of 8 and at least 16.
    """
    if not snippets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.fromiter(map(len, snippets), np.int64, len(snippets))
    begin = np.concatenate([[0], sizes.cumsum()[:-1]])
    data = np.frombuffer(b"".join(snippets) + bytes(2 * WORD), np.uint8)
    words = np.zeros(len(data) - WORD, np.uint64)
    for i in range(WORD):
        words = words << np.uint64(8) | data[i:len(words) + i]

    # ranks of the samples by their next 1, 2, 4 ... words; `slot` finds the sample at a text position
    first = begin + lead % WORD
    samples = (sizes - lead % WORD) // WORD
    owner = np.repeat(np.arange(len(snippets)), samples)
    within = np.arange(len(owner)) - np.repeat(samples.cumsum() - samples, samples)
    position = first[owner] + within * WORD
    slot = np.full(len(data), len(owner))
    slot[position] = np.arange(len(owner))
    rank = np.append(_rank(words[position]), -1)
    span, inner = 1, length // WORD - 1
    while 2 * span <= inner:
        follower = rank[np.minimum(np.arange(len(rank)) + span, len(rank) - 1)]
        rank = np.append(_rank(rank[:-1], follower[:-1]), -1)
        span *= 2

    snippet = np.repeat(np.arange(len(snippets)), count)
    start = np.arange(len(snippet)) - np.repeat(count.cumsum() - count, count)
    at = begin[snippet] + start
    ahead = lead[snippet] - start
    gap = ahead % WORD
    # the bytes before the first sample and after the last whole word make up one word
    head = ~np.uint64(0) << (np.uint64(8) * (WORD - gap).astype(np.uint64) % np.uint64(64))
    head[gap == 0] = 0
    edges = (words[at] & head) | (words[at + inner * WORD] & ~head)
    keys = (bucket[snippet], ahead, edges, rank[slot[at + gap]], rank[slot[at + gap + (inner - span) * WORD]])
    order = np.lexsort(keys[::-1])
    equal = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        ordered = key[order]
        equal &= ordered[1:] == ordered[:-1]
    twice = np.zeros(len(order), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return snippet[twice], start[twice]
