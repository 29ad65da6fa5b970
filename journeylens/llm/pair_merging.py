"""Byte-pair merging of many symbol sequences at once, and a cache of merged pieces."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

from journeylens.llm.textarrays import span_hashes

_NONE = np.int64(2**63 - 1)  # the key of a place where no pair can merge
_PLACE = np.int64(2**32 - 1)
LONG = 2048  # symbols from which a sequence is merged by itself with a heap


class PairMerger:
    """Merges the pair of lowest rank in each sequence, the leftmost of equals, until none is left.

    All sequences lie end to end in one array.  Every round takes one pair in
    each sequence, for all sequences together, so the result is that of merging
    each sequence alone.  Very long sequences would need as many rounds as they
    have symbols and use a heap in the same order instead.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.rank = np.append(rank.astype(np.int64)[order] << 32, _NONE)
        self.merged = merged.astype(np.int64)[order]
        self.by_pair: dict[int, int] = {}

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair, or that of the closing entry, which never merges."""
        keys = (left << 32) | right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The surviving symbols, and the number of them in each sequence (none is empty)."""
        symbols = symbols.astype(np.int64)
        count = len(symbols)
        ends = np.append(starts[1:], count)
        alive = np.ones(count, bool)
        after = np.arange(1, count + 1)
        after[ends - 1] = -1
        before = np.arange(-1, count - 1)
        before[starts] = -1
        pair = np.full(count, len(self.keys))
        inner = np.flatnonzero(after >= 0)
        pair[inner] = self._find(symbols[inner], symbols[inner + 1])
        key = self.rank[pair]
        key[key < _NONE] |= np.flatnonzero(key < _NONE)

        sizes = ends - starts
        for i in np.flatnonzero(sizes > LONG):
            self._merge_long(symbols, alive, int(starts[i]), int(ends[i]))
        open_ = np.flatnonzero((sizes > 1) & (sizes <= LONG))
        at, first = _places(starts[open_], sizes[open_])
        while len(open_):
            best = np.minimum.reduceat(key[at], first)
            going = best < _NONE
            here = best[going] & _PLACE
            if not len(here):
                break
            gone = after[here]
            symbols[here] = self.merged[pair[here]]
            alive[gone] = False
            key[gone] = _NONE
            follows, precedes = after[gone], before[here]
            after[here] = follows
            key[here] = _NONE
            has = follows >= 0
            before[follows[has]] = here[has]
            for a, b in ((here[has], follows[has]), (precedes[precedes >= 0], here[precedes >= 0])):
                pair[a] = self._find(symbols[a], symbols[b])
                rank = self.rank[pair[a]]
                key[a] = np.where(rank < _NONE, rank | a, _NONE)
            if 2 * len(here) < len(open_):
                open_ = open_[going]
                at, first = _places(starts[open_], sizes[open_])
        return symbols[alive], np.add.reduceat(alive, starts, dtype=np.int64) if count else np.zeros(0, np.int64)

    def _merge_long(self, symbols: np.ndarray, alive: np.ndarray, start: int, end: int) -> None:
        if not self.by_pair:
            self.by_pair = {int(k): i for i, k in enumerate(self.keys)}
        values = symbols[start:end].tolist()
        size = len(values)
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]

        def entry(a: int, b: int) -> tuple[int, int, int, int] | None:
            found = self.by_pair.get((values[a] << 32) | values[b])
            return None if found is None else (int(self.rank[found]) | a, values[a], values[b], found)

        heap = [e for i in range(size - 1) if (e := entry(i, i + 1))]
        heapq.heapify(heap)
        while heap:
            key, left, right, found = heapq.heappop(heap)
            a = key & int(_PLACE)
            b = after[a] if values[a] == left else -1
            if b < 0 or values[b] != right:
                continue  # one of the two has merged since
            values[a], values[b] = int(self.merged[found]), -1
            c = after[a] = after[b]
            if c >= 0:
                before[c] = a
            for x, y in ((a, c), (before[a], a)):
                if x >= 0 and y >= 0 and (e := entry(x, y)):
                    heapq.heappush(heap, e)
        symbols[start:end] = values
        alive[start:end] = np.array(values) >= 0


def _places(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts - first, sizes) + np.arange(int(sizes.sum())), first


def look_up(
    text: bytes,
    starts: np.ndarray,
    known: dict[bytes, int],
    learn: Callable[[list[bytes]], list[int]],
    forget: Callable[[], None],
    limit: int,
) -> np.ndarray:
    """The number kept for each piece of ``text``; ``learn`` gives those of pieces not seen before.

    Pieces begin at ``starts`` and reach to the next.  Equal ones are brought
    together by a 64-bit hash, so that the cache is asked once for each; among
    the few 100,000 pieces of one call, two different ones share a hash with a
    chance below 1 in 100 million.  A cache beyond ``limit`` pieces starts
    afresh, which costs time but no result.
    """
    if len(known) > limit:
        known.clear()
        forget()
    ends = np.append(starts[1:], len(text))
    hashes = span_hashes(np.frombuffer(text, np.uint8), starts, ends)
    order = np.argsort(hashes)
    hashes = hashes[order]
    leads = np.append(True, hashes[1:] != hashes[:-1])
    one = order[leads]
    pieces = [text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
    numbers = [known.get(p, -1) for p in pieces]
    missing = [i for i, n in enumerate(numbers) if n < 0]
    if missing:
        new = [pieces[i] for i in missing]
        learned = learn(new)
        known.update(zip(new, learned))
        for i, n in zip(missing, learned):
            numbers[i] = n
    found = np.empty(len(starts), np.int64)
    found[order] = np.array(numbers)[np.cumsum(leads) - 1]
    return found
