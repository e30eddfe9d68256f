"""Title similarity: the Indel ratio 200 * LCS(a, b) / (len(a) + len(b)).

These are small per-batch helpers called from Arrow tasks. The longest common
subsequence uses the bit-parallel recurrence of Allison and Dix (1986) as
restated by Hyyrö (2004): one pass over ``b`` with a bit vector the length of
``a``, here for many pairs at once. Before that, all pairs of two tiles of
strings are bounded from above by their shared characters in one matrix
product, so most pairs never reach the exact computation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Strings of a tile; a pair of tiles is compared at a time.
TILE = 1024
# Frequent characters are counted apart, all others in a few shared counters, which can only raise the bound.
OWN_COUNTERS, SHARED_COUNTERS = 48, 16
# Strings of a tile that are tried first for every probe.
LIKELY = 8
# Stands behind the end of a string; no character has this code.
NO_CHARACTER = np.uint32(0xFFFFFFFF)


def char_masks(a: str) -> dict[str, int]:
    """For each character of ``a``, the bit set of its positions."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_length(a: str, b: str, masks: dict[str, int] | None = None) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` (code points)."""
    if not a or not b:
        return 0
    masks = masks if masks is not None else char_masks(a)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    """The Indel similarity of two strings in [0, 100]; 0 when either is empty."""
    if not a or not b:
        return 0.0
    return 200.0 * lcs_length(a, b) / (len(a) + len(b))


class Tile:
    """Some strings as an array of code points, with their places in the list they come from."""

    def __init__(self, strings: list[str], places: np.ndarray):
        self.places = places
        self.lengths = np.array([len(strings[p]) for p in places], dtype=np.int64)
        width = max(int(self.lengths.max()), 1)
        text = "".join(strings[p].ljust(width, "\0") for p in places)
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(places), width).copy()
        self.codes[np.arange(width) >= self.lengths[:, None]] = NO_CHARACTER


def tiles(strings: list[str]) -> list[Tile]:
    """The strings from short to long, in tiles."""
    order = np.argsort([len(s) for s in strings], kind="stable")
    return [Tile(strings, order[at:at + TILE]) for at in range(0, len(order), TILE)]


class Side:
    """A tile prepared to be compared with others."""

    def __init__(self, tile: Tile):
        self.tile = tile
        found, occurrences = np.unique(tile.codes, return_counts=True)
        known = found != NO_CHARACTER
        self.alphabet, occurrences = found[known], occurrences[known]
        rank = np.empty(len(self.alphabet), dtype=np.int64)
        rank[np.argsort(-occurrences, kind="stable")] = np.arange(len(self.alphabet))
        # The last entry is for characters that the tile lacks.
        self.counter = np.append(np.where(rank < OWN_COUNTERS, rank, OWN_COUNTERS + rank % SHARED_COUNTERS), OWN_COUNTERS + SHARED_COUNTERS)
        own = self.letters(tile)
        counts = self._counts(own)
        most = counts.max(axis=0)
        self.columns = np.repeat(np.arange(len(most)), most)
        self.levels = np.concatenate([np.arange(1, m + 1) for m in most]) if len(self.columns) else np.zeros(0, np.int64)
        self.profile = self._unary(counts)
        words = (tile.codes.shape[1] + 63) // 64
        self.masks = np.zeros((words, len(tile.places), len(self.alphabet) + 1), dtype=np.uint64)
        rows = np.arange(len(tile.places))
        for at in range(tile.codes.shape[1]):
            self.masks[at // 64, rows, own[:, at]] |= np.uint64(1 << at % 64)
        self.masks[:, :, -1] = 0

    def letters(self, tile: Tile) -> np.ndarray:
        """The characters of ``tile`` as places in this side's alphabet."""
        if not len(self.alphabet):
            return np.zeros(tile.codes.shape, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.alphabet, tile.codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == tile.codes, at, len(self.alphabet))

    def _counts(self, letters: np.ndarray) -> np.ndarray:
        width = OWN_COUNTERS + SHARED_COUNTERS + 1
        cells = self.counter[letters] + width * np.arange(len(letters))[:, None]
        return np.bincount(cells.ravel(), minlength=width * len(letters)).reshape(len(letters), width)[:, :-1]

    def _unary(self, counts: np.ndarray) -> np.ndarray:
        return (counts[:, self.columns] >= self.levels).astype(np.float32)

    def shared(self, letters: np.ndarray) -> np.ndarray:
        """Characters that each string of this side shares at most with each of ``letters``: no LCS is longer."""
        return self.profile @ self._unary(self._counts(letters)).T

    def lcs(self, letters: np.ndarray, lengths: np.ndarray, mine: np.ndarray, others: np.ndarray) -> np.ndarray:
        """LCS lengths of the pairs of this side's strings ``mine`` with the strings ``others`` of ``letters``."""
        order = np.argsort(-lengths[others], kind="stable")
        mine, others = mine[order], others[order]
        # Pairs whose second string has ended drop out from the back.
        going = np.searchsorted(-lengths[others], -np.arange(letters.shape[1]), side="left")
        v = np.full((len(self.masks), len(order)), ~np.uint64(0))
        for at, n in enumerate(going):
            if n == 0:
                break
            letter, carry = letters[others[:n], at], None
            for word, masks in enumerate(self.masks):
                old = v[word, :n]
                mask = masks[mine[:n], letter]
                total = old + (old & mask)
                over = total < old
                if carry is not None:
                    total += carry
                    over |= total < carry
                v[word, :n] = total | (old & ~mask)
                carry = over.astype(np.uint64)
        found = np.empty(len(order), dtype=np.int64)
        found[order] = np.bitwise_count(~v).sum(axis=0, dtype=np.int64)
        return found


def similar_places(left: list[str], right: list[str], threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places in ``left``, places in ``right``, scores) of all pairs that score at least ``threshold``, a part at a time."""
    hundredths = round(threshold * 100)
    others = tiles(right)
    for side in map(Side, tiles(left)):
        mine = side.tile.lengths
        for tile in others:
            # The shorter string bounds the LCS.
            if 20000 * min(mine[-1], tile.lengths[-1]) < hundredths * (max(mine[0], tile.lengths[0]) + min(mine[-1], tile.lengths[-1])):
                continue
            letters = side.letters(tile)
            spare = side.shared(letters)
            spare -= (hundredths / 20000 * mine - 0.01).astype(np.float32)[:, None]
            i, j = np.nonzero(spare >= (hundredths / 20000 * tile.lengths).astype(np.float32))
            lcs, total = side.lcs(letters, tile.lengths, i, j), mine[i] + tile.lengths[j]
            keep = (20000 * lcs >= hundredths * total) & (total > 0)
            yield side.tile.places[i[keep]], tile.places[j[keep]], 200.0 * lcs[keep] / total[keep]


def best_places(probes: list[str], strings: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``strings``, score) of the best string for every probe: highest score, then smallest id.

    Only pairs whose shared characters let them reach the best score found so
    far are computed; the answer is exact.
    """
    # Every pair scores at least 0.
    best, score = np.full(len(probes), int(np.argmin(ids))), np.zeros(len(probes))
    others = tiles(strings)
    for side in map(Side, tiles(probes)):
        rows = side.tile.places

        def improve(letters, tile, i, j):
            total = np.maximum(side.tile.lengths[i] + tile.lengths[j], 1)
            scores = 200.0 * side.lcs(letters, tile.lengths, i, j) / total
            order = np.lexsort((ids[tile.places[j]], -scores, i))
            first = order[np.unique(i[order], return_index=True)[1]]
            at, to, new = rows[i[first]], tile.places[j[first]], scores[first]
            wins = (new > score[at]) | ((new == score[at]) & (ids[to] < ids[best[at]]))
            best[at[wins]], score[at[wins]] = to[wins], new[wins]

        bounds = []
        for tile in others:
            letters = side.letters(tile)
            bound = side.shared(letters)
            bound /= np.maximum(side.tile.lengths[:, None] + tile.lengths, 1).astype(np.float32)
            bounds.append((letters, tile, bound))
            # The most promising strings come first: the better the score to beat, the fewer others are left.
            likely = np.argpartition(bound, -LIKELY, axis=1)[:, -LIKELY:] if bound.shape[1] > LIKELY else np.tile(np.arange(bound.shape[1]), (len(rows), 1))
            improve(letters, tile, np.repeat(np.arange(len(rows)), likely.shape[1]), likely.ravel())
        for letters, tile, bound in bounds:
            # Rounded down a little, so that ties are looked at too.
            least = np.maximum(score[rows] / 200 - 1e-5, 1e-6).astype(np.float32)
            i, j = np.nonzero(bound >= least[:, None])
            if len(i):
                improve(letters, tile, i, j)
    return best, score
