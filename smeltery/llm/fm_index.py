"""An FM-index with operations vectorized over batches of queries.

The Burrows-Wheeler transform is stored only as a bit-packed wavelet tree. Its nodes split their
symbols by frequency, so the number of bits per symbol is close to the text's entropy.
"""

import numpy as np

from smeltery.llm.arrays import run_start_mask, lengths_to_offsets


class RankedBits:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._below = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def __len__(self) -> int:
        return 64 * len(self._words)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        masked_words = self._words[word_idx] & self._below[positions & 63]
        return self._before[word_idx] + np.bitwise_count(masked_words)


class WaveletTree:
    """A wavelet tree. The sequence must contain 0, 1 and every other symbol up to its maximum."""

    def __init__(self, sequence: np.ndarray):
        offsets = lengths_to_offsets(np.bincount(sequence))
        lows = np.array([0])
        highs = np.array([len(offsets) - 1])
        bits, pivots, sizes, has_child = [], [], [], []
        while len(lows):
            medians = offsets.searchsorted((offsets[lows] + offsets[highs]) // 2)
            pivots.append(np.clip(medians, lows + 1, highs - 1))
            sizes.append(offsets[highs] - offsets[lows])
            bits.append(sequence >= np.repeat(pivots[-1], sizes[-1]))
            # The next level holds all left children, then all right children, excluding leaves.
            sequence = np.concatenate([sequence[~bits[-1]], sequence[bits[-1]]])
            lows = np.concatenate([lows, pivots[-1]])
            highs = np.concatenate([pivots[-1], highs])
            has_child.append(highs - lows > 1)
            sequence = sequence[
                np.repeat(has_child[-1], offsets[highs] - offsets[lows])
            ]
            lows = lows[has_child[-1]]
            highs = highs[has_child[-1]]

        self.bits = RankedBits(np.concatenate(bits))
        self._pivots = np.concatenate(pivots)
        self._starts = lengths_to_offsets(np.concatenate(sizes))[:-1]
        self._ones = self.bits.ones_before(self._starts)
        last_nodes = np.cumsum(list(map(len, pivots))) - 1
        children = [
            (last + np.cumsum(flags)) * flags
            for last, flags in zip(last_nodes, has_child)
        ]
        self._children = np.concatenate(
            [level.reshape(2, -1).T.ravel() for level in children]
        )

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position in ``ends``."""
        counts = np.empty_like(ends)
        active = np.arange(len(ends))
        nodes = np.zeros(len(ends), np.int64)
        while len(active):
            ones = self.bits.ones_before(self._starts[nodes] + ends) - self._ones[nodes]
            go_right = symbols >= self._pivots[nodes]
            counts[active] = ends = np.where(go_right, ones, ends - ones)
            nodes = self._children[2 * nodes + go_right]
            inner = np.flatnonzero(nodes)
            active = active[inner]
            nodes = nodes[inner]
            symbols = symbols[inner]
            ends = ends[inner]
        return counts


class FmIndex:
    """An FM-index over 0-terminated texts, for matches of up to ``max_length`` symbols."""

    def __init__(self, text: np.ndarray, max_length: int):
        suffixes = _build_suffix_array(text)
        self.size, self.reach = len(text), max_length
        self.transform = WaveletTree(text[suffixes - 1])
        self._below = lengths_to_offsets(np.bincount(text))
        self._shared = _build_lcp_array(text, suffixes, max_length)
        self._wider_low = _previous_smaller(self._shared)
        self._wider_high = self.size - _previous_smaller(self._shared[::-1])[::-1]

    def extend(
        self, symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a symbol to each pattern and return the new intervals (backward search step)."""
        ranks = self.transform.rank(np.tile(symbols, 2), np.concatenate([lows, highs]))
        return tuple(self._below[symbols] + ranks.reshape(2, -1))

    def matching_statistics(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        occurrences: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of ``stream``.

        A match must appear at least ``occurrences`` times in the index. The segments from
        ``starts`` to ``ends`` are searched backward in one batch. When a match cannot be extended
        to the left, it is shortened to its longest prefix with a wider suffix array interval
        (Ohlebusch, Gog and Kügel, 2010). A segment takes at most two steps per symbol.
        """
        statistics = np.zeros(len(stream), np.int64)
        pos, starts = ends[ends > starts] - 1, starts[ends > starts]
        lows, highs, lengths = (
            np.zeros_like(pos),
            np.full_like(pos, self.size),
            np.zeros_like(pos),
        )
        while len(pos):
            new_lows, new_highs = self.extend(stream[pos], lows, highs)
            extended = new_highs - new_lows >= occurrences
            boundary = np.where(self._shared[lows] >= self._shared[highs], lows, highs)
            resolved = extended | (lengths == 0)
            lengths = np.where(extended, lengths + 1, self._shared[boundary])
            lows = np.where(extended, new_lows, self._wider_low[boundary])
            highs = np.where(extended, new_highs, self._wider_high[boundary])
            np.maximum.at(statistics, pos[resolved], lengths[resolved])
            pos = pos - resolved
            active = np.flatnonzero(pos >= starts)
            pos, starts, lows, highs, lengths = (
                state[active] for state in (pos, starts, lows, highs, lengths)
            )
        return np.minimum(statistics, self.reach)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes each round."""
    ranks = np.append(lengths_to_offsets(np.bincount(text))[text] + 1, 0)
    suffixes = np.arange(len(text))
    tied_rows = np.arange(len(text))
    prefix_len = 1
    while len(tied_rows):
        tied = suffixes[tied_rows]
        keys = (
            ranks[tied] * len(ranks) + ranks[np.minimum(tied + prefix_len, len(text))]
        )
        order = np.argsort(keys, kind="stable" if prefix_len > 2 else "quicksort")
        suffixes[tied_rows] = tied = tied[order]
        is_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(tied_rows * is_start) + 1
        tied_rows = tied_rows[~(is_start & np.roll(is_start, -1))]
        prefix_len = 2 * prefix_len
    return suffixes


def _build_lcp_array(
    text: np.ndarray, suffixes: np.ndarray, max_length: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at ``max_length``, with a trailing 0."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(max_length))
    rows = np.arange(1, len(text))
    current = suffixes[1:]
    previous = suffixes[:-1]
    for length in range(max_length):
        symbols = text[length:][current]
        matches = np.flatnonzero((symbols == text[length:][previous]) & (symbols != 0))
        rows = rows[matches]
        current = current[matches]
        previous = previous[matches]
        lcp[rows] = length + 1
    return lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value. ``values[0]`` must be 0; zeros map to 0."""
    previous = np.zeros(len(values), np.int32)
    positions = np.flatnonzero(values)
    while len(positions):
        # Values are resolved in ascending order, so each run of remaining positions directly
        # follows a smaller value.
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1) > 1)
        remaining = values[positions]
        is_min = remaining == remaining.min()
        min_run_starts = run_starts[
            run_starts.searchsorted(np.flatnonzero(is_min), "right") - 1
        ]
        previous[positions[is_min]] = positions[min_run_starts] - 1
        positions = positions[~is_min]
    return previous
