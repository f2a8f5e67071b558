"""Tests for the suffix array, wavelet tree and FM-index against naive implementations."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.fm_index import FmIndex, WaveletTree
from smeltery.llm.suffix_dedup import build_lcp_array, build_suffix_array

BYTE_RUNS = st.lists(
    st.tuples(st.sampled_from([0, 1, 97, 98, 255]), st.integers(1, 12)), max_size=25
)
SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=30)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(BYTE_RUNS, st.integers(1, 3), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(runs, copies, depth):
    data = b"".join(bytes([byte]) * length for byte, length in runs) * copies
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [(data + bytes(depth))[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        build_lcp_array(np.frombuffer(data, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    rng = np.random.default_rng(7)
    _, sequence, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 500)
    ends = np.append(rng.integers(0, 20_000, 499), 20_000)
    expected = [(sequence[:end] == symbol).sum() for symbol, end in zip(symbols, ends)]
    assert tree.rank(symbols, ends).tolist() == expected
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert (
        len(tree.bits)
        < entropy + len(sequence)
        < 0.6 * len(sequence) * np.log2(len(counts))
    )


@no_deadline
@given(st.lists(SYMBOLS, max_size=4), SYMBOLS, st.integers(1, 9), st.integers(1, 3))
def test_matching_statistics(texts, query, max_length, min_occurrences):
    text = [symbol for document in [[1, 2, 3], *texts] for symbol in [*document, 0]]

    def find_longest_match_length(start):
        def count_matches(length):
            pattern = query[start : start + length]
            return sum(text[n : n + length] == pattern for n in range(len(text)))

        lengths = range(1, min(max_length, len(query) - start) + 1)
        return max(
            (length for length in lengths if count_matches(length) >= min_occurrences),
            default=0,
        )

    actual = FmIndex(np.array(text), max_length).matching_statistics(
        np.array(query), np.array([0]), np.array([len(query)]), min_occurrences
    )
    assert actual.tolist() == list(map(find_longest_match_length, range(len(query))))
