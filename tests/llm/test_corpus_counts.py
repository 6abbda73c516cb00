"""Tests for the key sort used by all n-gram counts, with NumPy as the reference."""

import numpy as np
import pytest

from blotter.llm.corpus_counts import factorize_keys, sort_keys


@pytest.mark.parametrize("n_keys", [0, 1, 1024, 5000])
@pytest.mark.parametrize("mask", [0, 2**32 - 1, 2**64 - 1, 2**63 + 7])
def test_sort_and_factorize_match_numpy_across_bit_masks(n_keys, mask):
    keys = np.random.default_rng(0).integers(2**64, size=n_keys, dtype=np.uint64) & mask
    order, sorted_keys = sort_keys(keys)
    assert np.array_equal(order, np.argsort(keys, kind="stable"))
    assert np.array_equal(sorted_keys, np.sort(keys))

    positions, ranks = factorize_keys(keys)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    assert np.array_equal(keys[positions], unique_keys) and np.array_equal(
        ranks, inverse
    )
