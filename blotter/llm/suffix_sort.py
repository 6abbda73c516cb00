"""Deep-shallow suffix sorting within a single task.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(2004). Multikey quicksort orders the suffixes by their leading bytes. Suffixes still tied at the
shallow depth share long prefixes, which quicksort would rescan in every round, so each tied group
is sorted with a blind trie, which reads a suffix in full only once.
"""

from dataclasses import dataclass

import numpy as np

from blotter.llm.texts import LOW_BYTE_MASKS, sliding_uint64, ranges

SHALLOW_DEPTH = 49
# A digit packs up to seven bytes plus their count, so end-of-string sorts before a zero byte.
_DIGIT_BYTES = 7


@dataclass(slots=True)
class _Branch:
    """An internal node of a blind trie. Its children are keyed by the byte at ``depth``."""

    depth: int
    children: dict[bytes, "_Branch | list[int]"]


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array of the strings ``data[start:end]``.

    The suffix array holds the string indices in sorted order. The LCP array holds the length in
    bytes of each string's longest common prefix with its predecessor.
    """
    order, lcp, tied_ranges = _multikey_quicksort(data, starts, ends, shallow_depth)
    starts, ends = starts.tolist(), ends.tolist()
    for offset, size in tied_ranges:
        group = order[offset : offset + size]
        group_order, group_lcp = _blind_sort(
            [data[starts[i] : ends[i]] for i in group.tolist()]
        )
        order[offset : offset + size] = group[group_order]
        lcp[offset + 1 : offset + size] = group_lcp[1:]
    return order, lcp


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, ends: np.ndarray, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Return the sort order and LCP array up to ``shallow_depth``, and the ranges still tied.

    Each round partitions all active ranges at once into suffixes whose next digit is less than,
    equal to or greater than the pivot's. Only the equal partition advances to the following digit.
    """
    words = sliding_uint64(data, ">")

    def read_digits(suffixes: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        pos = starts[suffixes] + depths
        n_bytes = np.minimum(ends[suffixes] - pos, _DIGIT_BYTES)
        return words[pos] & ~LOW_BYTE_MASKS[8 - n_bytes] | n_bytes.astype(np.uint64)

    order = np.arange(len(starts))
    tied_ranges = []
    rng = np.random.default_rng(0)
    offsets, sizes, depths = np.array([[0], [len(order)], [0]])
    while True:
        is_deep = (sizes > 1) & (depths >= shallow_depth)
        tied_ranges += zip(offsets[is_deep].tolist(), sizes[is_deep].tolist())
        is_active = (sizes > 1) & ~is_deep
        if not is_active.any():
            break
        offsets, sizes, depths = offsets[is_active], sizes[is_active], depths[is_active]
        positions = ranges(offsets, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        pivots = read_digits(order[offsets + rng.integers(sizes)], depths)
        digits = read_digits(order[positions], depths[range_ids])
        pivot = pivots[range_ids]
        partition_ids = 3 * range_ids + (digits >= pivot) + (digits > pivot)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        # Suffixes that end within the pivot digit are equal, and are also deferred to the trie.
        next_depths = np.where(
            pivots & 255 < _DIGIT_BYTES, shallow_depth, depths + _DIGIT_BYTES
        )
        offsets = (
            offsets[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes, depths = (
            partition_sizes.ravel(),
            np.column_stack([depths, next_depths, depths]).ravel(),
        )

    lcp, matching = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for depth in range(0, shallow_depth, _DIGIT_BYTES):
        current, previous = (
            read_digits(order[matching - lag], depth) for lag in (0, 1)
        )
        n_equal = 8 - np.searchsorted(LOW_BYTE_MASKS, current ^ previous)
        n_matched = np.minimum(
            n_equal, np.minimum(current & 255, previous & 255).astype(np.int64)
        )
        lcp[matching] += n_matched
        matching = matching[n_matched == _DIGIT_BYTES]
    return order, lcp, tied_ranges


def _blind_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Return the sort order and LCP array, using a trie that stores only branching positions.

    Each leaf lists the indices of equal strings. End-of-string is keyed by ``b""``.
    """
    root = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        # Descend by comparing only the branching bytes. The leaf reached has the maximum LCP.
        leaf = root[b""]
        while isinstance(leaf, _Branch):
            byte = string[leaf.depth : leaf.depth + 1]
            leaf = leaf.children.get(byte) or next(iter(leaf.children.values()))
        nearest = strings[leaf[0]]
        if nearest == string:
            leaf.append(index)
            continue
        depth, siblings, byte = _common_prefix_length(string, nearest), root, b""
        while isinstance(node := siblings[byte], _Branch) and node.depth < depth:
            siblings, byte = node.children, string[node.depth : node.depth + 1]
        if not isinstance(node, _Branch) or node.depth > depth:
            node = siblings[byte] = _Branch(depth, {nearest[depth : depth + 1]: node})
        node.children[string[depth : depth + 1]] = [index]

    order, lcp, stack = [], [], [(root[b""], 0)]
    while stack:
        node, prefix_length = stack.pop()
        if isinstance(node, _Branch):
            *larger_keys, min_key = sorted(node.children, reverse=True)
            stack += [(node.children[byte], node.depth) for byte in larger_keys]
            stack.append((node.children[min_key], prefix_length))
        else:
            order += node
            lcp += [prefix_length, *[len(strings[node[0]])] * (len(node) - 1)]
    return order, lcp


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8
