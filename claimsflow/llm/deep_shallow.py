"""Deep-shallow suffix sorting for the suffixes assigned to one task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort is fast when suffixes differ early. It stops at a shallow depth, and
each group that is still tied is sorted with a blind trie, which reads a full suffix only once.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimsflow.llm.batches import find_run_starts

# A sort key packs seven data bytes. The eighth byte counts how many of them are not padding.
_KEY_BYTES = 7


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, shallow_depth: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array for the given suffixes.

    Suffix ``i`` starts at offset ``starts[i]`` in ``text`` and is ``lengths[i]`` bytes long.
    Returns the suffix indices in sorted order and each suffix's LCP length with its predecessor.
    """
    num_levels = -(-shallow_depth // _KEY_BYTES)
    depth = num_levels * _KEY_BYTES
    width = max(lengths.max(initial=0), depth) + 1
    suffixes = sliding_window_view(np.append(text, np.zeros(width, np.uint8)), width)[
        starts
    ]
    suffixes *= np.arange(width) < lengths[:, None]

    order, tied_ranges = _multikey_quicksort(_keys(suffixes, lengths, num_levels))
    data = text.tobytes()
    tail_starts = (starts + depth).tolist()
    ends = (starts + lengths).tolist()
    order = order.tolist()
    for start, end in tied_ranges:
        indices = order[start:end]
        order[start:end] = _blind_sort(
            indices, [data[tail_starts[i] : ends[i]] for i in indices]
        )
    order = np.array(order, np.int64)

    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def _keys(suffixes: np.ndarray, lengths: np.ndarray, num_levels: int) -> np.ndarray:
    keys = np.empty((len(suffixes), num_levels, 8), np.uint8)
    keys[:, :, :-1] = suffixes[:, : num_levels * _KEY_BYTES].reshape(
        -1, num_levels, _KEY_BYTES
    )
    keys[:, :, -1] = np.clip(
        lengths[:, None] - _KEY_BYTES * np.arange(num_levels), 0, _KEY_BYTES
    )
    return keys.view(">u8")[:, :, 0].astype(np.uint64)


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the row indices sorted by key, and the ranges of that order where all keys tie.

    Each pass applies a three-way partition to every unsorted range, using a pivot key at the
    range's current level. The partition equal to the pivot advances to the next level.
    """
    num_rows, num_levels = keys.shape
    order = np.arange(num_rows)
    tied_ranges: list[tuple[int, int]] = []
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    levels = np.array([0])
    while (is_unsorted := (sizes > 1) & (levels < num_levels)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        levels = levels[is_unsorted]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = (
            np.arange(len(range_ids)) + (starts - (np.cumsum(sizes) - sizes))[range_ids]
        )
        row_keys = keys[order[positions], levels[range_ids]]
        pivot_keys = keys[order[starts + rng.integers(sizes)], levels][range_ids]
        partition_ids = (
            3 * range_ids + (row_keys >= pivot_keys) + (row_keys > pivot_keys)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            order[positions[permutation]],
            partition_ids[permutation],
        )

        run_starts = find_run_starts(partition_ids)
        starts = positions[run_starts]
        sizes = np.diff(run_starts, append=len(partition_ids))
        levels = levels[range_ids[run_starts]] + (partition_ids[run_starts] % 3 == 1)
        is_tied = (sizes > 1) & (levels == num_levels)
        tied_ranges += zip(starts[is_tied].tolist(), (starts + sizes)[is_tied].tolist())
    return order, tied_ranges


class _TrieNode(dict):
    """Blind trie node. Children are keyed by the byte at ``depth``, or ``b""`` past the end."""

    __slots__ = ("depth",)


def _blind_sort(indices: list[int], strings: list[bytes]) -> Iterator[int]:
    """Yield ``indices`` sorted by their strings. Each trie leaf is a (string, indices) tuple."""
    sentinel = {None: (strings[0], [])}
    for index, string in zip(indices, strings):
        node = sentinel[None]
        while isinstance(node, _TrieNode):
            node = node.get(string[node.depth : node.depth + 1]) or next(
                iter(node.values())
            )
        leaf_string, leaf_indices = node
        if leaf_string == string:
            leaf_indices.append(index)
            continue
        depth = _common_prefix_length(leaf_string, string)
        parent, label = sentinel, None
        while isinstance(node := parent[label], _TrieNode) and node.depth < depth:
            parent, label = node, string[node.depth : node.depth + 1]
        if not (isinstance(node, _TrieNode) and node.depth == depth):
            node = parent[label] = _TrieNode({leaf_string[depth : depth + 1]: node})
            node.depth = depth
        node[string[depth : depth + 1]] = (string, [index])

    stack = [sentinel[None]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (node[label] for label in sorted(node, reverse=True))
        else:
            yield from node[1]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8
