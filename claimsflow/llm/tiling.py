"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from claimsflow.llm.hashing import rolling_hashes


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as (start in ``pattern``, start in ``text``, length).

    Repeatedly marks the longest match among the unmarked tokens as a tile, until no match of at
    least ``min_match`` tokens remains. Ties are broken by earliest position in the pattern, then in
    the text. Matches are found by hashing windows of a search length that halves on each pass, so
    long tiles are marked before short windows are looked up. Tokens are unsigned 64-bit integers.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(min(len(pattern), len(text)), min_match)
    while True:
        matches = list(
            _find_maximal_matches(
                pattern, pattern_unmarked, text, text_unmarked, search_length
            )
        )
        heapq.heapify(matches)
        while matches:
            neg_length, pattern_pos, text_pos = heapq.heappop(matches)
            pattern_slice = slice(pattern_pos, pattern_pos - neg_length)
            text_slice = slice(text_pos, text_pos - neg_length)
            unmarked = pattern_unmarked[pattern_slice] & text_unmarked[text_slice]
            if unmarked.all():
                pattern_unmarked[pattern_slice] = text_unmarked[text_slice] = False
                tiles.append((pattern_pos, text_pos, -neg_length))
                continue
            runs = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).reshape(-1, 2)
            for start, end in runs.tolist():
                if end - start >= search_length:
                    heapq.heappush(
                        matches, (start - end, pattern_pos + start, text_pos + start)
                    )
        if search_length == min_match or pattern_unmarked.sum() < min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for unmarked matches of at least ``search_length``."""
    text_index: dict[int, dict[int | None, list[int]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for window_hash, prev_token, text_pos in _iter_unmarked_windows(
        text, text_unmarked, search_length
    ):
        text_index[window_hash][prev_token].append(text_pos)
    for window_hash, prev_token, pattern_pos in _iter_unmarked_windows(
        pattern, pattern_unmarked, search_length
    ):
        for text_prev_token, positions in text_index.get(window_hash, {}).items():
            # Windows preceded by the same unmarked token are part of a longer match.
            if prev_token is not None and prev_token == text_prev_token:
                continue
            for text_pos in positions:
                max_length = min(len(pattern) - pattern_pos, len(text) - text_pos)
                pattern_slice = slice(pattern_pos, pattern_pos + max_length)
                text_slice = slice(text_pos, text_pos + max_length)
                is_match = (
                    (pattern[pattern_slice] == text[text_slice])
                    & pattern_unmarked[pattern_slice]
                    & text_unmarked[text_slice]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= search_length:
                    yield -length, pattern_pos, text_pos


def _iter_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> Iterator[tuple[int, int | None, int]]:
    """Yield (hash, preceding unmarked token or None, start) for each unmarked window."""
    marked_counts = np.append(0, np.cumsum(~unmarked))
    hashes = rolling_hashes(tokens, width).tolist()
    for start in np.flatnonzero(
        marked_counts[width:] == marked_counts[:-width]
    ).tolist():
        yield hashes[start], (
            int(tokens[start - 1]) if start and unmarked[start - 1] else None
        ), start
