"""Run many searches for overlapping documents against one inverted index per tile."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby, repeat

import numpy as np

from claimsflow.llm.patience import find_common_blocks

BLANK_LINE_HASH = 0
# Sentinels for a run of lines found only in the earlier or only in the later document.
_THEIR_GAP, OUR_GAP = 1, 2
_GROUPING_CACHE_SIZE = 128


def find_nonblank_blocks(
    lines: Sequence[int], earlier_lines: Sequence[int]
) -> Iterator[range]:
    """Yield the blocks of ``lines`` that align with ``earlier_lines``, skipping all-blank ones."""
    for start, _, length in find_common_blocks(lines, earlier_lines):
        if set(lines[start : start + length]) != {BLANK_LINE_HASH}:
            yield range(start, start + length)


class Tile:
    """Inverted index over the line hashes of a group of documents, numbered in corpus order."""

    def __init__(self, hashed_docs: Sequence[np.ndarray]):
        lines = np.concatenate(hashed_docs)
        doc_indices = np.repeat(
            np.arange(len(hashed_docs)), [len(doc) for doc in hashed_docs]
        )
        order = np.argsort(lines)
        self._outlines = hashed_docs
        self._lines = lines[order]
        self._holders = doc_indices[order]
        self._groupings: dict[frozenset[int], dict] = {}

    def first_takers(
        self,
        query_lines: list[int],
        shared_lines: np.ndarray,
        sizes: np.ndarray,
        min_bytes: int,
    ) -> dict[int, int]:
        """Map each removable position in ``query_lines`` to the first document it aligns with.

        Only considers documents whose ``shared_lines`` have ``sizes`` totalling at least
        ``min_bytes``.
        """
        segments = (list(lines) for _, lines in groupby(query_lines, OUR_GAP.__eq__))
        n_removable = sum(
            len(lines) for lines in segments if set(lines) - {BLANK_LINE_HASH, OUR_GAP}
        )
        has_overlap = self._totals(shared_lines, sizes) >= min_bytes
        first_matches: dict[int, int] = {}
        for doc_idx, layout in self._partners(
            frozenset(query_lines) - {OUR_GAP}, has_overlap
        ):
            for block in find_nonblank_blocks(query_lines, layout):
                first_matches.update(
                    (pos, doc_idx) for pos in block if pos not in first_matches
                )
            if len(first_matches) == n_removable:
                break
        return first_matches

    def _partners(
        self, target_lines: frozenset[int], is_candidate: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the first candidate document for each layout of ``target_lines``, in corpus order.

        Other documents with the same layout are skipped because they align identically.
        """
        is_pending = is_candidate & (
            self._totals(target_lines - {BLANK_LINE_HASH}, repeat(1)) > 0
        )
        match_counts = self._totals(target_lines, repeat(1))
        while is_pending[doc_idx := int(is_pending.argmax())]:
            matched_lines = target_lines.intersection(self._outlines[doc_idx].tolist())
            layout = _mask_unwanted_lines(self._outlines[doc_idx], matched_lines)
            yield doc_idx, layout
            layout_docs = self._by_shape(matched_lines)[layout]
            is_pending[layout_docs[match_counts[layout_docs] == len(matched_lines)]] = (
                False
            )

    def _by_shape(self, lines: frozenset[int]) -> dict[tuple[int, ...], np.ndarray]:
        """Group the documents containing all of ``lines`` by layout, using an LRU cache."""
        docs_by_layout = self._groupings.pop(lines, None)
        if docs_by_layout is None:
            groups = defaultdict(list)
            for doc_idx in np.flatnonzero(self._totals(lines, repeat(1)) == len(lines)):
                groups[_mask_unwanted_lines(self._outlines[doc_idx], lines)].append(
                    doc_idx
                )
            docs_by_layout = {
                layout: np.array(doc_indices) for layout, doc_indices in groups.items()
            }
        self._groupings[lines] = docs_by_layout
        if len(self._groupings) > _GROUPING_CACHE_SIZE:
            del self._groupings[next(iter(self._groupings))]
        return docs_by_layout

    def _totals(self, lines: Collection[int], weights: Iterable[int]) -> np.ndarray:
        """Sum the weights of the ``lines`` in each document, counting repeated lines once."""
        line_hashes = np.fromiter(lines, np.int64, len(lines))
        starts, ends = (
            self._lines.searchsorted(line_hashes, side) for side in ("left", "right")
        )
        totals = np.zeros(len(self._outlines), np.int64)
        for start, end, weight in zip(starts, ends, weights):
            totals[self._holders[start:end]] += weight
        return totals


def _mask_unwanted_lines(
    line_hashes: np.ndarray, target_lines: frozenset[int]
) -> tuple[int, ...]:
    """Keep a document's ``target_lines`` and replace each run of other lines with a gap marker."""
    layout: list[int] = []
    for is_target, segment in groupby(line_hashes.tolist(), target_lines.__contains__):
        layout += segment if is_target else [_THEIR_GAP]
    return tuple(layout)
