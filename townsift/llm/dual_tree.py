"""Dual-tree top-k maximum inner product search over sparse, non-negative vectors (Ram and Gray, 2012).

Items and documents each form a tree whose nodes store the element-wise maximum of their descendants.
The inner product of two nodes is an upper bound for all their descendant pairs, so a node pair is pruned
if its bound is below the lowest k-th score among its items. A pair of leaves gives an exact score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from townsift.llm.words import sizes_to_offsets, concat_ranges

ITEM_FAN_OUT, DOCUMENT_FAN_OUT = 4, 8

# Bounds are loose for internal item nodes, so the item tree is descended this many levels ahead of the document tree.
_ITEM_LEAD = 2
_SORTING_COLUMNS = 48


@dataclass(frozen=True)
class SparseRows:
    """An integer CSR matrix. Row ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` in ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def maxima(self, fan_out: int, n_columns: int) -> Self:
        """Return the element-wise maximum of each group of ``fan_out`` consecutive rows."""
        flat_indices = self.owners // fan_out * n_columns + self.columns
        order = np.argsort(flat_indices, kind="stable")
        group_starts = np.flatnonzero(np.diff(flat_indices[order], prepend=-1))
        parents, columns = np.divmod(flat_indices[order[group_starts]], n_columns)
        return SparseRows(
            sizes_to_offsets(np.bincount(parents)),
            columns,
            np.maximum.reduceat(self.values[order], group_starts),
        )


class Tree:
    """A tree stored as ``levels``, with the non-empty rows as leaves. Leaf ``i`` is input row ``order[i]``.

    Rows are sorted by their sparsity pattern in the columns that split them most evenly, so similar rows share nodes.
    """

    def __init__(self, rows: SparseRows, n_columns: int, fan_out: int):
        split_columns = np.argsort(
            np.abs(2 * np.bincount(rows.columns, minlength=n_columns) - len(rows))
        )[:_SORTING_COLUMNS]
        sort_weights = np.zeros(n_columns)
        sort_weights[split_columns] = 0.5 ** np.arange(len(split_columns))
        order = np.argsort(
            np.bincount(rows.owners, sort_weights[rows.columns], len(rows)),
            kind="stable",
        )
        self.order = order[np.diff(rows.bounds)[order] > 0]
        self.fan_out = fan_out
        self.levels = [rows.take(self.order)]
        while len(self.levels[-1]) > fan_out:
            self.levels.append(self.levels[-1].maxima(fan_out, n_columns))

    @property
    def top(self) -> tuple[int, np.ndarray]:
        """The highest level and the indices of all its nodes."""
        return len(self.levels) - 1, np.arange(len(self.levels[-1]))

    def children(self, level: int, nodes: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the next level down and the indices of the given nodes' children."""
        child_indices = (
            nodes[:, None] * self.fan_out + np.arange(self.fan_out)
        ).ravel()
        return level - 1, child_indices[child_indices < len(self.levels[level - 1])]


class TopKSearch:
    """An incremental search for each item's top ``k`` documents. Ties are broken by the smaller id.

    A document must score at least the item's threshold in ``min_scores``, which must be positive.
    ``scored`` counts the item-document pairs that were not pruned.
    """

    def __init__(
        self, items: SparseRows, n_columns: int, k: int, min_scores: np.ndarray
    ):
        self._items = Tree(items, n_columns, ITEM_FAN_OUT)
        self._k = k
        self.scored = 0
        self._floors = min_scores[self._items.order]
        self._scores, self._ids = np.zeros((2, len(self._floors), k), np.int64)
        self._dense = np.zeros((n_columns, DOCUMENT_FAN_OUT), np.int64)

    def add(self, documents: SparseRows, doc_ids: np.ndarray) -> None:
        """Search another batch of documents. Previous results raise the thresholds, allowing earlier pruning."""
        tree = Tree(documents, len(self._dense), DOCUMENT_FAN_OUT)
        if len(tree.order) and len(self._floors):
            self._visit(tree, doc_ids[tree.order], *tree.top, *self._items.top)

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, document id and score of each result."""
        is_hit = self._scores > 0
        return (
            self._items.order[is_hit.nonzero()[0]],
            self._ids[is_hit],
            self._scores[is_hit],
        )

    def _visit(
        self,
        tree: Tree,
        doc_ids: np.ndarray,
        level: int,
        siblings: np.ndarray,
        item_level: int,
        items: np.ndarray,
    ) -> None:
        """Score item nodes against sibling document nodes, and recurse into the siblings, highest bound first."""
        while item_level > max(level - _ITEM_LEAD, 0):
            item_level, items = self._items.children(item_level, items)
        upper_bounds = self._products(
            self._items.levels[item_level].take(items),
            tree.levels[level].take(siblings),
        )
        if not level:
            self._record(items, upper_bounds, doc_ids[siblings])
            return
        for index in np.argsort(-upper_bounds.max(axis=0)):
            thresholds = np.minimum.reduceat(
                self._floors, np.arange(0, len(self._floors), ITEM_FAN_OUT**item_level)
            )
            candidates = items[upper_bounds[:, index] >= thresholds[items]]
            if len(candidates):
                self._visit(
                    tree,
                    doc_ids,
                    *tree.children(level, siblings[[index]]),
                    item_level,
                    candidates
                )

    def _products(self, items: SparseRows, documents: SparseRows) -> np.ndarray:
        indices = documents.columns, documents.owners
        self._dense[indices] = documents.values
        products = np.add.reduceat(
            self._dense[items.columns] * items.values[:, None], items.bounds[:-1]
        )
        self._dense[indices] = 0
        return products[:, : len(documents)]

    def _record(
        self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        self.scored += scores.size
        scores = scores * (scores >= self._floors[items, None])
        has_candidates = scores.any(axis=1)
        if has_candidates.any():
            items = items[has_candidates]
            scores = np.hstack([self._scores[items], scores[has_candidates]])
            doc_ids = np.hstack([self._ids[items], np.tile(doc_ids, (len(items), 1))])
            top_k = np.lexsort((doc_ids, -scores))[:, : self._k]
            self._scores[items], self._ids[items] = (
                np.take_along_axis(values, top_k, 1) for values in (scores, doc_ids)
            )
            self._floors[items] = np.maximum(
                self._floors[items], self._scores[items, -1]
            )
