"""Burkhard-Keller tree for Hamming distance search over 64-bit values, built and queried level by level."""

from typing import NamedTuple

import numpy as np

from haulcast.llm.texts import parent_row_indices, positions_in_row

_NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """BK-tree stored in breadth-first order. The edge into node ``i + 1`` is ``edges[i] = parent * 65 + distance``.

    Every value in an edge's subtree is exactly that distance from the parent. Edges are sorted in ascending order.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BkTree":
        """Build a tree from a non-empty array of distinct unsigned values."""
        nodes, edges = values[:1], np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[parents]
            )
            # The first value on each new edge becomes the child node; the rest go into its subtree.
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.concatenate([nodes, pending[first_indices]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, only edges within ``radius`` of the query-to-node distance can lead to a match.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = []
        while len(query_idx):
            dist = np.bitwise_count(queries[query_idx] ^ self.values[node_idx]).astype(
                np.int64
            )
            matches.append(np.stack([query_idx, node_idx])[:, dist <= radius])
            start = np.searchsorted(
                self.edges, node_idx * _NUM_DISTANCES + np.maximum(dist - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(dist + radius + 1, _NUM_DISTANCES),
            )
            frontier_idx = parent_row_indices(end - start)
            query_idx = query_idx[frontier_idx]
            node_idx = start[frontier_idx] + positions_in_row(end - start) + 1
        return tuple(np.hstack(matches))
