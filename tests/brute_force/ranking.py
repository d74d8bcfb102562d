"""In-memory reference implementations of PageRank and HITS."""

import math
from collections import defaultdict

import numpy as np


class SmallGraph:
    """An in-memory graph that keeps only (src, dst, weight) edges with known endpoints and a finite, positive weight."""

    def __init__(self, vertices, edges):
        self.vertices = list(vertices)
        index = {vertex: i for i, vertex in enumerate(self.vertices)}
        edges = [
            (index[src], index[dst], w)
            for src, dst, w in edges
            if src in index and dst in index and 0 < (w or 0) < math.inf
        ]
        self.src, self.dst, self.weight = (
            np.array([edge[i] for edge in edges], dtype)
            for i, dtype in enumerate("iid")
        )
        self.n = len(index)
        self.out_weight = np.bincount(self.src, self.weight, self.n)
        self.in_weight = np.bincount(self.dst, self.weight, self.n)

    @classmethod
    def of_links(cls, tables, edge_filter=lambda row: True):
        edges = [
            (row["src"], row["dst"], row["weight"])
            for row in tables["link_edges"]
            if edge_filter(row)
        ]
        return cls((row["vertex_id"] for row in tables["link_vertices"]), edges)

    def rank_history(
        self, iterations=100, damping=0.85, start=None, restart=None, recycle=False
    ):
        """Return the initial PageRank vector followed by the ranks after each iteration."""
        restart = np.full(self.n, 1 / self.n) if restart is None else restart
        history = [restart if start is None else start]
        for _ in range(iterations):
            ranks = history[-1]
            inflow = np.bincount(
                self.dst,
                self.weight / self.out_weight[self.src] * ranks[self.src],
                self.n,
            )
            dangling_mass = ranks[self.out_weight == 0].sum() if recycle else 0
            history.append(
                damping * inflow
                + ((1 - damping) * ranks.sum() + damping * dangling_mass) * restart
            )
        return history

    def stationary_ranks(self, damping=0.85):
        return self.rank_history(
            math.ceil(-35 / math.log(damping)), damping, recycle=True
        )[-1]

    def hits(self, iterations):
        def normalize(scores):
            return scores / (scores.sum() or 1.0)

        authorities = hubs = np.ones(self.n)
        for _ in range(iterations):
            authorities = normalize(
                np.bincount(self.dst, self.weight * hubs[self.src], self.n)
            )
            hubs = normalize(
                np.bincount(self.src, self.weight * authorities[self.dst], self.n)
            )
        return [np.where(scores < 1e-30, 0.0, scores) for scores in (authorities, hubs)]

    def rows(self, *vectors):
        return list(
            zip(self.vertices, *(np.asarray(vector).tolist() for vector in vectors))
        )


def get_valid_matrices(tables):
    """Return {matrix_id: array} for complete square matrices with finite, non-negative cells."""
    rows_by_matrix = defaultdict(dict)
    for row in tables["matrix_rows"]:
        rows_by_matrix[row["matrix_id"]][row["row_index"]] = row["cells"] or []
    return {
        matrix_id: np.array([rows_by_index[i] for i in range(len(rows_by_index))])
        for matrix_id, rows_by_index in rows_by_matrix.items()
        if sorted(rows_by_index) == list(range(len(rows_by_index)))
        and all(len(cells) == len(rows_by_index) for cells in rows_by_index.values())
        and all(
            cell is not None and 0 <= cell < math.inf
            for cells in rows_by_index.values()
            for cell in cells
        )
    }


def matrix_to_graph(matrix):
    """Build a graph from an adjacency matrix, where cell [i][j] is the weight of the edge from i to j."""
    return SmallGraph(
        range(len(matrix)), ((i, j, cell) for (i, j), cell in np.ndenumerate(matrix))
    )
