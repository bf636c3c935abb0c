"""Per-shard nearest-neighbour graph index using robust pruning and greedy search (Subramanya et al., 2019).

Points are unit vectors, so the nearest neighbour has the highest cosine similarity. A graph is a matrix with one
adjacency list per row, padded with the point's own index. All queries in a call are processed as one batch.
"""

from __future__ import annotations

import numpy as np

# A candidate is pruned if it is closer to a selected neighbour than to the point by at least this factor.
ALPHA = 1.2
_GATHERED_NUMBERS = 2**18


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph in growing batches: search for each point, prune the visited set and add reverse edges."""
    n, entry_point = len(points), medoid(points)
    graph = np.repeat(np.arange(n)[:, None], degree, axis=1)
    cosines = np.full((n, n), -np.inf, np.float32)

    def update_neighbours(nodes: np.ndarray) -> None:
        graph[nodes] = neighbours = robust_prune(points, nodes, cosines[nodes], degree)
        neighbour_cosines = cosines[nodes[:, None], neighbours]
        cosines[nodes] = -np.inf
        cosines[nodes[:, None], neighbours] = neighbour_cosines

    pending = np.delete(np.arange(n), entry_point)
    while len(pending):
        batch, pending = np.split(pending, [min(n - len(pending), n // 4 + 1)])
        cosines[batch] = greedy_search(points, graph, batch, entry_point, beam)
        update_neighbours(batch)
        cosines[graph[batch], batch[:, None]] = cosines[batch[:, None], graph[batch]]
        update_neighbours(np.setdiff1d(graph[batch], batch))
    return graph


def medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest to the mean."""
    return int(np.argmax(points @ points.mean(axis=0)))


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's nearest candidates not occluded by a closer neighbour. Non-candidates have cosine -inf."""
    n_candidates = min(2 * degree, len(points))
    rows = np.arange(len(nodes))[:, None]
    candidates = np.argpartition(-cosines, n_candidates - 1, axis=1)[:, :n_candidates]
    candidates = candidates[
        rows, np.argsort(-cosines[rows, candidates], axis=1, kind="stable")
    ]
    distances = 1 - cosines[rows, candidates]
    vectors = points[candidates]
    occludes = (
        ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) <= distances[:, None, :]
    )

    selected = np.repeat(nodes[:, None], degree, axis=1)
    n_selected = np.zeros(len(nodes), int)
    eligible = np.isfinite(distances)
    for rank in range(n_candidates):
        active_rows = np.flatnonzero(eligible[:, rank] & (n_selected < degree))
        selected[active_rows, n_selected[active_rows]] = candidates[active_rows, rank]
        n_selected[active_rows] += 1
        eligible[active_rows] &= ~occludes[active_rows, rank]
    return selected


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam: int,
    min_cosine: float = np.inf,
) -> np.ndarray:
    """Run a beam search and return each query's cosine similarity to visited points, with -inf for the rest.

    A search starts from the entry point and the query's own neighbours, and stops once its top ``beam`` points
    are expanded. Points with a similarity of at least ``min_cosine`` are always expanded and do not count
    towards the beam width, so the search scales with the size of the result set.
    """
    rows = np.arange(len(queries))[:, None]
    cosines = np.full((len(queries), len(points)), -np.inf, np.float32)
    reached, visited, expanded = np.zeros((3, *cosines.shape), bool)
    reached[:, entry_point] = reached[rows, graph[queries]] = True
    visited[rows, queries[:, None]] = expanded[rows, queries[:, None]] = True
    kth = -min(beam, len(points))
    chunk_size = max(1, _GATHERED_NUMBERS // points.shape[1])
    while (frontier := np.flatnonzero(reached & ~visited)).size:
        visited |= reached
        for chunk in np.split(frontier, range(chunk_size, len(frontier), chunk_size)):
            query, node = np.divmod(chunk, len(points))
            cosines[query, node] = np.einsum(
                "ij,ij->i",
                points.take(queries[query], axis=0),
                points.take(node, axis=0),
            )
        beam_cutoff = np.partition(
            np.where(cosines < min_cosine, cosines, -np.inf), kth, axis=1
        )[:, [kth]]
        query, node = np.divmod(
            np.flatnonzero((cosines >= beam_cutoff) & visited & ~expanded), len(points)
        )
        expanded[query, node] = reached[query[:, None], graph[node]] = True
    return cosines
