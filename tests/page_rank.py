"""Reference PageRank for small graphs, computed by solving the linear system directly."""

import numpy as np


def solve_exact_page_rank(edges: list[tuple[str, str, int]]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(target), nodes.index(source)] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix, teleport_vector
            ),
        )
    )
