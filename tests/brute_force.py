"""Brute-force reference implementations of the graph and distance computations."""

import math
from collections import defaultdict

import numpy as np


def components(edges) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack.extend(neighbours[node])
    return labels


def page_rank(nodes: list, weights: dict, damping: float = 0.85) -> dict:
    """Compute PageRank by solving for the stationary distribution of the dense transition matrix."""
    transitions = np.array(
        [[weights.get((source, target), 0.0) for target in nodes] for source in nodes],
        dtype=float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def haversine_metres(point1: tuple, point2: tuple) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )
