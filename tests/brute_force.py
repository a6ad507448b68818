"""Naive single-machine reference implementations of the graph algorithms."""

from collections import Counter, defaultdict

import numpy as np


def group_by_key(rows, key_length):
    """Group rows by their first `key_length` fields, collecting the remaining fields as tuples."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:key_length])].append(tuple(row[key_length:]))
    return groups


def spanning_forest(edges):
    """Return the spanning forest edges, chosen in input order, and each node's component."""
    component_by_node, forest_edges = {}, []
    for edge in edges:
        left, right = (component_by_node.setdefault(node, {node}) for node in edge[:2])
        if left is not right:
            left |= right
            component_by_node.update(dict.fromkeys(right, left))
            forest_edges.append(edge)
    return forest_edges, component_by_node


def page_rank(edges, iterations):
    nodes = {node for buyer, seller, _ in edges for node in (buyer, seller)}
    out_edges = group_by_key(edges, 1)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = Counter()
        for node in nodes:
            targets = out_edges.get((node,)) or [(other, 1) for other in nodes]
            for seller, weight in targets:
                contributions[seller] += (
                    scores[node] * weight / sum(w for _, w in targets)
                )
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def fitness_and_complexity(edges, iterations):
    def normalize(scores):
        return {
            name: score * len(scores) / sum(scores.values())
            for name, score in scores.items()
        }

    fitness, complexity = (dict.fromkeys(names, 1) for names in zip(*edges))
    for _ in range(iterations):
        complexity_sums, reciprocal_sums = Counter(), Counter()
        for country, product in edges:
            complexity_sums[country] += complexity[product]
            reciprocal_sums[product] += 1 / fitness[country]
        fitness = normalize(complexity_sums)
        complexity = normalize(
            {product: 1 / value for product, value in reciprocal_sums.items()}
        )
    return {"country": fitness, "product": complexity}


def modularity(edges, community_by_node):
    total = sum(weight for _, _, weight in edges)
    internal_weight, strength = 0, Counter()
    for a, b, weight in edges:
        internal_weight += weight * (community_by_node[a] == community_by_node[b])
        strength[community_by_node[a]] += weight
        strength[community_by_node[b]] += weight
    return internal_weight / total - sum(
        (value / total / 2) ** 2 for value in strength.values()
    )


def greedy_modularity(edges):
    """Return the modularity after repeatedly merging the two communities with the largest gain."""
    nodes, endpoints = np.unique([edge[:2] for edge in edges], return_inverse=True)
    adjacency = np.zeros((len(nodes), len(nodes)))
    np.add.at(
        adjacency, tuple(endpoints.reshape(-1, 2).T), [weight for _, _, weight in edges]
    )
    adjacency += adjacency.T
    communities = np.arange(len(nodes))
    while True:
        strength = adjacency.sum(axis=0)
        gains = np.triu(adjacency - np.outer(strength, strength) / strength.sum(), 1)
        if gains.max() <= 0:
            return modularity(edges, dict(zip(nodes, communities)))
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        communities[communities == source] = target
        for view in (adjacency, adjacency.T):
            view[target] += view[source]
            view[source] = 0
