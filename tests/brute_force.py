"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def get_ad_budgets(bids):
    """Return the first non-null budget for each market and advertiser, defaulting to 0."""
    budgets = {
        (market, advertiser): budget
        for _, market, advertiser, _, _, budget in sorted(bids)[::-1]
        if budget is not None
    }
    return {(row[1], row[2]): budgets.get((row[1], row[2]), 0) for row in bids}


def allocate_ads(bids, queries, rule):
    """Assign queries to advertisers in input order, scanning every matching offer for each query."""
    budgets = get_ad_budgets(bids)
    offers = defaultdict(list)
    remaining = dict(budgets)
    for line, market, advertiser, keyword, bid, _ in bids:
        if keyword is not None and (bid or 0) > 0:
            offers[market, keyword].append(((market, advertiser), bid, line))

    def get_priority(offer):
        account, bid, line = offer
        spent_ratio = 1 - Fraction(remaining[account]) / Fraction(budgets[account])
        scores = {
            "greedy": 0,
            "balance": (remaining[account], -account[1]),
            "msvv": float(bid) * (1 - math.exp(spent_ratio - 1)),
        }
        return scores[rule], bid, -line

    rows = []
    for query_id, market, text in queries:
        matching = offers.get((market, text and text.strip()), [])
        if affordable := [
            offer for offer in matching if offer[1] <= remaining[offer[0]]
        ]:
            account, bid, _ = max(affordable, key=get_priority)
            remaining[account] -= bid
            rows.append(
                (query_id, market, "assigned", account[1], bid, remaining[account])
            )
        else:
            rows.append(
                (
                    query_id,
                    market,
                    "no_budget" if matching else "no_offer",
                    None,
                    None,
                    None,
                )
            )
    return rows


def build_adjacency(edges):
    """Build undirected adjacency sets from an edge list, ignoring self-loops and edges with a null endpoint."""
    graph = {}
    for src, dst in edges:
        if src is not None and dst is not None:
            graph.setdefault(src, set()).update({dst} - {src})
            graph.setdefault(dst, set()).update({src} - {dst})
    return graph


def bfs_distances(graph, source, excluded_vertex=None):
    """Return breadth-first distances from ``source``, skipping ``excluded_vertex``."""
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in graph[vertex]:
            if neighbor not in distances and neighbor != excluded_vertex:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def component_sizes(graph, sources, excluded_vertex=None):
    """Return the sizes of the connected components containing ``sources`` after removing ``excluded_vertex``."""
    unvisited, sizes = set(sources), []
    while unvisited:
        component = bfs_distances(graph, unvisited.pop(), excluded_vertex)
        unvisited -= component.keys()
        sizes.append(len(component))
    return sizes


def modularity(weights, segment_by_vertex):
    """Compute Newman's modularity. ``weights[a][b]`` must be symmetric."""
    degree_sums, internal_weight = Counter(), 0
    for vertex, neighbors in weights.items():
        degree_sums[segment_by_vertex[vertex]] += sum(neighbors.values())
        internal_weight += sum(
            weight
            for neighbor, weight in neighbors.items()
            if segment_by_vertex[neighbor] == segment_by_vertex[vertex]
        )
    total_degree = degree_sums.total()
    return internal_weight / total_degree - sum(
        (degree_sum / total_degree) ** 2 for degree_sum in degree_sums.values()
    )


def sequential_modularity_segments(weights):
    """Run 16 passes that move each vertex, in id order, to the segment with the highest modularity gain."""
    degrees = {vertex: sum(neighbors.values()) for vertex, neighbors in weights.items()}
    segment_by_vertex = {vertex: vertex for vertex in weights}
    degree_sums = dict(degrees)
    total_degree = sum(degrees.values())
    for vertex in sorted(weights) * 16:
        segment_weights = Counter({segment_by_vertex[vertex]: 0})
        for neighbor, weight in weights[vertex].items():
            segment_weights[segment_by_vertex[neighbor]] += weight
        loss, best = min(
            (degrees[vertex] * degree_sums[segment] / total_degree - w, segment)
            for segment, w in segment_weights.items()
        )
        if loss < 0:
            degree_sums[segment_by_vertex[vertex]] -= degrees[vertex]
            degree_sums[best] += degrees[vertex]
            segment_by_vertex[vertex] = best
    return segment_by_vertex


def sequential_blended_segments(weights, unit_vectors, alpha):
    """Run 16 sequential passes on a blend of modularity gain and trait similarity, scoring all segments per vertex."""
    ids = sorted(weights)
    index_by_vertex = {vertex: i for i, vertex in enumerate(ids)}
    vectors = np.array([unit_vectors.get(vertex, np.zeros(48)) for vertex in ids])
    degrees = np.array([sum(weights[vertex].values()) for vertex in ids], float)
    assignments = np.arange(len(ids))
    sizes = np.ones(len(ids))
    vector_sums = vectors.copy()
    degree_sums = degrees.copy()
    total_degree = max(degrees.sum(), 1)
    for i in list(range(len(ids))) * 16:
        neighbors = weights[ids[i]]
        segment_weights = np.bincount(
            assignments[[index_by_vertex[neighbor] for neighbor in neighbors]],
            list(neighbors.values()),
            len(ids),
        )
        gains = (
            alpha
            * (segment_weights - degrees[i] * degree_sums / total_degree)
            / total_degree
        )
        gains += (
            (1 - alpha)
            * (vector_sums @ vectors[i]).round(9)
            / np.maximum(sizes, 1) ** 2
        )
        if gains[best := gains.argmax()] > 0:
            for totals, contribution in (
                (sizes, 1),
                (vector_sums, vectors[i]),
                (degree_sums, degrees[i]),
            ):
                totals[assignments[i]] -= contribution
                totals[best] += contribution
            assignments[i] = best
    return {vertex: ids[segment] for vertex, segment in zip(ids, assignments)}


def normalize_traits(members):
    """Return each member's L2-normalized trait vector, skipping missing, wrong-length, non-finite and zero vectors."""
    vectors = {
        member: np.array(traits, float)
        for member, _, traits in members
        if traits and len(traits) == 48
    }
    return {
        member: x / np.linalg.norm(x)
        for member, x in vectors.items()
        if np.isfinite(x).all() and x.any()
    }


def fit_logistic_regression(features, labels):
    """Fit the intercept and weights by Newton's method, minimizing total log-loss plus an L2 penalty of ||w||^2 / 2."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return weights
