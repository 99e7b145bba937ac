"""Brute-force reference implementations of the library's algorithms on plain Python lists."""

import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, count
from math import comb

from tests.sites import Posting


def distance(a, b):
    return sum((p - q) ** 2 for p, q in zip(a, b))


def manhattan(a, b):
    return sum(abs(p - q) for p, q in zip(a, b))


def nearest(point, centroids, metric=distance):
    return min(centroids, key=lambda label: (metric(point, centroids[label]), label))


def clusters(places, centroids, metric=distance):
    """Group points by nearest centroid, omitting empty clusters."""
    members = defaultdict(list)
    for point, frequency in Counter(places).items():
        members[nearest(point, centroids, metric)] += [point] * frequency
    return dict(members)


def inertia(places, centroids):
    members = clusters(places, centroids)
    return sum(
        distance(point, centroids[label])
        for label in members
        for point in members[label]
    )


def truncated_mean(places):
    return tuple(int(Fraction(sum(values), len(places))) for values in zip(*places))


def truncated_median(places):
    return tuple(
        int(statistics.median(map(Fraction, values))) for values in zip(*places)
    )


def fit(
    places, centroids, eta=20, max_iter=120, metric=distance, middle=truncated_mean
):
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in count(1):
        updated = {
            label: middle(members)
            for label, members in clusters(places, centroids, metric).items()
        }
        shift = sum(distance(centroids[label], updated[label]) for label in updated)
        centroids = centroids | updated
        if shift < eta or iteration >= max_iter:
            return centroids, iteration


def profile(places, axis):
    """Return a cluster's size, dominant language, its exact share, purity flag and median score."""
    counts = Counter(int(Fraction(x, axis.spread)) for x, _ in places)
    dominant_index = min(counts, key=lambda index: (-counts[index], index))
    median = int(statistics.median(Fraction(y) for _, y in places))
    share = 100 * counts[dominant_index] / len(places)
    return (
        len(places),
        axis.languages[dominant_index],
        share,
        100.0 * (len(counts) == 1),
        median,
    )


def bisecting_tree_nodes(places, node=1):
    """Yield the nodes of the bisecting k-means tree."""
    scores = [y for _, y in places]
    yield node, len(places), *truncated_mean(places), min(scores), max(scores)
    if node < 64 and min(places) != max(places):
        centroids, _ = fit(places, {2 * node: min(places), 2 * node + 1: max(places)})
        for child, members in clusters(places, centroids).items():
            yield from bisecting_tree_nodes(members, child)


def best_tiers(scores):
    """Split scores into up to three tiers, taking the first split with minimal squared error."""
    counts = Counter(scores)
    values = sorted(counts)

    def squared_error(tier):
        mean = Fraction(
            sum(value * counts[value] for value in tier), sum(map(counts.get, tier))
        )
        return sum(counts[value] * (value - mean) ** 2 for value in tier)

    cuts = combinations(range(1, len(values)), 2)
    splits = [
        (values[:first], values[first:second], values[second:])
        for first, second in cuts
    ]
    best_split = min(
        splits, key=lambda split: sum(map(squared_error, split)), default=zip(values)
    )
    return [
        [value for value in tier for _ in range(counts[value])] for tier in best_split
    ]


def silhouettes(places, centroids):
    """Compute each point's silhouette coefficient from pairwise distances, grouped by cluster."""
    members = {
        label: Counter(points) for label, points in clusters(places, centroids).items()
    }

    def compute_silhouette(point, assigned_label):
        if members[assigned_label].total() == 1 or len(members) == 1:
            return 0.0
        mean_distances = {
            label: Fraction(
                sum(
                    frequency * distance(point, other)
                    for other, frequency in counts.items()
                ),
                counts.total() - (label == assigned_label),
            )
            for label, counts in members.items()
        }
        a = mean_distances.pop(assigned_label)
        b = min(mean_distances.values())
        return float((b - a) / max(a, b))

    return {
        label: [
            value
            for point, frequency in counts.items()
            for value in [compute_silhouette(point, label)] * frequency
        ]
        for label, counts in members.items()
    }


def components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    groups = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (groups.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return {node: min(group) for node, group in groups.items()}


def question_points(postings, axis):
    """Return the coordinates of each answered question whose minimum tag is a known language."""
    tags = defaultdict(list)
    max_scores = defaultdict(int)
    for row in postings:
        if row.posting_type == 1:
            tags[row.id].append(row.tag or "")
        elif row.posting_type == 2:
            max_scores[row.parent_id] = max(max_scores[row.parent_id], row.score)
    return {
        question_id: (
            axis.spread * axis.languages.index(min(question_tags)),
            max_scores[question_id],
        )
        for question_id, question_tags in tags.items()
        if question_id in max_scores and min(question_tags) in axis.languages
    }


def adjusted_rand(contingency):
    """Compute the adjusted Rand index from a contingency table keyed by label pair."""
    marginals = Counter(), Counter()
    for labels, size in contingency.items():
        for marginal, label in zip(marginals, labels):
            marginal[label] += size
    index, a, b = (
        sum(comb(size, 2) for size in sizes.values())
        for sizes in (contingency, *marginals)
    )
    expected = Fraction(a * b, comb(sum(contingency.values()), 2))
    maximum = Fraction(a + b, 2)
    return (
        float((index - expected) / (maximum - expected)) if maximum != expected else 1.0
    )


def merged(postings, change_feed):
    """Return the postings after applying the latest upsert or delete for each id."""
    latest = {
        row[4]: row for row in sorted(change_feed, key=lambda row: (row[1], row[0]))
    }
    upserts = [Posting(*row[4:]) for row in latest.values() if row[3] != "delete"]
    return [row for row in postings if row.id not in latest] + upserts
