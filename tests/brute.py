"""Plain-Python full-batch gradient descent, entry by entry, for checking."""

import collections
import math


def sigmoid(z):
    if z < -700:
        return 0.0
    return 1.0 / (1.0 + math.exp(-z))


def train(rows, iterations, step, reg=0.01, decay=0.95, init=0.001, start=None, first=0):
    """``rows``: (sample_id, label, feature_id, value); returns (losses, weights)."""
    samples = collections.defaultdict(list)
    labels = {}
    for sid, label, fid, value in rows:
        labels[sid] = label
        samples[sid]
        if fid is not None:
            samples[sid].append((fid, value))
    weights = dict(start or {})
    for entries in samples.values():
        for fid, _ in entries:
            weights.setdefault(fid, init)
    losses = []
    for t in range(first, iterations):
        loss = 0.0
        update = collections.defaultdict(float)
        eta = step * decay**t
        for sid, entries in samples.items():
            p = sigmoid(sum(v * weights[f] for f, v in entries))
            y = labels[sid]
            q = p if y == 1 else 1 - p
            loss -= math.log(max(q, 1e-15))
            for f, v in entries:
                update[f] += eta * ((y - p) * v - reg * weights[f])
        losses.append(loss)
        if t == iterations - 1:
            break
        for f, d in update.items():
            weights[f] += d
    return losses, weights
