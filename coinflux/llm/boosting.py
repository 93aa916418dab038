"""Gradient-boosted trees, stored as flat arrays.

A bounded training matrix is fitted in memory, a table of any size by MLlib; the resulting
:class:`Forest` is a few small arrays that travel to the executors with the task and score
batches of rows by stepping all of them through one tree level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. Node k has the children 2k+1 and 2k+2;
    ``feature`` and ``threshold`` are (trees, 2^depth - 1), ``leaf`` is (trees, 2^depth)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of x; values that are not finite count as 0."""
        x = np.nan_to_num(np.asarray(x, dtype=np.float64), posinf=0.0, neginf=0.0)
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1.0 / (1.0 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
        rate: float = 0.15, l2: float = 1.0, min_rows: int = 10) -> Forest:
    """Fit log-loss boosted trees to the 0/1 labels y.

    Features are cut into quantile bins once; each level sums gradients per (node, feature,
    bin) and takes the best cut of every node. Without rows, or with one class only, the
    forest has no trees and predicts the smoothed share of class 1.
    """
    y = np.asarray(y, dtype=np.float64)
    inner = 2 ** depth - 1
    none = _constant((y.sum() + 0.5) / (len(y) + 1.0), inner)
    base = none.base
    if len(y) == 0 or y.min() == y.max():
        return none
    x = np.nan_to_num(np.asarray(x, dtype=np.float64), posinf=0.0, neginf=0.0)
    width = x.shape[1]
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j], side="left")
                       for j in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    score, rows = np.full(len(y), base), np.arange(len(y))
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1.0 / (1.0 + np.exp(-score))
        gradient, hessian = p - y, p * (1.0 - p)
        node = np.zeros(len(y), dtype=np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        bin_of = np.full(inner, bins)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = (cell + (node - first)[:, None] * (width * bins)).ravel()
            size = count * width * bins
            shape = (count, width, bins)
            g = np.bincount(at, np.repeat(gradient, width), size).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(hessian, width), size).reshape(shape).cumsum(2)
            n = np.bincount(at, minlength=size).reshape(shape).cumsum(2)
            g_all, h_all, n_all = g[:, :, -1:], h[:, :, -1:], n[:, :, -1:]
            gain = (g ** 2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2)
                    - g_all ** 2 / (h_all + l2))
            gain[(n < min_rows) | (n_all - n < min_rows)] = 0.0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                j, b = divmod(int(best[k]), bins)
                feature[first + k], bin_of[first + k] = j, b
                threshold[first + k] = cuts[b, j] if b < bins - 1 else np.inf
            node = 2 * node + 1 + (binned[rows, feature[node]] > bin_of[node])
        node -= inner
        value = (-np.bincount(node, gradient, inner + 1)
                 / (np.bincount(node, hessian, inner + 1) + l2)) * rate
        score += value[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return Forest(base, np.array(features), np.array(thresholds), np.array(leaves))


def _constant(share: float, inner: int) -> Forest:
    return Forest(float(np.log(share / (1.0 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                  np.zeros((0, inner + 1)))


def fit_table(rows: DataFrame, features: str, label: str, weight: str, trees: int = 60, depth: int = 4,
              bins: int = 64, rate: float = 0.15) -> Forest:
    """Fit trees to all rows of a table with arrays of finite features and 0/1 labels. As in
    :func:`fit`, there are no trees without rows or with one class only."""
    inner = 2 ** depth - 1
    n, ones = (x or 0.0 for x in rows.agg(F.sum(weight), F.sum(F.col(weight) * F.col(label))).first())
    if ones in (0, n):
        return _constant((ones + 0.5) / (n + 1.0), inner)
    model = GBTClassifier(featuresCol="_features", labelCol=label, weightCol=weight, maxIter=trees, maxDepth=depth,
                          maxBins=bins, stepSize=rate, seed=7).fit(
        rows.select(array_to_vector(features).alias("_features"), label, weight))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for k, (tree, share) in enumerate(zip(model.trees, model.treeWeights)):
        open_nodes = [(0, tree._call_java("rootNode"))]
        while open_nodes:
            at, node = open_nodes.pop()
            if at >= inner:
                leaf[k, at - inner] = 2 * share * node.prediction()  # MLlib's margin is half the log odds
            elif node.subtreeDepth():
                feature[k, at], threshold[k, at] = node.split().featureIndex(), node.split().threshold()
                open_nodes += [(2 * at + 1, node.leftChild()), (2 * at + 2, node.rightChild())]
            else:  # an early leaf: every row goes left from here
                open_nodes.append((2 * at + 1, node))
    return Forest(0.0, feature, threshold, leaf)
