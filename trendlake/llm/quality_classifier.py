"""Document quality scoring with histogram gradient-boosted trees over document statistics.

Each tree is a perfect binary tree stored in flat arrays, with the children of node i at 2i + 1 and 2i + 2.
This vectorises inference across all documents in a batch and all trees, with one array operation per level.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from trendlake.llm.batches import text_function, sanitize_text
from trendlake.llm.statistics import bin_features, count_texts, feature_matrix

_N_BINS = 64


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


class BoostedTrees(NamedTuple):
    """Tree ensemble with one array row per tree. Unsplit nodes have an infinite threshold, so all examples go left."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the probability that each example is good quality."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(examples))[:, None]
        nodes = np.zeros((len(examples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    examples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    l2: float,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-hand bin. All bins go left if no gain exceeds `min_gain`."""
    histogram_indices = nodes * _N_BINS + bins
    gradient, hessian = (
        np.stack(
            [
                np.bincount(row, values, n_nodes * _N_BINS).reshape(n_nodes, -1)
                for row in histogram_indices
            ],
            1,
        ).cumsum(2)
        for values in grad_hess
    )
    total_gradient = gradient[..., -1:]
    total_hessian = hessian[..., -1:]
    gains = (
        gradient**2 / (hessian + l2)
        + (total_gradient - gradient) ** 2 / (total_hessian - hessian + l2)
        - total_gradient**2 / (total_hessian + l2)
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _N_BINS)
    return features, np.where(gains.max(axis=1) > min_gain, split_bins, _N_BINS - 1)


def fit_trees(
    features: np.ndarray,
    is_good: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.15,
    l2: float = 2.0,
    min_gain: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the output of `sample_labelled_examples` using Newton boosting on the logistic loss.

    An empty training set yields a score of 0.5 for every document; a single-class one yields a constant score.
    """
    cuts, bins = bin_features(features, _N_BINS)
    bin_edges = np.array(
        [np.pad(row, (0, _N_BINS - len(row)), constant_values=np.inf) for row in cuts]
    )
    bins = np.ascontiguousarray(bins.T)
    rows = np.arange(len(is_good))
    n_leaves = 2**depth
    model = BoostedTrees(
        float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))),
        np.zeros((n_trees, n_leaves - 1), np.intp),
        np.zeros((n_trees, n_leaves - 1)),
        np.zeros((n_trees, n_leaves)),
    )
    margins = np.full(len(is_good), model.prior)
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        grad_hess = (is_good - probs, probs * (1 - probs))
        nodes = np.zeros(len(is_good), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, grad_hess, l2, min_gain
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
        gradient, hessian = (
            np.bincount(nodes, values, n_leaves) for values in grad_hess
        )
        model.leaves[tree] = learning_rate * gradient / (hessian + l2)
        margins += model.leaves[tree, nodes]
    return model


def quality_score(
    docs: DataFrame, model: BoostedTrees, text_column: str = "text"
) -> Column:
    """Return a column with the probability (0 to 1) that each document's full text is good quality.

    The score depends only on the text, so null or duplicate ids and other columns have no effect.
    Null text is scored as empty text, whose statistics are all 0. A value equal to a split threshold
    goes to the left child, and empty input produces no rows.
    """

    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(feature_matrix(count_texts(texts))))

    return text_function(docs.sparkSession, score_quality, "double")(
        sanitize_text(text_column)
    )
