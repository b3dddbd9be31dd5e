"""Convert fitted Spark ML decision trees to plain Python values and column expressions.

An expression can score array elements in place, whereas a model's `transform` requires one row per
element and a shuffle to reassemble the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """An internal node. The `low` branch is taken when the feature is at most the threshold."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def read_tree(model) -> Tree:
    """Parse a fitted Spark ML decision tree from its debug string. All features must be continuous."""

    def parse_subtree(nodes: Iterator[tuple[str, str, str]]) -> Tree:
        feature, threshold, prediction = next(nodes)
        return (
            float(prediction)
            if prediction
            else Split(
                int(feature),
                float(threshold),
                parse_subtree(nodes),
                parse_subtree(nodes),
            )
        )

    return parse_subtree(iter(_NODE.findall(model.toDebugString)))


def predict(tree: Tree, get_feature: Callable[[int], Column]) -> Column:
    """Build the tree's prediction expression. `get_feature` maps a feature index to its column."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    low_branch = F.when(
        get_feature(tree.feature) <= tree.threshold, predict(tree.low, get_feature)
    )
    return low_branch.otherwise(predict(tree.high, get_feature))
