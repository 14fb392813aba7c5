"""Trained decision trees as conditions over columns."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = re.compile(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_LEAF = re.compile(r" *Predict: (\S+)")


class Condition(NamedTuple):
    """``feature <= threshold`` if ``below``, else ``feature > threshold``."""
    feature: int
    below: bool
    threshold: float


class Leaf(NamedTuple):
    path: tuple[Condition, ...]
    value: float


def read_trees(model) -> list[list[Leaf]]:
    """The leaves of each tree of a Spark tree ensemble, from the model's printed form."""
    trees: list[list[Leaf]] = []
    path: list[tuple[int, Condition]] = []
    for line in model.toDebugString.splitlines():
        if line.lstrip().startswith("Tree "):
            trees.append([])
            path = []
        elif split := _SPLIT.match(line):
            depth = len(split[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, Condition(int(split[3]), split[4] == "<=", float(split[5]))))
        elif leaf := _LEAF.match(line):
            trees[-1].append(Leaf(tuple(c for _, c in path), float(leaf[1])))
    return trees


def holds(path: tuple[Condition, ...], features: list[Column]) -> Column:
    """Whether all conditions of a path hold."""
    out = F.lit(True)
    for feature, below, threshold in path:
        out = out & (features[feature] <= threshold if below else features[feature] > threshold)
    return out


def tree_value(leaves: list[Leaf], features: list[Column]) -> Column:
    """A tree's prediction as nested conditions that follow its splits."""
    def node(leaves: list[Leaf], depth: int) -> Column:
        if len(leaves) == 1:
            return F.lit(leaves[0].value)
        split = leaves[0].path[depth]
        same = [leaf for leaf in leaves if leaf.path[depth] == split]
        rest = [leaf for leaf in leaves if leaf.path[depth] != split]
        return F.when(holds((split,), features), node(same, depth + 1)).otherwise(node(rest, depth + 1))

    return node(leaves, 0)
