"""A fitted decision tree as plain rules over measurements, and the shallower trees within it."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabgrade.operators.models import spec_of

_TEST = re.compile(r"\(feature (\d+) (<=|>) (\S+)\)")
_LEAF = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class Rule:
    """The grade of all rows whose features lie within ``bounds``: name to (above, up to), None meaning no bound."""

    grade: int
    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def met(self) -> Column:
        """True for rows that meet every condition."""
        met = F.lit(True)
        for name, (above, up_to) in self.bounds.items():
            if above is not None:
                met = met & (F.col(name) > above)
            if up_to is not None:
                met = met & (F.col(name) <= up_to)
        return met


def rules_of(model: PipelineModel) -> list[Rule]:
    """One rule per leaf of a saved decision tree, read from Spark's own description of it.

    Several tests of a feature on the way to a leaf become one range.  The rules'
    conditions exclude each other and cover every row without missing features.
    """
    names = spec_of(model).features
    rules, path = [], []
    for line in model.stages[1].toDebugString.splitlines()[1:]:
        depth = len(line) - len(line.lstrip())
        path = [step for step in path if step[0] < depth]
        if test := _TEST.search(line):
            path.append((depth, names[int(test[1])], test[2], float(test[3])))
        elif leaf := _LEAF.search(line):
            bounds = {}
            for name in names:
                above = [value for _, feature, side, value in path if feature == name and side == ">"]
                up_to = [value for _, feature, side, value in path if feature == name and side == "<="]
                if above or up_to:
                    bounds[name] = max(above, default=None), min(up_to, default=None)
            rules.append(Rule(int(float(leaf[1])), bounds))
    return rules


def grades_by_depth(model: PipelineModel, depths: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(leaf, depth, grade)`` for every leaf of a decision tree: what trees of smaller depths grade its rows.

    A tree is grown level by level, and no split depends on how many levels follow.
    So the tree of a smaller depth is this one cut off there, where each node
    gives the grade of most of its training rows.  Leaves are numbered from 0 as
    by the model's ``leafCol``.
    """
    found, leaves = [], 0
    todo = [(model.stages[1]._call_java("rootNode"), [])]
    while todo:
        node, above = todo.pop()
        path = [*above, int(node.prediction())]
        if node.getClass().getSimpleName() == "LeafNode":
            found += [(leaves, depth, path[min(depth, len(path) - 1)]) for depth in depths]
            leaves += 1
        else:
            todo += [(node.rightChild(), path), (node.leftChild(), path)]
    return found
