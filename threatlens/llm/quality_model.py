"""A quality score from a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents.  Every path from a root to a node
is a rule, a conjunction of comparisons of statistics.  A lasso logistic
regression over the rules keeps the few that matter, and these are compiled into
one Spark column expression, so that scoring is a projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES, DEPTH, LASSO, SEED = 12, 3, 0.002, 7


def features(s: str = "s") -> dict[str, Column]:
    """The inputs of rules, each defined for empty texts too, from the statistics struct ``s``."""
    def share(above: str, below: str) -> Column:
        return F.col(f"{s}.{above}") / F.greatest(F.col(f"{s}.{below}"), F.lit(1))

    return {
        "log_words": F.log1p(F.col(f"{s}.n_words")),
        "word_length": share("word_chars", "n_words"),
        "longest_word": F.log1p(F.col(f"{s}.longest_word")),
        "symbols": share("n_symbols", "word_chars"),
        "upper": share("n_upper", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "distinct": share("n_distinct_words", "n_words"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
        "line_words": share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold: (feature, above, threshold), above meaning greater than."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self, values: dict[str, Column]) -> Column:
        held = F.lit(True)
        for name, above, at in self.tests:
            held = held & ((values[name] > at) if above else (values[name] <= at))
        return held.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the intercept plus the weights of rules that hold."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, values: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + weight * rule.column(values)
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], tests: tuple = ()) -> list[Rule]:
    """The rules of a Spark tree's node and all below it."""
    rules = [Rule(tests)] if tests else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, at = names[node.split().featureIndex()], node.split().threshold()
        rules += _paths(node.leftChild(), names, (*tests, (name, False, at)))
        rules += _paths(node.rightChild(), names, (*tests, (name, True, at)))
    return rules


def fit_rules(labelled: DataFrame, label: str = "quality", s: str = "s") -> RuleModel:
    """Learns from the rows of ``labelled`` (the statistics struct ``s`` and a 0/1 label; other labels are left out).

    With fewer than two classes the model is a constant: the share of ones, smoothed, and a half without rows.
    """
    values = features(s)
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("label"), *[v.alias(k) for k, v in values.items()]).persist()
    try:
        n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if ones in (0, n):
            return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
        names = list(values)
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird",
                                        minInstancesPerNode=5).fit(
            rows.select("label", array_to_vector(F.array(*names)).alias("features")))
        rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._java_obj.rootNode(), names)))
        if not rules:
            return RuleModel(math.log(ones / (n - ones)), ())
        held = F.array(*[r.column({k: F.col(k) for k in names}) for r in rules])
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(
            rows.select("label", array_to_vector(held).alias("features")))
        weights = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
        return RuleModel(float(lasso.intercept), weights)
    finally:
        rows.unpersist()
