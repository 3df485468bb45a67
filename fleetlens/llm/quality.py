"""Text quality from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Each path from a root to a node
is a rule, a conjunction of bounds on statistics. A logistic regression with a
lasso penalty gives most rules no weight; the others become one Spark column
expression, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.texts import written

#: Characters that running prose hardly uses.
SYMBOLS = "#$%&*@^~|<>{}[]=+_\\/!"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ"
DIGITS = "0123456789"
TREES, DEPTH, LASSO, SEED = 12, 3, 0.002, 11

#: A bound on a statistic: its name, whether the value must be above, and the limit.
Bound = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text; null and empty texts give zeros."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    lines = F.split(text, "\n")

    def share(of: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, of, ""))) / chars

    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        "distinct_word_share": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_line_share": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbol_share": share(SYMBOLS),
        "capital_share": share(CAPITALS),
        "digit_share": share(DIGITS),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a tuple of bounds that must all hold."""

    intercept: float
    rules: tuple[tuple[tuple[Bound, ...], float], ...]

    def score(self, values: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression."""
        total = F.lit(self.intercept)
        for bounds, weight in self.rules:
            total = total + F.when(_holds(bounds, values), F.lit(weight)).otherwise(F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-total))


def _holds(bounds: tuple[Bound, ...], values: dict[str, Column]) -> Column:
    held = F.lit(True)
    for name, above, limit in bounds:
        held = held & (values[name] > limit if above else values[name] <= limit)
    return held


def _paths(node, names: list[str], above: tuple[Bound, ...] = ()) -> list[tuple[Bound, ...]]:
    """All conjunctions from the root down to each node below it."""
    found = [above] if above else []
    if node.subtreeDepth():
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*above, (name, False, limit)))
        found += _paths(node.rightChild(), names, (*above, (name, True, limit)))
    return found


def _tidy(bounds: tuple[Bound, ...]) -> tuple[Bound, ...]:
    """One bound per statistic and side: the tightest."""
    kept: dict[tuple[str, bool], float] = {}
    for name, above, limit in bounds:
        kept[name, above] = (max if above else min)(limit, kept.get((name, above), limit))
    return tuple((n, a, x) for (n, a), x in sorted(kept.items()))


def fit(described: DataFrame) -> RuleModel:
    """Fit rules on rows with the statistics and an int column ``label``.

    With no rows, or rows of one label only, the score is that label's share.
    """
    counts = {r["label"]: r["count"] for r in described.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -3.0, 1: 3.0}.get(next(iter(counts), None), 0.0), ())
    names = [c for c in described.columns if c != "label"]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(described)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({_tidy(p) for tree in forest.trees for p in _paths(tree._java_obj.rootNode(), names)})
    values = {n: F.col(n) for n in names}
    marked = described.select("label", *[_holds(r, values).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=marked.columns[1:], outputCol="features").transform(marked)
    fitted = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60, standardization=False).fit(held)
    weighted = tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6)
    return RuleModel(float(fitted.intercept), weighted)


def learned(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on every document of ``docs`` that ``labels`` (doc_id, quality) cover.

    A document with contradicting labels counts once, with the larger one.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    values = statistics(F.col("text"))
    described = docs.select("doc_id", *[c.alias(n) for n, c in values.items()])  # numbers are joined, not texts
    return fit(written(described.join(known, "doc_id").select("label", *values), "statistics"))


def scored(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its ``score``: the probability of
    good quality. Null texts are scored as empty ones."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    used = {name for bounds, _ in model.rules for name, _, _ in bounds}
    values = {n: c for n, c in statistics(F.col("text")).items() if n in used}
    described = packed.select("row", *[c.alias(n) for n, c in values.items()])
    return described.select("row", model.score({n: F.col(n) for n in values}).alias("score"))
