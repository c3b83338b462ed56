"""Text quality by a sparse ensemble of rules.

Shallow decision trees over text statistics suggest rules: every path from a root is a conjunction of comparisons.
A logistic regression with an L1 penalty weighs all rules at once and drops most. What remains compiles into one
Spark column expression, so scoring is a scan with built-in functions that anyone can read and keep.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.samples import labelled_sample
from nightledger.session import cut_lineage

STATISTICS = ("characters", "words", "word_length", "capitals", "digits", "marks", "symbols", "lines", "distinct_words")
#: A rule is a tuple of (statistic, whether it must exceed the bound, bound).
Rule = tuple[tuple[str, bool, float], ...]


class QualityModel(NamedTuple):
    constant: float
    rules: list[tuple[Rule, float]]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; null counts as empty, whose shares are 0."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(length, F.lit(1))

    words = F.split(F.trim(text), r"\s+")
    count = F.size(words)
    some = F.when(length > 0, 1.0).otherwise(0.0)
    return {
        "characters": length.cast("double"),
        "words": count * some,
        "word_length": length / count,
        "capitals": share(r"\p{Lu}+") * some,
        "digits": share(r"\p{N}+") * some,
        "marks": share(r"[.,;:!?'\"()-]+") * some,
        "symbols": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]+") * some,
        "lines": F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + some,
        "distinct_words": F.size(F.array_distinct(words)) / count,
    }


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_class: int = 10_000, trees: int = 20, depth: int = 3
) -> QualityModel:
    """Learn rules from at most `rows_per_class` documents of each label; with one label only, scores are constant."""
    sample = labelled_sample(docs, labels, label, rows_per_class)
    rows = cut_lineage(sample.select("label", F.struct(*[c.alias(n) for n, c in text_statistics(F.col("text")).items()]).alias("s")).select("label", "s.*"))
    seen = {row["label"] for row in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return QualityModel({0: -5.0, 1: 5.0}.get(next(iter(seen), None), 0.0), [])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, maxBins=128, seed=7).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    applied = rows.select("label", *[_holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)])
    inputs = VectorAssembler(inputCols=applied.columns[1:], outputCol="features").transform(applied).select("label", "features")
    # The sample is bounded and every step of the fit is a job of its own, so one task for each is the quickest.
    fitted = LogisticRegression(labelCol="label", regParam=0.002, elasticNetParam=1.0, maxIter=100, tol=1e-4).fit(cut_lineage(inputs.coalesce(1)))
    weighed = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return QualityModel(float(fitted.intercept), weighed)


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with column score, from 0 to 1: how likely the label is 1. Every row gets one, empty texts too."""
    statistics = F.struct(*[column.alias(name) for name, column in text_statistics(F.col(text_col)).items()])

    def score(found: Column) -> Column:
        points = reduce(Column.__add__, (F.when(_holds(rule, found), weight).otherwise(0.0) for rule, weight in model.rules), F.lit(model.constant))
        return 1 / (1 + F.exp(-points))

    # A lambda's argument is computed once, however many rules read it.
    return docs.withColumn("score", F.transform(F.array(statistics), score)[0])


def tree_rules(description: str) -> list[Rule]:
    """All paths of a fitted tree, from its text form: If (feature 2 <= 0.5) ... Else (feature 2 > 0.5) ..."""
    rules, path = [], []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        if test:
            depth = len(test[1])
            path = [(at, step) for at, step in path if at < depth] + [(depth, (STATISTICS[int(test[2])], test[3] == ">", float(test[4])))]
            rules.append(tuple(step for _, step in path))
    return rules


def _holds(rule: Rule, statistics: Column | None = None) -> Column:
    """Whether a row keeps a rule; the statistics are its columns or the fields of a struct."""
    values = [(F.col(name) if statistics is None else statistics[name], above, bound) for name, above, bound in rule]
    return reduce(Column.__and__, (value > bound if above else value <= bound for value, above, bound in values))
