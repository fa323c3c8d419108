"""Document quality from a sparse ensemble of rules over text statistics.

Trees grown on the statistics propose conjunctive rules, a lasso logistic
regression keeps the few that matter, and the result is compiled into one
column expression, so scoring is a plain projection over the documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import materialise

#: A rule is a conjunction of (statistic, "<=" or ">", threshold).
Rule = tuple[tuple[str, str, float], ...]

STATISTICS = ("words", "word_length", "distinct_words", "symbols", "upper_case")


def text_statistics(df: DataFrame, text: str) -> DataFrame:
    """Add the columns of ``STATISTICS``, computed over the whole text; null counts as empty.

    Shares are per character or per word; an empty text has 0 everywhere.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(t), F.lit(1)).cast("double")
    n_words = F.when(F.length(t) == 0, 0).otherwise(F.size("_words")).cast("double")
    per_word = F.greatest(n_words, F.lit(1.0))
    return df.withColumn("_words", F.split(t, " ")).withColumns({
        "words": n_words,
        "word_length": F.length(t) / per_word,
        "distinct_words": F.when(F.length(t) == 0, 0.0).otherwise(F.size(F.array_distinct("_words")) / per_word),
        "symbols": F.regexp_count(t, F.lit(r"[!#$%&*+/<=>@\\^_`{|}~]")) / chars,
        "upper_case": F.regexp_count(t, F.lit(r"\p{Lu}")) / chars,
    }).drop("_words")


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the logistic of the intercept plus the weights of the rules that hold."""

    intercept: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of the positive label as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """The condition of a rule over the statistics columns."""
    out = F.lit(True)
    for name, sign, limit in rule:
        out = out & (F.col(name) <= limit if sign == "<=" else F.col(name) > limit)
    return out


def tree_rules(description: str, names: tuple[str, ...]) -> set[Rule]:
    """The path to every node of a forest, read from its printed form, as simplified rules."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, names[int(found[2])], found[3], float(found[4])))
        tightest: dict[tuple[str, str], float] = {}
        for _, name, sign, limit in path:
            known = tightest.get((name, sign), limit)
            tightest[name, sign] = min(known, limit) if sign == "<=" else max(known, limit)
        rules.add(tuple(sorted((name, sign, limit) for (name, sign), limit in tightest.items())))
    return rules


def fit_rules(
    labelled: DataFrame, label: str, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleEnsemble:
    """Learn a rule ensemble from rows with the statistics and a 0/1 label.

    Rows with a null label are left out. Without both labels there is nothing to
    tell apart: the ensemble then has no rule and scores everything 0.5 (no
    rows), near 1 (only positive) or near 0 (only negative).
    """
    rows = materialise(
        labelled.where(F.col(label).isin(0, 1))
        .select(F.col(label).cast("double").alias("label"), *STATISTICS), "rule-training")
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble(intercept=(seen.get(1.0, 0) > 0) * 5.0 - (seen.get(0.0, 0) > 0) * 5.0)
    vectors = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")).cache()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, featureSubsetStrategy="onethird", seed=seed
    ).fit(vectors)
    vectors.unpersist()
    rules = sorted(tree_rules(forest.toDebugString, STATISTICS))
    indicators = rows.select(
        "label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features")).cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(indicators)
    indicators.unpersist()
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w}
    return RuleEnsemble(float(model.intercept), weights)
