"""Quality scores of documents by a sparse ensemble of rules.

Shallow trees over text statistics are grown on labelled rows; every path in them is a rule, a conjunction
of bounds. A logistic regression with lasso penalty keeps the few rules that matter, and those become one
Spark column expression that scores whole texts in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.common import free_name, stored

#: The most labelled rows that training reads; rows beyond them are left out by a hash of their id.
TRAINING_ROWS = 20_000


def statistics(text: Column) -> dict[str, Column]:
    """What the rules may look at, from the whole text. A null or empty text has zero everywhere."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    count = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / size

    return {
        "words": F.log1p(F.size(words).cast("double")),
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "word_length": F.length(text) / count,
        "upper_case": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "marks": share(r"[!?]+"),
        "symbols": share(r"[#$%&*|<>{}=~^_\\/@+\[\]]+"),
        "lines": F.size(F.split(text, "\n")) / count,
    }


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics, ``above < value <= to`` for each named one, and the rule's weight."""

    bounds: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def holds(self, of: str | None = None) -> Column:
        """Whether the rule holds for the statistics in the struct column ``of``, or in columns by their names."""
        out = F.lit(True)
        for name, above, to in self.bounds:
            value = F.col(f"`{of}`.{name}" if of else name)
            out = out & (value > above) if above > float("-inf") else out
            out = out & (value <= to) if to < float("inf") else out
        return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and their intercept, in log odds of good quality."""

    intercept: float
    rules: list[Rule] = field(default_factory=list)

    def score(self, of: str) -> Column:
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds = odds + F.when(rule.holds(of), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _paths(node, names: list[str], bounds: dict[str, tuple[float, float]], out: set[Rule]) -> None:
    if bounds:
        out.add(Rule(tuple((n, *b) for n, b in sorted(bounds.items()))))
    if node.subtreeDepth() == 0:
        return
    name, at = names[node.split().featureIndex()], node.split().threshold()
    above, to = bounds.get(name, (float("-inf"), float("inf")))
    _paths(node.leftChild(), names, bounds | {name: (above, min(to, at))}, out)
    _paths(node.rightChild(), names, bounds | {name: (max(above, at), to)}, out)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn rules for ``labels.quality`` (1 good, 0 bad) from the labelled texts of ``docs``.

    At most ``rows`` labels are used, those whose ids have the smallest hashes; rows without an id or a label
    are left out. With labels of one kind, or none, the model scores every text alike.
    """
    chosen = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    columns = statistics(F.col("text"))
    table = stored(texts.select("label", *[c.alias(n) for n, c in columns.items()]))
    good, n = table.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    if good in (0, n):
        return RuleModel(0.0 if not n else 5.0 if good else -5.0)

    names = list(columns)
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(table)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(vectors)
    found: set[Rule] = set()
    for tree in forest.trees:
        _paths(tree._call_java("rootNode"), names, {}, found)
    rules = sorted(found, key=lambda r: r.bounds)
    if not rules:
        return RuleModel(0.0)
    table = table.select("label", *[r.holds().cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="rules").transform(table).select("label", "rules")
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(stored(held))
    weighted = [Rule(r.bounds, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleModel(float(lasso.intercept), weighted)


def with_scores(docs: DataFrame, model: RuleModel, into: str = "score") -> DataFrame:
    """Every row with the chance from 0 to 1 that its text is good. ``into`` must not name a column of ``docs``."""
    of = free_name([*docs.columns, into], "statistics")
    columns = F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return docs.withColumn(of, columns).withColumn(into, model.score(of)).drop(of)


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learned from ``labels`` calls good, with the columns of ``docs``."""
    score = free_name(docs.columns, "score")
    return with_scores(docs, fit(docs, labels), score).filter(F.col(score) >= 0.5).select(*docs.columns)
