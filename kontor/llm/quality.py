"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root to a node is a rule, a
conjunction of bounds on statistics. A logistic regression with lasso penalty weighs the rules and
drops most. What remains is one column expression, so scoring is a projection over the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables, trees

#: Labelled documents that a model is fitted on, at most; chosen by a hash of their key.
SAMPLE_ROWS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.001
ACCEPTED = 0.7

STATISTICS = ["chars", "words", "word_length", "capitals", "symbols", "digits", "repeated", "distinct", "lines"]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``stats``, a struct of statistics of the whole text; all are 0 for an empty or NULL text.

    Counts of characters and words; mean word length; capitals, symbols and digits per character;
    words that repeat the word before, per word; distinct words per word; distinct lines per line.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = docs.withColumns({"__text": whole, "__words": F.filter(F.split(whole, r"\s+"), lambda w: w != ""),
                              "__lines": F.split(whole, "\n")})
    body, words, lines = F.col("__text"), F.size("__words"), F.size("__lines")
    chars = F.length(body)

    def per(count: Column, of: Column) -> Column:
        return F.coalesce(F.try_divide(count.cast("double"), of), F.lit(0.0))

    def matches(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern))

    values = [chars.cast("double"), words.cast("double"), per(chars, words), per(matches(r"\p{Lu}"), chars),
              per(matches(r"[^\p{L}\p{N}\s]"), chars), per(matches("[0-9]"), chars),
              per(matches(r"(?<!\S)(\S++)\s(?=\1(?!\S))"), words), per(F.size(F.array_distinct("__words")), words),
              F.when(chars == 0, 0.0).otherwise(per(F.size(F.array_distinct("__lines")), lines))]
    stats = F.struct(*(v.alias(n) for v, n in zip(values, STATISTICS)))
    return parts.withColumn("stats", stats).drop("__text", "__words", "__lines")


@dataclass
class RuleEnsemble:
    """Weighted rules; each rule is a path of conditions on the numbered statistics."""
    intercept: float
    rules: list[tuple[float, tuple[trees.Condition, ...]]]

    def score(self, stats: str = "stats") -> Column:
        """Probability of good quality, from 0 to 1."""
        columns = [F.col(f"{stats}.{name}") for name in STATISTICS]
        total = F.lit(self.intercept)
        for weight, path in self.rules:
            total = total + F.when(trees.holds(path, columns), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules as text, the weightiest first."""
        return [f"{weight:+.3f} if " + " and ".join(
            f"{STATISTICS[c.feature]} {'<=' if c.below else '>'} {c.threshold:.4g}" for c in path)
            for weight, path in sorted(self.rules, key=lambda r: -abs(r[0]))]


def fit_rules(labelled: DataFrame, seed: int = 7) -> RuleEnsemble:
    """Fit rules on rows of ``stats`` and ``label`` (1 good, 0 bad).

    With a single label, or no rows, the ensemble has no rules and gives that label's frequency
    (one half without rows), kept off 0 and 1.
    """
    # The rows are few, and fitting runs many short jobs over them: two partitions serve best.
    data = tables.saved(labelled.select("stats", F.col("label").cast("double").alias("label")), "rule-sample").coalesce(2).cache()
    total, good = data.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        share = (good + 1) / (total + 2)
        return RuleEnsemble(math.log(share / (1 - share)), [])
    features = data.select("label", "stats", array_to_vector(
        F.array(*(F.col(f"stats.{n}") for n in STATISTICS))).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, subsamplingRate=0.5,
                                    featureSubsetStrategy="onethird").fit(features)
    paths = list(dict.fromkeys(
        leaf.path[:n] for tree in trees.read_trees(forest) for leaf in tree for n in range(1, len(leaf.path) + 1)))
    columns = [F.col(f"stats.{n}") for n in STATISTICS]
    held = data.select("label", array_to_vector(F.array(
        *(trees.holds(p, columns).cast("double") for p in paths))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=30).fit(held)
    data.unpersist()
    return RuleEnsemble(lasso.intercept, [(w, p) for w, p in zip(lasso.coefficients.toArray().tolist(), paths) if w])


def held_out(key: Column) -> Column:
    """A fixed quarter of all keys, never used for fitting."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit on documents (``doc_id, text``) with a label (``doc_id, quality``) outside the held-out
    quarter. Of conflicting labels the majority counts, in a tie the good one."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.avg("quality").alias("quality")).where("quality is not null")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The sample's size is bounded, so it can go to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return fit_rules(with_statistics(chosen).withColumn("label", (F.col("quality") >= 0.5).cast("int")))


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` to documents; other columns stay."""
    return with_statistics(docs).withColumn("score", model.score()).drop("stats")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, tables.read(spark, tables_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
