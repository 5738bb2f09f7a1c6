"""A linear classifier of documents that are given as (document, term, weight) rows.

Terms are hashed to a fixed number of positions, so the model has the same size for any vocabulary, and each
document becomes a sparse vector of unit length. MLlib fits a logistic regression to the vectors where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Positions for hashed terms; the fitted coefficients are as many numbers.
POSITIONS = 1 << 18


def document_vectors(docs: DataFrame, weights: DataFrame, doc: str, positions: int = POSITIONS) -> DataFrame:
    """``docs`` with the sparse vector ``features`` of their weights; a document without weights gets the zero vector."""
    hashed = weights.groupBy(doc, F.pmod(F.xxhash64("term"), F.lit(positions)).cast("int").alias("at")).agg(F.sum("weight").alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(doc)))
    entries = hashed.select(doc, F.struct("at", (F.col("w") / norm).alias("w")).alias("e")).groupBy(doc).agg(F.array_sort(F.collect_list("e")).alias("e"))
    vector = F.udf(lambda at, w: SparseVector(positions, at or [], w or []), VectorUDT())
    return docs.join(entries, doc, "left").withColumn("features", vector("e.at", "e.w")).drop("e")


@dataclass
class ConstantModel:
    """Names the only class there was to learn from."""

    label: int

    def transform(self, vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("prediction", F.lit(float(self.label)))


def fit(vectors: DataFrame, label: str, penalty: float = 1e-3, max_iter: int = 100):
    """A model with ``transform`` that adds ``prediction``; ``label`` is 0 or 1. Without any rows it names class 0."""
    classes = [r[0] for r in vectors.select(label).distinct().collect()]
    if len(classes) < 2:
        return ConstantModel(classes[0] if classes else 0)
    learner = LogisticRegression(labelCol=label, regParam=penalty, maxIter=max_iter, standardization=False)
    return learner.fit(vectors)
