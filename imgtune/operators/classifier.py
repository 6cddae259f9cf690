"""A linear classifier on the features of a frozen network.

Training it is a convex problem, so it needs no learning rate, no schedule and no
mini-batches: Spark MLlib's L-BFGS solver goes over the stored features a few dozen
times and adds up one gradient per pass, whose size is labels x features. That
costs one forward pass per image, where fine-tuning takes a forward and a backward
pass per image and epoch.

The classifier minimises the mean of -log(probability of the label) plus
``penalty`` times the sum of squared weights; intercepts are free. Each feature is
shifted and scaled to mean 0 and standard deviation 1 over the training rows; one
that is constant there becomes 0 everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PENALTY = 0.05


@dataclass
class LinearClassifier:
    """``labels`` in ascending order, one per probability; ``model`` is missing where there are fewer than two."""

    labels: list[int]
    model: PipelineModel | None

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities`` (one per known label) and ``place``, that of the row's own label among them, from 1.

        ``place`` is null for rows without a known label, and both are null if no label is known.
        """
        if not self.labels:
            return rows.withColumns({"probabilities": F.lit(None).cast("array<double>"), "place": F.lit(None).cast("int")})
        if self.model is None:
            scored = rows.withColumn("probabilities", F.array(F.lit(1.0)))
        else:
            scored = (self.model.transform(rows.withColumn("_vector", array_to_vector("features")))
                      .withColumn("probabilities", vector_to_array("_probability"))
                      .select(*rows.columns, "probabilities"))
        if "label" not in rows.columns:
            return scored
        place = F.array_position(F.lit(self.labels), F.col("label").cast("int"))
        return scored.withColumn("place", F.when(place > 0, place.cast("int")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier with its scaling to a new folder."""
        if self.model is not None:
            self.model.save(f"{folder}/model")
        spark.createDataFrame([(label,) for label in self.labels], "label int").write.parquet(f"{folder}/labels")


def load_classifier(spark: SparkSession, folder: str) -> LinearClassifier:
    labels = sorted(r["label"] for r in spark.read.parquet(f"{folder}/labels").collect())
    return LinearClassifier(labels, PipelineModel.load(f"{folder}/model") if len(labels) > 1 else None)


def train_classifier(rows: DataFrame, penalty: float = PENALTY, max_iterations: int = 1000) -> LinearClassifier:
    """Fit a classifier to ``rows`` (label, features), which should be a stored table."""
    counts = rows.groupBy("label").count().collect()  # one row per class
    labels, n = sorted(r["label"] for r in counts), sum(r["count"] for r in counts)
    if len(labels) < 2:
        return LinearClassifier(labels, None)
    scaler = StandardScaler(inputCol="_vector", outputCol="_scaled", withMean=True, withStd=True)
    # The scaler divides by the deviation estimated from n - 1 rows. A penalty smaller by (n - 1) / n has the same
    # effect as scaling by the deviation of the rows themselves; the solver halves what it is given.
    solver = LogisticRegression(featuresCol="_scaled", labelCol="_class", probabilityCol="_probability", family="multinomial",
                                regParam=2 * penalty * (n - 1) / n, elasticNetParam=0.0, standardization=False,
                                maxIter=max_iterations, tol=1e-9)
    place = F.array_position(F.lit(labels), F.col("label").cast("int")) - 1
    vectors = rows.select(array_to_vector("features").alias("_vector"), place.cast("double").alias("_class"))
    scaling = scaler.fit(vectors)
    return LinearClassifier(labels, PipelineModel([scaling, solver.fit(scaling.transform(vectors))]))
