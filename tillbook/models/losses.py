"""Predict the probability that an order line is unprofitable from its category and discount."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.storage import materialize

FEATURES = ("goods", "discount_tenths", "discount_unknown")

_FEATURE_SQL = """
    SELECT *,
           concat_ws(' / ', category, sub_category) AS goods,
           CAST(round(least(greatest(discount, 0), 1) * 10, 1) AS DOUBLE) AS discount_tenths,
           CAST(discount IS NULL AS DOUBLE) AS discount_unknown
    FROM __THIS__
"""


def is_loss() -> Column:
    """Return whether a line has negative profit, or null if its profit is null."""
    return (F.col("profit") < 0).alias("is_loss")


def train(lines: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on lines with non-null profit and save it to ``model_path``.

    Lines with identical features and label are first aggregated into one weighted example, so the
    input is scanned once and the optimiser iterates over a table that does not grow with row count.
    """
    feature_transformer = SQLTransformer(statement=_FEATURE_SQL)
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
    )
    examples = (
        feature_transformer.transform(lines.dropna(subset="profit"))
        .groupBy(*FEATURES, is_loss().cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when one or both classes are absent.
    prior = lines.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    examples = examples.unionByName(prior, allowMissingColumns=True)
    examples = materialize(examples.orderBy(*FEATURES, "label"), "examples")
    (total_weight,) = examples.agg(F.sum("weight")).first()
    regression = LogisticRegression(
        weightCol="weight", regParam=0.3 / total_weight, standardization=False, tol=1e-4
    )
    model = PipelineModel(
        [feature_transformer, hasher, regression.fit(hasher.transform(examples))]
    )
    model.write().overwrite().save(model_path)


def score(lines: DataFrame, model_path: str) -> DataFrame:
    """Add ``loss_probability``. Requires columns ``category``, ``sub_category`` and ``discount``."""
    model = PipelineModel.load(model_path)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(lines).select(
        *lines.columns, probability.alias("loss_probability")
    )


def evaluate(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the Brier score (mean squared error) of the model and of a constant baseline.

    The baseline predicts the fraction of unprofitable lines in the training data.
    """
    label = is_loss().cast("double")
    with_baseline = scored.withColumn("baseline", training.agg(F.avg(label)).scalar())
    errors = with_baseline.agg(
        F.avg((F.col("loss_probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_error"),
    )
    return errors.first().asDict()
