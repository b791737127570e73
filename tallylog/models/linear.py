"""L2-regularized linear and logistic regression, with a fallback for empty or single-label data."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.scratch import materialize, release

# Training stops at convergence. This limit only guards against a fit that never converges.
MAX_ITERATIONS = 1000

_TOLERANCE = 1e-4


class ConvergenceWarning(UserWarning):
    """Training reached `MAX_ITERATIONS` before converging. The model is usable but suboptimal."""


def warn_if_not_converged(iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        message = f"no convergence in {iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)


@dataclass(frozen=True)
class Scorer:
    """A fitted model with its feature encoder, or a constant prediction if no model was fitted."""

    encoder: Transformer
    model: Model | None
    constant: float

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add predictions as column ``name``. Classifiers output the positive-class probability."""
        if self.model is None:
            return df.withColumn(name, F.lit(self.constant))
        scored_df = self.model.transform(self.encoder.transform(df))
        is_classifier = "probability" in scored_df.columns
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return scored_df.select(*df.columns, prediction.alias(name))


def hashing_encoder(columns: Sequence[str], size: int = 2**16) -> Transformer:
    """Return an encoder that hashes categorical and numeric columns into a fixed-size vector.

    Strings become indicator features and numbers keep their values. Feature hashing needs no
    vocabulary to build or join, and handles null and unseen values.
    """
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=size
    )


def numeric_encoder(columns: Sequence[str]) -> Transformer:
    """Return an encoder that assembles a few numeric columns into a vector. Nulls aren't allowed."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def fit_regression(
    train_df: DataFrame, encoder: Transformer, prior_rows: float
) -> Scorer:
    """Fit a linear regression on rows with ``label`` and ``weight`` columns.

    ``prior_rows`` is the L2 penalty as a pseudo-count: a coefficient supported by about this many
    rows is shrunk by half.
    """
    return _fit(LinearRegression, train_df, encoder, prior_rows, 0.0)


def fit_classifier(
    train_df: DataFrame, encoder: Transformer, prior_rows: float
) -> Scorer:
    """Fit a logistic regression on a boolean ``label``. See `fit_regression` for the arguments."""
    return _fit(LogisticRegression, train_df, encoder, prior_rows, 0.5)


def _fit(
    estimator_cls: type[LinearRegression | LogisticRegression],
    train_df: DataFrame,
    encoder: Transformer,
    prior_rows: float,
    default_prediction: float,
) -> Scorer:
    train_df = materialize(train_df.withColumn("label", F.col("label").cast("double")))
    try:
        stats = train_df.agg(F.min("label"), F.max("label"), F.sum("weight"))
        min_label, max_label, total_weight = stats.first()
        if min_label == max_label:
            return Scorer(
                encoder, None, default_prediction if min_label is None else min_label
            )
        estimator = estimator_cls(
            weightCol="weight",
            regParam=prior_rows / total_weight,
            # Without standardization, rare categories are regularized more than common ones.
            standardization=not isinstance(encoder, FeatureHasher),
            maxIter=MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = estimator.fit(encoder.transform(train_df))
        warn_if_not_converged(model.summary.totalIterations)
        return Scorer(encoder, model, default_prediction)
    finally:
        release(train_df)
