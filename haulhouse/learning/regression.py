"""Linear and logistic regression over nullable feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.amounts import zero_if_null
from haulhouse.sources.store import Store

# Minimal L2 penalty that keeps the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-4

# Weight, in rows, of a prior that shrinks the coefficients toward 0 to limit overfitting on small samples.
_PRIOR_ROWS = 1


@dataclass(frozen=True)
class RegressionModel:
    """A fitted model. If trained on no rows or a constant target, it has no ``pipeline`` and predicts ``mean``."""

    numbers: Sequence[str]
    mean: float
    pipeline: PipelineModel | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the prediction added as ``output_col``."""
        if self.pipeline is None:
            return df.withColumn(output_col, F.lit(self.mean))
        predictions_df = self.pipeline.transform(
            df.withColumns(_impute_with_indicators(self.numbers))
        )
        return predictions_df.select(*df.columns, F.col("prediction").alias(output_col))

    def save(self, store: Store, name: str) -> None:
        """Save the model, replacing the one stored under ``name`` on the store's next commit."""
        store.notes[name] = {
            "numbers": self.numbers,
            "mean": self.mean,
            "has_pipeline": self.pipeline is not None,
        }
        if self.pipeline is not None:
            self.pipeline.save(store.new_folder(name))

    @classmethod
    def load(cls, store: Store, name: str) -> RegressionModel:
        metadata = store.notes[name]
        pipeline = (
            PipelineModel.load(*store.folders(name))
            if metadata["has_pipeline"]
            else None
        )
        return cls(metadata["numbers"], metadata["mean"], pipeline)


def fit_linear(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    hash_buckets: int = 512,
) -> RegressionModel:
    """Fit a least-squares model from sufficient statistics collected in a single pass.

    ``categorical_cols`` are hashed into ``hash_buckets`` features, so model size is independent of their cardinality.
    """
    hasher = FeatureHasher(
        numFeatures=hash_buckets,
        inputCols=categorical_cols,
        categoricalCols=categorical_cols,
        outputCol="hashed",
    )
    estimator = GeneralizedLinearRegression(family="gaussian", labelCol=target_col)
    return _fit(df, estimator, numeric_cols, [hasher] if categorical_cols else [])


def fit_logistic(
    df: DataFrame, target_col: str, numeric_cols: Sequence[str]
) -> RegressionModel:
    """Model the probability that ``target_col`` is 1, using a few passes of iteratively reweighted least squares."""
    return _fit(
        df,
        GeneralizedLinearRegression(family="binomial", labelCol=target_col, tol=1e-2),
        numeric_cols,
        [],
    )


def _fit(
    df: DataFrame,
    estimator: GeneralizedLinearRegression,
    numeric_cols: Sequence[str],
    encoders: list[FeatureHasher],
) -> RegressionModel:
    target_col = estimator.getLabelCol()
    n_rows, mean, stddev = df.agg(
        F.count(target_col), F.avg(target_col), F.stddev_pop(target_col)
    ).first()
    if not stddev:
        return RegressionModel(numeric_cols, mean or 0.0, None)

    imputed = _impute_with_indicators(numeric_cols)
    assembler = VectorAssembler(
        inputCols=[*imputed, *(encoder.getOutputCol() for encoder in encoders)],
        outputCol="features",
    )
    stages = [
        *encoders,
        assembler,
        estimator.setRegParam(_RIDGE_PENALTY + _PRIOR_ROWS / n_rows),
    ]
    return RegressionModel(
        numeric_cols, mean, Pipeline(stages=stages).fit(df.withColumns(imputed))
    )


def _impute_with_indicators(numeric_cols: Sequence[str]) -> dict[str, Column]:
    """Impute nulls with 0 and add a missing-value indicator per column, so the model learns the effect of a null."""
    imputed = {f"{name}_or_0": zero_if_null(name) for name in numeric_cols}
    return imputed | {f"{name}_is_null": F.isnull(name) for name in numeric_cols}
