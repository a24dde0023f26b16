"""Predictive jobs over clean complaints: days to resolution and yearly volume.

Both are trained with Spark (MLlib's distributed L-BFGS for the regression,
SQL regression aggregates for the trend lines), so the training data never
leaves the executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.operators.analytics import address_key, complaint_year
from civicstat.sources.clean import clean_days

FEATURE_COLUMNS = ("complaint_type", "inspector", "address_key", "year_text", "year")


def model_features(df: DataFrame) -> DataFrame:
    """Add the model inputs: type, inspector, folded address and year (as category and number)."""
    return df.withColumns(
        {
            "address_key": address_key(F.col("address")),
            "year": complaint_year().cast("double"),
            "year_text": F.coalesce(complaint_year().cast("string"), F.lit("none")),
        }
    ).fillna({"year": 0.0})


def resolution_training_rows(latest: DataFrame) -> DataFrame:
    """Resolved latest versions that have both dates, labelled with their days."""
    resolved = latest.where(F.col("resolution") != "")
    return model_features(resolved.withColumn("days", clean_days().cast("double")).where(F.col("days").isNotNull()))


def fit_resolution_days_model(training: DataFrame, features: int = 1 << 12, reg: float = 1.0) -> PipelineModel:
    """Linear model of days over hashed categorical features plus the year.

    Resolution times have a long tail, so the fit uses the Huber loss: it
    behaves like least squares near the fit and like absolute error far
    from it, which keeps a few very slow cases from pulling every
    prediction up.
    """
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=features,
        categoricalCols=["complaint_type", "inspector", "address_key", "year_text"],
    )
    lr = LinearRegression(
        featuresCol="features", labelCol="days", regParam=reg, elasticNetParam=0.0, maxIter=20, tol=1e-4, loss="huber"
    )
    # The optimizer passes over the training rows once per iteration; keep
    # them on the executors for the duration of the fit instead of deriving
    # them from the raw lines again each time.
    kept = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[hasher, lr]).fit(kept)
    finally:
        kept.unpersist()


def score_open_complaints(model: PipelineModel, latest: DataFrame) -> DataFrame:
    """Predicted days to resolution for every open latest version."""
    open_rows = model_features(latest.where(F.col("resolution") == ""))
    scored = model.transform(open_rows)
    return scored.select(
        "complaint_id", "complaint_type", "inspector", "address", "complaint_date",
        F.col("prediction").alias("predicted_days"),
    )


def resolution_days_model(latest: DataFrame) -> DataFrame:
    """Train on resolved latest versions and score the open ones."""
    model = fit_resolution_days_model(resolution_training_rows(latest))
    return score_open_complaints(model, latest)


def yearly_type_history(clean: DataFrame) -> DataFrame:
    """Complaints per (type, year) from a type's first year to the last of all, 0 where it has none."""
    counts = (
        clean.select("complaint_type", complaint_year().alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("complaint_type", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = counts.groupBy("complaint_type").agg(F.min("year").alias("y0")).withColumn(
        "y1", counts.agg(F.max("year")).scalar()
    )
    years = spans.select("complaint_type", F.explode(F.sequence("y0", "y1")).alias("year"))
    return years.join(counts, ["complaint_type", "year"], "left").select(
        "complaint_type", "year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def complaint_volume_forecast(clean: DataFrame) -> DataFrame:
    """Next year's complaints per type from a least-squares line through its history.

    All types are forecast for the same year, the one after the latest complaint.
    A type seen in that latest year only is forecast at that year's count; the
    forecast never goes below zero.
    """
    history = yearly_type_history(clean)
    fit = history.groupBy("complaint_type").agg(
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("n", "year").alias("slope"),
        F.regr_intercept("n", "year").alias("intercept"),
        F.max_by("n", "year").alias("last_count"),
    )
    next_year = F.col("last_year") + 1
    line = F.col("intercept") + F.col("slope") * next_year
    forecast = F.when(F.col("n_years") >= 2, line).otherwise(F.col("last_count").cast("double"))
    return fit.select(
        "complaint_type",
        "last_year",
        next_year.alias("forecast_year"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_count"),
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_year"),
        "n_years",
    )
