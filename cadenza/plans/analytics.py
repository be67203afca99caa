"""Runnable analytics jobs over the absence records: profiling, cleansing, scaling,
tests and models."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import features, models, profile, stats
from cadenza.plans import outputs
from cadenza.session import shared_folder
from cadenza.sources.tables import Catalog

KEEP = ["employee_id", "absence_date"]


def _absence(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalog(spark, base_dir).absence_records


def sanitize_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.sanitize_schema(_absence(spark, base_dir))


def cohort_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.cohort_filter(_absence(spark, base_dir))


def group_non_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.group_non_null_counts(_absence(spark, base_dir))


def histogram(spark: SparkSession, base_dir: str, column: str = "daily_work_load_average", bins: int = 25):
    return profile.histogram(_absence(spark, base_dir), column, bins)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.box_summary(_absence(spark, base_dir))


def table_profile_report(spark: SparkSession, base_dir: str, table: str = "absence_records") -> DataFrame:
    return profile.table_profile_report(Catalog(spark, base_dir).__getattr__(table))


def run_table_profile_report(spark: SparkSession, base_dir: str, out_dir: str,
                             table: str = "absence_records") -> str:
    """Write the data dictionary as its own table; readers take the newest snapshot."""
    return outputs.write_snapshot(table_profile_report(spark, base_dir, table), out_dir, f"profile_{table}")


def normal_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.normal_qq(_absence(spark, base_dir))


def impute(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.impute(_absence(spark, base_dir))


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.zscore_outliers(_absence(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.iqr_outliers(_absence(spark, base_dir))


def prune_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.prune_correlated(_absence(spark, base_dir))


STANDARDIZE_COLUMNS = ["transportation_expense", "age", "daily_work_load_average"]
MINMAX_COLUMNS = ["distance_to_work", "body_mass_index"]


def standardize(spark: SparkSession, base_dir: str, columns=STANDARDIZE_COLUMNS) -> DataFrame:
    df = _absence(spark, base_dir)
    fit = features.fit_standardize(df, columns)
    return features.apply_standardize(df, fit).select(*KEEP, *columns)


def run_standardize(spark: SparkSession, base_dir: str, out_dir: str, columns=STANDARDIZE_COLUMNS) -> str:
    """Save the fitted means and population deviations for reuse on other rows."""
    fit = features.fit_standardize(_absence(spark, base_dir), columns)
    rows = [(c, fit.center[c], fit.scale[c]) for c in columns]
    return outputs.write_snapshot(spark.createDataFrame(rows, "column string, mean double, std double"), out_dir,
                                  "standardize_fit")


def minmax_scale(spark: SparkSession, base_dir: str, columns=MINMAX_COLUMNS) -> DataFrame:
    df = _absence(spark, base_dir)
    fit = features.fit_minmax(df, columns)
    return df.select(*KEEP, *[features.minmax_expr(c, fit).alias(c) for c in columns])


def log_scale(spark: SparkSession, base_dir: str, columns=("transportation_expense",)) -> DataFrame:
    df = _absence(spark, base_dir)
    return df.select(*KEEP, *[features.log_expr(c).alias(c) for c in columns])


def one_hot(spark: SparkSession, base_dir: str, column: str = "education", levels: tuple = (1, 2, 3, 4)) -> DataFrame:
    """One 0/1 column per level but the first; ``levels`` have theirs in any case."""
    df = _absence(spark, base_dir)
    return df.select(*KEEP, *features.one_hot_exprs(column, features.fit_levels(df, column, levels)))


def shape_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.shape_moments(_absence(spark, base_dir))


def ks_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.ks_normality(_absence(spark, base_dir))


def shapiro_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.shapiro_by_group(_absence(spark, base_dir))


def grubbs(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.grubbs(_absence(spark, base_dir))


def heteroscedasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.heteroscedasticity(_absence(spark, base_dir))


def residual_autocorrelation(spark: SparkSession, base_dir: str, lags: int = 1) -> DataFrame:
    return stats.residual_autocorrelation(_absence(spark, base_dir), lags)


def residual_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.residual_normality(_absence(spark, base_dir))


def leverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.leverage(_absence(spark, base_dir))


def stationarity(spark: SparkSession, base_dir: str, lags: int = 1) -> DataFrame:
    return stats.stationarity(Catalog(spark, base_dir).crawlingtasks, lags)


def train_test_split(spark: SparkSession, base_dir: str, seed: int = models.SPLIT_SEED) -> DataFrame:
    return models.train_test_split(_absence(spark, base_dir), seed)


def ols_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    table, _ = models.ols_summary(_absence(spark, base_dir))
    return table


def logit_significant_refit(spark: SparkSession, base_dir: str, threshold: float = 0.05) -> DataFrame:
    return models.logit_significant_refit(_absence(spark, base_dir), threshold)


def forward_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.forward_selection(_absence(spark, base_dir))


def forest_importance(spark: SparkSession, base_dir: str, classification: bool = False, top_n=None) -> DataFrame:
    return models.forest_importance(_absence(spark, base_dir), classification, top_n)


def kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.kmeans(_absence(spark, base_dir))


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.grid_search(_absence(spark, base_dir))


def boosted_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    preds, _ = models.boosted_classifier(_absence(spark, base_dir))
    return preds


def boosted_classifier_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    _, metrics = models.boosted_classifier(_absence(spark, base_dir))
    return metrics


# --- The saved absence model ----------------------------------------------------------


def model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the absence model trained on a given table folder is kept."""
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "models", f"absence-{tag}")


def train_and_save(spark: SparkSession, base_dir: str, path: str | None = None) -> models.AbsenceModel:
    """Train the absence model and save preparation and model as one artifact."""
    trained = models.train_absence_model(_absence(spark, base_dir))
    trained.pipeline.write().overwrite().save(path or model_path(spark, base_dir))
    return trained


def load_model(spark: SparkSession, base_dir: str, path: str | None = None) -> PipelineModel:
    """Load the saved artifact, training it first when it does not exist yet."""
    path = path or model_path(spark, base_dir)
    if not outputs.path_exists(spark, os.path.join(path, "metadata")):
        train_and_save(spark, base_dir, path)
    return PipelineModel.load(path)


def absence_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save the artifact and return the coefficients with odds ratios."""
    return train_and_save(spark, base_dir).coefficients


def absence_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of a fresh training next to the majority-class baseline."""
    trained = models.train_absence_model(_absence(spark, base_dir))
    return spark.createDataFrame([("test_accuracy", trained.test_accuracy),
                                  ("majority_accuracy", trained.majority_accuracy)], "metric string, value double")


def absence_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the rows without a label with the saved artifact."""
    return models.score_unlabelled(load_model(spark, base_dir), _absence(spark, base_dir))


def run_absence_batch_scoring(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    return outputs.write_snapshot(absence_batch_scoring(spark, base_dir), out_dir, "absence_scores")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.classification_metrics(load_model(spark, base_dir), _absence(spark, base_dir))

