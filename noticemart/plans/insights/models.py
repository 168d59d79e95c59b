"""Linear models for a copy's daily views and its probability of removal within a week of a notice.

Categorical features are hashed, so sites or titles unseen in training need no special handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName, to_column, null_as_false
from noticemart.functions.dates import business_day, hours_between, interval
from noticemart.functions.domain import (
    is_infringing,
    is_single_file,
    site_channel,
    tier_code,
)
from noticemart.functions.numbers import null_as_zero
from noticemart.functions.text import UNKNOWN
from noticemart.periods import Period
from noticemart.plans.dimensions import with_site, with_title
from noticemart.sources.tables import SourceTables

OUTCOME_WINDOW_DAYS = 7

# The prediction used when there is no training data.
FALLBACK_PREDICTION = 0.0

VIEW_FEATURES = (
    "views",
    "views_missing",
    "usual_views",
    "usual_views_missing",
    "usual_views_instead",
    "age",
    "age_instead",
    "counter",
    "length",
    "site",
    "channel",
)
REMOVAL_FEATURES = (
    "site",
    "channel",
    "host_country",
    "is_focus",
    "tier",
    "is_single_file",
    "notice_delay",
)

# Upper bound on log-scale predictions, matching the range of the source estimate column.
_MAX_LOG_VIEWS = 46.0


def build_view_examples(sources: SourceTables) -> DataFrame:
    """Build one example per existing match and delivered day. `label` is the day's max estimate, or null if negative.

    Views decay with a copy's age, so its age and its average on other days act as proxies for missing view counts.
    No feature is derived from an estimate, which avoids target leakage.
    """
    daily_views = (
        sources.daily_views.where(F.col("match_id").isNotNull())
        .groupBy("match_id", "report_at")
        .agg(
            F.max("estimated_viewcount").alias("label"),
            _safe_log1p(F.max("view_count")).alias("views"),
        )
        .withColumn("usual_views", F.avg("views").over(Window.partitionBy("match_id")))
    )
    matches = with_site(
        sources.matched_videos.withColumnRenamed("id", "match_id"),
        sources.sites,
        how="left",
        channel=site_channel(),
    )
    views_missing = F.col("views").isNull().cast("double")
    log_age = null_as_zero(
        _safe_log1p(F.datediff("report_at", business_day("created_at")))
    )
    return daily_views.join(matches, "match_id").select(
        "match_id",
        "report_at",
        F.when(F.col("label") >= 0, F.col("label")).alias("label"),
        _safe_log1p("label").alias("target"),
        *_alias_features(
            {
                "views": null_as_zero("views"),
                "views_missing": views_missing,
                "usual_views": null_as_zero("usual_views"),
                "usual_views_missing": F.col("usual_views").isNull().cast("double"),
                "usual_views_instead": null_as_zero("usual_views") * views_missing,
                "age": log_age,
                "age_instead": log_age * views_missing,
                "counter": null_as_zero(_safe_log1p("view_count")),
                "length": null_as_zero(_safe_log1p("clip_duration")),
                "site": _to_categorical("site_id"),
                "channel": _to_categorical("channel"),
            }
        ),
    )


def build_view_pipeline() -> Pipeline:
    """Build a ridge regression pipeline for ln(1 + views). The normal equation solver needs one pass over the data."""
    hasher = FeatureHasher(
        inputCols=list(VIEW_FEATURES), outputCol="features", numFeatures=1024
    )
    return Pipeline(
        stages=[
            hasher,
            LinearRegression(
                labelCol="target", regParam=0.02, solver="normal", aggregationDepth=3
            ),
        ]
    )


def score_views(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predict daily views for each example, using `FALLBACK_PREDICTION` if `model` is None."""
    predicted = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_VIEWS))
    )
    return _score_examples(model, examples, "predicted", predicted).select(
        "match_id", "report_at", "label", "predicted"
    )


def evaluate_view_model(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Compute the RMSE of ln(1 + views) for the model and for a baseline that always predicts the training mean."""
    train_count, train_mean = train_df.agg(F.count("*"), F.avg("target")).first()

    def rmse(log_prediction: Column) -> Column:
        return F.sqrt(F.avg((log_prediction - _safe_log1p("label")) ** 2))

    errors = predictions.agg(
        rmse(F.log1p("predicted")).alias("error"),
        rmse(F.lit(train_mean)).alias("baseline_error"),
    )
    return {"training_examples": train_count, **errors.first().asDict()}


def build_removal_examples(sources: SourceTables, as_of: date) -> DataFrame:
    """Build one example per infringing match that was online at its first notice, at least a week before `as_of`.

    Features use only information available when the notice was sent.
    """
    noticed_at = F.col("first_send_notice_date")
    removed_at = F.col("takeoff_time")
    is_outcome_known = Period(
        end=as_of - timedelta(days=OUTCOME_WINDOW_DAYS)
    ).holds_time(noticed_at)
    noticed_matches = sources.matched_videos.where(
        is_infringing() & is_outcome_known & ~null_as_false(removed_at <= noticed_at)
    )
    matches_with_site = with_site(
        noticed_matches,
        sources.sites,
        "is_focus",
        "country_name",
        how="left",
        channel=site_channel(),
    )
    removed_in_window = null_as_false(
        removed_at < noticed_at + interval(OUTCOME_WINDOW_DAYS, "day")
    )
    return with_title(
        matches_with_site, sources.titles, how="left", tier=tier_code()
    ).select(
        F.col("id").alias("match_id"),
        business_day(noticed_at).alias("notice_day"),
        removed_in_window.alias("removed_in_7d"),
        removed_in_window.cast("double").alias("target"),
        *_alias_features(
            {
                "site": _to_categorical("site_id"),
                "channel": _to_categorical("channel"),
                "host_country": _to_categorical("country_name"),
                "is_focus": _to_categorical("is_focus"),
                "tier": _to_categorical("tier"),
                "is_single_file": _to_categorical(is_single_file()),
                "notice_delay": null_as_zero(
                    _safe_log1p(hours_between("created_at", noticed_at))
                ),
            }
        ),
    )


def build_removal_pipeline(train_count: int) -> Pipeline:
    """Build a logistic regression pipeline whose unit Gaussian prior shrinks sites with few notices toward their channel."""
    hasher = FeatureHasher(
        inputCols=list(REMOVAL_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    classifier = LogisticRegression(
        labelCol="target",
        regParam=1 / train_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
        aggregationDepth=3,
    )
    return Pipeline(stages=[hasher, classifier])


def score_removals(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predict the removal probability for each example, using `FALLBACK_PREDICTION` if `model` is None."""
    predictions = _score_examples(
        model, examples, "probability", vector_to_array("probability")[1]
    )
    return predictions.select("match_id", "removed_in_7d", "probability")


def evaluate_removal_model(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC, plus the mean predicted probability and observed removal rate as a calibration check."""
    outcomes = predictions.withColumn("target", F.col("removed_in_7d").cast("double"))
    means = outcomes.agg(
        F.avg("probability").alias("mean_probability"),
        F.avg("target").alias("removed_share"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="target"
    )
    return {
        "area_under_roc": (
            None if means.removed_share is None else evaluator.evaluate(outcomes)
        ),
        **means.asDict(),
    }


def _score_examples(
    model: PipelineModel | None, examples: DataFrame, output_col: str, score: Column
) -> DataFrame:
    if model is None:
        return examples.withColumn(output_col, F.lit(FALLBACK_PREDICTION))
    return model.transform(examples).withColumn(output_col, score)


def _safe_log1p(value: ColumnOrName) -> Column:
    """Return ln(1 + value), or null if the value is negative."""
    return F.when(to_column(value) >= 0, F.log1p(value))


def _to_categorical(value: ColumnOrName) -> Column:
    return F.coalesce(to_column(value).cast("string"), F.lit(UNKNOWN))


def _alias_features(features: Mapping[str, Column]) -> Sequence[Column]:
    return [expr.alias(name) for name, expr in features.items()]
