"""Entry points for the insights jobs."""

from __future__ import annotations

import logging
import uuid
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.plans.insights import distributions, families, models
from noticemart.plans.scope import filter_by_tenants
from noticemart.runs import Mart, Run, monthly_mart
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.folders import Journal
from noticemart.sources.tables import Sources, SourceTables

logger = logging.getLogger(__name__)

PEER_SKETCHES = monthly_mart("peer_sketches_monthly")


def approx_distinct_peers(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the number of distinct peers that shared each title, per month and across all stored months.

    Sketches are rebuilt only for months in the run's period; other months reuse their stored sketches.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    run.publish(
        PEER_SKETCHES,
        distributions.build_peer_sketches(run.sources.p2p_sightings, settings),
    )
    return distributions.estimate_distinct_peers(
        filter_by_tenants(run.table(PEER_SKETCHES).read(), settings),
        F.col("ym"),
        F.lit("all"),
    )


def approx_removal_percentiles(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute p50, p90 and p99 time to removal per site and channel, to show the tail latency that a mean hides."""
    return distributions.compute_removal_percentiles(
        SourceTables.of(spark, data_dir), settings
    )


def approx_heavy_swarms(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the torrents that account for at least one percent of a month's peer sightings."""
    return distributions.find_heavy_hitter_swarms(
        SourceTables.of(spark, data_dir).p2p_sightings, settings
    )


def repost_clusters(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster copies that share linking pages, file sets or clip keys, so that they can be taken down together."""
    return families.cluster_matches(SourceTables.of(spark, data_dir), settings)


def title_alias_closure(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each title's aliases transitively to a canonical name, and count the infringements under that name."""
    return families.resolve_title_aliases(SourceTables.of(spark, data_dir), settings)


def view_estimate_model(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    scored_from: date = date(2016, 3, 1),
) -> DataFrame:
    """Train a daily views model on estimates delivered before `scored_from`, and score every match-day from then on.

    The model and its holdout error are saved under `models/`.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    examples = materialize(models.build_view_examples(run.sources))
    is_holdout = F.col("report_at") >= scored_from
    train_df = examples.where(~is_holdout & F.col("target").isNotNull())
    model, metadata = _fit_and_reload(
        run, "view_estimate_model", models.build_view_pipeline(), train_df
    )
    predictions = run.publish(
        Mart("view_predictions"), models.score_views(model, examples.where(is_holdout))
    )
    _log_model_metrics(
        run,
        "view_estimate_model",
        {**metadata, **models.evaluate_view_model(predictions, train_df)},
    )
    return predictions


def removal_likelihood_model(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    scored_from: date = date(2016, 3, 1),
) -> DataFrame:
    """Predict the one-week removal probability of copies noticed from `scored_from` on, to pick notices to escalate.

    Training data ends a week earlier to avoid label leakage: it has only outcomes known when scoring starts.
    The model and its holdout metrics are saved under `models/`.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    examples = models.build_removal_examples(run.sources, settings.as_of)
    train_df = materialize(
        examples.where(
            F.col("notice_day")
            < scored_from - timedelta(days=models.OUTCOME_WINDOW_DAYS)
        )
    )
    train_count = train_df.count()
    model, metadata = _fit_and_reload(
        run,
        "removal_likelihood_model",
        models.build_removal_pipeline(max(train_count, 1)),
        train_df,
    )
    holdout_df = examples.where(F.col("notice_day") >= scored_from)
    predictions = run.publish(
        Mart("removal_likelihoods"), models.score_removals(model, holdout_df)
    )
    _log_model_metrics(
        run,
        "removal_likelihood_model",
        {
            **metadata,
            "training_examples": train_count,
            **models.evaluate_removal_model(predictions),
        },
    )
    return predictions


def get_model_report_journal(run: Run, name: str) -> Journal:
    """Return the journal of paths and holdout metrics for each version of the named model in the output directory."""
    return Journal(run.spark, f"{run.output_dir}/models/{name}/reports")


def _fit_and_reload(
    run: Run, name: str, pipeline: Pipeline, train_df: DataFrame
) -> tuple[PipelineModel | None, dict]:
    """Fit, save and reload the model so that the saved copy is the one evaluated. Return it with report metadata.

    If the training set is empty, nothing is fitted or saved: the metadata records the fallback, and an alert is raised.
    """
    is_empty = train_df.isEmpty()
    failures = run.spark.range(int(is_empty)).select(F.lit(name).alias("model"))
    run.alert_on_run_date(
        name,
        failures,
        F.lit(
            f"no examples to learn from; predicting {models.FALLBACK_PREDICTION} throughout"
        ),
    )
    if is_empty:
        return None, {"model": None, "fallback": models.FALLBACK_PREDICTION}
    path = f"{run.output_dir}/models/{name}/{uuid.uuid4().hex}"
    pipeline.fit(train_df).save(path)
    return PipelineModel.load(path), {"model": path}


def _log_model_metrics(run: Run, name: str, metrics: dict) -> None:
    logger.info("%s: %s", name, metrics)
    journal = get_model_report_journal(run, name)
    journal.add(journal.latest()[0] + 1, metrics)
