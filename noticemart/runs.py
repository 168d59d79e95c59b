"""Job run context: source tables, output locations, and the run log used to resume after a failure."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.operators.joins import anti_join
from noticemart.periods import ALL_TIME, Period
from noticemart.plans.scope import filter_by_tenants, build_tenant_filter
from noticemart.session import create_scratch_dir
from noticemart.settings import Settings
from noticemart.sources.exports import Export
from noticemart.sources.folders import Journal
from noticemart.sources.marts import BY_DAY, BY_MONTH, StoredTable
from noticemart.sources.tables import Sources, SourceTables

logger = logging.getLogger(__name__)

# Spark config key that partitions new daily tables by day instead of by month. Worth enabling once a day fills at least
# one file: refreshing a day or merging a late-arriving row then rewrites only that day's partition.
PARTITION_BY_DAY = "spark.noticemart.partitionByDay"

# Table metadata key that records the tenants each part was built for (null means all tenants).
_BUILT_DIR = "built"
_HISTORY_DIR = "history"

RUN_LOG_SCHEMA = "job string, stage string, state string, row_count bigint, message string, logged_at timestamp"


@dataclass(frozen=True)
class Mart:
    """A stored table's name and date partition column. If `grain` is unset, `PARTITION_BY_DAY` determines it."""

    name: str
    dated_by: str | None = None
    grain: int | None = None


def daily_mart(name: str) -> Mart:
    return Mart(name, "report_day")


def monthly_mart(name: str) -> Mart:
    return Mart(name, "ym", BY_MONTH)


@dataclass(frozen=True)
class Run:
    """The sources, output directory and settings of a job run. The output directory contains:

    - `tables/`: the marts;
    - `exports/`: text files;
    - `alerts/`: one table per check, with a row for each failure;
    - `archive/`: dated snapshots of published tables;
    - `run_log/`: job execution logs.
    """

    spark: SparkSession
    sources: SourceTables
    output_dir: str
    settings: Settings

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: Sources,
        output_dir: str | None,
        settings: Settings,
    ) -> Run:
        """Create a run over the tables in `data_dir`. Without `output_dir`, it writes to a new scratch directory."""
        output_dir = str(output_dir or create_scratch_dir(spark)).rstrip("/")
        return cls(spark, SourceTables.of(spark, data_dir), output_dir, settings)

    def during(self, period: Period) -> Run:
        return replace(self, settings=self.settings.during(period))

    def table(self, mart: Mart, subdir: str = "tables") -> StoredTable:
        partition_by_day = (
            self.spark.conf.get(PARTITION_BY_DAY, "false").lower() == "true"
        )
        grain = mart.grain or (BY_DAY if partition_by_day else BY_MONTH)
        return StoredTable(
            self.spark, f"{self.output_dir}/{subdir}/{mart.name}", mart.dated_by, grain
        )

    def export(self, name: str) -> Export:
        return Export(self.spark, f"{self.output_dir}/exports/{name}")

    def read(self, mart: Mart) -> DataFrame:
        """Read the mart, filtered to the run's period and tenants."""
        df = self.table(mart).read(self._period_of(mart))
        return (
            filter_by_tenants(df, self.settings) if "company_id" in df.columns else df
        )

    def publish(
        self,
        mart: Mart,
        df: DataFrame,
        condition: Column | None = None,
        parts: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the stored rows for the run's period and tenants, then read back and return the new rows.

        `condition` further restricts the overwrite, for tables shared by several reports. `parts` lists the parts,
        such as months, to mark as complete for those tenants; see `has_built`.
        """
        table, metadata = self.table(mart), None
        if parts:
            tenants_by_part = table.current().notes.get(_BUILT_DIR, {})
            tenants = self.settings.tenants
            for part in parts:
                built_tenants = tenants_by_part.get(part, [])
                tenants_by_part[part] = (
                    None
                    if built_tenants is None or tenants is None
                    else sorted({*built_tenants, *tenants})
                )
            metadata = {_BUILT_DIR: tenants_by_part}
        self._replace(table, mart, df, condition, metadata)
        return (
            self.read(mart) if condition is None else self.read(mart).where(condition)
        )

    def has_built(self, mart: Mart, part: str) -> bool:
        """Return whether the given part of the mart has been published for all of the run's tenants."""
        built_tenants = self._built_for(mart, part)
        tenants = self.settings.tenants
        return built_tenants is None or (
            tenants is not None and set(tenants) <= set(built_tenants)
        )

    def build_history(self, mart: Mart, history_df: DataFrame) -> None:
        """Backfill all days of `history_df` for any of the run's tenants whose full history has not been loaded.

        An incremental mart needs this once per tenant; the table's existence does not prove a tenant was backfilled.
        """
        if not self.has_built(mart, _HISTORY_DIR):
            built_tenants = self._built_for(mart, _HISTORY_DIR)
            needs_backfill = (
                ~null_as_false(F.col("company_id").isin(built_tenants))
                if built_tenants
                else None
            )
            self.during(ALL_TIME).publish(
                mart, history_df, needs_backfill, [_HISTORY_DIR]
            )

    def export_per_tenant(
        self, name: str, df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Overwrite the delimited export for the run's tenants, with one partition per tenant."""
        tenants = self.settings.tenants
        partition_filter = (
            None
            if tenants is None
            else lambda partition: int(partition["company_id"]) in tenants
        )
        self.export(name).write_delimited(
            df, ["company_id"], order_by, partition_filter
        )

    def alert(self, mart: Mart, failures_df: DataFrame, message: Column) -> None:
        """Write a check's failures, each with an `alert` message, replacing those from an earlier run."""
        self._replace(
            self.table(mart, "alerts"),
            mart,
            failures_df.withColumn("alert", message),
            None,
        )

    def alert_on_run_date(
        self, name: str, failures_df: DataFrame, message: Column
    ) -> None:
        """Like `alert`, but store failures per run date, for checks of the current state."""
        dated_df = failures_df.withColumn("run_date", F.lit(self.settings.as_of))
        self.during(Period.days(self.settings.as_of)).alert(
            Mart(name, "run_date"), dated_df, message
        )

    def alert_about(
        self,
        mart: Mart,
        checked_keys_df: DataFrame,
        failures_df: DataFrame,
        message: Column,
    ) -> None:
        """Like `alert`, but replace only the alerts whose keys are in `checked_keys_df`. Other alerts are preserved."""
        table = self.table(mart, "alerts")
        alerts_df = failures_df.withColumn("alert", message)
        table.overwrite(
            anti_join(
                table.read_or_empty(alerts_df.schema),
                checked_keys_df,
                checked_keys_df.columns,
            ).unionByName(alerts_df)
        )

    def alerts(self, mart: Mart) -> DataFrame:
        return self.table(mart, "alerts").read()

    def archive(self, mart: Mart, whole_table: bool = False) -> StoredTable:
        """Snapshot the published rows for the run's period and tenants, or the whole table, under the run date.

        The first snapshot for a date is kept, so a rerun cannot overwrite the original with its own changes.
        """
        scope = (
            "all"
            if whole_table
            else _fingerprint((self.settings.period, self.settings.tenants))
        )
        table = self.table(mart)
        snapshot = self.table(mart, f"archive/{self.settings.as_of}/{scope}")
        if table.exists() and not snapshot.exists():
            df = table.read() if whole_table else self.read(mart)
            if whole_table or not df.isEmpty():
                snapshot.overwrite(df)
        return snapshot

    def execute(
        self, job: str, stages: Mapping[str, Callable[[Run], DataFrame]]
    ) -> None:
        """Run the stages in order, logging each one's state and row count. Stop at the first failure.

        If the last run with the same input, settings and stages did not log completion, resume it by skipping its
        finished stages. Otherwise, run all stages.
        """
        run_name = f"{self.settings.as_of}-{_fingerprint((self.sources.origin, self.settings, list(stages)))}"
        journal = Journal(self.spark, f"{self.output_dir}/run_log/{job}/{run_name}")
        sequence_number, last_entry = journal.latest()
        finished_stages = (
            last_entry["finished"]
            if last_entry and last_entry["state"] != "completed"
            else []
        )

        def log_state(stage: str | None, state: str, **details) -> None:
            nonlocal sequence_number
            sequence_number += 1
            logger.info("%s: %s %s %s", job, stage, state, details or "")
            entry = {
                "job": job,
                "stage": stage,
                "state": state,
                "logged_at": datetime.now(UTC).isoformat(),
            }
            journal.add(
                sequence_number, {**entry, **details, "finished": finished_stages}
            )

        for stage in [name for name in stages if name not in finished_stages]:
            log_state(stage, "started")
            try:
                row_count = stages[stage](self).count()
            except Exception as error:
                log_state(stage, "failed", message=str(error))
                raise
            finished_stages.append(stage)
            log_state(stage, "finished", row_count=row_count)
        log_state(None, "completed")

    def run_log(self) -> DataFrame:
        """Read all run log entries in this output directory."""
        return self.spark.read.json(
            f"{self.output_dir}/run_log", RUN_LOG_SCHEMA, recursiveFileLookup=True
        )

    def _period_of(self, mart: Mart) -> Period:
        return self.settings.period if mart.dated_by else ALL_TIME

    def _built_for(self, mart: Mart, part: str) -> list[int] | None:
        return self.table(mart).current().notes.get(_BUILT_DIR, {}).get(part, [])

    def _replace(
        self,
        table: StoredTable,
        mart: Mart,
        df: DataFrame,
        condition: Column | None,
        metadata: dict | None = None,
    ) -> None:
        if self.settings.tenants is not None and "company_id" in df.columns:
            condition = build_tenant_filter(self.settings) & (
                F.lit(True) if condition is None else condition
            )
        table.replace(df, self._period_of(mart), condition, metadata)


def _fingerprint(value: object) -> str:
    """Return a short, deterministic hash of `value` for use in directory names."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]
