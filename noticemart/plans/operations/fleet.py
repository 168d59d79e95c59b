"""Fleet capacity, CPU utilisation and alert metrics, computed from monitoring files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import date_from_epoch_seconds
from noticemart.functions.numbers import total
from noticemart.functions.text import first_matching_label, map_lookup
from noticemart.operators.windows import latest_per_key
from noticemart.periods import Period
from noticemart.session import materialize
from noticemart.sources.documents import with_document
from noticemart.sources.inbox import filter_by_kind, parse_tsv_records

INVENTORY_FIELDS = (
    "region",
    "zone",
    "machine_id",
    "machine_type",
    "service",
    "inner_address",
    "outer_address",
    "first_date",
    "second_date",
)

# (service name substring, product) pairs. Order matters: the first match is used.
PRODUCTS = (("SCANX", "scanx"), ("SCAN", "scan"), ("recover", "recover"))

# CPU cores by machine size.
CORES = {
    "nano": 1,
    "micro": 1,
    "small": 1,
    "medium": 1,
    "large": 2,
    "xlarge": 4,
    "2xlarge": 8,
    "4xlarge": 16,
    "8xlarge": 32,
    "10xlarge": 40,
}

PAYLOAD_SCHEMA = """array<struct<
    endpoint: string, counter: string, Values: array<struct<timestamp: bigint, value: double>>
>>"""
BUSY_COUNTER = "cpu.busy"

# Alert status markers on monitoring pages, and the heading that ends the alerts section.
ANSWERED_MARKER = "已响应"
UNANSWERED_MARKER = "未响应"
ALERTS_END_MARKER = "Active down"


def parse_inventory(inbox: DataFrame, period: Period) -> DataFrame:
    return parse_tsv_records(
        _get_inbox_files(inbox, "inventory", period), *INVENTORY_FIELDS
    )


def deduplicate_machines(inventory: DataFrame) -> DataFrame:
    """Keep the last record per machine and day, ordered by file path and line number."""
    return latest_per_key(
        inventory, ["report_day", "machine_id"], ["file_path", "line_no"]
    )


def capacity(machines: DataFrame) -> DataFrame:
    """Count machines and cores per day and product. Machines of unknown size count as `unsized` and add no cores."""
    product = F.coalesce(
        first_matching_label("service", PRODUCTS), F.lit("other")
    ).alias("product")
    cores = map_lookup(F.get(F.split("machine_type", r"\."), 1), CORES)
    return machines.groupBy("report_day", product).agg(
        F.count("*").alias("machines"),
        total(cores).alias("cores"),
        F.count_if(cores.isNull()).alias("unsized"),
    )


def parse_cpu_samples(inbox: DataFrame, period: Period) -> DataFrame:
    """Parse payloads into one row per host CPU utilisation sample. Files with invalid JSON are skipped."""
    payloads = with_document(
        filter_by_kind(inbox, "cpu_payload"), "body", PAYLOAD_SCHEMA
    )
    return (
        payloads.select(F.inline("document"))
        .where((F.col("counter") == BUSY_COUNTER) & F.col("endpoint").isNotNull())
        .select(F.col("endpoint").alias("host"), F.inline("Values"))
        .withColumn("report_day", date_from_epoch_seconds("timestamp"))
        .where(period.holds_day(F.col("report_day")))
    )


def compute_utilisation(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute daily mean CPU utilisation at host and service `level`, using each day's inventory to map the two.

    Host means treat null values as 0. Service means include only valid values (non-null and at most 100).
    """
    is_valid = F.col("value") <= 100
    by_host = materialize(
        samples.groupBy("report_day", "host").agg(
            F.count("*").alias("samples"),
            total("value").alias("load"),
            F.count_if(is_valid).alias("plausible_samples"),
            total("value", is_valid).alias("plausible_load"),
        )
    )
    service = F.col("service")
    service_name = (
        F.when(service.contains("INDEX"), "INDEX")
        .when(service.contains("Harvest") & service.contains("Crawler"), "Harvest")
        .otherwise(service)
    )
    host_name = F.concat(F.lit("ip-"), F.translate("inner_address", ".", "-"))
    host_services = inventory.select(
        "report_day", host_name.alias("host"), service_name.alias("name")
    ).distinct()
    by_service = (
        by_host.where(F.col("plausible_samples") > 0)
        .join(host_services, ["report_day", "host"])
        .groupBy("report_day", "name")
        .agg(
            total("plausible_samples").alias("samples"),
            total("plausible_load").alias("load"),
        )
    )

    def compute_mean(level: str, df: DataFrame) -> DataFrame:
        mean_busy = (F.col("load") / F.col("samples")).alias("mean_busy")
        return df.select(
            F.lit(level).alias("level"), "report_day", "name", "samples", mean_busy
        )

    return compute_mean("host", by_host.withColumnRenamed("host", "name")).unionByName(
        compute_mean("service", by_service)
    )


def count_alerts(inbox: DataFrame, period: Period) -> DataFrame:
    """Count answered and unanswered alerts on each day's monitoring pages."""
    alerts_section = F.substring_index("body", ALERTS_END_MARKER, 1)
    answered, unanswered = (
        total(F.regexp_count(alerts_section, F.lit(marker)))
        for marker in (ANSWERED_MARKER, UNANSWERED_MARKER)
    )
    return (
        _get_inbox_files(inbox, "alert_page", period)
        .groupBy("report_day")
        .agg(
            F.count("*").alias("page_count"),
            answered.alias("answered"),
            unanswered.alias("unanswered"),
            (answered + unanswered).alias("alerts"),
        )
    )


def _get_inbox_files(inbox: DataFrame, kind: str, period: Period) -> DataFrame:
    files = filter_by_kind(inbox, kind).where(period.holds_day(F.col("file_day")))
    return files.select("file_path", F.col("file_day").alias("report_day"), "body")
