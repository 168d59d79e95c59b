"""From raw documents to packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns. Stage output
is written to shared storage and read back, so losing an executor only requires recomputing the current stage.

All stages tolerate nulls, duplicate rows, extra columns and empty input; see each operator for how it handles them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.llm.jaccard_join import drop_near_duplicates
from noticemart.llm.jobs import pack_for_training, plan_training_mix
from noticemart.llm.language_id import filter_by_language, learn_profiles
from noticemart.llm.line_dedup import remove_repeated_lines
from noticemart.llm.mixing import apply_mix
from noticemart.session import build_session, materialize, temporary_tables
from noticemart.sources.tables import table_path

# Below this score, 75% of a text's top n-grams are missing or ranked very differently in every language profile.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labelled documents."""
    return filter_by_language(docs, learn_profiles(docs), MIN_LANGUAGE_SCORE)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences (keeping the first), drop documents left empty, and recompute `n_chars`."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the training mix. Documents with no words are dropped."""
    return apply_mix(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into chunks, each with its token ids and its position in a packed sequence."""
    return pack_for_training(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with temporary_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
