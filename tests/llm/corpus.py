"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "key row start end size spans copies hash turn node count piece anchor score n_lines kept vector a.b".split()
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, appending a column for each name in `CONFLICTING_COLUMN_NAMES`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_skewed_documents(spark: SparkSession, n_rows: int) -> DataFrame:
    """Create three-word documents from one source in 16 partitions. A third are identical rows with a null id."""
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    text = F.concat(F.lit("text number "), F.coalesce(doc_id, F.lit(0)))
    return spark.range(0, n_rows, 1, 16).select(
        doc_id.alias("doc_id"), text.alias("text"), F.lit("s").alias("source")
    )


def row_counts(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def connected_component_labels(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
