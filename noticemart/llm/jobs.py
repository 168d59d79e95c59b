"""Jobs that run each corpus operator with production settings on its input table, `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.llm.embedding_dedup import find_embedding_duplicates
from noticemart.llm.exact_dedup import find_exact_duplicates
from noticemart.llm.jaccard_join import find_near_duplicates
from noticemart.llm.language_id import identify_languages, learn_profiles
from noticemart.llm.line_dedup import deduplicate_lines
from noticemart.llm.mixing import measure_documents, plan_mix, assign_cyclic_weights
from noticemart.llm.packing import pack_documents
from noticemart.llm.passage_dedup import remove_repeats
from noticemart.llm.token_counts import count_tokens
from noticemart.llm.warc import archive_pages, list_pages
from noticemart.session import create_scratch_dir
from noticemart.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    chunks = pack_for_training(_read_documents(spark, data_dir), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line sequences that occur earlier in the corpus."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default to shared scratch storage, then read the archive back and list its pages."""
    archive_dir = archive_dir or create_scratch_dir(spark)
    archive_pages(spark.read.parquet(table_path(data_dir, "pages")), archive_dir)
    return list_pages(spark, archive_dir)


def exact_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1,024-token context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are `held_out` from training so that accuracy can be measured."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, learn_profiles(docs.where(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages of 200+ bytes, with a hash of the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def embedding_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_training_mix(_read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pack_documents(
        docs,
        _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        word_by_word=True,
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix targeting 1.5x the corpus size, with cyclic source weights 5, 2, 1 and at most two copies per document."""
    doc_sizes = measure_documents(docs)
    return plan_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_COPIES,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _tokenizer_path(name: str, folder: str | None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def _is_held_out() -> Column:
    """Flag about 20% of documents as the holdout set by hashing their ids. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
