from collections import defaultdict
from hashlib import sha256

import pytest

from noticemart.llm import jobs
from noticemart.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.corpus import make_skewed_documents, generate_text, table, row_counts

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "Text",
            "text",
            "text ",
            "é",
            "é",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
        ]
    ),
    *((100 + i, generate_text(i % 150, 4)) for i in range(200)),
    *((1000 + i, "a third of all rows") for i in range(110)),
    *[
        (None, "text"),
        (None, "only without an id"),
        (5000, "twice"),
        (5000, "twice"),
        (5000, "the same id"),
    ],
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.fixture(scope="module")
def index_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("hash") / "index")
    HashIndex.build(table(spark, ROWS), path, bucket_capacity=16)
    return path


def test_groups_byte_identical_texts(spark, index_path):
    assert row_counts(HashIndex(spark, index_path).classes()) == row_counts(
        brute_force(ROWS)
    )


def test_colliding_hashes_are_chained_and_never_merged(spark, tmp_path):
    index = HashIndex.build(
        table(spark, ROWS), str(tmp_path / "index"), bucket_capacity=2, hash_bits=3
    )
    assert index.pages.where("link > 1").count() > 0 and row_counts(
        index.classes()
    ) == row_counts(brute_force(ROWS))


def test_directory_splits_overfull_buckets_and_pages_hot_buckets(spark, index_path):
    index = HashIndex(spark, index_path)
    slots = index.directory.collect()
    hashes = defaultdict(set)
    page_rows = defaultdict(int)
    assert sorted(row.slot for row in slots) == list(range(2**index.depth))
    for row in slots:
        assert (row.slot + 2**index.depth) >> (
            index.depth + 1 - row.bucket.bit_length()
        ) == row.bucket
    for row in index.pages.select("bucket", "page", "hash").collect():
        hashes[row.bucket].add(row.hash)
        page_rows[row.bucket, row.page] += 1
    assert max(map(len, hashes.values())) <= 16 and max(page_rows.values()) <= 32
    assert all(
        len(hashes[bucket] | hashes[bucket ^ 1]) > 16
        for bucket in list(hashes)
        if bucket ^ 1 in hashes
    )


def test_null_id_duplicates_are_spread_across_pages_and_deduplicated(spark, tmp_path):
    docs = make_skewed_documents(spark, 3000).drop("source")
    index = HashIndex.build(docs, str(tmp_path / "index"), bucket_capacity=100)
    assert max(row_counts(index.pages.select("bucket", "page")).values()) < 400
    assert row_counts(index.classes()) == row_counts(brute_force(docs.collect()))
    assert row_counts(index.distinct_texts().where("group_size > 1")) == row_counts(
        [(None, "text number 0", 1000)]
    )


def test_stored_index_supports_lookups_and_lists_distinct_texts(spark, index_path):
    index = HashIndex(spark, index_path)
    probes = [(1, "a third of all rows"), (2, "new"), (3, None), (4, "twice")]
    assert row_counts(index.lookup(table(spark, probes))) == row_counts(
        [(1, 1109, 110), (2, None, 0), (3, 1, 2), (4, 5000, 2)]
    )
    assert sorted(row.text for row in index.distinct_texts().collect()) == sorted(
        {text or "" for _, text in ROWS}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert row_counts(jobs.exact_duplicate_classes(spark, sample_dir)) == row_counts(
        brute_force(documents)
    )
