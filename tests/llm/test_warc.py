import gzip
import json
import random
import zlib
from hashlib import sha256

from noticemart.llm import jobs, warc
from tests.llm.corpus import generate_text, table, row_counts

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_listing(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    payloads_with_id = [row for row in payloads if row[0] is not None]
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads_with_id, reverse=True)
    }
    for page_id, payload in payloads:
        original_id = min_id_by_payload.get(payload) if len(payload) >= 100 else page_id
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference


def make_warc_record(record_id: int, block: bytes) -> bytes:
    fields = f"WARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\ncontent-length: {len(block)}"
    header = f"WARC/1.0\r\n{fields}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    # Synthetic pages, including one whose body looks like a WARC record and one whose URL attempts header injection.
    html_bodies = [
        None,
        "",
        *["x" * 99] * 2,
        *["é" * 50] * 3,
        make_warc_record(1, b"\0\r\n\r\n").decode(),
        generate_text(1, 900_000),
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    rows += [rows[4], rows[5], (None, None, "é" * 50), (None, "", "z" * 200)]
    rows.append((20, "http://a/\r\nContent-Length: 1", "ü"))
    archive_dir = str(tmp_path / "my archives")
    warc.archive_pages(table(spark, rows, PAGES_SCHEMA), archive_dir)
    listing = warc.list_pages(spark, archive_dir).collect()
    assert row_counts(row[:5] for row in listing) == row_counts(expected_listing(rows))
    assert {"about:blank", "http://a/%0D%0AContent-Length: 1"} <= {
        row.url for row in listing
    }


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(i, random.Random(i).randbytes(i * 999)) for i in range(20)
    ]
    source_dir = tmp_path / "in"
    archive_dir = tmp_path / "out"
    source_dir.mkdir()
    (source_dir / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for _ in range(2):
        report_df = warc.normalise_archives(spark, str(source_dir), str(archive_dir))
        assert row_counts(report_df.select("n_records", "damage")) == row_counts(
            [(20, None)]
        )

    archive_path, index_path = sorted(archive_dir.iterdir())
    data = archive_path.read_bytes()
    entries = list(map(json.loads, index_path.read_text().splitlines()))
    assert [
        zlib.decompress(data[entry["offset"] :][: entry["length"]], 31)
        for entry in entries
    ] == records
    assert gzip.decompress(data) == b"".join(records)
    index_entry_df = warc.read_index(spark, str(archive_dir)).where(
        "record_id = '<urn:x:7>'"
    )
    [record] = warc.read_records(index_entry_df, str(archive_dir)).collect()
    assert record.payload == random.Random(7).randbytes(7 * 999)


def test_recovers_complete_records_preceding_corruption(spark, tmp_path):
    # Deliberately corrupted archives.
    valid_record = make_warc_record(1, b"whole")
    large_record = make_warc_record(2, random.Random(2).randbytes(300_000))
    files = {
        "cut": gzip.compress(valid_record + large_record)[:-5000],
        "short": gzip.compress(valid_record + large_record[:-5000]),
        "stray": gzip.compress(valid_record + b"not a record\r\n"),
        "unsized": gzip.compress(valid_record + b"WARC/1.0\r\n\r\n"),
        "plain": valid_record,
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    report = warc.normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    assert (
        all(row.damage for row in report)
        and warc.read_index(spark, str(tmp_path / "out")).count() == 4
    )
    assert {
        row.source.rpartition("/")[2]: row.n_records for row in report
    } == dict.fromkeys(files, 1) | {"plain": 0}


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert warc.list_pages(spark, str(tmp_path / "out")).collect() == []


def test_sample_pages_match_expected_listing(spark, sample_dir):
    pages = (
        spark.read.parquet(f"{sample_dir}/pages.parquet")
        .select("page_id", "url", "html")
        .collect()
    )
    assert row_counts(jobs.archived_pages(spark, sample_dir).drop("url")) == row_counts(
        expected_listing(pages)
    )
