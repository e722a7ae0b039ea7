import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerfold.llm import queries
from ledgerfold.llm.warc import index_pages, read_warc, write_warc
from ledgerfold.sources.folders import scan_files
from tests.llm.corpora import generate_text, read_sample_rows, table
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(record_id: int, block: bytes, level: int = 6) -> bytes:
    header = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:%d>\r\nWARC-Date: 2025-01-01T00:00:00Z"
    record = (
        f"{header % record_id}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, level)


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    shared_html = generate_text("same", 50)
    boundary_html = "é" * 50
    long_html = generate_text("long", 200_000)
    pages = {
        (7, "http://a.example/7", shared_html): ("revisit", 3),
        (3, "http://a.example/ü 3\r\nWARC-Type: x", shared_html): ("response", None),
        (None, None, shared_html): ("revisit", 3),
        (4, "http://a.example/4", boundary_html): ("response", None),
        (5, "http://a.example/5", boundary_html): ("revisit", 4),
        (8, "", "x" * 99): ("response", None),
        (9, "", "x" * 99): ("response", None),
        (9, "http://a.example/9", None): ("response", None),
        (10, "http://a.example/10", "\r\n\r\nWARC/1.1\r\n\r\n"): ("response", None),
        (11, "http://a.example/11", long_html): ("response", None),
    }
    duplicate_pages = {
        (4, "http://a.example/4", boundary_html): ("revisit", 4),
        (8, "", "x" * 99): ("response", None),
    }
    files_df = write_warc(
        table(spark, [*pages, *duplicate_pages], PAGES_SCHEMA),
        str(tmp_path),
        file_bytes=900,
    )
    assert sorted(collect_tuples(files_df)) == sorted(
        collect_tuples(scan_files(spark, str(tmp_path)))
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC-Record-ID")
            for file in tmp_path.iterdir()
        )
        == 12
    )

    records_df = read_warc(files_df, range_bytes=20_000)
    assert records_df.select(F.col("fields")["warc-record-id"]).distinct().count() == 12
    expected = Counter(
        (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        for (page_id, _, html), type_and_ref in [
            *pages.items(),
            *duplicate_pages.items(),
        ]
        for payload in [(html or "").encode()]
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert Counter(collect_tuples(index_pages(records_df), *columns)) == expected


@pytest.mark.parametrize("range_bytes", [997, 30_000, 10**7])
def test_reads_each_record_once_when_payload_is_nested_archive(
    spark, tmp_path, range_bytes
):
    rng = random.Random(1)
    nested_archive = b"".join(
        make_gzip_member(-n, rng.randbytes(900)) for n in range(150)
    )
    blocks = [
        *(rng.randbytes(n * 9) for n in range(60)),
        nested_archive,
        b"\x1f\x8b\x08" * 500,
        nested_archive[:3000],
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(n, block, level=0) for n, block in enumerate(blocks))
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(scan_files(spark, str(tmp_path)), range_bytes)
    assert [
        bytes(payload)
        for _, payload in sorted(collect_tuples(records_df, "offset", "payload"))
    ] == blocks


@pytest.mark.parametrize("position", [40, 2000, 2600, -3])
def test_raises_on_corruption_at_any_offset(spark, tmp_path, position):
    # Deliberately corrupt one byte of a synthetic archive.
    archive = bytearray(
        b"".join(
            make_gzip_member(n, random.Random(n).randbytes(300)) for n in range(12)
        )
    )
    archive[position] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(archive)
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_warc(scan_files(spark, str(tmp_path)), 2000).collect()


def test_archived_pages_query_matches_reference(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        read_sample_rows(sample_dir, "pages", "page_id", "html")
    ):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(collect_tuples(queries.archived_pages(spark, sample_dir))) == expected
