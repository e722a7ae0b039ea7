"""Write pages as WARC 1.1 archives with revisit records, and read archives of any size in parallel.

Each record is a separate gzip member, which makes the files splittable: a task scans its byte range for the gzip
magic bytes, validates each candidate by decoding it, and reads the records that start within the range, even if they
end beyond it. Executors access the files through PyArrow.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.batches import flat_map, map_rows
from ledgerfold.llm.expressions import nulls_last, to_utf8
from ledgerfold.llm.tables import split_by_keys, materialize
from ledgerfold.operators.skew import (
    hash_salt,
    prepare_for_skew_join,
    with_group_aggregates,
)
from ledgerfold.sources.stored_file import open_stored
from ledgerfold.workspace import resolve_filesystem, qualify_path

# Constants defined by the WARC, gzip and deflate formats.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
MAX_STORED_BLOCK = 65535

PAGE_ID_FIELD = "Page-ID"
MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 16
READ_BYTES = 1 << 13
GZIP_LEVEL = 3

_FILE_SCHEMA = "path string, length long"
_RECORD_SCHEMA = (
    "path string, offset long, length long, fields map<string, string>, payload binary"
)


class DamagedArchive(ValueError):
    """Raised when bytes cannot be decoded as a compressed WARC record."""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the `path` and `length` of each file.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the row with the smallest ID (nulls last) becomes the
    response, and the others, including duplicate rows, become revisit records. Null HTML is written as an empty
    payload, a null URL as `about:blank`, and a null ID omits the ID header. File names are unique, so existing files
    are never overwritten, and a file becomes visible only once complete. A large page is still a single record, and a
    task holds a few copies of it in memory at once.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", to_utf8("html").alias("payload")).withColumn(
        "hash", F.xxhash64("payload")
    )
    duplicate_hashes = materialize(
        rows.groupBy("hash").count().filter(F.col("count") > 1).select("hash"),
        "repeated-payloads",
    )
    duplicate_candidates, unique_rows = (
        part.withColumn("digest", F.sha2("payload", 256))
        for part in split_by_keys(rows, duplicate_hashes)
    )
    duplicate_candidates = materialize(
        duplicate_candidates.withColumn("row", F.monotonically_increasing_id()),
        "doubtful-pages",
    )
    first_capture = F.min(F.struct(*nulls_last("page_id"), "url", "row")).alias("first")
    is_revisit = (F.col("row") != F.col("first.row")) & (
        F.length("payload") >= MIN_REVISIT_BYTES
    )
    with_first_capture = with_group_aggregates(
        duplicate_candidates, ["digest"], hash_salt("row"), first_capture
    )
    records = with_first_capture.unionByName(
        unique_rows, allowMissingColumns=True
    ).select(
        "page_id",
        "url",
        "digest",
        "payload",
        _build_record_id("page_id", "row").alias("record_id"),
        F.when(is_revisit, _build_record_id("first.page_id", "first.row")).alias(
            "refers_to"
        ),
        F.col("first.url").alias("first_url"),
    )
    stem = f"{qualify_path(spark, output_dir)}/pages-{uuid.uuid4().hex[:12]}"
    write_partition = partial(
        _write_files, stem=stem, captured_at=captured_at, file_bytes=file_bytes
    )
    return materialize(map_rows(records, write_partition, _FILE_SCHEMA), "archives")


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the archives listed in a DataFrame of `path` and `length`, as returned by `write_warc` or `scan_files`.

    Each record has the `path`, `offset` and `length` of its gzip member, its header `fields` keyed by lower-case name,
    and its `payload` (the content block without any HTTP headers). A corrupt archive raises an error instead of
    returning partial results.
    """
    start_offsets = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes))
    )
    ranges = files.filter(F.col("length") > 0).select(
        "path", "length", start_offsets.alias("start")
    )
    num_partitions = max(
        -(-ranges.count() // RANGES_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return flat_map(
        ranges.repartition(num_partitions),
        partial(_read_range, range_bytes=range_bytes),
        _RECORD_SCHEMA,
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `record_type` and the referenced page (`refers_to`) for each response and revisit.

    `payload_bytes` and `payload_digest` are computed from the payload as read. A revisit takes them from its response.
    """
    fields = F.col("fields")
    captures = records.filter(fields["warc-type"].isin("response", "revisit")).select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
    )
    captures = materialize(captures, "captures")
    responses = captures.filter(F.col("record_type") == "response")
    original = F.min(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("original")
    revisits = captures.filter(F.col("record_type") == "revisit")
    revisits = revisits.join(
        prepare_for_skew_join(responses.groupBy("response_id").agg(original)),
        "response_id",
        "left",
    )
    resolved_revisits = revisits.select("page_id", "record_type", "url", "original.*")
    return responses.drop("response_id").unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _build_record_id(page_id_col: str, row_id_col: str) -> Column:
    id_hash = F.md5(
        F.concat_ws(
            "/",
            "digest",
            F.coalesce(F.col(page_id_col).cast("string"), F.lit("")),
            row_id_col,
        )
    )
    return F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    rows: Iterator[tuple], stem: str, captured_at: str, file_bytes: int
) -> Iterator[tuple]:
    """Write one partition as WARC files. A retried task reuses the same file names, so no record is duplicated."""
    gzip_members = (
        zlib.compress(_serialize_record(captured_at, *row), GZIP_LEVEL, GZIP_WINDOW)
        for row in rows
    )
    for file_index, first_member in zip(count(), gzip_members):
        path = f"{stem}-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
        filesystem, fs_path = resolve_filesystem(path)
        directory, _, filename = fs_path.rpartition("/")
        filesystem.create_dir(directory)
        temp_path = f"{directory}/.{filename}.{TaskContext.get().taskAttemptId()}.open"
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as archive:
                for member in chain([first_member], gzip_members):
                    archive.write(member)
                    if (length := archive.tell()) >= file_bytes:
                        break
            filesystem.move(temp_path, fs_path)
        except Exception:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
        yield path, length


def _serialize_record(
    captured_at: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    record_id: str,
    refers_to: str | None,
    first_url: str | None,
) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + BLANK_LINE + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Refers-To-Target-URI": refers_to and _encode_target_uri(first_url),
        "WARC-Refers-To-Date": refers_to and captured_at,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), url or "about:blank")


def _read_range(path: str, size: int, start: int, range_bytes: int) -> Iterator[tuple]:
    stop = min(start + range_bytes, size)
    with open_stored(path) as archive:
        record_offsets = (
            candidate
            for candidate in _find_magic_offsets(archive, start, stop)
            if _is_record_boundary(archive, candidate, size)
        )
        offset = next(record_offsets, None) if start else 0
        if offset is None:
            return
        try:
            while offset < stop:
                fields, payload, end = _read_record(archive, offset)
                yield path, offset, end - offset, fields, payload
                offset = end
            # The next range would silently skip corrupt records near its start, so validate them here.
            _verify_top_level_records(archive, offset, size)
        except DamagedArchive as error:
            raise DamagedArchive(f"{path}: {error}") from None


def _find_magic_offsets(archive: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(min(READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
        )


def _is_record_boundary(archive: BinaryIO, offset: int, size: int) -> bool:
    try:
        _verify_top_level_records(archive, offset, size)
    except DamagedArchive:
        return False
    return True


def _verify_top_level_records(archive: BinaryIO, offset: int, size: int) -> None:
    """Decode enough records from `offset` to confirm that they are top-level rather than nested in a payload.

    A payload can itself be an archive, which deflate stores verbatim, valid records included. However, deflate inserts
    a block header at least every `MAX_STORED_BLOCK` bytes, so a run of nested records cannot be longer than that.
    """
    stop = min(offset + MAX_STORED_BLOCK + 1, size)
    while offset < stop:
        _, _, offset = _read_record(archive, offset)


def _read_record(archive: BinaryIO, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Return the header fields and payload of the record at `offset`, and the offset of the next record."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    record = bytearray()
    with suppress(zlib.error):
        while (
            not decompressor.eof
            and VERSION_PREFIX.startswith(record[:5])
            and (chunk := archive.read(READ_BYTES))
        ):
            record += decompressor.decompress(chunk)
    header, _, body = bytes(record).partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(BLANK_LINE)
    is_record = (
        decompressor.eof
        and header.startswith(VERSION_PREFIX)
        and REQUIRED_FIELDS <= fields.keys()
    )
    if not is_record or fields["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise DamagedArchive(
            f"there is no gzip member with one WARC record at byte {offset}"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    return (
        fields,
        block.partition(BLANK_LINE)[2] if is_http else block,
        archive.tell() - len(decompressor.unused_data),
    )
