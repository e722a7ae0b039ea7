"""Write files with custom names on the executors, from chunks rendered by Spark.

Spark's built-in writers generate their own file names, but a statement must be named after its holder. Each file's
chunks are shuffled to one task and streamed to storage in order, so memory use does not grow with file size.
Files are written to a temporary path and then moved, so partial files are never visible and task retries are
idempotent.
"""

import errno
import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyarrow import MockOutputStream
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.frames import map_rows
from ledgerfold.sources.folders import scan_files
from ledgerfold.workspace import (
    checkpoint,
    resolve_filesystem,
    materialize_with_metrics,
    qualify_path,
)

WRITTEN = "written"
SKIPPED = "kept"
FAILED = "failed"
CANCELLED = "stopped"

# Writes a file from its chunks and optionally returns a message for the `remark` column.
Assembler = Callable[[Iterable, BinaryIO], str | None]
CancellationCheck = Callable[[str], bool]

WRITE_RESULT_SCHEMA = {
    **dict.fromkeys(("file_name", "outcome", "error", "remark"), "string"),
    "length": "bigint",
    "sha256": "string",
}

_EMPTY_CONTENT_METADATA = (None, None, None)
_BUFFER_BYTES = 1 << 16
# Errors specific to one file's name or path. Any other error is treated as a possibly transient storage failure.
_NON_RETRYABLE_ERRNOS = {
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.EILSEQ,
    errno.EINVAL,
    errno.EACCES,
    errno.EPERM,
}


class OutputConflictError(ValueError):
    """The output directory contains files generated from different input."""


@dataclass(frozen=True)
class WriteResults:
    """One `WRITE_RESULT_SCHEMA` row per file, with counts of files that failed, were cancelled or have a remark."""

    files: DataFrame
    failed: int
    stopped: int
    remarked: int

    def failures(self) -> DataFrame:
        return self.files.filter(F.col("outcome") == FAILED)


def claim_folder(spark: SparkSession, folder: str, digest: str) -> None:
    """Reserve an output directory for the input with this digest, or raise if it was used for different input.

    Output is never deleted, so this is the only guard against a rerun leaving stale files or a resumed run reusing them.
    """
    fs, path = resolve_filesystem(qualify_path(spark, folder))
    digest_path = f"{path}.digest"
    if fs.get_file_info(digest_path).type == FileType.File:
        with fs.open_input_stream(digest_path) as file:
            has_conflict = file.read().decode() != digest
    else:
        has_conflict = (
            fs.get_file_info(path).type != FileType.NotFound
            and not scan_files(spark, folder).isEmpty()
        )
    if has_conflict:
        raise OutputConflictError(
            f"{folder} was written from other data or settings. Give this run an output of its own"
        )
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path := f"{digest_path}-{uuid.uuid4().hex}"
    ) as file:
        file.write(digest.encode())
    fs.move(temp_path, digest_path)


def filter_existing_files(completed_df: DataFrame, folder: str) -> DataFrame:
    """Filter earlier write results, each with its `subfolder`, to files that still exist and mark them `SKIPPED`."""
    spark = completed_df.sparkSession
    folder = qualify_path(spark, folder)

    def filter_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        fs, path = resolve_filesystem(folder)
        return (row[1:] for row in rows if fs.get_file_info(f"{path}/{row[0]}").is_file)

    relative_path = F.concat_ws("/", "subfolder", "file_name").alias("place")
    skipped_df = completed_df.withColumn("outcome", F.lit(SKIPPED)).select(
        relative_path, *WRITE_RESULT_SCHEMA
    )
    return map_rows(
        skipped_df.repartition(spark.sparkContext.defaultParallelism, "place"),
        filter_partition,
        WRITE_RESULT_SCHEMA,
    )


def concatenate(pieces: Iterable[str | bytes], file: BinaryIO) -> None:
    """Write chunks sequentially, encoding text as UTF-8. This is the default assembler."""
    for chunk in pieces:
        file.write(chunk.encode() if isinstance(chunk, str) else chunk)


def write_documents(
    pieces: DataFrame,
    order: Sequence[str],
    folder: str,
    assemble: Assembler = concatenate,
    keep_existing: bool = False,
    stop_before: CancellationCheck | None = None,
    subfolder: Column | None = None,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    settled: DataFrame | None = None,
) -> WriteResults:
    """Write each `file_name` from its `piece` chunks, sorted by `order`, to `folder` or a `subfolder` of it.

    If `order` is empty, each file must have a single chunk and no shuffle is needed. If there is a `lot` column, files
    in the same lot are written by one task, and each is prefixed with the lot's chunks that have a null file name.
    Shared content is therefore shuffled only once per lot.

    A non-retryable error marks that file `FAILED`, records its `error` and leaves other files unaffected. A storage
    error fails the task so that Spark retries it. `stop_before` is called with each file name on the executors; once it
    returns true, that file and the task's remaining files are `CANCELLED`. `settled` holds the results of files that
    need no writing. They are counted with the new results, and `keep` materializes both.
    """
    folder = qualify_path(pieces.sparkSession, folder)
    fs, path = resolve_filesystem(folder)
    staging_dir = f"{path}.unfinished-{uuid.uuid4().hex}"
    writer = _DocumentWriter(folder, staging_dir, assemble, keep_existing, stop_before)
    chunks_df = pieces.withColumn("subfolder", F.lit(subfolder).cast("string"))
    results_df = map_rows(
        _partition_and_sort_chunks(chunks_df, order),
        writer.write_all,
        WRITE_RESULT_SCHEMA,
    )
    if settled is not None:
        results_df = results_df.unionByName(settled)
    failed_count, cancelled_count = (
        F.count_if(F.col("outcome") == outcome) for outcome in (FAILED, CANCELLED)
    )
    fs.create_dir(path)
    fs.create_dir(staging_dir)
    try:
        results_df, metrics = materialize_with_metrics(
            results_df,
            keep,
            failed=failed_count,
            stopped=cancelled_count,
            remarked=F.count("remark"),
        )
        return WriteResults(results_df, **metrics)
    finally:
        with suppress(OSError):
            fs.delete_dir(staging_dir)


def _partition_and_sort_chunks(pieces: DataFrame, order: Sequence[str]) -> DataFrame:
    """Co-locate each file's chunks in one partition, sort them and flag the last one."""
    if not order:
        return pieces.select(
            "file_name", "subfolder", "piece", F.lit(True).alias("is_last")
        )
    file_keys = ["lot", "file_name"] if "lot" in pieces.columns else ["file_name"]
    is_last = (
        F.lead(F.lit(True))
        .over(Window.partitionBy(*file_keys).orderBy(*order))
        .isNull()
    )
    sorted_df = (
        pieces.repartition(file_keys[0])
        .withColumn("is_last", is_last)
        .sortWithinPartitions(*file_keys, *order)
    )
    return sorted_df.select("file_name", "subfolder", "piece", "is_last")


def _iter_file_chunks(rows: Iterable[tuple]) -> Iterator:
    """Yield one file's chunks, raising on truncation. An executor crash can silently end its Python worker's input."""
    is_last = False
    for _, _, chunk, is_last in rows:
        yield chunk
    if not is_last:
        raise EOFError("The input ended within a file")


class _HashingWriter(io.RawIOBase):
    """File wrapper that tracks the length and SHA-256 digest of the bytes written."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._length = 0
        self._digest = hashlib.sha256()

    def write(self, content: bytes) -> int:
        self._digest.update(content)
        self._length += len(content)
        return self._file.write(content)

    def tell(self) -> int:
        return self._length

    def filled(
        self, assemble: Assembler, pieces: Iterable
    ) -> tuple[str | None, int, str]:
        return assemble(pieces, self), self._length, self._digest.hexdigest()


@dataclass(frozen=True)
class _DocumentWriter:
    folder: str
    unfinished: str
    assemble: Assembler
    keep_existing: bool
    stop_before: CancellationCheck | None

    def write_all(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        fs, path = resolve_filesystem(self.folder)
        # A staging directory per task attempt avoids contention and collisions with other tasks and with retries.
        attempt_dir = f"{self.unfinished}/{uuid.uuid4().hex}"
        fs.create_dir(attempt_dir, recursive=False)
        cancelled = False
        created_dirs = {path}
        shared_chunks = []
        for (file_name, subfolder), rows in groupby(pieces, key=itemgetter(0, 1)):
            if file_name is None:
                shared_chunks = list(_iter_file_chunks(rows))
            elif cancelled := cancelled or (
                self.stop_before is not None and self.stop_before(file_name)
            ):
                yield file_name, CANCELLED, None, *_EMPTY_CONTENT_METADATA
            elif "/" in file_name or "\0" in file_name or file_name in ("", ".", ".."):
                yield file_name, FAILED, "not a plain file name", *_EMPTY_CONTENT_METADATA
            else:
                target_dir = f"{path}/{subfolder}" if subfolder else path
                if target_dir not in created_dirs:
                    fs.create_dir(target_dir)
                    created_dirs.add(target_dir)
                file_chunks = chain(shared_chunks, _iter_file_chunks(rows))
                yield file_name, *self._write(
                    fs, f"{attempt_dir}/file", f"{target_dir}/{file_name}", file_chunks
                )

    def _write(
        self, fs: FileSystem, temp_path: str, target: str, pieces: Iterable
    ) -> tuple:
        try:
            if self.keep_existing and fs.get_file_info(target).type == FileType.File:
                return (
                    SKIPPED,
                    None,
                    *_HashingWriter(MockOutputStream()).filled(self.assemble, pieces),
                )
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                content_metadata = _HashingWriter(file).filled(self.assemble, pieces)
            fs.move(temp_path, target)
        except OSError as error:
            if error.errno not in _NON_RETRYABLE_ERRNOS:
                raise
            return FAILED, str(error), *_EMPTY_CONTENT_METADATA
        return WRITTEN, None, *content_metadata


def raise_on_write_failure(results: WriteResults) -> None:
    """Raise if any file failed to write. Intended for jobs that cannot use partial output."""
    if results.failed:
        failure = results.failures().first()
        raise OSError(f"Could not write {failure.file_name}: {failure.error}")
