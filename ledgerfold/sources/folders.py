"""List the files in a folder as a DataFrame.

Spark's built-in file sources are unsuitable here: they skip empty files and, unless the JVM runs in a UTF-8
locale, any local file with an accented character in its name.

Local and mounted folders are streamed entry by entry. Other filesystems are listed one whole level at a time, so
spread millions of files across subfolders there.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from ledgerfold.frames import flat_map, create_literal_df
from ledgerfold.model import ColumnTypes, to_ddl
from ledgerfold.workspace import resolve_filesystem, qualify_path

_ENTRY_SCHEMA = {"path": "string", "length": "bigint", "modified": "bigint"}
_CHILD_SCHEMA = {"path": "string", "is_folder": "boolean"}
# Hash partitioning distributes subfolders unevenly. Running several tasks per core balances the load.
_TASKS_PER_CORE = 3

# (name or path, size in bytes or None for a folder, modification time)
_Entry = tuple[str, int | None, int]


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `path` and `length`. Subfolders are listed in parallel, again on every action."""
    return scan_files_with_mtime(spark, folder).drop("modified")


def scan_files_with_mtime(spark: SparkSession, folder: str) -> DataFrame:
    """Like `scan_files`, but also return each file's `modified` time in nanoseconds."""
    folder = _require_folder(spark, folder)
    top_level_df = flat_map(
        create_literal_df(spark, to_ddl(_ENTRY_SCHEMA), [(folder, None, 0)]),
        partial(_expand_entry, recursive=False),
        _ENTRY_SCHEMA,
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return flat_map(
        repartitioned_df, partial(_expand_entry, recursive=True), _ENTRY_SCHEMA
    ).dropna()


def map_files(
    spark: SparkSession,
    folder: str,
    read_file: Callable[[str], Iterable[tuple]],
    schema: ColumnTypes,
) -> DataFrame:
    """Flat-map `read_file` over every file path under a folder. Files are listed and read again on every action.

    A single task lists the top level, fetching names only. All per-file I/O runs in parallel.
    """

    def visit(path: str, is_folder: bool) -> Iterator[tuple]:
        if is_folder:
            for child in _list_children(path):
                yield from visit(*child)
        else:
            yield from read_file(path)

    top_level_df = flat_map(
        create_literal_df(spark, "path string", [(_require_folder(spark, folder),)]),
        _list_children,
        _CHILD_SCHEMA,
    )
    return flat_map(
        top_level_df.repartition(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "path"
        ),
        visit,
        schema,
    )


def get_file_info(path: str) -> FileInfo:
    """Return the filesystem metadata of a qualified path. Raise `FileNotFoundError` if it does not exist."""
    fs, fs_path = resolve_filesystem(path)
    info = fs.get_file_info(fs_path)
    if info.type == FileType.NotFound:
        raise FileNotFoundError(f"{path} does not exist")
    return info


def list_subfolder_names(folder: str) -> list[str]:
    """The names of the few folders right below a qualified one, in order; none if it does not exist."""
    fs, fs_path = resolve_filesystem(folder)
    entries = fs.get_file_info(FileSelector(fs_path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.type == FileType.Directory
    )


def list_folders_with_marker(folder: str, marker: str) -> list[str]:
    """Return the sorted paths of a qualified folder's direct subfolders that contain the `marker` file."""
    (fs, fs_path), names = resolve_filesystem(folder), list_subfolder_names(folder)
    marker_infos = fs.get_file_info([f"{fs_path}/{name}/{marker}" for name in names])
    return [
        f"{folder}/{name}" for name, info in zip(names, marker_infos) if info.is_file
    ]


def _require_folder(spark: SparkSession, folder: str) -> str:
    folder = qualify_path(spark, folder)
    if get_file_info(folder).type != FileType.Directory:
        raise NotADirectoryError(f"{folder} is not a folder")
    return folder


def _list_children(folder: str) -> Iterator[tuple[str, bool]]:
    fs, fs_path = resolve_filesystem(folder)
    if fs.type_name == "local":
        with os.scandir(fs_path.encode()) as entries:
            yield from (
                (f"{folder}/{entry.name.decode()}", entry.is_dir()) for entry in entries
            )
    else:
        yield from (
            (f"{folder}/{name}", length is None)
            for name, length, _ in _list_entries(folder)
        )


def _expand_entry(
    path: str, length: int | None, modified: int, recursive: bool
) -> Iterator[_Entry]:
    """Yield a file entry unchanged, or expand a folder into its entries."""
    if length is not None:
        yield path, length, modified
        return
    for name, *metadata in _list_entries(path):
        if recursive:
            yield from _expand_entry(f"{path}/{name}", *metadata, recursive)
        else:
            yield f"{path}/{name}", *metadata


def _list_entries(folder: str) -> Iterator[_Entry]:
    fs, fs_path = resolve_filesystem(folder)
    if fs.type_name == "local":
        with os.scandir(fs_path.encode()) as entries:
            for entry in entries:
                yield entry.name.decode(), (
                    None if entry.is_dir() else entry.stat().st_size
                ), entry.stat().st_mtime_ns
    else:
        for entry in fs.get_file_info(FileSelector(fs_path)):
            yield entry.base_name, entry.size, entry.mtime_ns or 0
