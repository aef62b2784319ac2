"""Read and write files as ``path`` and ``content`` rows, the input format of all file readers."""

import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
)

from botsift import storage
from botsift.errors import BotsiftError
from botsift.functions.parsing import is_non_blank
from botsift.session import create_local_dataframe
from botsift.sources.tables import read_optional_table

_BYTES_PER_TASK = 32 * 2**20


def _read_recursive(spark: SparkSession, base_dir: str, paths: list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    # Coalesce by size, since Spark starts a task for every few dozen files, however small they are.
    num_partitions = storage.estimate_size_bytes(files) // _BYTES_PER_TASK
    return relativize_paths(base_dir, files).coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def read_folder(spark: SparkSession, base_dir: str, subdir: str = "") -> DataFrame:
    """Recursively read ``base_dir``, or only its ``subdir``, with paths relative to ``base_dir``."""
    return _read_recursive(spark, base_dir, [f"{base_dir}/{subdir}"])


def read_paths(
    spark: SparkSession, patterns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the files matched by paths or globs, and the top-level files of matched directories.

    Both DataFrames have ``path`` and ``content``. Paths are relative to the common parent of all
    matches. A matched file that Spark skips has empty content. Raises ``BotsiftError`` if a pattern
    has no matches.
    """
    is_dir_by_path, parents = {}, []
    for pattern in patterns:
        if not (matches := storage.get_is_dir_by_path(spark, pattern)):
            raise BotsiftError(f"there is no file or folder {pattern}")
        is_dir_by_path |= matches
        parents += [posixpath.dirname(path) + "/" for path in matches]
    root = posixpath.commonprefix(parents).rpartition("/")[0]

    def read_matches(dirs: bool) -> tuple[DataFrame, DataFrame]:
        paths = [path for path, is_dir in is_dir_by_path.items() if is_dir == dirs]
        names = create_local_dataframe(
            spark, [(path[len(root) + 1 :],) for path in paths], "name string"
        )
        if not paths:
            return (
                create_local_dataframe(spark, [], "path string, content binary"),
                names,
            )
        return (
            _read_recursive(spark, f"{root}/", list(map(storage.literally, paths))),
            names,
        )

    (files, file_names), (dir_files, dir_names) = read_matches(
        dirs=False
    ), read_matches(dirs=True)
    skipped_files = file_names.join(files, col("name") == col("path"), "left_anti")
    top_level_files = dir_files.join(
        dir_names, col("name") == regexp_replace("path", r"/[^/]*\z", "")
    )
    matched_files = files.select("path", "content").union(
        skipped_files.select("name", lit(b""))
    )
    return matched_files, top_level_files.select("path", "content")


def relativize_paths(base_dir: str, files: DataFrame) -> DataFrame:
    """Make the paths of rows from Spark's ``binaryFile`` source relative to ``base_dir``."""
    root = storage.qualify_path(files.sparkSession, base_dir).rstrip("/")
    # Filters on the metadata column prune files without opening them. Its paths are percent-encoded.
    absolute_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(absolute_path, lit(len(root) + 2))
    return files.select(
        relative_path.alias("path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def read_files(
    spark: SparkSession, data_dir: str, subdir: str = "", table: str = "dataset_files"
) -> DataFrame:
    """Read the files packed in ``table``, or the raw files in ``data_dir`` if it has no such table."""
    packed_files = read_optional_table(spark, data_dir, table)
    if packed_files is None:
        return read_folder(spark, data_dir, subdir)
    return (
        packed_files.filter(col("path").startswith(f"{subdir}/"))
        if subdir
        else packed_files
    )


def explode_lines(text_files: DataFrame) -> DataFrame:
    """Explode each file's ``text`` into one row per non-blank ``line``, with its ``line_no``.

    The result is rebalanced so that the lines of a single large file are parsed in parallel.
    """
    lines = text_files.select(
        "path", posexplode(split("text", "\n")).alias("place", "line")
    )
    non_blank_lines = lines.filter(is_non_blank(col("line")))
    return non_blank_lines.select(
        "path", (col("place") + 1).alias("line_no"), "line"
    ).hint("rebalance")


def _open_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_folder(files: DataFrame, output_dir: str) -> None:
    """Write each row as a file under ``output_dir`` from the executors. Retries are idempotent."""
    storage.make_dirs(files.sparkSession, output_dir)
    root_uri = storage.qualify_path(files.sparkSession, output_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_file_system(root_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} would leave the target folder")
                fs.create_dir(posixpath.dirname(f"{root}/{path}"))
                with fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    written_paths = files.select("path", "content").mapInArrow(
        write_batches, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
