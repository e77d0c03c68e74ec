"""Table and file I/O on storage shared by all executors.

Each task attempt writes uniquely named files and reports their names in its output rows. Only the rows of a
successful attempt are committed, so files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from peerlift.session import new_checkpoint_path


def materialize_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` as a new Parquet table in the shared checkpoint directory, and read it back."""
    return materialize_parquet_at(df, new_checkpoint_path(df.sparkSession, name))


def materialize_parquet_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not exist yet, and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Generate a unique file name for the current task attempt. Names sort by partition id, then by `file_index`."""
    return f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:16]}{suffix}"


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else uri)


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


def iter_parquet_tables(uri: str, may_be_missing: bool = False) -> Iterator[pa.Table]:
    """Yield each Parquet file in a directory as an Arrow table."""
    file_system, path = resolve_uri(uri)
    for file_info in file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=may_be_missing)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=file_system) as reader:
                yield reader.read(use_threads=False)
