"""File I/O from within tasks, for formats that have no Spark data source.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those
rows, the *manifest*, once per task. Readers only open files listed in the manifest, so orphaned
files from failed or speculative attempts are never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame


def new_file_name(index: int, suffix: str) -> str:
    """Return a unique name for a task's nth file. Names sort by partition id, then by `index`."""
    return (
        f"{TaskContext.get().partitionId():08d}-{index:06d}-{uuid.uuid4().hex}{suffix}"
    )


def create(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def repartition_by_file(files: DataFrame, file_col: str) -> DataFrame:
    """Repartition to about one file per task; Spark would otherwise run the small list as one task."""
    return files.repartitionByRange(max(files.count(), 1), file_col)
