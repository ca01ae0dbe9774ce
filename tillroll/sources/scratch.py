"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Every executor can reach that folder, so losing one never loses an intermediate result.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import folders

_staged_in_block: ContextVar[list[str]] = ContextVar("staged_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tillroll-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        folder = f"file://{temp_dir}"
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet to allow column pruning and predicate pushdown on wide data."""
    path = new_scratch_path(df.sparkSession, label)
    _staged_in_block.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the folders that this thread stages within the context and delete them on exit.

    Yields a version of `stage_as_parquet` for results that must outlive the context.
    """
    outer_context, staged_paths = copy_context(), []
    token = _staged_in_block.set(staged_paths)
    try:
        yield partial(outer_context.run, stage_as_parquet)
    finally:
        _staged_in_block.reset(token)
        for path in staged_paths:
            folders.delete_path(spark, path)


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage `df` as Parquet inside a `temporary_stages` context, which deletes it on exit."""
    with temporary_stages(df.sparkSession):
        yield stage_as_parquet(df, label)
