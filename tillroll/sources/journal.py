"""Table storage for incremental jobs, updated in atomically committed steps.

Parquet has no transactions, so a job never modifies files in place. Each step writes its tables
to a new folder and then adds a commit marker::

    <folder>/step-0000000003-<attempt>/table=<name>/part-....parquet
    <folder>/step-0000000003-<attempt>/_COMMITTED

Readers see only committed steps, so an interrupted job can safely retry the step.
A journal supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources import folders

_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Step:
    """An in-progress journal step."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/table={table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` to `table` in this step and read it back."""
        df.write.parquet(self.path(table))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(table))

    def write_split(self, df: DataFrame, table_col: Column) -> None:
        """Write each row to the table named by `table_col`, in a single pass."""
        df.withColumn("table", table_col).write.partitionBy("table").parquet(
            self.folder, "append"
        )


class Journal:
    """A commit log of the steps stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._own_steps: list[Step] = []

    def next_number(self) -> int:
        """Return the next step number, which is 0 for a new journal."""
        return max(self._committed(), default=-1) + 1

    @contextmanager
    def step(self) -> Iterator[Step]:
        """Open the next step and commit it if the context exits without an error."""
        step_number = self.next_number()
        step = Step(f"{self.folder}/step-{step_number:010d}-{uuid.uuid4().hex}")
        yield step
        if self.next_number() > step_number:
            raise RuntimeError(
                f"Another writer has already taken step {step_number} in {self.folder}"
            )
        folders.touch(self.spark, f"{step.folder}/{_MARKER}")
        self._own_steps.append(step)

    def expire(self, table: str, keep: int) -> None:
        """Delete snapshots of `table` older than the latest `keep`, if this instance wrote them."""
        self.remove_own(self.superseded([table], by=table, keep=keep))

    def superseded(self, tables: Sequence[str], by: str, keep: int) -> list[str]:
        """Return the folders of `tables` older than the latest `keep` snapshots of table `by`."""
        cutoff_step = min(map(dirname, self._paths(by)[-keep:]), default="")
        return [
            path
            for name in tables
            for path in self._paths(name)
            if dirname(path) < cutoff_step
        ]

    def remove_own(self, paths: Sequence[str]) -> None:
        """Delete the given table folders, skipping any that this instance did not write."""
        owned_folders = {basename(step.folder): step.folder for step in self._own_steps}
        for path in paths:
            if folder := owned_folders.get(basename(dirname(path))):
                folders.delete_path(self.spark, f"{folder}/{basename(path)}")

    def read_all(
        self, table: str, schema: StructType, after: str | None = None
    ) -> DataFrame:
        """Read an append-only table, or only the rows added since table `after` was last written."""
        cutoff_step = max(map(dirname, self._paths(after)), default="") if after else ""
        return self._read(
            [path for path in self._paths(table) if dirname(path) > cutoff_step], schema
        )

    def read_latest(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest snapshot of a table that is fully replaced on each write."""
        return self._read(self._paths(table)[-1:], schema)

    def has(self, table: str) -> bool:
        """Return whether any committed step has written this table."""
        return bool(self._paths(table))

    def _committed(self) -> dict[int, str]:
        markers = folders.glob(self.spark, f"{self.folder}/step-*/{_MARKER}")
        return {
            int(basename(step).split("-")[1]): step for step in map(dirname, markers)
        }

    def _paths(self, table: str) -> list[str]:
        committed_steps = set(self._committed().values())
        table_paths = folders.glob(self.spark, f"{self.folder}/step-*/table={table}")
        return [path for path in table_paths if dirname(path) in committed_steps]

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)
