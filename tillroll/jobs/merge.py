"""Upsert the feed of new and corrected lines into merge-on-read tables.

A merge writes only the changed rows, so its cost scales with the feed. Readers apply those changes
on top of the latest snapshot. Once they exceed a quarter of its row count, the merge compacts them
into a new snapshot, at an amortized cost of at most five extra rows written per changed row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.aggregates import latest_per_key
from tillroll.operators.joins import broadcast_if_small, semi_join_batch_keys
from tillroll.plans.star import build_customers, build_order_lines, merge_customers
from tillroll.schemas import (
    BIGINT,
    CUSTOMERS,
    INT,
    LINE_FEED,
    ORDER_LINES,
    STRING,
    TIMESTAMP,
    VERSION_COLUMNS,
    build_schema,
)
from tillroll.session import run_concurrently
from tillroll.sources.journal import Journal, Step

VERSIONED_LINES_SCHEMA = build_schema(
    ORDER_LINES.schema, message_id=BIGINT, sent_at=TIMESTAMP
)
MERGED_CUSTOMERS_SCHEMA = build_schema(CUSTOMERS.schema, merge_action=STRING, step=INT)

COMPACTION_RATIO = 0.25
# Retain the previous snapshot for readers that started before the current one was written.
RETAINED_SNAPSHOTS = 2


class _MergedTable:
    """A keyed table stored in a folder as a snapshot plus the changed rows of each later merge."""

    schema: StructType
    key: str
    version: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)

    def superseded(self) -> list[str]:
        """Return the folders that readers no longer need. A run deletes only those it wrote."""
        return self._journal.superseded(
            ["copy", "changes"], by="copy", keep=RETAINED_SNAPSHOTS
        )

    def _rows(self) -> DataFrame:
        return self._overlaid(self._copy(), self._changes())

    def _copy(self) -> DataFrame:
        return self._journal.read_latest("copy", self.schema)

    def _changes(self) -> DataFrame:
        return self._journal.read_all("changes", self.schema, after="copy")

    def _overlaid(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(self.key)
        if self.schema[self.key].dataType == BIGINT:
            changed_keys = broadcast_if_small(changed_keys, changes.count())
        latest = latest_per_key(changes, self.key, self.version)
        return snapshot.join(changed_keys, self.key, "left_anti").unionByName(latest)

    def _write_changes(self, step: Step, upserts: DataFrame) -> None:
        snapshot = self._copy()
        changes = self._changes().union(step.write("changes", upserts.to(self.schema)))
        if changes.count() > COMPACTION_RATIO * snapshot.count():
            step.write("copy", self._overlaid(snapshot, changes))


class MergedOrderLines(_MergedTable):
    """Order lines stored in a folder, with the latest version of each row id.

    Each line keeps the `sent_at` and `message_id` of its source message (null for the initial
    history), so a late-arriving version cannot overwrite a newer one.
    """

    schema, key, version = VERSIONED_LINES_SCHEMA, ORDER_LINES.key, VERSION_COLUMNS

    def initialize(self, lines: DataFrame) -> None:
        """Load the sales history. Does nothing if already initialized."""
        if self._journal.next_number() == 0:
            with self._journal.step() as step:
                step.write("copy", build_order_lines(lines).to(self.schema))

    def merge(self, feed: DataFrame) -> None:
        """Upsert messages in one step. The merge is idempotent and independent of message order."""
        has_key = F.col("row_id").isNotNull()
        quarantined = (
            feed.filter(~has_key)
            .distinct()
            .join(self.set_aside(), "message_id", "anti")
        )
        with self._journal.step() as step:
            run_concurrently(
                feed.sparkSession,
                [
                    partial(
                        self._write_changes,
                        step,
                        self._newer_versions(feed.filter(has_key)),
                    ),
                    partial(step.write, "set_aside", quarantined.to(LINE_FEED)),
                ],
            )
        self._journal.remove_own(self.superseded())

    def order_lines(self) -> DataFrame:
        return self._rows()

    def set_aside(self) -> DataFrame:
        """Return the deduplicated messages that were quarantined for a null row id."""
        return self._journal.read_all("set_aside", LINE_FEED)

    def _newer_versions(self, messages: DataFrame) -> DataFrame:
        """Return the latest incoming version of each line, if newer than the stored one.

        Any message supersedes the initial history, so only previously merged lines are looked up.
        """
        incoming = build_order_lines(messages, keep=self.version)
        merged = (
            self._copy().union(self._changes()).filter(F.col("message_id").isNotNull())
        )
        key = F.col(self.key)
        version = F.struct(*self.version)
        existing = (
            semi_join_batch_keys(merged, messages, self.key)
            .select(key, version)
            .toDF("id", "rival")
        )
        is_stale = (key == F.col("id")) & (version <= F.col("rival"))
        return latest_per_key(incoming, self.key, self.version).join(
            existing, is_stale, "left_anti"
        )


class MergedCustomers(_MergedTable):
    """The customer dimension in a folder, updated incrementally without rereading the history."""

    schema, key, version = MERGED_CUSTOMERS_SCHEMA, CUSTOMERS.key, ("step",)

    def initialize(self, lines: DataFrame) -> None:
        """Build the dimension from the sales history. Does nothing if already initialized."""
        if self._journal.next_number() == 0:
            audit_columns = {"merge_action": F.lit("inserted"), "step": F.lit(0)}
            with self._journal.step() as step:
                step.write("copy", build_customers(lines).withColumns(audit_columns))

    def merge(self, new_lines: DataFrame) -> None:
        upserts = merge_customers(self._rows(), new_lines).filter(
            "merge_action != 'unchanged'"
        )
        upserts = upserts.withColumn("step", F.lit(self._journal.next_number()))
        with self._journal.step() as step:
            self._write_changes(step, upserts)
        self._journal.remove_own(self.superseded())

    def customers(self) -> DataFrame:
        """Return the dimension, with each row's `merge_action` from the latest merge."""
        in_last_step = F.col("step") == self._journal.next_number() - 1
        action = F.when(in_last_step, F.col("merge_action")).otherwise("unchanged")
        return self._rows().withColumn("merge_action", action).drop("step")
