"""Append deliveries to the order lines table, enforcing its primary key constraint.

Each delivery is atomic: one invalid row rejects the whole delivery. Deliveries are applied in
order, since later ones cannot reuse the keys of an accepted one. They are still validated
together, in one pass over the stored keys: each delivery is assigned a bit, and a bitmask per key
tracks which deliveries contain it. Only one summary row per delivery is collected to the driver.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.operators.constraints import (
    DUPLICATE_KEY,
    EXISTING_KEY,
    Check,
    reject_reason,
    row_checks,
)
from tillroll.operators.joins import lookup_join, semi_join_batch_keys
from tillroll.plans.star import build_order_lines
from tillroll.schemas import BIGINT, BOOLEAN, INT, ORDER_LINES, STRING, build_schema
from tillroll.session import run_concurrently
from tillroll.sources.journal import Journal
from tillroll.sources.scratch import checkpoint

LEDGER_SCHEMA = build_schema(
    delivery_no=INT, n_rows=BIGINT, n_bad_rows=BIGINT, accepted=BOOLEAN, n_stored=BIGINT
)
BAD_ROWS_SCHEMA = build_schema(
    build_schema(delivery_no=INT, message_id=BIGINT),
    ORDER_LINES.schema,
    reject_reason=STRING,
)

# The lowest bit of a mask represents the stored table, which leaves 62 bits for deliveries.
_STORED_BIT = 1
MAX_DELIVERIES_PER_STEP = 62


class DeliveredOrderLines:
    """Order lines stored in a folder, with a ledger of processed deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)

    def initialize(self, lines: DataFrame) -> None:
        """Load the sales history without validation. Does nothing if already initialized."""
        if self._journal.next_number() == 0:
            with self._journal.step() as step:
                step.write("order_lines", build_order_lines(lines))

    def append(self, feed: DataFrame, per_step: int = MAX_DELIVERIES_PER_STEP) -> None:
        """Validate and append the deliveries not yet in the ledger, in ascending order."""
        per_step = min(per_step, MAX_DELIVERIES_PER_STEP)
        deliveries = feed.select("delivery_no").distinct()
        while True:
            pending_df = deliveries.join(self.ledger(), "delivery_no", "anti")
            pending = [
                row.delivery_no
                for row in pending_df.orderBy("delivery_no").take(per_step)
            ]
            if pending:
                self._judge(feed, pending)
            if len(pending) < per_step:
                return

    def order_lines(self) -> DataFrame:
        return self._journal.read_all("order_lines", ORDER_LINES.schema)

    def ledger(self) -> DataFrame:
        """Return one row per processed delivery, with the table's row count after it."""
        return self._journal.read_all("ledger", LEDGER_SCHEMA)

    def bad_rows(self) -> DataFrame:
        """Return the rows that caused deliveries to be rejected, with their reject reasons."""
        return self._journal.read_all("bad_rows", BAD_ROWS_SCHEMA)

    def _judge(self, feed: DataFrame, pending: list[int]) -> None:
        bits = {
            delivery_no: _STORED_BIT << i for i, delivery_no in enumerate(pending, 1)
        }
        df = build_order_lines(
            feed.filter(F.col("delivery_no").isin(pending)),
            keep=["delivery_no", "message_id"],
        ).withColumn("bit", _lookup_by_delivery(bits))
        df = checkpoint(lookup_join(df, self._contested_keys(df), ["row_id"], "left"))
        stored_mask, row_counts = self._reach_verdicts(df)

        validated = df.withColumns(
            {
                "accepted": _masks_overlap(F.col("bit"), F.lit(stored_mask)),
                "reject_reason": _reject_reason(stored_mask),
                "n_stored": _lookup_by_delivery(row_counts),
            }
        )
        bad_rows = validated.filter(F.col("reject_reason").isNotNull())
        ledger = summarize(
            validated,
            ["delivery_no", "accepted", "n_stored"],
            n_rows=F.count("*"),
            n_bad_rows=F.count("reject_reason"),
        )
        tables = {
            "order_lines": validated.filter("accepted").to(ORDER_LINES.schema),
            "bad_rows": bad_rows.to(BAD_ROWS_SCHEMA),
            "ledger": ledger.to(LEDGER_SCHEMA),
        }
        with self._journal.step() as step:
            run_concurrently(
                feed.sparkSession,
                [partial(step.write, *item) for item in tables.items()],
            )

    def _reach_verdicts(self, df: DataFrame) -> tuple[int, dict[int, int]]:
        """Return the bitmask of all accepted data and the table's row count after each delivery."""
        deliveries = summarize(
            df,
            ["delivery_no", "bit"],
            n_rows=F.count("*"),
            is_flawed=F.bool_or(_reject_reason(_STORED_BIT).isNotNull()),
            shares_keys_with=F.coalesce(F.bit_or("held_by"), F.lit(0)),
        )
        stored_mask = _STORED_BIT
        n_stored = self._size()
        row_counts = {}
        for delivery in sorted(deliveries.collect()):
            if not delivery.is_flawed and not delivery.shares_keys_with & stored_mask:
                stored_mask |= delivery.bit
                n_stored += delivery.n_rows
            row_counts[delivery.delivery_no] = n_stored
        return stored_mask, row_counts

    def _contested_keys(self, df: DataFrame) -> DataFrame:
        """Return duplicate keys, with bitmasks of the deliveries that contain and repeat each."""
        stored_keys = semi_join_batch_keys(
            self.order_lines().select("row_id"), df, "row_id"
        )
        keys = (
            df.select("row_id", "bit")
            .dropna()
            .union(stored_keys.select("*", F.lit(_STORED_BIT)))
        )
        return summarize(
            summarize(keys, ["row_id", "bit"], n=F.count("*")),
            ["row_id"],
            having=F.col("n_claims") > 1,
            n_claims=F.sum("n"),
            held_by=F.bit_or("bit"),
            repeated_in=F.bit_or(F.when(F.col("n") > 1, F.col("bit"))),
        )

    def _size(self) -> int:
        if self._journal.has("ledger"):
            return self.ledger().agg(F.max("n_stored")).first()[0]
        return self.order_lines().count()


def _masks_overlap(mask: Column, other: Column) -> Column:
    return mask.bitwiseAND(other) != 0


def _reject_reason(stored_mask: int) -> Column:
    """Build the reject reason column. A key only counts as existing if it was stored earlier."""
    bit = F.col("bit")
    earlier_mask = (bit - 1).bitwiseAND(stored_mask)
    return reject_reason(
        [
            *row_checks(ORDER_LINES),
            Check(DUPLICATE_KEY, "row_id", _masks_overlap(F.col("repeated_in"), bit)),
            Check(
                EXISTING_KEY, "row_id", _masks_overlap(F.col("held_by"), earlier_mask)
            ),
        ]
    )


def _lookup_by_delivery(values: dict[int, int]) -> Column:
    entries = [F.lit(item).cast("long") for entry in values.items() for item in entry]
    return F.create_map(entries)[F.col("delivery_no")]
