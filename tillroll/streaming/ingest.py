"""Streaming ingestion of order lines with type casting, deduplication and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.constraints import reject_reason, row_checks
from tillroll.operators.joins import anti_join_stored_keys
from tillroll.plans.star import build_order_lines
from tillroll.schemas import BIGINT, ORDER_LINES, STRING, build_schema
from tillroll.sources.journal import Step
from tillroll.streaming.feed import FeedJob

MESSAGES = build_schema(
    build_schema(message_id=BIGINT), ORDER_LINES.schema, reject_reason=STRING
)


class OrderLineIngest(FeedJob):
    """Appends valid messages to `landed` and invalid ones to `rejected` with a reject reason."""

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        messages = build_order_lines(batch_df, keep=["message_id"]).distinct()
        if self.journal.has("landed") or self.journal.has("rejected"):
            seen_messages = self._read("landed").union(self._read("rejected"))
            messages = anti_join_stored_keys(messages, seen_messages, "message_id")
        validated_df = messages.withColumn(
            "reject_reason", reject_reason(row_checks(ORDER_LINES))
        )
        is_valid = F.col("reject_reason").isNull()
        step.write_split(validated_df, F.when(is_valid, "landed").otherwise("rejected"))

    def result(self) -> DataFrame:
        return self._read("landed").drop("reject_reason")

    def rejected(self) -> DataFrame:
        """Return the messages rejected for a null key or a string exceeding its length limit."""
        return self._read("rejected")

    def _read(self, table: str) -> DataFrame:
        return self.journal.read_all(table, MESSAGES)
