"""Streaming data quality checks on sales, aggregated by the UTC date of `sent_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_day
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import union_all, anti_join_stored_keys
from tillroll.plans.quality import line_flags
from tillroll.schemas import BIGINT, DATE, build_schema
from tillroll.sources.journal import Step
from tillroll.streaming.feed import FeedJob

SEEN_MESSAGES = build_schema(message_id=BIGINT)
DAILY_COUNTS = build_schema(
    sent_day=DATE,
    n_received=BIGINT,
    n_messages=BIGINT,
    missing_customer_name=BIGINT,
    missing_product_name=BIGINT,
    loss_lines=BIGINT,
    invalid_sales_lines=BIGINT,
)


class QualityMonitor(FeedJob):
    """Maintains `daily_counts`. Only `n_received` includes duplicate messages."""

    replaced_tables = ("daily_counts",)

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        flags = line_flags()
        flagged_df = batch_df.withColumns(
            {"sent_day": utc_day(F.col("sent_at")), **flags}
        )
        messages = flagged_df.select("message_id", "sent_day", *flags).distinct()
        if self.journal.has("messages"):
            seen_messages = self.journal.read_all("messages", SEEN_MESSAGES)
            messages = anti_join_stored_keys(messages, seen_messages, "message_id")
        new_messages = step.write("messages", messages)

        flag_counts = {name: F.count_if(name) for name in flags}
        deltas = (
            summarize(
                new_messages, ["sent_day"], n_messages=F.count("*"), **flag_counts
            ).to(DAILY_COUNTS),
            summarize(flagged_df, ["sent_day"], n_received=F.count("*")).to(
                DAILY_COUNTS
            ),
        )
        sums = {name: F.sum(name) for name in DAILY_COUNTS.fieldNames()[1:]}
        counts = summarize(union_all([self.result(), *deltas]), ["sent_day"], **sums)
        step.write("daily_counts", counts)

    def result(self) -> DataFrame:
        return self.journal.read_latest("daily_counts", DAILY_COUNTS)
