"""Incremental sales totals that account for corrections to order lines.

Only the latest version of each row id is counted. When a newer version arrives, the previous
version is retracted from its group and the new one is added to its own, so a correction
can move sales between months or customers. A micro-batch never re-aggregates the history.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.functions.dates import column_as_date
from tillroll.functions.money import MONEY, exact_sum, sum_money
from tillroll.operators.aggregates import latest_per_key, summarize
from tillroll.operators.joins import semi_join_batch_keys, union_all
from tillroll.plans.customers import rank_by_sales, with_customer_names
from tillroll.plans.sales import trend_report
from tillroll.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    VERSION_COLUMNS,
    build_schema,
)
from tillroll.sources.journal import Step
from tillroll.streaming.feed import FeedJob


class IncrementalTotals(FeedJob):
    """Maintains `totals` per group and `versions`, a changelog of every applied version.

    `history` holds the lines that seed the totals. It is queried in place whenever one of them
    is corrected, so it must not change while the job's directory is in use.
    """

    group_type: DataType
    replaced_tables = ("totals",)

    def __init__(
        self, spark: SparkSession, job_dir: str, history: DataFrame | None = None
    ):
        super().__init__(spark, job_dir)
        self._version_schema = build_schema(
            row_id=BIGINT,
            sent_at=TIMESTAMP,
            message_id=BIGINT,
            group=self.group_type,
            sales=DOUBLE,
        )
        self._totals_schema = build_schema(
            group=self.group_type, n_rows=BIGINT, n_amounts=BIGINT, total=MONEY
        )
        self._history = None if history is None else self._as_versions(history)

    @abstractmethod
    def group_of(self, lines: DataFrame) -> Column:
        """Return the grouping key expression used to aggregate sales."""

    def initialize(self, step: Step) -> None:
        if self._history is not None:
            step.write("totals", _aggregate_signed_totals(self._history, sign=1))

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        messages = self._as_versions(batch_df.filter(F.col("row_id").isNotNull()))
        replaced_struct = F.struct(*VERSION_COLUMNS, "group", "sales").alias("replaced")
        current_versions = self._counted_versions(messages).select(
            "row_id", replaced_struct
        )
        old_version = F.struct(*[f"replaced.{name}" for name in VERSION_COLUMNS])
        upserts = step.write(
            "versions",
            latest_per_key(messages, "row_id", VERSION_COLUMNS)
            .join(current_versions, "row_id", "left")
            .filter(F.struct(*VERSION_COLUMNS) > old_version),
        )

        retractions = upserts.filter(F.col("replaced").isNotNull()).select("replaced.*")
        deltas = [
            _aggregate_signed_totals(upserts, sign=1),
            _aggregate_signed_totals(retractions, sign=-1),
        ]
        totals = summarize(
            union_all([self._stored_totals(), *deltas]),
            ["group"],
            having=F.col("n_rows") > 0,
            n_rows=F.sum("n_rows"),
            n_amounts=F.sum("n_amounts"),
            total=sum_money("total"),
        )
        step.write("totals", totals)

    def totals(self, group_alias: str) -> DataFrame:
        """Return `n_rows` and `total` per group. `total` is null if all its amounts are null."""
        total = F.when(F.col("n_amounts") > 0, F.col("total")).alias("total")
        return self._stored_totals().select(
            F.col("group").alias(group_alias), "n_rows", total
        )

    def _stored_totals(self) -> DataFrame:
        return self.journal.read_latest("totals", self._totals_schema)

    def _as_versions(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("group", self.group_of(lines)).to(self._version_schema)

    def _counted_versions(self, messages: DataFrame) -> DataFrame:
        """Return the latest applied version, if any, for each row id in `messages`."""
        stored_df = self.journal.read_all("versions", self._version_schema)
        if self._history is not None:
            stored_df = stored_df.unionByName(self._history)
        return latest_per_key(
            semi_join_batch_keys(stored_df, messages, "row_id"),
            "row_id",
            VERSION_COLUMNS,
        )


class MonthlySales(IncrementalTotals):
    """Maintains the monthly sales trend across the history and the feed."""

    group_type = DATE

    def group_of(self, lines: DataFrame) -> Column:
        return F.trunc(column_as_date(lines, "order_date"), "month")

    def result(self) -> DataFrame:
        return trend_report(self.totals("month"))


class CustomerLeaderboard(IncrementalTotals):
    """Ranks the customers in the customer dimension by their sales in the feed.

    Totals are kept for every customer id. Names and ranks are added at read time, so a customer
    is ranked as soon as they appear in the dimension.
    """

    group_type = STRING

    def __init__(self, spark: SparkSession, job_dir: str, customers: DataFrame):
        super().__init__(spark, job_dir)
        self._customers = customers

    def group_of(self, lines: DataFrame) -> Column:
        return F.col("customer_id")

    def result(self) -> DataFrame:
        totals = (
            self.totals("customer_id")
            .drop("n_rows")
            .withColumnRenamed("total", "total_sales")
        )
        return rank_by_sales(with_customer_names(totals, self._customers))


def _aggregate_signed_totals(versions: DataFrame, sign: int) -> DataFrame:
    return summarize(
        versions,
        ["group"],
        n_rows=F.count("*") * sign,
        n_amounts=F.count("sales") * sign,
        total=(exact_sum("sales") * sign).cast(MONEY),
    )
