"""Jobs that track customer history and restatements of reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.restatements import changed_lines, monthly_restatements
from tillroll.plans.versions import (
    customer_days,
    customer_versions,
    versioned_order_lines,
)
from tillroll.sources.scratch import staged
from tillroll.sources.tables import write_output, write_outputs


def build_customer_history(lines: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite `customer_versions` and the `order_lines` referencing it; return the versions."""
    with staged(customer_days(lines), "customer-days") as daily_customers:
        versions = cast_decimals_to_double(customer_versions(daily_customers))
        order_lines = versioned_order_lines(lines, daily_customers)
        outputs = write_outputs(
            output_folder, customer_versions=versions, order_lines=order_lines
        )
    return outputs["customer_versions"]


def audit_restatements(
    history: DataFrame, feed: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite `changed_lines`, `set_aside` and `restatements`, and return the restatements.

    Restatements are aggregated from the written `changed_lines`, so the two always reconcile.
    Messages with a null row id are quarantined in `set_aside`.
    """
    changes = changed_lines(history, feed)
    quarantined = feed.filter("row_id IS NULL")
    outputs = write_outputs(output_folder, changed_lines=changes, set_aside=quarantined)
    restatements = cast_decimals_to_double(
        monthly_restatements(history, outputs["changed_lines"])
    )
    return write_output(restatements, output_folder, "restatements")
