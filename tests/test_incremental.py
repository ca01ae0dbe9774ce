"""Tests that append, merge and streaming results do not depend on batching or interruptions."""

from __future__ import annotations

import contextlib
import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_rows, rows, settings
from tests.samples import (
    make_edge_case_tables,
    create_dataframe,
    line,
    make_message,
    write_parquet,
)
from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs.append import DeliveredOrderLines
from tillroll.jobs.merge import MergedCustomers, MergedOrderLines
from tillroll.operators import joins
from tillroll.plans.star import build_customers
from tillroll.queries import star, streams
from tillroll.schemas import LINE_FEED, ORDER_LINES
from tillroll.sources import folders
from tillroll.sources.journal import Journal
from tillroll.sources.tables import line_feed, store_lines
from tillroll.streaming.feed import read_feed
from tillroll.streaming.ingest import OrderLineIngest
from tillroll.streaming.monitor import QualityMonitor
from tillroll.streaming.totals import CustomerLeaderboard, MonthlySales


@contextlib.contextmanager
def stopping(moment: str):
    """Inject a failure just `before` or `after` the next commit and expect the job to raise."""
    commit = folders.touch

    def failing_commit(spark, path):
        if moment == "after":
            commit(spark, path)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "touch", failing_commit)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield


def make_shuffled_batches(n: int) -> list[list[dict]]:
    messages = make_edge_case_tables()["line_feed"]
    random.Random(3).shuffle(messages)
    return [messages[start::n] for start in range(n)]


def test_journal_step_commits_atomically(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    schema = spark.range(0).schema
    with journal.step() as step:
        step.write("numbers", spark.range(1))
    with stopping("before"), journal.step() as step:
        step.write("numbers", spark.range(1, 2))
    with journal.step() as step:
        step.write("numbers", spark.range(2, 3))
    assert_rows(journal.read_all("numbers", schema), [(0,), (2,)])
    assert_rows(journal.read_latest("numbers", schema), [(2,)])
    assert_rows(journal.read_all("others", schema), [])


def test_journal_expires_only_superseded_snapshots_from_current_run(spark, tmp_path):
    for n_steps in (1, 4):
        journal = Journal(spark, str(tmp_path))
        for _ in range(n_steps):
            with journal.step() as step:
                step.write("total", spark.range(journal.next_number()))
            journal.expire("total", keep=2)
    snapshot_exists = [
        (step / "table=total").exists() for step in sorted(tmp_path.iterdir())
    ]
    assert snapshot_exists == [True, False, False, True, True]
    assert journal.read_latest("total", spark.range(0).schema).count() == 4


def test_journal_detects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another writer"):
        with Journal(spark, str(tmp_path)).step(), Journal(spark, str(tmp_path)).step():
            pass


def test_rejected_delivery_does_not_block_later_deliveries(spark, tmp_path):
    keys_by_delivery = {
        1: [10, 11],
        2: [11, 12],
        3: [12],
        4: [1],
        5: [13, 13, None, 14],
    }
    entries = [
        (delivery_no, key)
        for delivery_no, keys in keys_by_delivery.items()
        for key in keys
    ]
    feed = [
        make_message(n, key, delivery=delivery_no)
        for n, (delivery_no, key) in enumerate(entries)
    ]
    table = DeliveredOrderLines(spark, str(tmp_path))
    table.initialize(create_dataframe(spark, [line(1)]))
    table.append(create_dataframe(spark, feed, LINE_FEED))
    assert table.order_lines().schema == ORDER_LINES.schema
    assert_rows(table.order_lines().select("row_id"), [(1,), (10,), (11,), (12,)])
    assert_rows(
        table.bad_rows().select("delivery_no", "row_id", "reject_reason"),
        [
            (2, 11, "stored_key:row_id"),
            (4, 1, "stored_key:row_id"),
            (5, 13, "repeated_key:row_id"),
            (5, 13, "repeated_key:row_id"),
            (5, None, "null_key:row_id"),
        ],
    )


def test_deliveries_are_validated_in_order_across_steps(spark, tmp_path):
    # Each delivery shares a key with the previous one, so every other delivery is rejected.
    feed = [
        make_message(2 * n + k, n + k, delivery=n)
        for n in range(1, 131)
        for k in (0, 1)
    ]
    table = DeliveredOrderLines(spark, str(tmp_path))
    table.initialize(create_dataframe(spark, [line(1)]))
    table.append(create_dataframe(spark, feed, LINE_FEED))
    expected = [(n, 2, n % 2, n % 2 == 0, 1 + n // 2 * 2) for n in range(1, 131)]
    assert_rows(table.ledger(), expected)


def test_append_resumes_without_losing_or_duplicating_deliveries(
    spark, awkward_data, tmp_path
):
    lines = store_lines(spark, awkward_data)
    feed = line_feed(spark, awkward_data)
    table = DeliveredOrderLines(spark, str(tmp_path))
    table.initialize(lines)
    for failure_point in ("after", "before"):
        with stopping(failure_point):
            table.append(feed, per_step=5)
    for _ in range(2):
        table = DeliveredOrderLines(spark, str(tmp_path))
        table.initialize(lines)
        table.append(feed, per_step=2)
    assert_matches_sql(table.ledger(), star.ORDER_LINES_APPEND_SQL, awkward_data)
    n_stored = table.ledger().agg(F.max("n_stored")).first()[0]
    assert rows(table.order_lines().agg(F.count("*"), F.count_distinct("row_id"))) == [
        (n_stored, n_stored)
    ]


def test_merge_handles_out_of_order_batches_replays_and_failures(
    spark, awkward_data, tmp_path
):
    first, second, third = (
        create_dataframe(spark, batch, LINE_FEED) for batch in make_shuffled_batches(3)
    )
    table = MergedOrderLines(spark, str(tmp_path))
    table.initialize(store_lines(spark, awkward_data))
    with stopping("before"):
        table.merge(third)
    for batch in (first, second, third, first):
        table.initialize(store_lines(spark, awkward_data))
        table.merge(batch)
    merged = table.order_lines().drop("sent_at")
    assert_matches_sql(merged, star.ORDER_LINES_UPSERT_SQL, awkward_data)
    null_key_rows = line_feed(spark, awkward_data).filter("row_id IS NULL").distinct()
    assert_rows(table.set_aside(), null_key_rows.collect())


def test_upsert_handles_feed_above_broadcast_limit(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = star.order_lines_upsert(spark, awkward_data)
    assert_matches_sql(merged, star.ORDER_LINES_UPSERT_SQL, awkward_data)


def count_parquet_rows(folder) -> int:
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_merge_writes_only_changed_rows(spark, tmp_path):
    MergedOrderLines(spark, str(tmp_path)).initialize(
        create_dataframe(spark, list(map(line, range(5000))))
    )
    for version in (1, 2, 2, 1):
        feed = [
            make_message(version * 5000 + n, n, version, sales=version)
            for n in range(0, 5000, 100)
        ]
        table = MergedOrderLines(spark, str(tmp_path))
        table.merge(create_dataframe(spark, feed, LINE_FEED))
    assert count_parquet_rows(tmp_path) == 5000 + 2 * 50
    assert_rows(table.order_lines().groupBy("sales").count(), [(10.0, 4950), (2.0, 50)])


def test_merge_compacts_changes_and_retains_two_snapshots_per_run(spark, tmp_path):
    MergedOrderLines(spark, str(tmp_path)).initialize(
        create_dataframe(spark, list(map(line, range(100))))
    )
    table = MergedOrderLines(spark, str(tmp_path))
    for version in (1, 2, 3, 4, 5, 6, 1):
        feed = [
            make_message(version * 100 + n, n, version, sales=version)
            for n in range(20)
        ]
        table.merge(create_dataframe(spark, feed, LINE_FEED))
    assert_rows(table.order_lines().groupBy("sales").count(), [(10.0, 80), (6.0, 20)])
    # The snapshot from an earlier run is reported as superseded, but this run does not delete it.
    assert count_parquet_rows(tmp_path) == 100 + 2 * 100 + 3 * 20
    assert ["step-0000000000" in path for path in table.superseded()] == [True]


def test_customer_merge_is_idempotent(spark, awkward_data, tmp_path):
    table = MergedCustomers(spark, str(tmp_path))
    table.initialize(store_lines(spark, awkward_data))
    table.merge(line_feed(spark, awkward_data))
    expected = (
        table.customers().withColumn("merge_action", F.lit("unchanged")).collect()
    )
    n_written = count_parquet_rows(tmp_path)
    table.merge(line_feed(spark, awkward_data))
    assert_rows(table.customers(), expected)
    assert count_parquet_rows(tmp_path) == n_written


STREAMS = {
    "ingest": (
        OrderLineIngest,
        lambda lines: (),
        streams.STREAM_ORDER_LINES_INGEST_SQL,
    ),
    "monitor": (QualityMonitor, lambda lines: (), streams.STREAM_QUALITY_MONITOR_SQL),
    "trend": (MonthlySales, lambda lines: (lines,), streams.STREAM_MONTHLY_SALES_SQL),
    "leaderboard": (
        CustomerLeaderboard,
        lambda lines: (build_customers(lines),),
        streams.STREAM_CUSTOMER_LEADERBOARD_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_restarts_and_out_of_order_data(
    spark, awkward_data, tmp_path, name
):
    job_class, make_inputs, expected_sql = STREAMS[name]
    input_dir = tmp_path / "inbox"

    def run_stream():
        job = job_class(
            spark, str(tmp_path / "job"), *make_inputs(store_lines(spark, awkward_data))
        )
        return job.catch_up(read_feed(spark, str(input_dir), files_per_batch=1))

    *early_batches, late_batch = make_shuffled_batches(4)
    for file_no, batch in enumerate([*early_batches, []]):
        write_parquet(input_dir / f"{file_no}.parquet", batch, LINE_FEED)
    for failure_point in ("after", "before"):
        with stopping(failure_point):
            run_stream()
    run_stream()
    write_parquet(input_dir / "late.parquet", late_batch, LINE_FEED)
    a_year_ago = time.time() - 365 * 86_400
    os.utime(input_dir / "late.parquet", (a_year_ago, a_year_ago))
    assert_matches_sql(
        cast_decimals_to_double(run_stream()), expected_sql, awkward_data
    )


def test_running_stream_moves_corrected_sales_between_months(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    history = create_dataframe(
        spark, [line(1), line(2, sales=None), line(3, order_date="4/1/2016")]
    )
    job = MonthlySales(spark, str(tmp_path / "job"), history)
    query = job.start(read_feed(spark, str(input_dir)), every="100 milliseconds")

    def process_update(update: dict) -> list[tuple]:
        create_dataframe(spark, [update], LINE_FEED).coalesce(1).write.mode(
            "append"
        ).parquet(str(input_dir))
        query.processAllAvailable()
        return rows(job.result(), "order_month", "n_lines", "monthly_sales")

    try:
        expected = [(3, 1, None), (4, 2, 17)]
        assert (
            process_update(make_message(1, 1, hour=5, order_date="4/9/2016", sales=7.0))
            == expected
        )
        assert process_update(make_message(2, 1, hour=4, sales=99.0)) == expected
        assert process_update(make_message(3, 2, order_date="4/9/2016", sales=1.0)) == [
            (4, 3, 18)
        ]
    finally:
        query.stop()


def test_stream_raises_when_journal_and_checkpoint_do_not_match(spark, tmp_path):
    job = QualityMonitor(spark, str(tmp_path / "job"))
    for _ in range(3):
        with job.journal.step():
            pass
    write_parquet(tmp_path / "inbox" / "0.parquet", [make_message(1, 1)], LINE_FEED)
    with pytest.raises(StreamingQueryException, match="does not match"):
        job.catch_up(read_feed(spark, str(tmp_path / "inbox")))


def test_invalid_messages_are_quarantined_once_with_reject_reasons(spark, tmp_path):
    invalid_message = make_message(1, None, order_id="O" * 31)
    for file_no in range(2):
        write_parquet(
            tmp_path / "inbox" / f"{file_no}.parquet",
            [invalid_message, invalid_message],
            LINE_FEED,
        )
    job = OrderLineIngest(spark, str(tmp_path / "job"))
    assert job.catch_up(
        read_feed(spark, str(tmp_path / "inbox"), files_per_batch=1)
    ).isEmpty()
    assert rows(job.rejected(), "reject_reason") == [
        ("null_key:row_id, too_long:order_id",)
    ]
