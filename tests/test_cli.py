"""Test CLI commands and scratch storage for intermediate results."""

from __future__ import annotations

import inspect
import subprocess
import sys
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import samples
from tillroll import cli
from tillroll.jobs.star import build_star_schema
from tillroll.schemas import SALES_HEADER
from tillroll.sources import scratch

EXPECTED_OUTPUT = {
    cli.clean_catalog: "total_amount",
    cli.convert_catalog: "videos",
    cli.load_sales: "2016-03-04",
    cli.load_csv: "videos",
    cli.csv_to_star: "stored",
    cli.clean_sales: "n_copies",
    cli.case_blind_report: "high_value_west",
    cli.customer_history: "valid_from",
    cli.audit_restatements: "20.0",
    cli.audit: "total_records",
    cli.report: "sales_by_region",
    cli.build_star: "n_rejected",
    cli.customer_insights: "single_order",
    cli.append_deliveries: "true",
    cli.merge_lines: "O2",
    cli.merge_customers: "unchanged",
    cli.score_losses: "loss_probability",
    cli.stream_ingest: "O2",
    cli.stream_quality: "2018-01-01",
    cli.stream_trend: "20.00",
    cli.stream_leaderboard: "Ann",
    cli.query: "Ann",
    cli.sql: "Desks",
}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_runs(spark, tmp_path, capsys, command):
    line = samples.line(1)
    listing = samples.make_listing(1)
    data_dir = samples.write_tables(
        tmp_path, store_lines=[line], line_feed=[samples.make_message(1, 2)]
    )
    is_sales = command in (cli.load_sales, cli.csv_to_star)
    header, row = (
        (SALES_HEADER, line) if is_sales else (samples.LISTING_HEADER, listing)
    )
    args_by_name = {
        "csv_folder": samples.write_csv_files(
            tmp_path / "csv", header, [samples.record(row)]
        ),
        "sales": f"{data_dir}/store_lines.parquet",
        "source": f"{data_dir}/store_lines.parquet",
        "table": "imported",
        "customers": f"{data_dir}/store_lines.parquet",
        "feed": f"{data_dir}/line_feed.parquet",
        "feed_folder": f"{data_dir}/line_feed.parquet",
        "database": f"shop_{uuid.uuid4().hex}",
        "output": f"{tmp_path}/output",
        "store": f"{tmp_path}/store",
        "name": "customer_leaderboard",
        "data_dir": data_dir,
        "statement": "SELECT `Sub-Category` FROM sales_export",
    }
    arguments = [
        args_by_name[name]
        for name in inspect.signature(command).parameters
        if name in args_by_name
    ]
    cli.main([command.__name__.replace("_", "-"), *arguments])
    assert EXPECTED_OUTPUT[command] in capsys.readouterr().out


def test_load_report_and_sql_support_case_and_accent_insensitive_collation(
    spark, tmp_path
):
    database = f"shop_{uuid.uuid4().hex}"
    collation_options = {"collation": "UNICODE_CI_AI"}
    lines = [samples.line(1, customer_id="C2", region="WÉST"), samples.line(2)]
    csv_dir = samples.write_csv_files(
        tmp_path / "csv", SALES_HEADER, list(map(samples.record, lines))
    )
    assert (
        cli.load_sales(spark, csv_dir, database, **collation_options)
        .filter("region = 'west'")
        .count()
        == 2
    )

    sales_path = (
        f"{samples.write_tables(tmp_path, store_lines=lines)}/store_lines.parquet"
    )
    reports_df = cli.report(
        spark, sales_path, f"{tmp_path}/reports", **collation_options
    )
    assert reports_df.filter("report = 'sales_by_region'").first().report_value == 20

    cli.build_star(spark, f"{database}.sales_lines", database)
    new_session = spark.newSession()
    statement = "SELECT * FROM customers WHERE region = 'west'"
    for source in (sales_path, database):
        assert cli.sql(new_session, source, statement, **collation_options).count() == 2
        assert cli.sql(new_session, source, statement).count() == 0


def test_new_process_can_query_persisted_star_schema(spark, tmp_path):
    database = f"shop_{uuid.uuid4().hex}"
    lines = [samples.line(1, sales=123.5), samples.line(2, order_id="O" * 31)]
    build_star_schema(samples.create_dataframe(spark, lines), database)
    statement = (
        "SELECT max(customer_name), sum(sales) FROM order_lines NATURAL JOIN customers"
    )
    result = subprocess.run(
        [sys.executable, "-m", "tillroll", "sql", database, statement]
        + ["--warehouse", spark.conf.get("spark.sql.warehouse.dir")]
        + ["--conf", f"spark.sql.warehouse.dir={tmp_path}"],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "|Ann|123.5|" in result.stdout.replace(" ", ""), result.stderr


def test_lists_queries_and_rejects_unknown_query(capsys):
    cli.main(["list-queries"])
    assert "customer_leaderboard" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "anywhere"])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert scratch.new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_temporary_stages_retains_only_result_on_exit(spark):
    def list_stages() -> set[str]:
        stage_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob("block-*")
        return {path.name.split("-")[1] for path in stage_dirs}

    with scratch.temporary_stages(spark) as save_outer_result:
        with scratch.temporary_stages(spark) as save_inner_result:
            inner_df = save_inner_result(
                scratch.stage_as_parquet(spark.range(3), "block-a"), "block-b"
            )
        assert list_stages() == {"b"}
        result_df = save_outer_result(inner_df, "block-c")
    assert list_stages() == {"c"} and result_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
