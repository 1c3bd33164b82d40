"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from ledgerloom.cli import main
from ledgerloom.plans.audits import REPORTS
from ledgerloom.plans.ledger import init_ledger
from ledgerloom.schemas import BATCHES, FAILURE_SET, LEDGER
from tests.builders import (
    add_parquet_file,
    make_df,
    keys,
    write_landing_file,
    order,
    values,
    write,
)
from tests.fakes import document_hosts


def run_cli(*args):
    main([str(arg) for arg in args])


def test_end_to_end_from_init_to_report(spark, tmp_path, capsys):
    home = tmp_path / "home"
    add_parquet_file(tmp_path / "ledger", LEDGER, [order("1", "A"), order("2", "A")])
    add_parquet_file(tmp_path / "batches", BATCHES, [write(1, 0, order("2", "B"))])
    write_landing_file(home / "landing", 2, [{"order_id": 3, "customer_code": "B"}])

    run_cli("init", home, "--ledger", tmp_path / "ledger")
    run_cli("merge", home, "--batches", tmp_path / "batches")
    run_cli("compact", home, "--buckets", 2)
    run_cli("run", home, "--output", tmp_path / "report")
    run_cli("show", home, "attempts")
    run_cli("show", home, "orders", "--version", 1, "--output", tmp_path / "opening")

    report_df = spark.read.parquet(str(tmp_path / "report"))
    counts = values(report_df, "customer_code", "total_orders", "failed_receipts")
    assert counts == [("A", 1, 1), ("B", 2, 2)]
    assert capsys.readouterr().out.count("missing_url") == 3
    assert (
        values(spark.read.parquet(str(tmp_path / "opening")), "customer_code")
        == [("A",)] * 2
    )


def test_init_rejects_invalid_schema_and_existing_installation(spark, layout, tmp_path):
    add_parquet_file(tmp_path / "keys", FAILURE_SET, keys("1"))
    add_parquet_file(tmp_path / "orders", LEDGER, [order("1")])

    with pytest.raises(ValueError, match="lacks the columns transaction_id string"):
        run_cli("init", tmp_path, "--ledger", tmp_path / "keys")
    assert layout.read(spark, "orders").isEmpty()

    run_cli(
        "init",
        tmp_path,
        "--ledger",
        tmp_path / "orders",
        "--failures",
        tmp_path / "keys",
    )
    with pytest.raises(FileExistsError):
        run_cli("init", tmp_path, "--ledger", tmp_path / "orders")


def test_report_command_writes_each_report(spark, layout, trace, tmp_path):
    urls = {"1": "http://h/same", "2": "http://h/same", "3": None}
    orders = [
        order(key, transaction_id="t", document_url=url) for key, url in urls.items()
    ]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    run_cli("summarize", tmp_path)
    layout.collector(spark, document_hosts({"http://h/same": b"x"}, trace)).run_cycle()

    for name in REPORTS:
        run_cli("report", tmp_path, name, "--output", tmp_path / name)

    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in REPORTS
    } == {
        "settlement": 1,
        "shared_transactions": 1,
        "summary_drift": 0,
        "receipt_coverage": 1,
        "receipt_checksums": 2,
        "damaged_receipts": 0,
        "misfiled_receipts": 0,
        "duplicate_receipts": 2,
        "error_log": 1,
        "failure_episodes": 1,
    }


def test_runs_query_by_name(spark, data_root, capsys):
    run_cli("query", "receipt_content_check", data_root / "sf0.001")
    assert "content_kind" in capsys.readouterr().out


def test_sync_reports_missing_environment_variables(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("LEDGERLOOM_API_URL", raising=False)
    with pytest.raises(SystemExit, match="LEDGERLOOM_API_URL"):
        run_cli("sync", tmp_path)
