"""End-to-end CLI tests, from CSV ingestion to query results."""

import pytest

from tests import shops
from tillhouse.cli import main
from tillhouse.datasets import FESTIVALS, SALES
from tillhouse.plans.controls import rejected_rows
from tillhouse.plans.incremental import SalesLoad


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_refresh_and_serve_warehouse(spark, run, tmp_path):
    csv_dir = shops.write_csv_sources(tmp_path / "csv", **shops.SAMPLE_SHOP_ROWS)
    warehouse = tmp_path / "w"
    assert "1663.00000" in run("refresh", csv_dir, warehouse)
    assert "|7 " in run("sql", warehouse, "SELECT count(*) AS sales FROM FACT_SALES")
    assert "533.00000" in run("dashboard", warehouse, "--as-of", "2026-01-31")
    assert "profit_identity" in run("check", warehouse)
    assert "2026-01" in run("backfill", warehouse, tmp_path / "months", "2026-01")
    assert "fact_credit" in run(
        "database", warehouse, "jdbc:derby:memory:cli;create=true"
    )
    assert "|7 " in run(
        "ask", "jdbc:derby:memory:cli", "SELECT count(*) AS sales FROM fact_sales"
    )
    run("reports", warehouse)
    assert (
        len(shops.read_report(warehouse / "analyst_reports" / "top_products.csv")) == 4
    )

    shops.write_raw(
        tmp_path / "inbox/sales/monday/rows.parquet",
        SALES,
        shops.SAMPLE_SHOP_ROWS["sales"],
    )
    run(
        "stream",
        "sales",
        tmp_path / "inbox",
        tmp_path / "live",
        "--warehouse",
        warehouse,
    )
    assert spark.read.parquet(str(tmp_path / "live" / "fact_sales")).count() == 7


def test_ingest_two_nightly_batches_and_process_landing_tables(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    monday_dir = shops.write_csv_sources(tmp_path / "monday", **shops.SAMPLE_SHOP_ROWS)
    duplicate_and_new_sales = (
        "S1,2026-01-01,A,K1,1,0,1,CASH\nS10,2026-01-20,A,K1,1,0,37,CASH"
    )
    tuesday_dir = shops.write_csv_sources(
        tmp_path / "tuesday", sales=duplicate_and_new_sales
    )
    run("land", monday_dir, landing_dir, "--night", "2026-01-19")
    run("land", tuesday_dir, landing_dir, "--night", "2026-01-20")

    assert "1663.00000" in run(
        "nightly", landing_dir, tmp_path / "w", "--night", "2026-01-19"
    )
    run("--output", tmp_path / "kpi", "query", "kpi_summary", landing_dir)
    assert spark.read.parquet(str(tmp_path / "kpi")).first().total_revenue == 1700
    run("load", "sales", landing_dir, tmp_path / "loaded", "--night", "2026-01-20")
    assert SalesLoad(spark, str(tmp_path / "loaded")).read().count() == 8


def test_land_ingests_unchanged_calendar_once_and_allows_missing_sources(
    spark, run, tmp_path
):
    fair = ["G1", "Fair", "2026-01-15", None]
    market = ["G2", "Market", "2026-02-01", None]
    for load_day, records in (
        (1, [fair]),
        (2, [fair]),
        (3, [fair, market]),
        (3, [fair, market]),
    ):
        shops.write_csv(
            tmp_path / "csv" / "festivals.csv", list(FESTIVALS.columns), records
        )
        run(
            "land",
            tmp_path / "csv",
            tmp_path / "landing",
            "--night",
            f"2026-01-0{load_day}",
        )
    output = run("query", "clean_festivals", tmp_path / "landing")
    assert output.count("Fair") == output.count("Market") == 1
    assert "festival_demand" in run("update", tmp_path / "landing", tmp_path / "w")


def test_missing_warehouse_exits_with_clear_error(run, tmp_path):
    with pytest.raises(SystemExit, match="No refresh has finished"):
        run("dashboard", tmp_path)


def test_query_accepts_and_validates_parameters(run, corner_shop):
    output = run("query", "credit_aging", corner_shop, "as_of=2026-01-27", "count=1")
    assert "|17 " in output and "K1" not in output
    with pytest.raises(SystemExit, match="takes as_of, count"):
        run("query", "credit_aging", corner_shop, "limit=1")


def test_quarantine_is_idempotent_and_preserves_raw_values(
    spark, corner_shop, tmp_path
):
    for _ in range(2):
        rejected_rows(spark, corner_shop, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected_rows"))
    assert quarantine_df.count() == 7
    row = quarantine_df.filter("record_id = 'S8'").first()
    assert row.original["sale_date"] == "2026-02-30"
    assert row.reasons == "sale_date is missing or unreadable"
