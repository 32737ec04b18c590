"""Test warehouse refreshes and downstream reads."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import shops
from tillhouse.datasets import SALES, SUPPLIERS
from tillhouse.operators.audits import CONSTRAINTS, check_constraints
from tillhouse.plans import refresh
from tillhouse.plans.dashboard import publish_dashboard
from tillhouse.sources.warehouse import Warehouse, WarehouseError

NO_DELAY = timedelta(0)


class FlakyWriter(Warehouse):
    """A warehouse whose writes to one table fail a given number of times."""

    def __init__(self, spark, root, table, times):
        super().__init__(spark, root)
        self.failing_table = table
        self.failures_left = times

    def write(self, name, *args, **kwargs):
        if name == self.failing_table and self.failures_left:
            self.failures_left -= 1
            raise OSError("disk unplugged")
        return super().write(name, *args, **kwargs)


@pytest.fixture(scope="module")
def warehouse(spark, corner_shop, messy_shop, tmp_path_factory):
    """Load ``corner_shop``, then overwrite it with ``messy_shop``, retrying one failed write."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    refresh.refresh_nightly(corner_shop, Warehouse(spark, root), date.max)
    flaky_writer = FlakyWriter(spark, root, "inventory_snapshot", times=1)
    refresh.refresh_nightly(messy_shop, flaky_writer, date.max, retry_wait=NO_DELAY)
    return Warehouse(spark, root)


def test_month_filter_reads_only_matching_fact_partition(warehouse):
    january_df = warehouse.table("fact_sales", months=[202601])
    assert {Path(path).parent.name for path in january_df.inputFiles()} == {
        "month_id=202601"
    }
    assert (
        january_df.count()
        == warehouse.table("fact_sales").filter("date_id div 100 = 202601").count()
    )


def test_csv_refresh_preserves_file_order_and_extra_columns(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    shops.write_csv_sources(csv_dir, **shops.SAMPLE_SHOP_ROWS)
    sales = [
        (*row[2:], f"till {row[0]}")
        for row in shops.to_landing_rows(shops.SAMPLE_SHOP_ROWS["sales"])
    ]
    shops.write_csv(csv_dir / "sales.csv", [*SALES.columns, "till no."], sales)
    shops.write_csv(
        csv_dir / "suppliers.csv", ["town", *SUPPLIERS.columns], [["X", "V1", "Vendor"]]
    )

    totals_df = refresh.refresh_from_csv(
        spark, str(csv_dir), str(tmp_path / "warehouse")
    )
    assert {("fact_sales", 7, 1663), ("dim_date", 18, None)} < set(totals_df.collect())
    csv_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    tills = csv_warehouse.sql(
        "SELECT `till no.` FROM fact_sales ORDER BY sale_id LIMIT 2"
    ).collect()
    assert tills == [("till 1",), ("till 4",)]
    assert csv_warehouse.table("dim_supplier").collect() == [("V1", "Vendor", "X")]


def test_missing_tables_raise_and_readers_keep_snapshot_across_refresh(spark, tmp_path):
    partial_warehouse = Warehouse(spark, str(tmp_path))
    with partial_warehouse.refreshing():
        partial_warehouse.write("fact_sales", spark.range(1))
    with pytest.raises(WarehouseError, match="lacks fact_credit, inventory_snapshot"):
        publish_dashboard(partial_warehouse, date(2026, 9, 30))
    snapshot_df = partial_warehouse.table("fact_sales")
    with partial_warehouse.refreshing():
        partial_warehouse.write("fact_sales", spark.range(2))
        assert partial_warehouse.table("fact_sales").count() == 1
    assert (snapshot_df.count(), partial_warehouse.table("fact_sales").count()) == (
        1,
        2,
    )
    (superseded_dir,) = partial_warehouse.superseded_folders()
    assert Path(superseded_dir).name in snapshot_df.inputFiles()[0]


def test_sql_cannot_modify_tables(warehouse):
    with pytest.raises(AnalysisException):
        warehouse.sql("INSERT INTO dim_supplier VALUES ('V0', 'Intruder')")


def test_constraint_checks_detect_injected_violations(warehouse):
    tables = warehouse.tables(*CONSTRAINTS)
    sale_df = tables["fact_sales"].dropna().limit(1)
    invalid_df = sale_df.withColumns(
        {"quantity": -sale_df.quantity, "gross_profit": sale_df.gross_profit + 1}
    )
    checks_df = check_constraints(tables | {"fact_sales": sale_df.union(invalid_df)})
    failed_df = checks_df.filter("table_name = 'fact_sales' AND NOT passed").select(
        "rule", "violations"
    )
    assert dict(failed_df.collect()) == {
        "unique": 1,
        "positive": 1,
        "profit_identity": 1,
    }
