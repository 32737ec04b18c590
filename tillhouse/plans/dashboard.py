"""The seven panels of the shop's dashboard, computed from the stored warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, row_number

from tillhouse.operators import credit, festivals, inventory, reconciliation, sales
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordering import add_monotonic_id, single_partition_window
from tillhouse.plans.accounts import STATEMENT_DATE
from tillhouse.plans.books import Books
from tillhouse.plans.refresh import Tables, build_warehouse, open_warehouse
from tillhouse.runtime.filesystem import join_path
from tillhouse.runtime.scratch import write_table
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

DASHBOARD_TABLES = (
    "fact_sales",
    "fact_credit",
    "inventory_snapshot",
    "payment_reconciliation",
    "festival_demand",
)

# The (label, value) columns plotted in each panel's chart.
CHART_COLUMNS = {
    "daily_revenue": ("sale_date", "revenue"),
    "top_products_by_revenue": ("product_id", "revenue"),
    "inventory_risk": ("product_id", "estimated_days_remaining"),
    "largest_reconciliation_gaps": ("date", "difference"),
    "credit_aging": ("customer_id", "outstanding"),
    "festival_leaderboard": ("product_id", "demand_change_pct"),
}


def build_panels(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Build each panel's DataFrame with all its columns, sorted in display order."""
    sales_df, credit_df, inventory_df, reconciliation_df, demand_df = (
        tables[name] for name in DASHBOARD_TABLES
    )
    return {
        "kpi_summary": sales.kpi_summary(sales_df, credit_df, inventory_df),
        "daily_revenue": sales.daily_revenue(sales_df),
        "top_products_by_revenue": sales.top_products(sales_df),
        "inventory_risk": inventory.inventory_risk(inventory_df),
        "largest_reconciliation_gaps": reconciliation.top_discrepancies(
            reconciliation_df
        ),
        "credit_aging": credit.credit_aging(credit_df, as_of),
        "festival_leaderboard": festivals.festival_leaderboard(demand_df, sales_df),
    }


def _write_panel(panel: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a sorted panel with row numbers. The largest panel has one row per calendar day."""
    position = row_number().over(single_partition_window(["place"])).alias("position")
    return write_table(
        add_monotonic_id(panel, "place").select(position, *panel.columns), folder, name
    )


def publish_dashboard(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Write the panels to the warehouse's ``dashboard`` directory, all from the same refresh."""
    folder = join_path(warehouse.root, "dashboard")
    panels = build_panels(warehouse.tables(*DASHBOARD_TABLES), as_of)
    write_jobs = [
        partial(_write_panel, panel, folder, name) for name, panel in panels.items()
    ]
    return dict(zip(panels, run_concurrently(warehouse.spark, write_jobs)))


def _to_chart_points(name: str, panel: DataFrame) -> DataFrame:
    """Reshape a panel to position, label and value rows; unpivot its metrics if it has no chart."""
    if name in CHART_COLUMNS:
        label_column, value_column = CHART_COLUMNS[name]
        points_df = panel.selectExpr(
            "position", f"string({label_column})", f"double({value_column})"
        )
    else:
        metrics = panel.drop("position").columns
        stack_args = (
            f"{position}, '{metric}', double({metric})"
            for position, metric in enumerate(metrics, 1)
        )
        points_df = panel.selectExpr(f"stack({len(metrics)}, {', '.join(stack_args)})")
    return points_df.select(lit(name), "*").toDF("panel", "position", "label", "value")


def dashboard_panels(
    spark: SparkSession,
    source_dir: str,
    as_of: date = STATEMENT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Build the warehouse, publish its dashboard, and return one label and value per panel row."""
    warehouse = open_warehouse(spark, target)
    unused_tables = ("dim_customer", "dim_supplier", "dim_date")
    build_warehouse(Books.landed(spark, source_dir), warehouse, without=unused_tables)
    panels = publish_dashboard(warehouse, as_of)
    return union_by_name(
        _to_chart_points(name, panel) for name, panel in panels.items()
    )
