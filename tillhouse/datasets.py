"""Schemas and validation rules for the eight source datasets.

Reading, type casting, validation and the quality report share these definitions to stay consistent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

# Every raw row has a source sequence number (unique, higher is later) and a load date.
ROW_SEQ = "row_seq"
LOAD_DATE = "load_date"
LANDING_COLUMNS = (ROW_SEQ, LOAD_DATE)


class ColumnKind(Enum):
    """Logical data type of a raw string column."""

    TEXT = "text"
    DAY = "day"
    MONEY = "money"
    QUANTITY = "quantity"
    WHOLE = "whole"


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schema and validation rules for a source dataset, keyed by its first column.

    Attributes:
        name: the dataset name used in reports.
        file_stem: the name of its CSV file or directory, without the extension.
        columns: the source columns, in order.
        required: columns that must not be null in a valid row.
        positive: measures that must be positive or null in a valid row.
        zero_default: measures that default to zero when null.
        critical: columns where a null triggers a quality warning without rejecting the row.
        date_column: the business date column of a ledger.
        day_pattern: a Spark datetime pattern for sources with non-ISO dates.
    """

    name: str
    file_stem: str
    columns: Mapping[str, ColumnKind]
    required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    zero_default: tuple[str, ...] = ()
    critical: tuple[str, ...] = ()
    date_column: str | None = None
    day_pattern: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))


PRODUCTS = Dataset(
    name="products",
    file_stem="products",
    columns={
        "product_id": ColumnKind.TEXT,
        "product_name": ColumnKind.TEXT,
        "category": ColumnKind.TEXT,
        "cost_price": ColumnKind.MONEY,
        "selling_price": ColumnKind.MONEY,
        "reorder_level": ColumnKind.WHOLE,
    },
    critical=("product_id", "product_name"),
)

CUSTOMERS = Dataset(
    name="customers",
    file_stem="customers",
    columns={
        "customer_id": ColumnKind.TEXT,
        "customer_name": ColumnKind.TEXT,
        "phone": ColumnKind.TEXT,
        "customer_type": ColumnKind.TEXT,
    },
    critical=("customer_id", "customer_name"),
)

SUPPLIERS = Dataset(
    name="suppliers",
    file_stem="suppliers",
    columns={"supplier_id": ColumnKind.TEXT, "supplier_name": ColumnKind.TEXT},
    critical=("supplier_id", "supplier_name"),
)

SALES = Dataset(
    name="sales",
    file_stem="sales",
    columns={
        "sale_id": ColumnKind.TEXT,
        "sale_date": ColumnKind.DAY,
        "product_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "quantity": ColumnKind.QUANTITY,
        "discount_per_unit": ColumnKind.MONEY,
        "sales_amount": ColumnKind.MONEY,
        "payment_method": ColumnKind.TEXT,
    },
    required=("sale_id", "sale_date", "product_id"),
    positive=("quantity", "sales_amount"),
    zero_default=("discount_per_unit",),
    date_column="sale_date",
)

PAYMENTS = Dataset(
    name="payments",
    file_stem="upi_payments",
    columns={
        "transaction_id": ColumnKind.TEXT,
        "sale_id": ColumnKind.TEXT,
        "transaction_date": ColumnKind.DAY,
        "amount": ColumnKind.MONEY,
        "status": ColumnKind.TEXT,
    },
    required=("transaction_id", "sale_id", "transaction_date"),
    positive=("amount",),
    date_column="transaction_date",
)

PURCHASES = Dataset(
    name="purchases",
    file_stem="purchases",
    columns={
        "purchase_id": ColumnKind.TEXT,
        "purchase_date": ColumnKind.DAY,
        "supplier_id": ColumnKind.TEXT,
        "product_id": ColumnKind.TEXT,
        "quantity": ColumnKind.QUANTITY,
        "unit_cost": ColumnKind.MONEY,
        "purchase_amount": ColumnKind.MONEY,
    },
    required=("purchase_id", "purchase_date", "product_id"),
    positive=("quantity",),
    critical=("unit_cost",),
    date_column="purchase_date",
)

CREDIT = Dataset(
    name="credit",
    file_stem="credit",
    columns={
        "credit_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "credit_date": ColumnKind.DAY,
        "due_date": ColumnKind.DAY,
        "credit_amount": ColumnKind.MONEY,
        "amount_paid": ColumnKind.MONEY,
    },
    required=("credit_id", "customer_id", "credit_date"),
    positive=("credit_amount",),
    zero_default=("amount_paid",),
    date_column="credit_date",
)

FESTIVALS = Dataset(
    name="festivals",
    file_stem="festivals",
    columns={
        "festival_id": ColumnKind.TEXT,
        "festival_name": ColumnKind.TEXT,
        "start_date": ColumnKind.DAY,
        "end_date": ColumnKind.DAY,
    },
)

MASTER_DATASETS = (PRODUCTS, CUSTOMERS, SUPPLIERS)
LEDGER_DATASETS = (SALES, PAYMENTS, PURCHASES, CREDIT)
# The festival calendar is only type-cast; all other datasets are also validated and deduplicated.
KEYED_DATASETS = (*MASTER_DATASETS, *LEDGER_DATASETS)
ALL_DATASETS = (*KEYED_DATASETS, FESTIVALS)
