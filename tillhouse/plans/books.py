"""Lazy access to the cleaned, dimension and fact tables derived from one set of raw sources."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CREDIT,
    CUSTOMERS,
    FESTIVALS,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    Dataset,
)
from tillhouse.operators import cleaning, star_schema
from tillhouse.sources.landing import read_landed


class Books:
    """DataFrames built on access and evaluated lazily. Unused sources are never read.

    Cleaned ledgers keep ``row_seq`` and ``load_date``; dimensions and facts do not.
    """

    def __init__(self, read_raw: Callable[[Dataset], DataFrame]):
        """Set up the memoized ``raw(dataset)`` and ``cleaned(dataset)`` accessors."""
        self.raw = cache(read_raw)
        self.cleaned = cache(lambda dataset: cleaning.clean(self.raw(dataset), dataset))

    @classmethod
    def landed(cls, spark: SparkSession, source_dir: str) -> Books:
        """Create an instance backed by the landing tables in ``source_dir``."""
        return cls(partial(read_landed, spark, source_dir))

    def sources(self, datasets: Iterable[Dataset]) -> dict[Dataset, DataFrame]:
        """Return the raw DataFrame for each of the given datasets."""
        return {dataset: self.raw(dataset) for dataset in datasets}

    @property
    def sales(self) -> DataFrame:
        return self.cleaned(SALES)

    @property
    def payments(self) -> DataFrame:
        return self.cleaned(PAYMENTS)

    @property
    def purchases(self) -> DataFrame:
        return cleaning.impute_purchase_costs(self.cleaned(PURCHASES), self.dim_product)

    @property
    def credit(self) -> DataFrame:
        return cleaning.add_outstanding_amount(self.cleaned(CREDIT))

    @property
    def festivals(self) -> DataFrame:
        return cleaning.clean_festivals(self.raw(FESTIVALS))

    @property
    def dim_product(self) -> DataFrame:
        return star_schema.dimension(self.cleaned(PRODUCTS))

    @property
    def dim_customer(self) -> DataFrame:
        return star_schema.dimension(self.cleaned(CUSTOMERS))

    @property
    def dim_supplier(self) -> DataFrame:
        return star_schema.dimension(self.cleaned(SUPPLIERS))

    @property
    def fact_sales(self) -> DataFrame:
        return star_schema.build_sales_fact(self.sales, self.dim_product)

    @property
    def fact_payments(self) -> DataFrame:
        return star_schema.fact(self.payments, PAYMENTS)

    @property
    def fact_purchases(self) -> DataFrame:
        return star_schema.fact(self.purchases, PURCHASES)

    @property
    def fact_credit(self) -> DataFrame:
        return star_schema.fact(self.credit, CREDIT)
