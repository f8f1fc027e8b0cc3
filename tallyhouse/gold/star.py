"""The star schema interface for reports, derived from silver on demand or read from storage."""

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tallyhouse.gold.calendar import build_calendar
from tallyhouse.gold.columns import (
    CUSTOMER_JOIN_KEY,
    CUSTOMER_ORDER,
    DATE_ROLES,
    PRODUCT_JOIN_KEY,
    PRODUCT_ORDER,
    SOLD_ITEM,
    SOLD_TO,
)
from tallyhouse.gold.dimensions import build_customer_rows, build_product_rows
from tallyhouse.gold.facts import (
    build_fact,
    count_matches,
    join_matches,
    to_order_lines,
    sum_measures,
    aggregate_and_join_matches,
)
from tallyhouse.operators.joins import fits_broadcast, join_date_roles, join_star
from tallyhouse.operators.keys import add_surrogate_key
from tallyhouse.profiles import Profile
from tallyhouse.session import run_concurrently
from tallyhouse.silver.layer import build_silver_tables
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Tables, raw_tables
from tallyhouse.storage.scratch import checkpoint_table


class Star(Protocol):
    """The interface that reports use to query any profile's star schema."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    customers: DataFrame
    """The rows of ``dim_customers``, for callers that do not need surrogate keys."""
    products: DataFrame
    """The rows of ``dim_products``, for callers that do not need surrogate keys."""
    lines: DataFrame
    """Rows from which the fact table's ``order_number`` can be sampled without a join."""

    def sales(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Return the order number, dates and measures, with the requested dimension columns.

        Each row represents ``copies`` identical fact rows. Dimension columns are null for
        unmatched lines.
        """

    def customer_totals(self, columns: Sequence[str]) -> DataFrame:
        """Like ``sales``, with measures summed and ``priced_rows`` counted per customer."""

    def product_totals(self, columns: Sequence[str]) -> DataFrame:
        """Like ``customer_totals``, but grouped by product."""


class DerivedStar:
    """A star schema derived from silver tables. Each table is built lazily, at most once."""

    def __init__(
        self,
        spark: SparkSession,
        silver: Tables,
        profile: Profile,
        gender_fallback: bool | None = None,
    ):
        self.spark = spark
        self.silver = silver
        self.profile = profile
        self.gender_fallback = gender_fallback

    @classmethod
    def from_raw(
        cls, spark: SparkSession, data_dir: str, profile: Profile
    ) -> "DerivedStar":
        """Create the star schema for ``profile`` from a directory of raw tables."""
        return cls(
            spark, build_silver_tables(raw_tables(spark, data_dir), profile), profile
        )

    @cached_property
    def customers(self) -> DataFrame:
        return build_customer_rows(self.silver, self.profile, self.gender_fallback)

    @cached_property
    def products(self) -> DataFrame:
        return build_product_rows(self.silver, self.profile)

    @cached_property
    def lines(self) -> DataFrame:
        return to_order_lines(self.silver(feeds.SALES), self.profile)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return add_surrogate_key(self.customers, CUSTOMER_ORDER, "customer_key")

    @cached_property
    def dim_products(self) -> DataFrame:
        return add_surrogate_key(
            self.products, PRODUCT_ORDER[self.profile], "product_key"
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_calendar(self.lines, list(DATE_ROLES.values()))

    @cached_property
    def fact_sales(self) -> DataFrame:
        customers, products, sales = run_concurrently(
            self.spark,
            [
                lambda: self.dim_customers,
                lambda: self.dim_products,
                lambda: self.silver(feeds.SALES),
            ],
        )
        return build_fact(sales, customers, products, self.profile)

    def sales(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """See ``Star.sales``. Skips the fact build; sorts a dimension only if its key is needed."""
        return self.matched_lines(customer, product).filter(isnotnull("copies"))

    def matched_lines(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``sales`` rows plus lines excluded from the fact table (with null ``copies``)."""
        return join_matches(self.lines, *self._lookups(customer, product), self.profile)

    def customer_totals(self, columns: Sequence[str]) -> DataFrame:
        """See ``Star.customer_totals``."""
        customers, products = self._lookups(columns, ())
        return aggregate_and_join_matches(
            self.lines, SOLD_TO, customers, products, self.profile
        )

    def product_totals(self, columns: Sequence[str]) -> DataFrame:
        """See ``Star.product_totals``."""
        customers, products = self._lookups((), columns)
        return aggregate_and_join_matches(
            self.lines, SOLD_ITEM, products, customers, self.profile
        )

    def customer_matches(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the ``count_matches`` lookup for the customer dimension."""
        dimension = self.dim_customers if "customer_key" in columns else self.customers
        return count_matches(dimension, CUSTOMER_JOIN_KEY, columns, self.profile)

    def product_matches(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the ``count_matches`` lookup for the product dimension."""
        dimension = self.dim_products if "product_key" in columns else self.products
        return count_matches(
            dimension, PRODUCT_JOIN_KEY[self.profile], columns, self.profile
        )

    def _lookups(
        self, customer: Sequence[str], product: Sequence[str]
    ) -> list[DataFrame]:
        return run_concurrently(
            self.spark,
            [
                lambda: _checkpoint_if_large(self.customer_matches(customer)),
                lambda: _checkpoint_if_large(self.product_matches(product)),
            ],
        )


class StoredStar:
    """A star schema backed by stored tables, such as a warehouse's materialized gold layer."""

    def __init__(self, gold: Tables):
        self.gold = gold
        self.customers = self.dim_customers = gold("dim_customers")
        self.products = self.dim_products = gold("dim_products")
        self.lines = self.fact_sales = gold("fact_sales")

    def sales(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """See ``Star.sales``. A dimension is joined only if non-key columns are requested."""
        fact = self.fact_sales.drop("customer_id")
        dimensions = {
            key: dimension.select(key, *attributes)
            for key, dimension, columns in (
                ("product_key", self.dim_products, product),
                ("customer_key", self.dim_customers, customer),
            )
            if (attributes := [column for column in columns if column != key])
        }
        sales = join_star(fact, dimensions, "left")
        if "order_date_key" in fact.columns:
            sales = join_date_roles(sales, self.gold("dim_date"), DATE_ROLES)
        return sales.withColumn("copies", lit(1).cast("long"))

    def customer_totals(self, columns: Sequence[str]) -> DataFrame:
        """See ``Star.customer_totals``."""
        return self._totals("customer_key", self.dim_customers, columns)

    def product_totals(self, columns: Sequence[str]) -> DataFrame:
        """See ``Star.product_totals``."""
        return self._totals("product_key", self.dim_products, columns)

    def _totals(
        self, key: str, dimension: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        totals = sum_measures(self.sales(), key).withColumn(
            "copies", lit(1).cast("long")
        )
        if attributes := [column for column in columns if column != key]:
            return totals.join(dimension.select(key, *attributes), key, "left")
        return totals


def _checkpoint_if_large(lookup: DataFrame) -> DataFrame:
    # Spark greatly overestimates join output sizes. Checkpointing gives it accurate statistics.
    return lookup if fits_broadcast(lookup) else checkpoint_table(lookup)
