"""Expressions that repair invalid order line measures.

Both repairs expect raw values, so apply them in a single projection rather than sequentially.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnull, lit, when


def repair_sales_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Recompute the line amount as a 64-bit integer from the absolute quantity and price.

    A negative amount is replaced by its absolute value instead. A positive amount is kept if
    quantity or price is null. A null or zero amount is always recomputed, with a null price as 0.
    """
    raw_amount = amount.cast("long")
    units = F.abs(quantity.cast("long"))
    unit_price = F.abs(price.cast("long"))
    return (
        when(raw_amount > 0, coalesce(units * unit_price, raw_amount))
        .when(raw_amount < 0, F.abs(raw_amount))
        .otherwise(units * coalesce(unit_price, lit(0)))
    )


def repair_unit_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the absolute price, or null if 0. Fill a null price with truncated amount per unit."""
    derived_price = when(
        quantity != 0, call_function("div", amount, F.abs(quantity.cast("long")))
    )
    return when(isnull(price), derived_price.cast("int")).when(price != 0, F.abs(price))
