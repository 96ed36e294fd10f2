"""Flatten nested customer columns for display and for formats without array or map support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tillroll.functions.money import MONEY


def portfolio_total(amounts: Column) -> Column:
    """Sum the non-null amounts in an array, returning null if there are none."""
    amounts = F.array_compact(amounts)
    total = F.aggregate(
        amounts, F.lit(0).cast("decimal(38,2)"), lambda acc, amount: acc + amount
    )
    return F.when(F.array_size(amounts) > 0, total)


def flatten_customers(customers: DataFrame) -> DataFrame:
    """Join interests with '|' and reduce the portfolio to ``asset_count`` and ``portfolio_total``."""
    flat_columns = {
        "interests": F.array_join("interests", "|"),
        "asset_count": F.array_size(F.map_keys("portfolio")),
        "portfolio_total": portfolio_total(F.map_values("portfolio")),
    }
    return customers.withColumns(flat_columns).drop("portfolio")


def flatten_inferred_customers(customers: DataFrame) -> DataFrame:
    """Apply ``flatten_customers`` to data with an inferred schema, where the portfolio is a struct.

    The struct has a field for every asset held by any customer, so a null amount is
    indistinguishable from a missing asset and isn't counted. A column with no values stays null.
    """
    dtypes = {field.name: field.dataType for field in customers.schema}
    if isinstance(dtypes.get("portfolio"), MapType):
        portfolio = F.col("portfolio")
    else:
        assets = (
            dtypes["portfolio"].names
            if isinstance(dtypes.get("portfolio"), StructType)
            else []
        )
        amounts = F.array(*(F.col("portfolio")[asset] for asset in assets))
        portfolio = F.map_from_arrays(F.lit(assets).cast("array<string>"), amounts)
    portfolio = F.coalesce(
        portfolio.try_cast(MapType(StringType(), MONEY)), F.create_map()
    )
    interests = (
        F.col("interests")
        if isinstance(dtypes.get("interests"), ArrayType)
        else F.lit(None)
    )
    typed_columns = {
        "interests": interests.cast("array<string>"),
        "portfolio": F.map_filter(portfolio, lambda _, amount: amount.isNotNull()),
    }
    return flatten_customers(customers.withColumns(typed_columns))
