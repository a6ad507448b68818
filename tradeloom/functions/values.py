"""Arithmetic on trade values.

Null and NaN are both treated as missing. Every expression preserves the numeric type of its input,
so decimals stay exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tradeloom.schemas import EXPORTS, IMPORTS


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def known(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), as_column(value))


def missing_to_zero(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(known(value), F.lit(0))


def zero_to_missing(value: Column | str) -> Column:
    """Replace 0 with null."""
    return F.nullif(as_column(value), F.lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the rows that match `condition`, treating missing values as 0.

    The sum is null only if no row matches, which distinguishes "not reported" from "reported as 0".
    """
    amount = missing_to_zero(value)
    return F.sum(amount if condition is None else F.when(condition, amount))


def total_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Like `total`, but return 0 if no row matches."""
    return F.coalesce(total(value, condition), F.lit(0))


def net_value(gross: Column | str, reflow: Column | str) -> Column:
    """Return gross flow minus re-flow, floored at 0, or null if the gross flow is null."""
    gross = as_column(gross)
    return F.when(
        gross.isNotNull(), F.greatest(gross - F.coalesce(reflow, F.lit(0)), F.lit(0))
    )


def turnover() -> Column:
    """Return exports plus imports."""
    return F.col(EXPORTS) + F.col(IMPORTS)


def map_columns(
    df: DataFrame, data_type: type[DataType], func: Callable[[str], Column]
) -> DataFrame:
    """Apply an expression to every column of one type, such as `StringType` or `NumericType`."""
    column_names = [
        field.name for field in df.schema if isinstance(field.dataType, data_type)
    ]
    return df.withColumns({name: func(name) for name in column_names})
