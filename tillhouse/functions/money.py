"""Money arithmetic.

Amounts are exact decimals from staging onwards, so totals do not depend on aggregation order.
Rounding is always half-up (ties away from zero).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = "decimal(18,4)"
DISCOUNT_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(38,6)"
WHOLE_AMOUNT_TYPE = "decimal(18,0)"


def gross_amount() -> Column:
    """Return the line amount before discount, from ``quantity`` and ``price``."""
    return F.expr("quantity * price")


def discount_amount() -> Column:
    """Return the amount deducted from a line by its ``discount`` rate."""
    return F.expr("quantity * price * discount")


def net_amount() -> Column:
    """Return the unrounded line amount after discount."""
    return F.expr("quantity * price * (1 - discount)")


def round_to_whole_units(amount: Column) -> Column:
    """Round a decimal amount to whole currency units: 2.5 becomes 3 and -2.5 becomes -3."""
    return amount.cast(WHOLE_AMOUNT_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two exact numbers and round to two decimal places; null if the denominator is zero.

    Decimal division keeps only six places, so double rounding would turn 0.0049996 into 0.01.
    Truncating the quotient to three places first ensures it is rounded in the correct direction.
    """
    thousandths = F.call_function(
        "div", numerator.cast(AMOUNT_TYPE) * 1000, F.nullif(denominator, F.lit(0))
    )
    return (thousandths.cast("decimal(19,0)") / 1000).cast("decimal(18,2)")


def cast_decimals_to_double(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast decimal columns, except those in ``keep``, to double for charts and notebooks."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType) and field.name not in keep
        }
    )
