"""Column expressions for prices and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RETRACTABLE_PARTS_SCHEMA = (
    "millionths double, plus_infinite bigint, minus_infinite bigint"
)


def is_finite(value: Column) -> Column:
    """Return whether a double is finite; null for null. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive_price(price: Column) -> Column:
    """Return whether a price is finite and greater than zero."""
    return (price > 0) & (price < math.inf)


def line_total(price_basis: str = "unit") -> Column:
    """Compute the order line total, or null if the price is null.

    With ``price_basis="unit"`` the price is per pizza. Use ``"line"`` for point-of-sale systems whose
    price is already the line total.
    """
    if price_basis not in ("unit", "line"):
        raise ValueError(f"price_basis must be 'unit' or 'line', not {price_basis!r}")
    return (
        F.col("price") if price_basis == "line" else F.col("quantity") * F.col("price")
    )


def cents(price: Column) -> Column:
    """Convert a price to whole cents, rounding half away from zero; null if the price is not finite.

    The result is an integer stored as a double: sums are exact and order-independent up to 2**53 cents,
    and an outlier price cannot overflow them. Only prices near a half cent use slower decimal arithmetic.
    """
    scaled = price * 100
    rounded = F.rint(scaled)
    return F.when(F.abs(scaled - rounded) < 0.49, rounded).when(
        is_finite(price), F.rint(F.round(price, 2) * 100)
    )


def prorate_cents(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Scale whole cents exactly by ``numerator`` over a positive ``denominator``, rounding half away from zero."""
    amount, numerator, denominator = (
        value.try_cast("decimal(38,0)") for value in (amount, numerator, denominator)
    )
    product = F.try_multiply(amount, numerator)
    remainder = product % denominator
    carry = F.when(F.abs(remainder) * 2 >= denominator, F.signum(remainder)).otherwise(
        0.0
    )
    return F.try_divide(product - remainder, denominator).cast("double") + carry


def to_retractable_parts(amount: Column, sign: Column) -> dict[str, Column]:
    """Split an amount into ``RETRACTABLE_PARTS_SCHEMA`` columns so it can be retracted from a sum exactly.

    A plain sum would retain rounding error or stay NaN permanently. Instead, finite amounts are stored as
    whole millionths and non-finite amounts are counted, with NaN counting as both infinities.
    """
    parts = {
        "millionths": F.when(is_finite(amount), F.rint(amount * 1e6)).otherwise(0.0),
        "plus_infinite": F.when(amount.isin(math.inf, math.nan), 1).otherwise(0),
        "minus_infinite": F.when(amount.isin(-math.inf, math.nan), 1).otherwise(0),
    }
    return {name: part * sign for name, part in parts.items()}


def amount_from_parts() -> Column:
    """Reconstruct the total from a row's summed ``to_retractable_parts`` columns."""
    amount = F.col("millionths") / 1e6
    for counter, infinity in (
        ("plus_infinite", math.inf),
        ("minus_infinite", -math.inf),
    ):
        amount += F.when(F.col(counter) > 0, infinity).otherwise(0.0)
    return amount
