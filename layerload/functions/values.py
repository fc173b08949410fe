"""Missing-value handling and monetary calculations."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_missing(
    value: Column, stored_type: str, null_markers: Collection[str]
) -> Column:
    """Replace NaN, and strings that exactly match one of ``null_markers``, with null."""
    if stored_type == "string":
        return F.when(~value.isin(*null_markers), value)
    if stored_type in ("float", "double"):
        return F.when(~F.isnan(value), value)
    return value


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def has_rate(currency: Column, rates: Mapping[str, float]) -> Column:
    """Check whether a currency code exactly matches a key in ``rates``. A null code returns false."""
    return F.coalesce(currency.isin(*rates), F.lit(False))


def convert_amount(
    amount: Column, currency: Column, rates: Mapping[str, float]
) -> Column:
    """Multiply an amount by its exchange rate, without rounding. Amounts with no rate are unchanged."""
    return F.coalesce(
        *(
            F.when(currency == code, amount * float(rate))
            for code, rate in rates.items()
        ),
        amount,
    )


def convert_currency_code(
    currency: Column, rates: Mapping[str, float], target_currency: str
) -> Column:
    """Return the currency code for the result of ``convert_amount``."""
    return F.when(has_rate(currency, rates), target_currency).otherwise(currency)


def exact_sum(amount: Column) -> Column:
    """Sum amounts exactly to two decimal places, or return 0 if there are none. Widens first to avoid overflow."""
    return F.coalesce(F.sum(amount.cast("decimal(20,2)")), F.lit(0)).cast(
        "decimal(20,2)"
    )
