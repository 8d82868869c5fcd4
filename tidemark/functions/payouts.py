"""Column expressions for affiliate payout records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, when

from tidemark.functions.columns import ColumnOrName, as_column, nan_to_null

# The feed's payout fields, in order of precedence.
PAYOUT_FIELDS = (
    "payout_pending",
    "payout_expect",
    "payout_approved",
    "payout_rejected",
)
PAYOUT_CURRENCY = "VND"

_ORDER_ID_PATTERN = r"^ *+[0-9]{1,18} *+\z"


def order_id(text: ColumnOrName = "adv_order_id") -> Column:
    """Parse an ID of 1 to 18 digits as a bigint, ignoring outer spaces. Invalid IDs become null."""
    text = as_column(text)
    return when(text.rlike(_ORDER_ID_PATTERN), text.try_cast("bigint"))


def first_nonzero_payout() -> Column:
    """Return the first payout field that is not null, NaN or zero, regardless of order status."""
    amounts = [nan_to_null(name) for name in PAYOUT_FIELDS]
    return coalesce(*(when(amount != 0, amount) for amount in amounts))


def format_money(amount: ColumnOrName, currency: str = PAYOUT_CURRENCY) -> Column:
    """Format an amount for display, e.g. '1,234 VND', rounding half-even to whole units."""
    return concat(format_number(nan_to_null(amount), 0), lit(f" {currency}"))
