"""Column expressions shared by the operators; all are JVM-side built-ins."""

from ledgerline.functions.dates import (
    date_of_month_index,
    month_index,
    month_label,
    month_start,
    utc_date,
)
from ledgerline.functions.money import money_minus, money_times, monthly_revenue
from ledgerline.functions.text import normalize_name, strip_space

__all__ = [
    "date_of_month_index",
    "month_index",
    "month_label",
    "month_start",
    "money_minus",
    "money_times",
    "monthly_revenue",
    "normalize_name",
    "strip_space",
    "utc_date",
]
