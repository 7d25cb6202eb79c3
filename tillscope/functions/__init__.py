"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillscope.functions.amounts import exact_sum, exact_total
from tillscope.functions.dates import (
    day_first_date,
    hour_of_day,
    month_first_date,
    sale_timestamp,
    time_parts,
    weekday_name,
    year_month,
)

__all__ = [
    "day_first_date",
    "exact_sum",
    "exact_total",
    "hour_of_day",
    "month_first_date",
    "sale_timestamp",
    "time_parts",
    "weekday_name",
    "year_month",
]
