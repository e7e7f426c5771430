"""Column expressions: strict typing, calendar arithmetic, money and geometry."""

from ordermart.functions.casts import to_double, to_long, to_timestamp
from ordermart.functions.dates import day_start, days_between, hours_between, month_start, months_between_starts
from ordermart.functions.money import cents, from_cents, money_sum, round_half_up_ratio

__all__ = [
    "cents",
    "day_start",
    "days_between",
    "from_cents",
    "hours_between",
    "money_sum",
    "month_start",
    "months_between_starts",
    "round_half_up_ratio",
    "to_double",
    "to_long",
    "to_timestamp",
]
