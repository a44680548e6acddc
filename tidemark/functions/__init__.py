"""Column expressions shared by the operators.

All of them build native Catalyst expressions; none evaluates Python per row.
"""

from tidemark.functions.money import (
    cents,
    cents_to_dollars,
    from_cents,
    money_sum,
    monthly_amount,
    round_half_away,
)
from tidemark.functions.keys import key_text, surrogate_key
from tidemark.functions.text import clean_text, parse_long_strict
from tidemark.functions.time import (
    day_spine,
    month_diff,
    month_start,
    parse_iso_timestamp,
    timestamp_literal,
    utc_date,
)
from tidemark.functions.status import derived_subscription_status

__all__ = [
    "cents",
    "cents_to_dollars",
    "from_cents",
    "money_sum",
    "monthly_amount",
    "round_half_away",
    "key_text",
    "surrogate_key",
    "clean_text",
    "parse_long_strict",
    "day_spine",
    "month_diff",
    "month_start",
    "parse_iso_timestamp",
    "timestamp_literal",
    "utc_date",
    "derived_subscription_status",
]
