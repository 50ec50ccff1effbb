"""Column expressions used across the jobs: all built-in Spark functions."""

from boxoffice.functions.money import commission_percent, sale_amount
from boxoffice.functions.text import full_name, full_name_chr, month_number, timestamp_text
from boxoffice.functions.time import in_date_window, month_start, since

__all__ = [
    "commission_percent",
    "sale_amount",
    "full_name",
    "full_name_chr",
    "month_number",
    "timestamp_text",
    "in_date_window",
    "month_start",
    "since",
]
