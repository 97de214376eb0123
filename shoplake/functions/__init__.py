"""Column expressions shared by the jobs."""

from .columns import (
    line_revenue,
    mean_half_up,
    normalized_status,
    null_safe_count_distinct,
    round_quotient,
    utc_date,
    utc_month,
)

__all__ = ["line_revenue", "mean_half_up", "normalized_status",
           "null_safe_count_distinct", "round_quotient", "utc_date", "utc_month"]
