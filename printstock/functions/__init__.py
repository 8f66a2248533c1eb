"""Column expressions used across the jobs."""

from printstock.functions.keys import date_to_key, key_to_date, is_valid_key
from printstock.functions.newsvendor import (
    critical_ratio, critical_ratio_column, fill_lost_sales, integer_demand, mismatch_cost, nan_to_null, net_sales,
    sold_out,
)
from printstock.functions.periods import comparison_windows, shift_key

__all__ = [
    "date_to_key", "key_to_date", "is_valid_key",
    "critical_ratio", "critical_ratio_column", "fill_lost_sales", "integer_demand", "mismatch_cost", "nan_to_null",
    "net_sales", "sold_out",
    "comparison_windows", "shift_key",
]
