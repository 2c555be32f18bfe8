"""Column expressions shared by the analyses."""

from cadenza.functions.dates import (day_diff, month_start, months_before, quarter_start,
                                     whole_months)
from cadenza.functions.money import mean2, money, percent, ratio, round2

__all__ = ["day_diff", "mean2", "money", "month_start",
           "months_before", "percent", "quarter_start", "ratio", "round2", "whole_months"]
