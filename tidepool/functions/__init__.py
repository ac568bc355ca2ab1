"""Column expressions shared by the operators; all built-in Spark functions."""

from tidepool.functions.columns import (
    age_group, time_period, right_closed_bins, round_half_even, equals_flag,
    is_exam, is_coursework, utc_day, strip_ws, code_map,
)
