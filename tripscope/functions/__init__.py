"""Column-expression helpers shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tripscope.functions.numbers import (
    decimal_or_null,
    digits_long_or_zero,
    kept_number_or_zero,
    mean_half_up,
    ratio_half_up,
    whole_number_or_zero,
)
from tripscope.functions.text import (
    blank_to_null,
    contains_literal_ci,
    py_strip,
    replace_line_breaks,
)
from tripscope.functions.times import parse_compact_time, strip_time_text

__all__ = [
    "blank_to_null",
    "contains_literal_ci",
    "decimal_or_null",
    "digits_long_or_zero",
    "kept_number_or_zero",
    "mean_half_up",
    "parse_compact_time",
    "py_strip",
    "ratio_half_up",
    "replace_line_breaks",
    "strip_time_text",
    "whole_number_or_zero",
]
