"""Column expressions shared by the cleaning, analysis and model jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from orderlens.functions.numbers import mean_half_up, money, ratio_pct_half_even, ratio_pct_half_up
from orderlens.functions.text import category_label, strip_unicode, title_case, title_strip, upper_strip
from orderlens.functions.times import parse_timestamp

__all__ = [
    "category_label",
    "mean_half_up",
    "money",
    "parse_timestamp",
    "ratio_pct_half_even",
    "ratio_pct_half_up",
    "strip_unicode",
    "title_case",
    "title_strip",
    "upper_strip",
]
