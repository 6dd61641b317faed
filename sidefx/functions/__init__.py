"""Column expressions shared by all jobs. Every function returns a Column and stays JVM-side."""

from sidefx.functions.dates import parse_yyyymmdd, utc_date, week_start
from sidefx.functions.numbers import percent_text, ratio_half_up, rounded, to_double, to_int
from sidefx.functions.ranking import global_rank
from sidefx.functions.text import clean_label, clean_words, norm, slug, url_decode_lenient

__all__ = [
    "clean_label",
    "clean_words",
    "global_rank",
    "norm",
    "parse_yyyymmdd",
    "percent_text",
    "ratio_half_up",
    "rounded",
    "slug",
    "to_double",
    "to_int",
    "url_decode_lenient",
    "utc_date",
    "week_start",
]
