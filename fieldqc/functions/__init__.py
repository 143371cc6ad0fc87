"""Column expressions shared by the jobs."""

from fieldqc.functions.columns import (
    col_of,
    integral_columns,
    numeric_columns,
    quote,
    string_columns,
)
from fieldqc.functions.text import (
    blank_to_null,
    district_key,
    is_blank,
    norm_change_type,
    norm_question,
    phone_key,
    site_code,
    squish,
    strip_ws,
    title_words,
    value_text,
)
from fieldqc.functions.numbers import (
    half_even,
    isin_safe,
    is_whole_number_text,
    minutes_between,
    text_to_int,
)
from fieldqc.functions.geo import haversine_m, point_in_area

__all__ = [
    "blank_to_null", "col_of", "district_key", "half_even", "haversine_m",
    "integral_columns", "is_blank", "is_whole_number_text", "isin_safe",
    "minutes_between", "norm_change_type", "norm_question", "numeric_columns",
    "point_in_area", "quote", "site_code", "squish", "string_columns", "strip_ws",
    "text_to_int", "title_words", "value_text",
]
