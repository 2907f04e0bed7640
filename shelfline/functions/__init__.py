"""Column expressions shared by the operators."""

from shelfline.functions.keys import surrogate_key, text_of_date, text_of_timestamp
from shelfline.functions.money import exact_gross, exact_net
from shelfline.functions.text import norm_code, trim_ws

__all__ = [
    "exact_gross",
    "exact_net",
    "norm_code",
    "surrogate_key",
    "text_of_date",
    "text_of_timestamp",
    "trim_ws",
]
