"""Column expressions for text matching, values and instants."""

from airshed.functions.numbers import with_number, with_round4
from airshed.functions.text import match_key, matchable, normalize_name, strip_space
from airshed.functions.times import day_text, days_before, instant_lit, parse_instant, utc_date

__all__ = [
    "day_text", "days_before", "instant_lit", "match_key", "matchable", "normalize_name",
    "parse_instant", "with_number", "with_round4",
    "strip_space", "utc_date",
]
