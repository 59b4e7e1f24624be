"""Column builders: parsing raw text, night counts, rates and perk lookups."""

from wayfarer.functions.parse import (
    NUMBER_TEXT_PATTERN,
    TIME_TEXT_PATTERN,
    as_timestamp,
    nan_or_null_to_zero,
    nan_to_null,
    parse_flag,
    parse_number,
    parse_time_text,
    time_text_is_bad,
)
from wayfarer.functions.stays import elapsed_nights, realistic_nights
from wayfarer.functions.values import (
    TRIP_MODEL_PERKS,
    UNKNOWN_PERK,
    USER_MODEL_PERKS,
    discount_rate,
    perk_of,
    replace_literal,
    unify_airline,
)

__all__ = [
    "NUMBER_TEXT_PATTERN", "TIME_TEXT_PATTERN", "TRIP_MODEL_PERKS", "UNKNOWN_PERK", "USER_MODEL_PERKS",
    "as_timestamp", "discount_rate", "elapsed_nights", "nan_or_null_to_zero", "nan_to_null", "parse_flag",
    "parse_number", "parse_time_text", "perk_of", "realistic_nights", "replace_literal", "time_text_is_bad",
    "unify_airline",
]
