"""Column functions: text cleaning, vessel keys, numbers and pricing rules."""

from keelson.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    greater_flag,
    is_decimal_text,
    is_integer_text,
    round_half_even_2,
    safe_ratio,
    text_to_double,
)
from keelson.functions.pricing import enrol_fee, enrol_type, is_priced, rate_card_map
from keelson.functions.text import (
    canonical_key,
    collapse_whitespace,
    decode_field_name,
    distinct_names,
    join_key,
    normalize_header,
    strip_edges,
)

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "canonical_key", "collapse_whitespace",
    "decode_field_name", "distinct_names", "enrol_fee", "enrol_type", "greater_flag", "is_decimal_text",
    "is_integer_text", "is_priced", "join_key", "normalize_header", "rate_card_map",
    "round_half_even_2", "safe_ratio", "strip_edges", "text_to_double",
]
