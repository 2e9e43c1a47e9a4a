"""Column-level rules: cleansing, exact measures, surrogate keys and labels."""

from tessera.functions.cleansing import (
    approximate_date_flag,
    generic_category_flag,
    is_plain_number,
    is_sentinel,
    non_negative,
    normalize_text,
    null_outside,
    null_sentinels,
    parse_date,
    placeholder_flag,
    presence_flag,
    strict_number,
)
from tessera.functions.keys import key_encoding, nullable_key, surrogate_key
from tessera.functions.labels import decade_label, in_window, period_label, value_band
from tessera.functions.measures import (
    MEASURE_TYPE,
    exact,
    exact_sum,
    mean_rounded,
    round_half_away,
    round_ratio,
)

__all__ = [
    "MEASURE_TYPE",
    "approximate_date_flag",
    "decade_label",
    "exact",
    "exact_sum",
    "generic_category_flag",
    "in_window",
    "is_plain_number",
    "is_sentinel",
    "key_encoding",
    "mean_rounded",
    "non_negative",
    "normalize_text",
    "null_outside",
    "null_sentinels",
    "nullable_key",
    "parse_date",
    "period_label",
    "placeholder_flag",
    "presence_flag",
    "round_half_away",
    "round_ratio",
    "strict_number",
    "surrogate_key",
    "value_band",
]
