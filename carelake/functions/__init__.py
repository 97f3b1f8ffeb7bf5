"""Column-level rules used by flattening, cleaning and reports."""

from carelake.functions.clinical import (
    abnormal_flag,
    age_group,
    birth_year,
    first,
    month_key,
)
from carelake.functions.dates import full_date, normalize_date, utc_day
from carelake.functions.numbers import (
    ratio_percent,
    round_half_even,
    round_half_up,
    safe_float,
)
from carelake.functions.references import checked_reference, clean_reference, subject_id
from carelake.functions.text import (
    default_unknown,
    fix_encoding,
    lower_strip,
    nullif_empty,
    strip,
)

__all__ = [
    "abnormal_flag",
    "age_group",
    "birth_year",
    "checked_reference",
    "clean_reference",
    "default_unknown",
    "first",
    "fix_encoding",
    "full_date",
    "lower_strip",
    "month_key",
    "normalize_date",
    "nullif_empty",
    "ratio_percent",
    "round_half_even",
    "round_half_up",
    "safe_float",
    "strip",
    "subject_id",
    "utc_day",
]
