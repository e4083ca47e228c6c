"""Column expressions shared by the operators."""

from txnrisk.functions.text import (
    MISSING_TOKENS,
    UNKNOWN_TOKEN,
    UNKNOWN_ZIP_VALUES,
    clean_report_id,
    is_all_digits,
    missing_to_null,
    normalise_code,
    unknown_zip,
)
from txnrisk.functions.numeric import (
    round_half_even,
    safe_pct,
    safe_ratio,
    utc_day,
    utc_month,
)

__all__ = [
    "MISSING_TOKENS",
    "UNKNOWN_TOKEN",
    "UNKNOWN_ZIP_VALUES",
    "clean_report_id",
    "is_all_digits",
    "missing_to_null",
    "normalise_code",
    "unknown_zip",
    "round_half_even",
    "safe_pct",
    "safe_ratio",
    "utc_day",
    "utc_month",
]
