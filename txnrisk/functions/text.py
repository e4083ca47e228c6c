"""Text clean-up expressions for the payment export.

The export writes a missing code as text, pads some codes with zeros and marks
unknown postcodes in several ways. These expressions turn raw values into the
values the analyses compare, and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the export writes for a missing value.
MISSING_TOKENS = ("NA", "")

# Postcode values that mean "unknown" besides null, and the token that replaces them.
UNKNOWN_ZIP_VALUES = ("0",)
UNKNOWN_TOKEN = "Unknown"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null for the export's missing-value tokens, the value otherwise."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits, null for null."""
    return _col(c).rlike(r"\A[0-9]+\z")


def normalise_code(c: Column | str) -> Column:
    """A code as read: trimmed, missing tokens null, leading zeros dropped.

    Only all-digit values lose their leading zeros, and a value of zeros keeps
    one ('05' is '5', '036' is '36', '0' stays '0'). Other text is kept, so a
    validator can still see it.
    """
    t = missing_to_null(F.trim(_col(c)))
    return F.when(is_all_digits(t), F.regexp_replace(t, "^0+(?=[0-9])", "")).otherwise(t)


def unknown_zip(c: Column | str, token: str = UNKNOWN_TOKEN,
                sentinels: tuple[str, ...] = UNKNOWN_ZIP_VALUES) -> Column:
    """Replace a null or sentinel postcode by ``token``; keep other text verbatim."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*sentinels), F.lit(token)).otherwise(c)


def clean_report_id(c: Column | str) -> Column:
    """A report id with white space removed at both ends and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
