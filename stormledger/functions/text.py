"""Text normalization and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, trim, upper, when


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC using the ICU library bundled with Spark."""
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(text.isNotNull(), normalized)


def normalize_text(text: Column) -> Column:
    """Normalize the text to NFC, uppercase it and trim leading and trailing spaces."""
    return trim(upper(normalize_nfc(text)))
