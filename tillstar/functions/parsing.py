"""Column expressions that type the raw text fields of the extracts.

Every function here returns a JVM-side Column (no Python UDF), so the parsing
stays inside whole-stage code generation and runs where the data is scanned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale time as ISO text: four-digit year and two digits for every other part.
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# Sale time as month-first text: M/d/yyyy H:mm, one or two digits for month,
# day, hour and minute, four for the year, and no seconds.
SLASH_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
# The loose shape the month-first rewrite looks at: text/text/text text:text.
SLASH_SHAPE_LIKE = "%/%/% %:%"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# Month-first text rewritten as ISO text for the cast (one or two digits are accepted).
SLASH_TO_ISO = "$3-$1-$2 $4:$5:00"


def parse_iso_time(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz, else null.

    The cast to timestamp_ntz rejects impossible calendar times (30 February,
    hour 24, minute or second 60) and does not depend on the session time zone.
    """
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_slash_time(text: Column) -> Column:
    """Strict month-first ``M/d/yyyy H:mm`` text as timestamp_ntz, else null."""
    iso = F.regexp_replace(text, SLASH_TIME_PATTERN, SLASH_TO_ISO)
    return F.when(text.rlike(SLASH_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_order_time(text: Column) -> Column:
    """Sale time from either accepted text form; null when neither reads."""
    return F.coalesce(parse_iso_time(text), parse_slash_time(text))


def parse_quantity(text: Column) -> Column:
    """Units as a 32-bit integer: surrounding spaces removed, optional sign.

    Decimals such as ``3.0``, words, empty text and values outside the 32-bit
    range give null; zero and negative values are valid.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def clean_price(text: Column) -> Column:
    """Unit price as decimal(10,2): every ``$`` removed, rounded half away from zero.

    Null text reads as 0.00. Anything that is not a plain decimal number after
    the ``$`` are removed (thousands separators, ``N/A``, ``Rs.``, empty text),
    or whose magnitude does not fit below 100,000,000, gives null.
    """
    stripped = F.replace(text, F.lit("$"), F.lit(""))
    parsed = F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("decimal(10,2)"))
    return F.when(text.isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(parsed)


def rewrite_slash_time(text: Column) -> Column:
    """Rewrite month-first text as ISO text with seconds 00.

    Text of the loose slash shape that does not read as a real month-first time
    becomes null; every other value is returned unchanged, so the rewrite is
    idempotent.
    """
    parsed = parse_slash_time(text)
    return F.when(text.like(SLASH_SHAPE_LIKE), parsed.cast("string")).otherwise(text)
