"""SQL expressions for dates. The parsers return null unless the text is a valid date with a four-digit year."""

from docketry.functions.sql import literal

_SLASH_DATE_PATTERN = literal(r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z")


def parse_month_first(text: str) -> str:
    """Parse a month-first date such as ``4/22/2017``."""
    return _parse_slash_date(text, "$3-$1-$2")


def parse_day_first(text: str) -> str:
    """Parse a day-first date such as ``22/04/2017``."""
    return _parse_slash_date(text, "$3-$2-$1")


def parse_day_first_prefix(text: str) -> str:
    """Parse the leading day-first date of a string such as ``22/04/2017 09:57``."""
    return parse_day_first(f"regexp_extract({text}, '^ *([0-9/]*)', 1)")


def _parse_slash_date(text: str, iso_replacement: str) -> str:
    # A cast, unlike to_date, does not depend on the session's legacy parser policy.
    return f"try_cast(regexp_replace(regexp_substr({text}, {_SLASH_DATE_PATTERN}), {_SLASH_DATE_PATTERN}, '{iso_replacement}') AS DATE)"


def epoch_micros(timestamp_ntz: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds. Unlike a cast, this is unaffected by DST gaps and overlaps."""
    return f"(({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND)"
