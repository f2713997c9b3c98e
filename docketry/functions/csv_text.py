"""SQL expressions for parsing and formatting CSV strings.

The dialect uses minimal quoting and doubled quotes, allows line breaks inside quotes, and has no escape character.
"""

from collections.abc import Iterable

from docketry.functions.sql import literal

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"

_BYTE_ORDER_MARK = "X'EFBBBF'"
_NEEDS_QUOTES = r'[",\r\n]'
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'
_COMMA_AND_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"|")*+)'


def decode(content: str, encoding: str) -> str:
    """Decode a file's bytes to text. Returns null if the encoding is unsupported or the bytes are invalid for it."""
    without_bom = (
        f"substr({content}, if(substr({content}, 1, 3) = {_BYTE_ORDER_MARK}, 4, 1))"
    )
    return f"""CASE {encoding}
        WHEN '{LATIN1}' THEN decode({content}, '{LATIN1}')
        WHEN '{UTF8}' THEN try_validate_utf8(CAST({without_bom} AS STRING))
    END"""


def format_record(values: Iterable[str]) -> str:
    """Format a comma-separated record without a line terminator. Nulls and empty strings both become empty fields."""
    return f"concat_ws(',', {', '.join(_format_field(f'CAST({value} AS STRING)') for value in values)})"


def split_records(text: str) -> str:
    """Split text into an array of records on unquoted LF or CRLF, skipping empty lines."""
    return f"regexp_extract_all({text}, {literal(_RECORD_PATTERN)}, 0)"


def fields(record_text: str, separator: str = "','") -> str:
    """Split a record into an array of unquoted fields. Empty fields become null.

    ``separator`` is a SQL expression that evaluates to ``,`` or ``;``.
    """
    pattern = f"replace({literal(_COMMA_AND_FIELD_PATTERN)}, ',', {separator})"
    quote_aware_split = f"""transform(regexp_extract_all(concat({separator}, {record_text}), {pattern}, 1), field -> CASE
        WHEN field IN ('', '""') THEN NULL
        WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        ELSE field
    END)"""
    simple_split = f"transform(split({record_text}, {separator}), field -> if(field = '', NULL, field))"
    return f"""if(contains({record_text}, '"'), {quote_aware_split}, {simple_split})"""


def _format_field(text: str) -> str:
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return f"if({text} RLIKE {literal(_NEEDS_QUOTES)}, {quoted}, coalesce({text}, ''))"
