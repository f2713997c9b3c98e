"""Encode column values as file path components.

Ordinary names stay readable. Anything that could cause path traversal, create a hidden file or exceed the file name
length limit is encoded reversibly, so distinct values never map to the same path.
"""

from docketry.functions.sql import literal

_UNSAFE_CHARS = "%/\\:\0\t\n\r"
_UNSAFE_LEADING_CHARS = "._+"
_EMPTY_PLACEHOLDER = "%"

# File names are limited to 255 bytes. Longer values are split into nested directories, with a plus sign prefixed
# to each continuation segment.
_MAX_BYTES = 255
_CHARS_PER_SEGMENT = 60
_CONTINUATION = "/+"


def encode_path(*names: str) -> str:
    """Encode the given values and join them into a relative path."""
    escape_chars = "name"
    for char in _UNSAFE_CHARS:
        escape_chars = f"replace({escape_chars}, chr({ord(char)}), '%{ord(char):02X}')"
    escape_empty_or_leading = f"""CASE
        WHEN name = '' THEN '{_EMPTY_PLACEHOLDER}'
        WHEN contains('{_UNSAFE_LEADING_CHARS}', left(name, 1)) THEN concat('%', hex(left(name, 1)), substr(name, 2))
        ELSE name
    END"""
    segment = literal(rf"(?s).{{{_CHARS_PER_SEGMENT}}}(?=.)")
    split_long = f"if(octet_length(name) > {_MAX_BYTES}, regexp_replace(name, {segment}, '$0{_CONTINUATION}'), name)"
    parts = f"array({', '.join(names)})"
    for step in (escape_chars, escape_empty_or_leading, split_long):
        parts = f"transform({parts}, name -> {step})"
    return f"array_join({parts}, '/')"


def decode_path(path: str) -> str:
    """Decode a path built by :func:`encode_path` into an array of the original values."""
    decoded = f"if(name = '{_EMPTY_PLACEHOLDER}', '', try_url_decode(replace(name, '+', '%2B')))"
    return f"transform(split(replace({path}, '{_CONTINUATION}', ''), '/'), name -> {decoded})"
