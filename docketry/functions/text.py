"""Text cleaning helpers. Whitespace always means Unicode whitespace, including the non-breaking space."""

from docketry.functions.sql import literal

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITESPACE_PATTERN = r"(?U)\s+"
NON_LATIN1_PATTERN = r"[^\x00-\xFF]"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only strips U+0020."""
    return f"btrim({text}, {literal(WHITESPACE_CHARS)})"


def delete(text: str, *substrings: str) -> str:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = f"replace({text}, {literal(substring)}, '')"
    return text


def collapse_whitespace(text: str) -> str:
    """Replace each run of whitespace with a single space."""
    return f"regexp_replace({text}, {literal(WHITESPACE_PATTERN)}, ' ')"


def line_feeds_to_spaces(text: str) -> str:
    """Replace line feeds with spaces. Use for cells that wrap between words."""
    return f"replace({text}, '\\n', ' ')"


def join_lines(text: str) -> str:
    """Remove line feeds and trim. Use for cells that wrap in the middle of a word or number."""
    return trim(delete(text, "\n"))


def drop_marks(text: str) -> str:
    """Remove footnote asterisks and line feeds, then collapse whitespace.

    The result is not trimmed, so a blank cell becomes a single space rather than an empty string.
    """
    return collapse_whitespace(delete(text, "*", "\n"))


def upper_trim(text: str) -> str:
    """Convert to uppercase and trim."""
    return trim(f"upper({text})")


def normalize_category(text: str, default: str) -> str:
    """Uppercase and trim a label for use as a grouping key, falling back to ``default`` if it is null or blank."""
    return f"coalesce(nullif({upper_trim(text)}, ''), {literal(default)})"


def sanitize_label(text: str) -> str:
    """Sanitize a file or directory name: collapse whitespace, remove dots, replace slashes with hyphens and trim."""
    return trim(f"replace({delete(collapse_whitespace(text), '.')}, '/', '-')")


def has_non_latin1(text: str) -> str:
    """Check whether the text contains a character that ISO-8859-1 cannot encode."""
    return f"({text} RLIKE {literal(NON_LATIN1_PATTERN)})"
