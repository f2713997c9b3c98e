"""Parse and aggregate monetary amounts in Brazilian format (``R$ 1.234,56``).

Courts differ in how they use the currency symbol and what a blank value means, so each convention has its own parser.
All parsers return an exact ``DECIMAL(18,2)``, or null for unparseable input.
"""

from docketry.functions.sql import literal
from docketry.functions.text import delete, trim

AMOUNT_TYPE = "DECIMAL(18,2)"
TOTAL_TYPE = "DECIMAL(28,2)"
CURRENCY_SYMBOL = "R$"
CURRENCY_PREFIX = "R$ "

# A cast alone would also accept scientific notation and surrounding whitespace.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]++)?\z"
_BLANK_OR_DASH_PATTERN = r"^-?\z"


def parse_decimal(text: str) -> str:
    """Parse a plain, optionally signed decimal, rounding half up to cents. Invalid input and overflow return null."""
    return f"try_cast(regexp_substr({text}, {literal(PLAIN_DECIMAL_PATTERN)}) AS {AMOUNT_TYPE})"


def normalize_separators(text: str) -> str:
    """Convert ``1.234,56`` to the string ``1234.56`` and trim it."""
    return trim(f"replace({delete(text, '.')}, ',', '.')")


def parse_amount(text: str) -> str:
    """Parse an amount without a currency symbol."""
    return parse_decimal(normalize_separators(text))


def normalize_amount_text(text: str) -> str:
    """Remove the currency symbol and normalize separators. The result is a string and may not be numeric."""
    return normalize_separators(delete(text, CURRENCY_SYMBOL))


def parse_currency_amount(text: str) -> str:
    """Parse an amount with an optional currency symbol."""
    return parse_decimal(normalize_amount_text(text))


def parse_prefixed_amount(text: str) -> str:
    """Parse the amount after the first ``CURRENCY_PREFIX``, up to the next one if any. No prefix returns null."""
    return parse_amount(f"split_part({text}, {literal(CURRENCY_PREFIX)}, 2)")


def parse_empty_as_zero(text: str) -> str:
    """Parse an amount without a currency symbol, treating an empty string as zero."""
    return parse_amount(f"if({text} = '', '0', {text})")


def parse_null_as_zero(text: str) -> str:
    """Parse an amount without a currency symbol, treating null as zero."""
    return parse_amount(f"coalesce({text}, '0')")


def parse_dash_as_zero(text: str) -> str:
    """Parse an amount with an optional currency symbol, treating a blank or a single hyphen as zero."""
    return parse_decimal(
        f"regexp_replace({normalize_amount_text(text)}, {literal(_BLANK_OR_DASH_PATTERN)}, '0')"
    )


def total(amount: str) -> str:
    """Build an aggregate expression for the exact sum of the amounts, defaulting to zero if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})"


def sum_amounts(amounts: str) -> str:
    """Return the exact sum of an array of amounts. The array must not contain nulls."""
    return f"aggregate({amounts}, CAST(0 AS {TOTAL_TYPE}), (so_far, amount) -> CAST(so_far + amount AS {TOTAL_TYPE}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two amounts as doubles to avoid decimal rounding. Return null if ``denominator`` is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
