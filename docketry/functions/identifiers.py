"""Parse case numbers and tax IDs, and normalize names for matching."""

import unicodedata

from docketry.functions.sql import literal
from docketry.functions.text import delete

EN_DASH = "\N{EN DASH}"

# The national case number format, NNNNNNN-DD.AAAA.J.TR.OOOO. Some lists use an en dash instead of the hyphen.
CASE_NUMBER_PATTERN = (
    rf"([0-9]{{7}})[-{EN_DASH}]([0-9]{{2}}\.[0-9]{{4}}\.[0-9]\.[0-9]{{2}}\.[0-9]{{4}})"
)

PERSON_ID_DIGITS = 11
COMPANY_ID_DIGITS = 14
_TAX_ID_PATTERN = rf"^(?:[0-9]{{{PERSON_ID_DIGITS}}}|[0-9]{{{COMPANY_ID_DIGITS}}})\z"

# Maps each character whose canonical decomposition (NFD) starts with A-Z to that letter. The angstrom sign is the
# highest such code point.
_BASE_LETTERS = {
    char: base
    for char in map(chr, range(0x80, ord("\N{ANGSTROM SIGN}") + 1))
    if "A" <= (base := unicodedata.normalize("NFD", char)[0]) <= "Z"
}


def extract_case_numbers(text: str) -> str:
    """Return an array of all case numbers in the text, in their original formatting."""
    return f"regexp_extract_all({text}, {literal(CASE_NUMBER_PATTERN)}, 0)"


def hyphenate_case_numbers(text: str) -> str:
    """Replace en dashes in case numbers with hyphens, leaving other dashes unchanged."""
    return f"regexp_replace({text}, {literal(CASE_NUMBER_PATTERN)}, '$1-$2')"


def extract_case_year(case_no: str) -> str:
    """Extract the filing year from a case number."""
    return f"CAST(substr({case_no}, 12, 4) AS INT)"


def has_valid_check_digits(case_no: str) -> str:
    """Validate the ISO 7064 checksum: with the two check digits moved to the end, the number mod 97 must be 1."""
    rearranged = f"concat(substr({case_no}, 1, 7), {delete(f'substr({case_no}, 12)', '.')}, substr({case_no}, 9, 2))"
    return f"(CAST({rearranged} AS DECIMAL(20,0)) % 97 = 1)"


def extract_digits(text: str) -> str:
    """Remove all non-digit characters."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def extract_leading_number(text: str) -> str:
    """Extract the leading integer from an ordinal such as ``17º`` or ``17/2019``, or null if there is none."""
    return f"try_cast(regexp_substr({text}, '^ *[0-9]+') AS INT)"


def parse_tax_id(cleaned_id: str) -> str:
    """Return the digits of a cleaned CPF or CNPJ, or null if it is blank, masked or incomplete."""
    return f"regexp_substr({delete(cleaned_id, '-')}, {literal(_TAX_ID_PATTERN)})"


def normalize_name(name: str) -> str:
    """Normalize a name to A-Z and 0-9 so that matching ignores case, accents, punctuation and whitespace.

    The result may be empty.
    """
    accented = "".join(_BASE_LETTERS)
    unaccented = "".join(_BASE_LETTERS.values())
    return f"regexp_replace(translate(upper({name}), {literal(accented)}, {literal(unaccented)}), '[^A-Z0-9]+', '')"
