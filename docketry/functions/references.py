"""Decode HTML character references, such as ``&ccedil;``, ``&#231;`` and ``&#xE7;`` for ``ç``.

References must end with a semicolon. Named references follow the HTML standard and are case-sensitive; unknown names
are left unchanged. Numeric references decode to their code point, or to U+FFFD if it is invalid.
"""

import zlib
from html.entities import html5

from docketry.functions.html import ENTITIES
from docketry.functions.sql import let, literal

_REFERENCE_BODY_PATTERN = "#[0-9]++|#[xX][0-9a-fA-F]++|[a-zA-Z0-9]++"
_REFERENCE_PATTERN = literal(f"&({_REFERENCE_BODY_PATTERN});")
_UNCOMMON_REFERENCE_PATTERN = literal(
    f"&(?!{'|'.join(entity[1:] for entity in ENTITIES)})(?:{_REFERENCE_BODY_PATTERN});"
)

# Spark map lookups are linear scans, so the standard's 2,125 entity names are bucketed by CRC32 into small maps.
_NUM_BUCKETS = 256
_BUCKET_END, _ENTRY_END, _NAME_END = "\x1d\x1e\x1f"


def extract_reference_bodies(text: str) -> str:
    """Return an array with the body of each reference, i.e. the text between ``&`` and ``;``."""
    return f"regexp_extract_all({text}, {_REFERENCE_PATTERN}, 1)"


def decode_reference(body: str) -> str:
    """Decode a reference body to its characters, or null if the entity name is unknown."""
    bucket = f"split({_ENTITY_LOOKUP}, '{_BUCKET_END}')[CAST(crc32({body}) % {_NUM_BUCKETS} AS INT)]"
    named_value = (
        f"try_element_at(str_to_map({bucket}, '{_ENTRY_END}', '{_NAME_END}'), {body})"
    )
    hex_value = f"conv(concat('0', left(trim(LEADING '#xX0' FROM {body}), 7)), 16, 10)"
    code_point = f"try_cast(if(startswith(lower({body}), '#x'), {hex_value}, substr({body}, 2)) AS INT)"
    valid_code_point = f"if(number < {0xD800} OR (number > {0xDFFF} AND number <= {0x10FFFF}), number, {0xFFFD})"
    # The decoder consumes a leading U+FEFF as a byte order mark, so prepend a BOM to preserve that character.
    char = f"decode(unhex(concat('0000FEFF', lpad(hex({valid_code_point}), 8, '0'))), 'UTF-32')"
    return (
        f"if(startswith({body}, '#'), {let('number', code_point, char)}, {named_value})"
    )


def normalize_references(page: str) -> str:
    """Rewrite a page to use only the ``ENTITIES`` that the HTML helpers decode, preserving its tags and text.

    Running this once per page keeps the entity lookup table out of every cell expression, and a page that needs no
    changes costs a single regex search. Characters that could be mistaken for markup are escaped, so nothing is
    decoded twice or parsed as a tag.
    """
    escaped = f"coalesce({decode_reference('body')}, concat('&', body, ';'), '')"
    for entity, char in reversed(ENTITIES.items()):
        escaped = f"replace({escaped}, {literal(char)}, {literal(entity)})"
    fragments = f"""zip_with(split(page, {_REFERENCE_PATTERN}), {extract_reference_bodies("page")},
        (before, body) -> concat(replace(before, '&', '&amp;'), {escaped}))"""
    normalized = let(
        "page", f"replace({page}, '<&', '&lt;&')", f"array_join({fragments}, '')"
    )
    return f"if({page} RLIKE {_UNCOMMON_REFERENCE_PATTERN}, {normalized}, {page})"


def _build_entity_lookup() -> str:
    buckets = [[] for _ in range(_NUM_BUCKETS)]
    for entity, chars in html5.items():
        if entity.endswith(";"):
            buckets[zlib.crc32(entity[:-1].encode()) % _NUM_BUCKETS].append(
                entity[:-1] + _NAME_END + chars
            )
    return literal(_BUCKET_END.join(map(_ENTRY_END.join, buckets)))


_ENTITY_LOOKUP = _build_entity_lookup()
