"""SQL expressions for parsing the XML response envelopes returned by the paginated court sites.

The root's ``changes`` element contains ``update`` elements holding HTML and ``extension`` elements holding JSON.
None of these functions raise on a malformed body.
"""

from docketry.functions.sql import let, literal

_SCHEMA = """
    changes ARRAY<STRUCT<
        update: ARRAY<STRUCT<_id: STRING, _VALUE: ARRAY<STRING>>>,
        extension: ARRAY<STRUCT<_ln: STRING, _type: STRING, _VALUE: STRING>>>>,
    malformed STRING
"""
_XML_OPTIONS = (
    "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', 'malformed')"
)

# from_xml parses whitespace-only text as null, which would be mistaken for the end of a list.
# To prevent this, append a sentinel dot to every update before parsing and strip it afterwards.
# Match the closing tag without its ">", since whitespace may follow the tag name.
_UPDATE_END = "</update"
_GUARDED_END = "." + _UPDATE_END

# from_xml stops at the root's closing tag, so trailing content has to be detected separately.
_COMMENT_OR_INSTRUCTION = r"<!--.*?-->|<\?.*?\?>"
_CDATA = r"<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+\]\]>"
_CONTENT_AFTER_ROOT = (
    rf"(?s)^(?:[^<]++|{_COMMENT_OR_INSTRUCTION}|<![^>]*+>)*+"
    rf"""<([^\s/>]++)(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
    rf"(?>(?<=/>)|(?:[^<]++|{_CDATA}|{_COMMENT_OR_INSTRUCTION}|<(?!/?\1[\s/>]))*+</\1\s*+>)"
    rf"(?:[ \t\r\n]++|{_COMMENT_OR_INSTRUCTION})*+."
)

# The extension attributes and JSON field that locate the total record count in a search response.
TOTAL_EXTENSION_LN = "primefaces"
TOTAL_EXTENSION_TYPE = "args"
TOTAL_FIELD = "totalRecords"


def parse(body: str) -> str:
    """Parse a response body into the struct used by the functions below. Assign it to a column to avoid reparsing."""
    parsed = f"from_xml(replace({body}, '{_UPDATE_END}', '{_GUARDED_END}'), {literal(_SCHEMA)}, {_XML_OPTIONS})"
    return (
        f"CASE WHEN {body} NOT RLIKE {literal(_CONTENT_AFTER_ROOT)} THEN {parsed} END"
    )


def is_malformed(envelope: str) -> str:
    """Check whether the body was null or not well-formed XML."""
    return f"({envelope} IS NULL OR {envelope}.malformed IS NOT NULL)"


def fragment(envelope: str, update_id: str) -> str:
    """Extract the decoded text of the first update with the given id, or an empty string if there is none."""
    update = _find_first_node(envelope, "update", f"node._id = {update_id}")
    text_with_sentinel = (
        f"replace(array_join({update}._VALUE, ''), '{_GUARDED_END}', '{_UPDATE_END}')"
    )
    return let("text", text_with_sentinel, "coalesce(left(text, length(text) - 1), '')")


def total_records(envelope: str) -> str:
    """Extract the reported record count: 0 if the JSON object lacks the field, null if no integer can be parsed."""
    extension = _find_first_node(
        envelope,
        "extension",
        f"node._ln = '{TOTAL_EXTENSION_LN}' AND node._type = '{TOTAL_EXTENSION_TYPE}'",
    )
    # Wrap the value in an object so that the JSON parser detects trailing text.
    parsed_json = f"""try_parse_json(concat('{{"args":', {extension}._VALUE, '}}'))"""
    total = f"try_variant_get(json, '$.args.{TOTAL_FIELD}')"
    reported_count = f"""CASE
        WHEN schema_of_variant({total}) = 'BIGINT' THEN CAST({total} AS BIGINT)
        WHEN {total} IS NULL AND startswith(schema_of_variant(try_variant_get(json, '$.args')), 'OBJECT') THEN 0
    END"""
    return let("json", parsed_json, reported_count)


def _find_first_node(envelope: str, tag: str, condition: str) -> str:
    nodes = f"flatten(array_compact({envelope}.changes.`{tag}`))"
    return f"if({is_malformed(envelope)}, NULL, get(filter({nodes}, node -> {condition}), 0))"
