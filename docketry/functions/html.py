"""Extract elements and text from server-rendered HTML with regular expressions.

Supports the markup that the courts' and administrators' servers emit: closed lowercase tags, and single- or
double-quoted attributes. Only the six entities below are decoded, so preprocess pages with
:func:`docketry.functions.references.normalize_references`. The patterns use possessive quantifiers, so matching takes
linear time and constant stack space regardless of page size.
"""

import re

from docketry.functions.sql import let, literal
from docketry.functions.text import trim

# The ampersand must come last to avoid double decoding: "&amp;lt;" should become "&lt;".
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}

_NAME_END = r"(?=[\s/>])"
_REST_OF_TAG = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_ANY_TAG = rf"<(?:!--(?s:.*?)-->|[a-zA-Z/!?]{_REST_OF_TAG})"
_PRECEDING_ATTRIBUTES = (
    r"""(?:\s*+[^\s=/>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++))?+)*?\s*+"""
)


def has_attribute(name: str) -> str:
    """Build a selector for elements that have the attribute, regardless of its value."""
    return rf"(?={_PRECEDING_ATTRIBUTES}{name}[\s=/>])"


def attribute_matches(name: str, pattern: str) -> str:
    """Build a selector for elements whose quoted attribute value fully matches ``pattern``."""
    return rf"""(?={_PRECEDING_ATTRIBUTES}{name}\s*+=\s*+["']{pattern}["'])"""


def has_class(name: str) -> str:
    """Build a selector for elements that have the CSS class ``name``."""
    return attribute_matches(
        "class", rf"""(?:[^"']*\s)?{re.escape(name)}(?:\s[^"']*)?"""
    )


def elements(html: str, tag: str, selector: str = "") -> str:
    """Return an array of the matching ``tag`` elements, including their start tags."""
    return f"regexp_extract_all({html}, {literal(_build_element_pattern(tag, selector))}, 0)"


def contents(html: str, tag: str, selector: str = "") -> str:
    """Return an array with the inner HTML of each matching ``tag`` element."""
    return f"regexp_extract_all({html}, {literal(_build_element_pattern(tag, selector))}, 1)"


def outer_elements(html: str, tag: str) -> str:
    """Return an array of the outermost ``tag`` elements, including their nested content.

    Use this instead of :func:`elements` for tags that can nest, such as ``td``. A start or end tag is outermost when
    the start and end tag counts are equal just before it (start tag) or just after it (end tag).
    """
    fragments = f"split(concat(' ', {html}), {literal(f'(?=</?{tag}{_NAME_END}{_REST_OF_TAG}(?<!/>))')})"
    starts, ends = (
        f"""filter(filter(sequence(0, size(pieces) - 1), i -> startswith(pieces[i], '{prefix}{tag}')),
            (place, alike_before) -> place = 2 * alike_before + {offset})"""
        for prefix, offset in (("<", 1), ("</", 2))
    )
    joined = "array_join(slice(pieces, start + 1, greatest(coalesce(stop, size(pieces)) - start, 1)), '')"
    return let(
        "pieces",
        fragments,
        f"array_compact(zip_with({starts}, {ends}, (start, stop) -> {joined}))",
    )


def has_table(html: str) -> str:
    """Check whether the HTML contains a table. Rows with nested tables require :func:`outer_elements`."""
    return f"contains({html}, '<table')"


def select_inner_html(html: str, selector: str) -> str:
    """Return an array with the inner HTML of each matching element, for any tag and nesting depth.

    A regular expression cannot track nesting depth. When an element contains another with the same tag, the match
    captures the rest of the input and is then truncated at the matching end tag by counting tags.
    """
    start_tag = rf"<([a-z][a-z0-9]*+)(?=\s){selector}{_REST_OF_TAG}"
    pattern = (
        rf"{start_tag}(?=((?<=/>)|(?:[^<]++|<(?!/?\1{_NAME_END}))*+(?:<\1(?s:.*+))?))"
    )
    tags = f"regexp_extract_all({html}, {literal(start_tag)}, 1)"
    needs_truncation = f"exists(found, rest -> rest <> '' AND endswith({html}, rest))"
    truncated = (
        f"zip_with({tags}, found, (tag, rest) -> {_truncate_at_end_tag('tag', 'rest')})"
    )
    return let(
        "found",
        f"regexp_extract_all({html}, {literal(pattern)}, 2)",
        f"if({needs_truncation}, {truncated}, found)",
    )


def attribute_values(html: str, name: str, pattern: str) -> str:
    """Return an array of attribute values aligned with ``select_inner_html(html, attribute_matches(name, pattern))``."""
    start_tag = rf"<[a-z][a-z0-9]*+(?=\s){attribute_matches(name, f'({pattern})')}{_REST_OF_TAG}"
    return f"regexp_extract_all({html}, {literal(start_tag)}, 1)"


def matches_selector(element: str, selector: str) -> str:
    """Check whether the element's start tag matches the selector."""
    return f"({element} RLIKE {literal('^<[a-z0-9]++' + selector)})"


def get_attribute(element: str, name: str) -> str:
    """Return the decoded value of an attribute in the element's start tag, or null if it is missing."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    pattern = rf"^<[a-z0-9]++{_PRECEDING_ATTRIBUTES}{name}(?=[\s=/>]){value_pattern}"
    return decode_entities(
        f"get(regexp_extract_all({element}, {literal(pattern)}, 1), 0)"
    )


def decode_entities(text: str) -> str:
    """Decode the entities in ``ENTITIES`` and leave all others unchanged."""
    for entity, char in ENTITIES.items():
        text = f"replace({text}, {literal(entity)}, {literal(char)})"
    return text


def extract_text(html: str) -> str:
    """Strip tags and decode entities, preserving whitespace."""
    without_markup = decode_entities(f"regexp_replace({html}, {literal(_ANY_TAG)}, '')")
    return f"if({_has_markup(html)}, {without_markup}, {html})"


def extract_stripped_text(html: str) -> str:
    """Decode, trim and concatenate the text nodes: ``<b> a </b> <i>b</i>`` becomes ``ab``."""
    text_nodes = (
        f"transform({split_text_nodes(html)}, piece -> {clean_text_node('piece')})"
    )
    return f"if({_has_markup(html)}, array_join({text_nodes}, ''), {trim(html)})"


def split_text_nodes(html: str) -> str:
    """Split the HTML on tags into an array of raw text nodes."""
    return f"split({html}, {literal(_ANY_TAG)})"


def clean_text_node(text_node: str) -> str:
    """Decode the entities in a text node and trim it."""
    return trim(decode_entities(text_node))


def tags_with_text(html: str) -> str:
    """Return an array of all tags and comments, each with its trailing text.

    The content of ``script`` and ``style`` elements is treated as raw text.
    """
    raw_text = (
        rf"(?i:<(script|style){_NAME_END}{_REST_OF_TAG}(?<!/>)(?:[^<]++|<(?!/\1))*+)"
    )
    return f"regexp_extract_all({html}, {literal(f'{raw_text}|{_ANY_TAG}(?:[^<]++|<(?![a-zA-Z/!?]))*+')}, 0)"


def first_tag(html: str) -> str:
    """Return the first tag or comment, or an empty string if there is none."""
    return f"regexp_extract({html}, {literal(_ANY_TAG)}, 0)"


def tag_name(tag: str) -> str:
    """Return the lowercase name of a start or end tag, or an empty string for other input."""
    return f"lower(regexp_extract({tag}, {literal(r'^</?([a-zA-Z][^\s/>]*+)')}, 1))"


def _truncate_at_end_tag(tag: str, html: str) -> str:
    """Truncate ``html`` before the first unmatched end tag named ``tag``."""
    fragments = f"split({html}, concat('(?=</?', {tag}, {literal(_NAME_END + ')')}))"
    depth_delta = f"""CASE
        WHEN piece RLIKE concat('^</', {tag}, {literal(_NAME_END)}) THEN -1
        WHEN piece RLIKE concat('^<', {tag}, {literal(_NAME_END + _REST_OF_TAG + "(?<!/>)")}) THEN 1
        ELSE 0
    END"""
    inner_count = f"""aggregate(pieces, struct(0 AS depth, 0 AS seen),
        (walk, piece) -> if(walk.depth < 0, walk, struct(walk.depth + {depth_delta} AS depth, walk.seen + 1 AS seen)),
        walk -> if(walk.depth < 0, walk.seen - 1, walk.seen))"""
    return let("pieces", fragments, f"array_join(slice(pieces, 1, {inner_count}), '')")


def _has_markup(html: str) -> str:
    return f"contains({html}, '<') OR contains({html}, '&')"


def _build_element_pattern(tag: str, selector: str = "") -> str:
    return rf"<{tag}{_NAME_END}{selector}{_REST_OF_TAG}((?<=/>)|(?:[^<]++|<(?!/{tag}{_NAME_END}))*+)"
