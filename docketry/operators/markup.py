"""Parse nested HTML by tokenizing each page into an array of tags and deriving the nesting from prefix sums.

``pages`` has an ``html`` column and ``key`` columns that identify each page. The unit of work is the page, whose tags
stay in a single row. Nothing is shuffled or spilled, and a task holds one page at a time regardless of partition size.

Elements are parsed as written; none is inferred or moved. Void elements and tags that end in ``/>`` have no content.
An end tag closes the innermost open element, or is ignored if there is none. Unclosed elements end with the page.
Comments, scripts and style sheets contain no elements. Tag names are lowercased.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docketry.functions import html, references
from docketry.functions.sql import alias_exprs, with_columns_once, let

# The elements of the HTML standard that have no end tag.
VOID_ELEMENTS = (
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)

_ATTRIBUTES = {"id_attr": "id", "class_attr": "class", "href": "href"}


def element_tree(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per element with its ``element_no``, ``parent_no``, ``depth``, ``tag`` and attributes.

    Elements are numbered in start tag order. ``own_text`` concatenates the element's direct text nodes, each decoded
    and trimmed.
    """
    attributes = {
        column: f"if(contains(start.markup, '{name}'), {html.get_attribute('start.markup', name)}, NULL)"
        for column, name in _ATTRIBUTES.items()
    }
    elements = f"""transform({_build_elements("tags")}, element -> struct(element.number AS element_no,
        element.parent_no AS parent_no, element.depth AS depth, tags[element.start] AS start,
        array_join(transform(element.inside, i -> tags[i - 1].text), '') AS own_text))"""
    return (
        _tokenize_tags(pages, key)
        .selectExpr(*key, f"inline({elements})")
        .selectExpr(
            *key,
            "element_no",
            "parent_no",
            "depth",
            "start.name AS tag",
            *alias_exprs(attributes),
            "own_text",
        )
    )


def table_rows(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per ``tr`` at any depth with its ``row_no``, ``parent_row_no`` and ``depth`` among rows.

    Rows are numbered in start tag order. ``cells`` holds the full text of every descendant ``td``, and ``own_cells``
    counts those that are not in a nested row. Only row and cell tags are paired, so other elements may be unclosed.
    """
    tr_tags, td_tags = (
        f"filter(tags, tag -> tag.name = '{name}' OR tag.tag_no = size(tags) - 1)"
        for name in ("tr", "td")
    )
    cells = f"""transform({_build_elements("tds")}, cell ->
        array_join({_slice_array("tags", "tds[cell.start].tag_no", "tds[cell.end].tag_no")}.text, ''))"""
    cells_before = _clamped_prefix_sums(
        "transform(tags, tag -> if(tag.is_start AND tag.name = 'td', 1, 0))"
    )
    rows = f"""transform({_build_elements("trs")}, row -> struct(
        row.number AS row_no, row.parent_no AS parent_row_no, row.depth AS depth,
        aggregate(row.inside, 0, (own, i) -> own + cells_before[i] - cells_before[i - 1]) AS own_cells,
        {_slice_array("cells", "cells_before[row.start]", "cells_before[row.end]")} AS cells))"""
    return with_columns_once(
        _tokenize_tags(pages, key),
        trs=tr_tags,
        cells=let("tds", td_tags, cells),
        cells_before=let(
            "counts", cells_before, f"transform({tr_tags}, tr -> counts[tr.tag_no])"
        ),
    ).selectExpr(*key, f"inline({rows})")


def decode_cell_references(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Decode HTML character references in a flat table, returning one row per cell that contains any.

    Each row has ``row_no``, ``col_no``, the decoded ``cell_text``, ``decoded_count``, and the ``unknown`` references
    as originally written.
    """
    cells = (
        pages.selectExpr(
            *key, f"posexplode({html.contents('html', 'tr')}) AS (row_no, tr)"
        )
        .filter("contains(tr, '&')")
        .selectExpr(
            *key, "row_no", f"posexplode({html.contents('tr', 'td')}) AS (col_no, td)"
        )
        .filter("contains(td, '&')")
    )
    reference_bodies = f"flatten(transform({html.split_text_nodes('td')}, piece -> {references.extract_reference_bodies('piece')}))"
    unknown_refs = f"transform(filter(found, body -> {references.decode_reference('body')} IS NULL), body -> concat('&', body, ';'))"
    cells_with_refs = with_columns_once(cells, found=reference_bodies).filter(
        "size(found) > 0"
    )
    return with_columns_once(
        cells_with_refs,
        unknown=unknown_refs,
        simple=references.normalize_references("td"),
    ).selectExpr(
        *key,
        "row_no",
        "col_no",
        f"{html.extract_stripped_text('simple')} AS cell_text",
        "size(found) - size(unknown) AS decoded_count",
        "unknown",
    )


def _tokenize_tags(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Tokenize each page into a ``tags`` array that ends with an end-of-page sentinel.

    Each tag carries the ``text`` that follows it and ``step``, the change in nesting depth that it causes.
    """
    tokens = f"array_append({html.tags_with_text(references.normalize_references('html'))}, '')"
    is_void = f"name IN {VOID_ELEMENTS} OR name = ''"
    is_end = "startswith(markup, '</')"
    depth_delta = f"CASE WHEN {is_void} THEN 0 WHEN {is_end} THEN -1 WHEN endswith(markup, '/>') THEN 0 ELSE 1 END"
    text = f"if(token = markup, '', {html.clean_text_node('substr(token, length(markup) + 1)')})"
    tag = f"""struct(tag_no AS tag_no, name AS name, markup AS markup, name <> '' AND NOT {is_end} AS is_start,
        {depth_delta} AS step, {text} AS text)"""
    tag = let(
        "markup", html.first_tag("token"), let("name", html.tag_name("markup"), tag)
    )
    return with_columns_once(
        pages.select(*key, "html"),
        tags=f"transform({tokens}, (token, tag_no) -> {tag})",
    )


def _build_elements(tags: str) -> str:
    """Build a SQL expression for the elements formed by ``tags``, in document order.

    ``tags`` is all or part of a page's :func:`_tokenize_tags` array and must include the end-of-page sentinel.

    Each element has a ``number``, ``parent_no`` and ``depth``, plus indexes into the array: ``start``, ``end`` and
    ``inside``. The last lists the tags, including its end tag, before which it is the innermost open element.

    When tags are sorted by the depth before them, those inside one element form a contiguous run (see ``stretches``)
    whose first tag directly follows that element's start tag in the page. The first run holds the top-level tags, and
    the others follow in the same order as the start tags that open them.
    """
    last_index = f"size({tags}) - 1"
    sorted_by_depth = (
        f"sort_array(transform({tags}, (tag, i) -> depths[i] * {2**32} + i))"
    )
    run_starts = f"filter(sequence(0, {last_index}), k -> if(k = 0, true, {tags}[ordered[k] - 1].step = 1))"
    element = f"""struct(numbers[start] AS number, if(s = 0, NULL, numbers[stretch[0] - 1]) AS parent_no,
        depths[start] AS depth, start AS start, inside AS inside,
        CASE WHEN size(inside) = 0 THEN start WHEN {tags}[element_at(inside, -1)].step = -1 THEN element_at(inside, -1)
            ELSE {last_index} END AS end)"""
    element = let(
        "inside",
        f"if({tags}[start].step = 1, stretches[opened[cuts[s] + k + 1]], array())",
        element,
    )
    nullable_elements = f"""flatten(transform(stretches, (stretch, s) ->
        transform(stretch, (start, k) -> if({tags}[start].is_start, {element}, NULL))))"""
    bindings = {
        "depths": _clamped_prefix_sums(f"{tags}.step"),
        "numbers": _clamped_prefix_sums(
            f"transform({tags}, tag -> if(tag.is_start, 1, 0))"
        ),
        "ordered": f"transform({sorted_by_depth}, packed -> CAST(packed % {2**32} AS INT))",
        "opened": _clamped_prefix_sums(
            f"transform(ordered, i -> if({tags}[i].step = 1, 1, 0))"
        ),
        "cuts": f"concat({run_starts}, array(size({tags})))",
        "stretches": f"transform(sequence(1, size(cuts) - 1), s -> {_slice_array('ordered', 'cuts[s - 1]', 'cuts[s]')})",
    }
    elements = f"sort_array(filter({nullable_elements}, found -> found IS NOT NULL))"
    for name, value in reversed(bindings.items()):
        elements = let(name, value, elements)
    return elements


def _slice_array(array: str, start: str, stop: str) -> str:
    """Build a SQL expression for ``array[start:stop]``. Inside a lambda, ``slice`` would copy the whole array."""
    return f"if({start} < {stop}, transform(sequence({start}, {stop} - 1), place -> {array}[place]), array())"


def _clamped_prefix_sums(deltas: str) -> str:
    """Build a SQL expression for the running sum before each of ``deltas`` and after the last, clamped at 0.

    Appending to an array copies it, so the sums are computed in blocks whose size grows with the cube root of the
    array length.
    """
    block = f"""aggregate({_slice_array("steps", "first", "least(first + width, size(steps))")},
        array(element_at(element_at(blocks, -1), -1)),
        (sums, step) -> concat(sums, array(greatest(element_at(sums, -1) + step, 0))),
        sums -> slice(sums, 2, size(sums)))"""
    blocks = f"""aggregate(sequence(0, size(steps) - 1, width), array(array(0)),
        (blocks, first) -> concat(blocks, array({block})))"""
    return let(
        "steps",
        deltas,
        let("width", "CAST(cbrt(size(steps)) AS INT) * 2", f"flatten({blocks})"),
    )
