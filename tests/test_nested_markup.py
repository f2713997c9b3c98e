"""Test element trees, nested rows and character references against the standard library's HTML parser."""

import math
import random
import re
from html.entities import html5

import pyarrow as pa
import pytest

from docketry.functions import html, references
from docketry.operators.markup import element_tree, table_rows
from docketry.paths import ClusterPath
from docketry.plans.audits import markup
from docketry.plans.creditors.harvest import parse_process_details
from docketry.plans.extraction.all_courts import all_courts_extraction
from docketry.plans.extraction.links import index_page_links
from docketry.sources.landing import Landing
from tests.support import plain
from tests.support.by_hand import NOON, html_rows, payload_row, tjmg_page, tjms_page
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files
from tests.support.tables import read_landed_rows

TEXTS = [
    "",
    "",
    " a ",
    "b&amp;lt;",
    "&nbsp;c\n",
    "&ccedil;&#227;o",
    "1 < 2 > 0",
    "&lt;td&gt;",
    "<!-- <tr> -->",
    "😀",
]
ATTRIBUTES = [
    "",
    " id='a>b'",
    ' data-id="x" class=" c  d "',
    " title=' href=\"no\"' href='?a&amp;b=&#39;'",
    " id=''",
]
BYTES_PER_TASK = 100


def make_pages(spark, texts):
    return spark.createDataFrame(
        pa.table({"page": range(len(texts)), "html": pa.array(texts, pa.string())})
    )


def random_markup(rng, depth):
    parts = [rng.choice(TEXTS)]
    for _ in range(rng.randint(0, 3) if depth else 0):
        tag = rng.choice(["tr", "td", "tr", "td", "div", "table"])
        attributes = rng.choice(ATTRIBUTES)
        element = f"<{tag}{attributes}>{random_markup(rng, depth - 1)}</{tag} >"
        empty_elements = [f"<{tag}{attributes}/>", "<br>", "<track>"]
        parts += [rng.choice([element] * 6 + empty_elements), rng.choice(TEXTS)]
    return "".join(parts)


@pytest.mark.parametrize(
    ("operator", "stated"),
    [(element_tree, plain.elements), (table_rows, plain.table_rows)],
)
def test_random_pages_match_reference_parser(spark, operator, stated):
    texts = [random_markup(random.Random(seed), 5) for seed in range(300)]
    texts += [
        None,
        "",
        "text",
        "<tr><td>" * 200 + "x" + "</td></tr>" * 200,
        "</td></tr><tr><td>a<tr><td>cut off",
    ]
    texts += ["<TR><td><script>if (a<b) x = '<td>'</script>c</td></TR>"]
    expected = [(page, *row) for page, text in enumerate(texts) for row in stated(text)]
    assert len(expected) > 500
    assert_same_rows(operator(make_pages(spark, texts), ["page"]), expected)


def test_landed_pages_match_reference_parser(spark, data_dir):
    fetches = {
        fetch.fetch_id: fetch.html
        for fetch in read_landed_rows(data_dir, "process_pages")
    }
    responses = [
        page for page in plain.responses(data_dir, "tjmg", "tjms") if page.seq > 0
    ]
    pages = [("PROCESS", fetch_id, 0, text) for fetch_id, text in fetches.items()]
    pages += [("RESPONSE", page.doc_id, page.seq, page.fragment) for page in responses]
    expected_elements = [
        (*key, *row) for *key, text in pages for row in plain.elements(text)
    ]
    assert_same_rows(markup.markup_element_tree(spark, data_dir), expected_elements)
    rows_df = markup.response_table_rows(spark, data_dir)
    plan = rows_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    expected = [
        (page.doc_id, page.seq, *row)
        for page in responses
        for row in plain.table_rows(page.fragment)
    ]
    assert_same_rows(rows_df, expected)


def test_named_and_numeric_references_are_decoded_exactly_once(spark):
    expected = {
        f"&{name}": text for name, text in html5.items() if name.endswith(";")
    } | {
        "&#231;&#xE7;&#Xe7;&#0000000000231;&#x000000000000000000e7;": "ç" * 5,
        "&#x1F600;&#xFEFF;&#x10FFFF;&#150;": "😀\ufeff\U0010ffff\x96",
        "&#xD800;&#1114112;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;": "\ufffd" * 4,
        "&amp;#231; &#38;lt; &&#108;t; &AMP;amp;": "&#231; &lt; &lt; &amp;",
        "&#60;b&#x3E;<&#98;>": "<b><b>",
        "&zz; &CCEDIL; &ccedil &#; &#x; &#1a; &; & &eacute;": "&zz; &CCEDIL; &ccedil &#; &#x; &#1a; &; & é",
    }
    normalized_df = make_pages(spark, [*expected, None]).selectExpr(
        "html", f"{references.normalize_references('html')} AS simple"
    )
    assert dict(
        normalized_df.selectExpr("html", html.extract_text("simple")).collect()
    ) == expected | {None: None}


def test_unknown_references_are_counted_and_reported(spark, landed, tmp_path):
    cells = [
        "plain & simple",
        " &atilde; <b title='&yy;'>&zz;&zz;</b>&nbsp;",
        "&a<i>b;</i>",
        "&1x;",
    ]
    data_dir = landed(
        listing_runs=[(1, "tjmg", "1", NOON)],
        payloads=[payload_row(1, 1, 0, "resultado", html_rows([], cells))] * 2,
    )
    decoded_df = markup.response_references(spark, data_dir, str(tmp_path))
    assert_same_rows(
        decoded_df, [(1, 1, 1, 1, "ã&zz;&zz;", 2, 2), (1, 1, 1, 3, "&1x;", 0, 1)]
    )
    unknown_df = markup.unknown_references(spark, str(tmp_path))
    assert_same_rows(unknown_df, [("&zz;", 2, (1, 1, 1, 1)), ("&1x;", 1, (1, 1, 1, 3))])


def test_daily_files_decode_references_and_flatten_nested_tables(
    spark, landed, tmp_path
):
    cell = "Concei&ccedil;<table><tr><td>&#227;</td><td><table><tr><td>&#x6F;</td></tr></table></td></tr></table>!"
    data_dir = landed(
        entities=[("tjmg", "1", "E"), ("tjms", "1", "E")],
        listing_runs=[(1, "tjmg", "1", NOON), (2, "tjms", "1", NOON)],
        payloads=[tjmg_page(1, 1, cell), tjms_page(2, 1, cell, "next")],
    )
    all_courts_extraction(spark, data_dir, str(tmp_path))
    records = [
        line
        for _, content in sorted(read_output_files(tmp_path).items())
        for line in content.splitlines()[1:]
    ]
    assert [record.decode("latin-1") for record in records] == [
        "a,g,Conceição!,n,7,8,9,10,14,17,15,1234.56",
        "Conceição!,a,b,c,d,e,f,g,0.00,1234.56,s",
        "next,a,b,c,d,e,f,g,0.00,1234.56,s",
    ]


def test_references_in_links_and_titles_are_decoded(spark, landed):
    data_dir = landed(
        index_pages=[
            (
                1,
                "u",
                "<tr><strong>S&atilde;o</strong><a href='/a&#x27;b&#38;c'>x</a></tr>",
            )
        ],
        process_pages=[(1, "p", "<h3 class='title-custom'>A&Ccedil;O</h3>")],
    )
    assert_same_rows(
        index_page_links(spark, data_dir).select("href", "row_label"),
        [("/a'b&c", "São")],
    )
    assert (
        parse_process_details(Landing(spark, data_dir).table("process_pages"))
        .first()
        .title
        == "AÇO"
    )


def get_plan_after_parsing(df):
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Generate")[0]


def test_table_rows_avoids_sort_and_shuffle_after_parsing(spark):
    rows_df = table_rows(
        make_pages(
            spark, ["<tr><td>a<table><tr><td>b</td></tr></table></td></tr>" * 2000]
        ),
        ["page"],
    )
    assert not any(
        node in get_plan_after_parsing(rows_df)
        for node in ("Sort ", "Window", "Exchange")
    )
    expected_pairs = (
        ((0, n, None, 0, 1, ["ab", "b"]), (0, n + 1, n, 1, 1, ["b"]))
        for n in range(0, 4000, 2)
    )
    assert_same_rows(rows_df, [row for pair in expected_pairs for row in pair])


def test_response_table_rows_avoids_sort_after_parsing(spark, landed):
    payloads = [payload_row(1, 1, 0, "resultado", html_rows(["a", "b"]))] * 2
    rows_df = markup.response_table_rows(
        spark, landed(listing_runs=[(1, "tjmg", "1", NOON)], payloads=payloads)
    )
    assert "Sort " not in get_plan_after_parsing(rows_df)
    assert_same_rows(rows_df, [(1, 1, 0, None, 0, 2, ["a", "b"])])


def test_element_tree_avoids_sort_and_shuffle_after_parsing(spark):
    elements_df = element_tree(
        make_pages(spark, [f"<p>{'a<br>' * 5000}</p>"]), ["page"]
    )
    assert not any(
        node in get_plan_after_parsing(elements_df)
        for node in ("Sort ", "Window", "Exchange")
    )
    expected = [(0, None, "a" * 5000), *((n, 0, "") for n in range(1, 5001))]
    assert_same_rows(
        elements_df.select("element_no", "parent_no", "own_text"), expected
    )


def assert_partitioned_by_size_before_sort(df, table_path, last_key):
    plan = df._jdf.queryExecution().executedPlan().toString()
    num_partitions, upstream_plan = re.search(
        rf"(?s)hashpartitioning\([^)]*{last_key}#\w+, (\d+)\)(.*?)FileScan", plan
    ).groups()
    assert "Sort " not in upstream_plan
    assert int(num_partitions) == math.ceil(
        ClusterPath(df.sparkSession, table_path).size() / BYTES_PER_TASK
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("docketry.sources.landing._SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr(
        "docketry.sources.landing.MARKUP_BYTES_PER_TASK", BYTES_PER_TASK
    )


def test_responses_are_deduplicated_in_size_bounded_partitions(
    spark, landed, as_if_large
):
    payloads = [
        payload_row(doc_id, 1, 0, "resultado", html_rows(["a"])) for doc_id in (1, 1, 2)
    ]
    data_dir = landed(listing_runs=[(1, "tjmg", "1", NOON)], payloads=payloads)
    rows_df = markup.response_table_rows(spark, data_dir)
    assert_partitioned_by_size_before_sort(
        rows_df, f"{data_dir}/payloads.parquet", "seq"
    )
    assert_same_rows(rows_df, [(1, 1, 0, None, 0, 1, ["a"])])


def test_fetches_are_deduplicated_in_size_bounded_partitions(
    spark, landed, as_if_large
):
    data_dir = landed(process_pages=[(7, "a", "<p>b</p>")] * 2)
    elements_df = markup.markup_element_tree(spark, data_dir)
    assert_partitioned_by_size_before_sort(
        elements_df, f"{data_dir}/process_pages.parquet", "fetch_id"
    )
    assert_same_rows(
        elements_df, [("PROCESS", 7, 0, 0, None, 0, "p", None, None, None, "b")]
    )
