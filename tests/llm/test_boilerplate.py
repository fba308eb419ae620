"""Tests for per-host boilerplate removal against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import to_multiset, uses_python_udf, with_conflicting_columns
from wakeline.llm import queries
from wakeline.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)

PAGES_SCHEMA = "page_id BIGINT, host STRING, text STRING"


def reference_remove_boilerplate(rows, max_ratio=0.1):
    def get_nonblank_lines(text):
        return [line for line in (text or "").split("\n") if line.strip(" \t\r")]

    pages_per_host = Counter(host for _, host, _ in rows)
    line_counts = Counter(
        (host, line)
        for _, host, text in rows
        if host
        for line in {line.strip(" \t\r") for line in get_nonblank_lines(text)}
    )
    boilerplate = {
        (host, line)
        for (host, line), count in line_counts.items()
        if count >= 2 and count / pages_per_host[host] > max_ratio
    }
    for page_id, host, text in rows:
        content_lines = [
            line
            for line in get_nonblank_lines(text)
            if (host, line.strip(" \t\r")) not in boilerplate
        ]
        yield page_id, host, None if text is None else "\n".join(content_lines), len(
            get_nonblank_lines(text)
        ), len(get_nonblank_lines(text)) - len(content_lines)


def test_removes_only_lines_above_max_ratio_per_host(spark):
    rows = [
        (1, "a", "menu\nhalf\none"),
        (2, "a", " menu\r\nhalf\ntwo\ntwo\ntwo"),
        (3, "a", "menu\n\nmenu"),
        (4, "a", None),
        (5, "b", "menu"),
    ]
    assert sorted(
        map(
            tuple,
            remove_boilerplate(
                spark.createDataFrame(rows, PAGES_SCHEMA), 0.5
            ).collect(),
        )
    ) == [
        (1, "a", "half\none", 3, 1),
        (2, "a", "half\ntwo\ntwo\ntwo", 5, 1),
        (3, "a", "", 2, 2),
        (4, "a", None, 0, 0),
        (5, "b", "menu", 1, 0),
    ]


def test_handles_edge_cases_with_skewed_host_and_conflicting_columns(strained_spark):
    rng = random.Random(0)
    rows = [
        (
            page_id,
            rng.choice(["hot"] * 4 + ["b", "c", None]),
            "\n".join(f"line {int(rng.paretovariate(0.5))}" for _ in range(9)),
        )
        for page_id in range(400)
    ]
    long_page = "\n".join(f"row {i}" for i in range(30_000))
    rows += [
        (None, "hot", ""),
        (None, None, None),
        rows[0],
        (500, "long", long_page),
        (501, "long", long_page + "\nend"),
    ]
    pages = with_conflicting_columns(
        strained_spark.createDataFrame(rows, PAGES_SCHEMA),
        "n_lines",
        "lines",
        "page",
        "boilerplate",
    )
    cleaned_df = remove_boilerplate(pages).where("lines = 'clash' AND page = 'clash'")
    assert to_multiset(
        cleaned_df.select("page_id", "host", "text", "n_lines", "n_dropped").collect()
    ) == to_multiset(reference_remove_boilerplate(rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "url, host",
    [
        ("https://WWW.Example.org/a?b=//c", "www.example.org"),
        ("http://user@example.org:8080#x@y", "example.org"),
        ("//[::1]:80/", "[::1]"),
        ("not a url", None),
        (None, None),
    ],
)
def test_extracts_host_from_url(spark, url, host):
    assert (
        spark.range(1).select(extract_host(lit(url).cast("string"))).first()[0] == host
    )


def test_extracts_visible_text(spark):
    html = (
        '<!DOCTYPE html><SCRIPT>t="</p>"</script><p class=a>1 < 2 <b>&amp;lt;</b><br/>x'
    )
    html += "<!-- <p>no --><pre>&copy;<style>p"
    text = spark.range(1).select(extract_visible_text(lit(html))).first()[0]
    assert [line for line in text.split("\n") if line] == ["1 < 2 &lt;", "x", "©"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("caf&eacute; it&#8217;s &#x1F600;&#X41;&nbsp;&#39;", "café it’s 😀A '"),
        ("lt; &unknown; &; &#; R&D &amp;amp; &", "lt; &unknown; &; &#; R&D &amp; &"),
        ("&#0;&#xD800;&#999999999;", "\N{REPLACEMENT CHARACTER}" * 3),
        ("""<a title="1 > 0" alt = '>'>one</a><p data-x="->">two""", "one\ntwo"),
        ("""<a title="unclosed>one</a> <b class=it's>"two"</b>""", 'one "two"'),
        ("<a " + 'x="y" ' * 50_000 + ">long", "long"),
        (None, None),
    ],
    ids=[
        "references",
        "no references",
        "no characters",
        "quoted brackets",
        "stray quotes",
        "long tag",
        "null",
    ],
)
def test_handles_html_entities_and_attributes(spark, html, text):
    assert (
        spark.createDataFrame([(html,)], "html STRING")
        .select(extract_visible_text(col("html")))
        .first()[0]
        == text
    )


def test_line_dedup_removes_rotating_ads_and_keeps_stories_published_twice(
    spark, tmp_path
):
    # Synthetic test pages.
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<div>advert {n % 60}</div><p>story {n // 2}</p>",
        )
        for n in range(300)
    ]
    spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    cleaned_rows = queries.line_dedup(spark, str(tmp_path)).collect()
    assert {row.page_id: row.text for row in cleaned_rows} == {
        n: f"story {n // 2}" for n in range(300)
    }


def test_line_dedup_matches_reference_on_stored_pages(spark, stored_dir):
    pages = queries.load(spark, stored_dir, "pages").select(
        "page_id", extract_host(col("url")), extract_visible_text(col("html"))
    )
    cleaned_df = queries.line_dedup(spark, stored_dir)
    assert to_multiset(cleaned_df.collect()) == to_multiset(
        reference_remove_boilerplate(pages.collect(), max_ratio=0.01)
    )
    assert not cleaned_df.where("n_dropped > 0").isEmpty() and not uses_python_udf(
        cleaned_df
    )
