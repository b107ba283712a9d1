"""Tests for boilerplate line removal based on per-host page frequency."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from coldlane.llm import queries
from coldlane.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_host,
    extract_visible_text,
)
from tests.llm.corpora import (
    apply,
    collect_by_id,
    make_rows_with_ids,
    edge_case_rows,
    sample_rows,
)


def run_line_dedup(
    spark, rows: list[dict], max_ratio: float, min_pages: int
) -> list[dict]:
    return apply(
        spark,
        lambda df: drop_boilerplate_lines(df, "source", max_ratio, min_pages),
        rows,
    )


def test_boilerplate_is_detected_per_host(spark):
    shop_pages = ["Menu\nhalf\none", " Menu\r\n\nhalf", "Menu\nown\nown\nown", "four"]
    rows = make_rows_with_ids(shop_pages, source="shop") + make_rows_with_ids(
        ["Menu\nalone"], source="blog"
    )
    result = run_line_dedup(spark, rows, max_ratio=0.5, min_pages=2)
    expected = ["half\none", "\nhalf", "own\nown\nown", "four", "Menu\nalone"]
    assert [row["kept_text"] for row in result] == expected
    assert [(row["n_lines"], row["n_dropped"]) for row in result[:2]] == [
        (3, 1),
        (3, 1),
    ]


def test_edge_cases_and_many_hosts_match_brute_force(any_spark):
    rng, rows = random.Random(1), edge_case_rows()
    for doc_id in range(400):
        lines = [f"line {int(rng.expovariate(0.05))}" for _ in range(rng.randrange(12))]
        source = rng.choice(["hot", "hot", "hot", None, "a", f"tiny {doc_id}"])
        rows.append({"doc_id": doc_id, "text": "\n".join(lines), "source": source})

    def get_host_lines(row: dict) -> list[tuple[str, str]]:
        return [(row.get("source"), line) for line in (row["text"] or "").split("\n")]

    pages_per_host = Counter(row.get("source") for row in rows)
    pages_per_line = Counter(
        key for row in rows for key in set(get_host_lines(row)) if key[1].strip()
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= 3 and n / pages_per_host[key[0]] > 0.1
    }
    assert len(boilerplate) > 30
    for row in run_line_dedup(any_spark, rows, max_ratio=0.1, min_pages=3):
        expected_lines = [
            line
            for host, line in get_host_lines(row)
            if (host, line) not in boilerplate
        ]
        assert row["kept_text"] == (row["text"] and "\n".join(expected_lines))
        assert row["n_dropped"] == len(get_host_lines(row)) - len(expected_lines)


def test_empty_input(spark):
    assert run_line_dedup(spark, [], 0.1, 3) == []


def test_extracts_host_and_visible_text(spark):
    urls = [
        "HTTPS://me@WWW.Example.org:8080/a?b",
        "//blog.example.org#top",
        "nonsense",
        None,
    ]
    html = '<script>a="</p>"</script><!-- <p>no --><h1>A &amp;lt; B</h1><p>1 < 2 <b>now</b><br>end'
    columns = [extract_host(lit(url).cast("string")) for url in urls]
    *hosts, text = (
        spark.range(1).select(*columns, extract_visible_text(lit(html))).first()
    )
    assert hosts == ["example.org", "blog.example.org", None, None]
    assert text == "A &lt; B\n1 < 2 now\nend"


def test_query_covers_every_page(spark, sample_dir):
    result = collect_by_id(queries.line_dedup(spark, sample_dir(0.01)))
    assert result.keys() == {
        page["page_id"] for page in sample_rows(sample_dir(0.01), "pages")
    }
    n_dropped, n_lines = (
        sum(row[name] for row in result.values()) for name in ("n_dropped", "n_lines")
    )
    assert 0 < n_dropped < n_lines / 2
