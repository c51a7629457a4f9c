"""Test URL rules on handwritten cases and trust propagation against a dense-matrix solution.

All hosts are fictitious.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from billflow.llm import queries
from billflow.llm.url_filter import filter_urls, extract_host_links, propagate_trust
from tests.llm.corpora import CONFLICTING_COLUMNS, sample, table


def pages(spark, rows):
    columns = dict.fromkeys(["url", "html", *CONFLICTING_COLUMNS], pa.string())
    return table(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], **columns)


def make_html_with_links(*hosts):
    return "".join(
        f'<p><a class="x" href="https://{host}/a">link</a>' for host in hosts
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://example.com/de/#://y", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        ("https://Ä.org/fr/\n", "Ä.org", "/fr/\n", "org/fr/", "allow"),
        ("https://bare.net?x/", "bare.net", "", None, "allow"),
        ("https://internet/", "internet", "/", None, "allow"),
        ("https://port.net:80/", "port.net:80", "/", None, "allow"),
        ("file:///" + "long/" * 50_000, "", "/" + "long/" * 50_000, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = filter_urls(
        pages(spark, [(row[0], None) for row in expected]), queries.URL_RULES
    )
    rows = verdicts_df.collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {(row["row"], row["_salt"], row["dotted.name"]) for row in rows} == {
        ("row", "_salt", "dotted.name")
    }


def test_trust_propagates_forward_and_distrust_backward(spark, any_size):
    rows = [
        ("http://spam.net/", make_html_with_links("victim.io")),
        ("http://farm.io/", make_html_with_links("spam.net")),
        ("http://feeder.io/", make_html_with_links("FARM.io", "feeder.io")),
        ("http://good.org/fr/", make_html_with_links("vouched.io")),
        ("http://vouched.io/", make_html_with_links("spam.net")),
        ("http://victim.io/", ""),
        (None, make_html_with_links("spam.net")),
    ]
    rows_by_host = {
        r.host: r for r in filter_urls(pages(spark, rows), queries.URL_RULES).collect()
    }
    blocked_hosts = {
        host for host, row in rows_by_host.items() if row.verdict == "block"
    }
    assert blocked_hosts == {"spam.net", "farm.io", "feeder.io"}
    assert rows_by_host["feeder.io"].distrust == pytest.approx(0.85 * 0.85 / 2)
    assert (rows_by_host["vouched.io"].trust, rows_by_host["vouched.io"].distrust) == (
        0.85,
        0.425,
    )


def test_unmatched_pages_fall_back_to_trust_scores_in_hub_graph(spark, as_if_large):
    def make_host(n):
        return f"site{n}.{('com', 'org', 'net')[n % 3]}"

    rows = [
        (
            f"http://{make_host(n)}/fr/",
            make_html_with_links(*map(make_host, (0, n // 5, n // 7))),
        )
        for n in range(600)
    ]
    actual = filter_urls(pages(spark, rows), queries.URL_RULES).collect()
    unmatched_pages = [page for page in actual if page.rule is None]
    assert {page.verdict for page in unmatched_pages} == {"allow", "block"}
    for page in unmatched_pages:
        assert (page.verdict == "block") == (
            page.distrust >= 0.1 and page.distrust > page.trust
        )
    assert max(actual, key=lambda page: page.trust).host == make_host(0)


def test_extracts_only_links_to_other_hosts(spark):
    html = (
        "<A HREF=//b.io><a\nhref = 'HTTP://c.io?x'><a href='/d.io'><a href='mailto:e@e.io'>"
        "<link href='//f.io'><a data-href='//g.io'><a href='//a.io/own'>http://h.io"
    )
    edges = extract_host_links(pages(spark, [("http://a.io/", html)] * 2)).collect()
    assert sorted(edges) == [("a.io", "b.io"), ("a.io", "c.io")]


def test_extracts_link_at_end_of_very_long_page(spark):
    html = (
        '<a name="x">text ' * 200_000
        + "<a "
        + "b " * 100_000
        + make_html_with_links("far.io")
    )
    assert extract_host_links(pages(spark, [("http://a.io/", html)])).collect() == [
        ("a.io", "far.io")
    ]


def make_hub_graph():
    rng = random.Random(0)
    return {tuple(rng.sample(range(30), 2)) for _ in range(70)} | {
        (n, 0) for n in range(1, 20)
    }


@pytest.mark.parametrize(
    "edges, damping", [(make_hub_graph(), 0.3), ({(n + 1, n) for n in range(40)}, 0.85)]
)
def test_ranks_converge_to_personalised_pagerank(spark, edges, damping):
    num_hosts = max(map(max, edges)) + 1
    links_df = table(
        spark, [map(str, edge) for edge in edges], source="string", target="string"
    )
    seeds_df = table(
        spark, [("0", False), ("1", True), ("2", True)], host="string", trusted="bool"
    )
    actual = np.zeros((2, num_hosts))
    for host, trust, distrust in propagate_trust(links_df, seeds_df, damping).collect():
        actual[:, int(host)] = trust, distrust

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for ranks, graph, seed_nodes in zip(
        actual, [adjacency, adjacency.T], [[1, 2], [0]]
    ):
        transition = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition.T,
            np.isin(range(num_hosts), seed_nodes),
        )
        assert ranks == pytest.approx(expected, abs=1e-4)


def test_empty_pages_and_rules(spark):
    assert filter_urls(pages(spark, []), []).collect() == []


def test_sample_page_verdicts_match_rules(spark, sample_dir):
    rows_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    for page in sample(sample_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        row = rows_by_id.pop(page["page_id"])
        rank_fallback = (
            None,
            "block" if row.distrust > max(row.trust, 0.1) else "allow",
        )
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, key=lambda r: len(r[0]), default=rank_fallback),
        )
    assert not rows_by_id
