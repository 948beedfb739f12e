"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from quayside.llm.jobs import URL_RULES
from quayside.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_host_edges,
    evaluate_urls,
    propagate_trust,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def build_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">a link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(cluttered):
    cases = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://É.com/de/a://b.org/": ("É.com", "/de/a://b.org/", "com/de/", BLOCK),
        "http://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        f"http://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        None: ("", "", None, ALLOW),
    }
    pages_df = cluttered(PAGE_SCHEMA, *((i, url, None) for i, url in enumerate(cases)))
    assert [
        row[1:5] for row in sorted(evaluate_urls(pages_df, URL_RULES).collect())
    ] == [*cases.values()]


def test_builds_edges_from_links_and_subdomains(frame):
    html = build_links_html("B.net", "b.net", "x.a.net")
    html += "<A HREF=//c.net> <a href='/own'> <img src=//d.net>"
    edges_df = build_host_edges(
        frame(
            PAGE_SCHEMA,
            (1, "http://x.a.net/", html),
            (2, None, build_links_html("e.net")),
        )
    )
    expected = [("a.net", "x.a.net"), ("x.a.net", "b.net"), ("x.a.net", "c.net")]
    assert sorted(edges_df.collect()) == expected


def test_trust_scores_match_linear_system_solution(frame):
    adjacency = np.random.default_rng(0).random((12, 12)) < 0.2
    edges_df = frame(
        "source string, target string", *np.argwhere(adjacency).astype(str).tolist()
    )
    seeds_df = frame("host string, trusted boolean", ("0", True), ("1", False))
    scores_by_host = {
        row.host: row
        for row in propagate_trust(edges_df, seeds_df, 0.3, 1e-3).collect()
    }
    for column, graph, seed in (("trust", adjacency, 0), ("distrust", adjacency.T, 1)):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.3 * transition_matrix.T, 0.7 * np.eye(12)[seed]
        )
        scores = [
            scores_by_host[str(host)][column] if str(host) in scores_by_host else 0
            for host in range(12)
        ]
        assert scores == pytest.approx(expected, abs=1e-3)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(frame):
    outlinks = {
        "good.org": ["paper.net"],
        "paper.net": ["casino.net"],
        "farm.net": ["casino.net"],
        "feeder.net": ["farm.net"],
        "casino.net": [],
        "spam.net": ["victim.net"],
        "victim.net": [],
    }
    rows = [
        (None, f"http://{host}/", build_links_html(*targets))
        for host, targets in outlinks.items()
    ]
    rules = [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "spam.net")]
    actual = evaluate_urls(
        frame(PAGE_SCHEMA, *rows, *rows), rules, ["casino"]
    ).collect()
    blocked_hosts = {row.host for row in actual if row.verdict == BLOCK}
    assert len(actual) == 14 and blocked_hosts == {
        "farm.net",
        "feeder.net",
        "casino.net",
        "spam.net",
    }


def test_empty_input(frame):
    assert evaluate_urls(frame(PAGE_SCHEMA), []).collect() == []
