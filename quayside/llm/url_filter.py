"""Filter URLs by rules, falling back to the host's link graph scores when no rule matches.

Trust propagates from trusted hosts along their outgoing links (TrustRank), and distrust propagates
from blocked hosts back to the hosts that link to them. Both are personalised PageRank, computed
together over the host graph.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from quayside.llm.common.workspace import Workspace, stored

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Maximum length of a DNS name, in characters.
_MAX_HOST_LENGTH = 253


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks paths starting with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    min_distrust: float = 0.02,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust per (page_id, url, html) row.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    a host is blocked when its distrust exceeds its trust and is at least `min_distrust`; seeds
    start with a score of 1 - `damping`. A URL that is null or lacks `://` has an empty host and
    path, has no score, and is allowed. Null HTML yields no links, and duplicate rows add no weight.
    """
    parsed_urls = pages.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    )
    with Workspace(pages.sparkSession, "hosts") as workspace:
        edges = workspace.table(build_host_edges(pages))
        hosts = parsed_urls.select("host").union(
            edges.select(explode(array("source", "target")))
        )
        scores = propagate_trust(
            edges, select_seed_hosts(hosts, rules, blocked_words), damping, tolerance
        )
    rule = _match_longest_rule(rules, col("host"), col("path"))
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = when(
        (distrust > trust) & (distrust >= min_distrust), BLOCK
    ).otherwise(ALLOW)
    return parsed_urls.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], graph_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the distinct (source, target) edges of the host graph.

    Each host has an edge to the other hosts it links to, and each domain below the top level has an
    edge to its direct subdomains.
    """
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = (
        pages.select(
            _host().alias("source"), explode_outer(linked_hosts).alias("target")
        )
        .withColumn("target", _ascii_lower(col("target")))
        .distinct()
    )
    link_edge = array(struct("source", "target"))
    all_edges = concat(
        link_edge, _subdomain_edges(col("source")), _subdomain_edges(col("target"))
    )
    edges = links.select(inline(all_edges))
    return edges.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def select_seed_hosts(
    hosts: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> DataFrame:
    """Return distinct (host, trusted) seeds, selected by the rule for the root path or by hostname.

    A host with one of `blocked_words` as a dot- or hyphen-delimited token is a blocked seed
    regardless of the rules.
    """
    blocklist = array(*map(lit, blocked_words)).cast("array<string>")
    has_blocked_word = arrays_overlap(split("host", r"[.-]"), blocklist)
    is_allowed = _match_longest_rule(rules, col("host"), lit("/"))["verdict"] == ALLOW
    seeds = hosts.select(
        "host", when(has_blocked_word, False).otherwise(is_allowed).alias("trusted")
    )
    return seeds.dropna().distinct()


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return host, trust and distrust for every host reachable from a seed.

    `edges` must hold distinct (source, target) pairs. Each seed starts with one unit of mass. In
    each iteration, a host retains 1 - `damping` of its incoming mass and splits the rest evenly
    among its edges, until less than `tolerance` of each unit remains to be propagated.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must be between 0 and 1")
    forward_edges = edges.select(lit(True), "source", "target")
    reverse_edges = edges.select(lit(False), "target", "source")
    all_edges = forward_edges.union(reverse_edges).toDF("trusted", "host", "receiver")
    join_keys = ["trusted", "host"]
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        out_degrees = workspace.table(all_edges.groupBy(join_keys).count())
        incoming = accumulated = workspace.table(
            seeds.select(*join_keys, lit(1.0).alias("mass"))
        )
        for _ in range(ceil(log(tolerance) / log(damping))):
            mass_per_edge = (damping * col("mass") / col("count")).alias("mass")
            # Materialize so that adaptive execution can split skewed hub hosts in the join.
            outgoing = workspace.table(
                incoming.join(out_degrees, join_keys).select(*join_keys, mass_per_edge)
            )
            if outgoing.isEmpty():
                break
            received = (
                all_edges.join(outgoing, join_keys)
                .groupBy("trusted", "receiver")
                .sum("mass")
            )
            incoming = workspace.table(received.toDF(*join_keys, "mass"))
            accumulated = accumulated.union(incoming)
            workspace.drop(outgoing)
        retained_mass = (1 - damping) * col("mass")
        return stored(
            accumulated.groupBy("host").agg(
                F.sum(when(col("trusted"), retained_mass).otherwise(0.0)).alias(
                    "trust"
                ),
                F.sum(when(~col("trusted"), retained_mass).otherwise(0.0)).alias(
                    "distrust"
                ),
            )
        )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    matches = (
        when(
            rule.fits(host, path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _subdomain_edges(host: Column) -> Column:
    """Build parent-to-subdomain edges, e.g. c.org -> b.c.org -> a.b.c.org for host a.b.c.org."""
    depth = size(split(host, r"\."))

    def get_domain_suffix(n_labels: Column) -> Column:
        return array_join(F.slice(split(host, r"\."), -n_labels, n_labels), ".")

    edges = transform(
        sequence(lit(3), depth),
        lambda n_labels: struct(
            get_domain_suffix(n_labels - 1).alias("source"),
            get_domain_suffix(n_labels).alias("target"),
        ),
    )
    is_dns_name = (length(host) <= _MAX_HOST_LENGTH) & ~host.rlike(r"^[\d.:]+$")
    return when((depth >= 3) & is_dns_name, edges).otherwise(array())


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
