"""Allow or block web pages using URL rules, falling back to host reputation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from crosstally.llm import link_graph
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import broadcast_if_small, for_skewed_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Captures all labels but the first. Skips IP addresses and hosts with fewer than three labels.
_PARENT_DOMAIN = r"^(?![\d.:]*+$)[^.]++\.([^.]++\..+)$"


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    *,
    threshold: float = 0.1,
    damping: float = 0.85,
    steps: int = 20,
    link_domains: bool = True,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) by URL rule, or else by host reputation.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the
    page's. The longest rule takes precedence, then the longer host, then block over allow. Rules
    without a host or a valid verdict are ignored, and a null path is treated as empty.

    The fractions of a host's pages that rules allow and block are its seed scores in
    :func:`link_graph.propagate_trust`, which runs on the edges from :func:`extract_host_links`.
    Unmatched pages are blocked if the host's distrust or blame exceeds its trust by more than
    ``threshold``. Blame is not divided among the hosts that link to a blocked host
    (:func:`link_graph.find_blamed_hosts`). It propagates only through anchor links, because a
    host has no control over its sibling subdomains.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``trust``
    and ``distrust``, with one row per input row, including duplicates and null ids. A URL that is
    null or lacks ``://`` has an empty host and path, and is allowed. Null HTML has no links.
    Empty input gives an empty result. Other input columns are ignored.
    """
    urls = pages.select("page_id", *split_url(col("url")))
    with workspace(pages.sparkSession, "url-filter") as checkpoint:
        urls_with_rules = checkpoint(_with_rules(urls, rules, checkpoint))
        seeds = urls_with_rules.groupBy("host").agg(
            (count_if(col("verdict") == ALLOW) / count("*")).alias("trust"),
            (count_if(col("verdict") == BLOCK) / count("*")).alias("distrust"),
        )
        anchors = checkpoint(extract_host_links(pages, link_domains=False).distinct())
        links = (
            anchors.union(_domain_links(urls_with_rules)) if link_domains else anchors
        )
        ranks = link_graph.propagate_trust(links, seeds, damping=damping, steps=steps)
        blamed_hosts = link_graph.find_blamed_hosts(
            anchors, seeds, ranks, threshold, damping=damping, steps=steps
        )
        host_scores = checkpoint(ranks.join(blamed_hosts, "host", "left"))
        net_distrust = greatest("distrust", "blame") - col("trust")
        host_verdict = when(net_distrust > threshold, BLOCK).otherwise(ALLOW)
        verdict = coalesce("verdict", host_verdict).alias("verdict")
        scored_pages = urls_with_rules.join(broadcast_if_small(host_scores), "host")
        columns = "page_id", "host", "path", "rule", verdict, "trust", "distrust"
        return materialize(scored_pages.select(*columns), "page-verdicts")


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` that follow the first ``://``."""
    url_or_empty = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(url_or_empty, _HOST_AND_PATH, group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def extract_host_links(pages: DataFrame, link_domains: bool = True) -> DataFrame:
    """Extract ``source`` and ``target`` hosts from HTML anchors with absolute URLs.

    With ``link_domains``, also link each host to and from its parent domain, so that a host
    without links inherits the reputation of its sibling subdomains.
    """
    host, _ = split_url(col("url"))
    source_pages = pages.select(host.alias("source"), "html").filter("source != ''")
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    links = source_pages.select("source", explode(targets).alias("target"))
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.union(_domain_links(pages.select(host))) if link_domains else links


def _domain_links(hosts: DataFrame) -> DataFrame:
    """Return edges in both directions between each ``host`` and its parent domain."""
    sources = hosts.select(col("host").alias("source"))
    parent = nullif(regexp_extract("source", _PARENT_DOMAIN, 1), lit(""))
    edge_pair = array(array("source", parent), array(parent, "source"))
    edges = sources.select(explode(edge_pair).alias("ends"))
    return edges.select(col("ends")[0], col("ends")[1])


def _with_rules(
    urls: DataFrame, rules: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Add each URL's highest-precedence rule by equi-joining on domain suffix and path prefix."""
    prefix = coalesce("path", lit("")).alias("prefix")
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    domain = _ascii_lower(col("host")).alias("domain")
    rules = checkpoint(valid_rules.select(domain, prefix, "verdict").distinct())
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()

    domains = (
        substring_index("host", ".", -depth) for depth in range(1, max_labels + 1)
    )
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    best_matches = (
        urls.select(
            "host", "path", explode(array_distinct(array(*domains))).alias("domain")
        )
        .join(broadcast_if_small(prefix_lengths), "domain")
        .withColumn("prefix", left("path", col("length")))
        .join(broadcast_if_small(rules), ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return urls.join(for_skewed_join(best_matches), ["host", "path"], "left")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
