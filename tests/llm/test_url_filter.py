"""Test URL rules and link-graph propagation. All hosts and pages are synthetic."""

import numpy as np

from crosstally.llm import link_graph, url_filter
from crosstally.llm.queries import URL_RULES
from tests.compare import assert_rows_equal
from tests.rows import table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def run_url_filter(spark, pages, rules, **options):
    rules = table(spark, url_filter.RULE_SCHEMA, rules)
    return url_filter.classify_pages(
        table(spark, PAGES_SCHEMA, pages), rules, **options
    )


def test_applies_longest_rule_matching_domain_and_path_prefix(spark):
    long_host = "a." * 5000 + "net"
    cases = {
        "http://A.Example.NET/en/X?q=/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#/de": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?u=x://org/fr/": ("example.net", "", None, "allow"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "x://me@a.net:80/": ("me@a.net:80", "/", None, "allow"),
        f"x://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, url, None) for url in cases] * 2
    result_df = run_url_filter(
        spark, pages, [*URL_RULES * 2, (None, "/", "block")], steps=1, threshold=9
    )
    assert_rows_equal(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_blocks_host_linking_to_blocked_host_unless_linked_from_trusted_host(spark):
    spam_link = "<A class=x HREF = 'HTTPS://Spam.test/buy'>"
    html_by_site = {
        "spam": '<a href="//victim.test">',
        "good": "<a href=http://vouched.test/>",
        "farm": spam_link * 3,
        "vouched": spam_link,
        "victim": '<a href="/spam.test" data-href="//spam.test"> <img src="//spam.test/x">',
    }
    pages = [(1, f"http://{name}.test/", html) for name, html in html_by_site.items()]
    rules = [("spam.test", None, "block"), ("GOOD.test", "/", "allow")]
    result_df = run_url_filter(spark, pages, rules)
    assert_rows_equal(
        result_df.filter("verdict = 'block'").select("host"),
        zip(["spam.test", "farm.test"]),
    )


def test_blocks_hosts_linking_to_blocked_host_regardless_of_its_in_degree(spark):
    farm_hosts = [*(f"farm{i}.test" for i in range(500)), "www.farm.test"]
    links = {
        **dict.fromkeys([*farm_hosts, "vouched.test"], "spam.blogs.test"),
        **dict.fromkeys(["spam.blogs.test", "sibling.blogs.test"], ""),
        "feeder.test": "farm0.test",
        "remote.test": "feeder.test",
        "good.test": "vouched.test",
        "reader.test": "vouched.test",
    }
    pages = [
        (1, f"http://{host}/", f'<a href="//{target}">')
        for host, target in links.items()
    ]
    result_df = run_url_filter(
        spark, pages, [("spam.blogs.test", "/", "block"), ("good.test", "/", "allow")]
    )
    blocked_hosts = ["spam.blogs.test", *farm_hosts, "feeder.test"]
    assert_rows_equal(
        result_df.filter("verdict = 'block'").select("host"), zip(blocked_hosts)
    )


def test_links_host_with_parent_domain_but_not_top_level_domain(spark):
    pages = [
        (1, f"http://{host}/", "") for host in ("a.site.test", "site.test", "10.0.0.1")
    ]
    links_df = url_filter.extract_host_links(table(spark, PAGES_SCHEMA, pages)).dropna()
    assert_rows_equal(
        links_df, [("a.site.test", "site.test"), ("site.test", "a.site.test")]
    )


def test_trust_and_distrust_ranks_match_power_iteration(spark):
    rng = np.random.default_rng(4)
    edges = rng.integers(20, size=(50, 2))
    seeds = np.zeros((20, 2))
    seeds[:4] = rng.random((4, 2))
    adjacency = np.zeros((20, 20))
    adjacency[*edges.T] = 1
    np.fill_diagonal(adjacency, 0)

    def compute_ranks(matrix, seed):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        rank = 0.15 * seed
        for _ in range(7):
            rank = 0.15 * seed + 0.85 * rank @ transition_matrix
        return rank

    links_df = table(spark, "source int, target int", [*map(tuple, edges), (None, 1)])
    seeds_df = table(
        spark, "host int, trust double, distrust double", [*zip(range(20), *seeds.T)]
    )
    expected = zip(
        range(20),
        compute_ranks(adjacency, seeds[:, 0]),
        compute_ranks(adjacency.T, seeds[:, 1]),
    )
    assert_rows_equal(link_graph.propagate_trust(links_df, seeds_df, steps=7), expected)
