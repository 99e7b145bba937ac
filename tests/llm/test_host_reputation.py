"""Tests for URL rules and host reputation scores with domain and suffix priors."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import final_plan, rows
from tests.llm.samples import CLASHING_COLUMNS, read_rows
from threadlens import SettingsError
from threadlens.llm import queries
from threadlens.llm.host_reputation import UrlRule, filter_urls, label_pages
from threadlens.runtime import create_small_dataframe

# Synthetic URLs mapped to their expected host, path and matching rule.
URL_CASES = {
    None: ("", "", None),
    "example.com/en/": ("", "", None),
    "http://": ("", "", None),
    "HTTP://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://awww.example.com/en/1": ("awww.example.com", "/en/1", "example.com/en/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://example.com?next=/en/": ("example.com", "", None),
    "http://example.net/fr/\n#/x": ("example.net", "/fr/\n", "net/fr/"),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None),
    "x://É.example.org/?u=http://example.net/es/": ("É.example.org", "/", None),
    "http://example.org/" + "a" * 100_000: ("example.org", "/" + "a" * 100_000, None),
}


@pytest.fixture
def pages(spark):
    """Return a factory for synthetic pages: each host's (good, bad) counts plus one unlabelled."""

    def build(host_counts):
        urls = [
            (f"https://{host}/", label)
            for host, (good, bad) in host_counts.items()
            for label in [True] * good + [False] * bad + [None]
        ]
        page_rows = [(page_id, *url) for page_id, url in enumerate(urls)]
        return create_small_dataframe(
            spark, page_rows, "page_id BIGINT, url STRING, good BOOLEAN"
        )

    return build


def collect_by_host(verdicts_df):
    return {row.host: row for row in verdicts_df.collect()}


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    urls = [*enumerate(URL_CASES), (0, None), (None, None)]
    pages_df = create_small_dataframe(
        spark, urls, "page_id BIGINT, url STRING"
    ).withColumns(
        {
            name: lit(None)
            for name in [*CLASHING_COLUMNS, "good", "path", "rule", "verdict"]
        }
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    parsed = [(page_id, *URL_CASES[url]) for page_id, url in urls]
    expected = [(*row, verdict_by_rule.get(row[-1], "allow")) for row in parsed]
    actual = [row[:5] for row in rows(filter_urls(pages_df, queries.URL_RULES))]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_unlabelled_host_inherits_domain_and_suffix_reputation(pages):
    host_counts = {f"h{n}.fine{n % 6}.example": (19, 1) for n in range(30)}
    host_counts |= {f"h{n}.farm.example": (1, 19) for n in range(6)}
    host_counts |= {f"h{n}.cheap{n % 4}.test": (1, 19) for n in range(12)}
    unlabelled_hosts = [
        "new.fine1.example",
        "new.farm.example",
        "new.unseen.test",
        "new.unseen.example",
    ]
    host_counts |= dict.fromkeys(unlabelled_hosts, (0, 0))
    host_counts |= {"unlucky.fine1.example": (0, 2), "spared.farm.example": (0, 20)}
    results = collect_by_host(
        filter_urls(pages(host_counts), [UrlRule("allow", "spared.farm.example")])
    )
    assert [results[host].verdict for host in unlabelled_hosts] == [
        "allow",
        "block",
        "block",
        "allow",
    ]
    assert results["unlucky.fine1.example"].verdict == "allow"
    assert results["spared.farm.example"].verdict == "allow"


def test_fitted_prior_recovers_true_posterior(pages):
    rng, host_counts = random.Random(0), {}
    for index in range(600):
        good = rng.binomialvariate(12, rng.betavariate(7, 3))
        host_counts[f"h{index}.example.org"] = (good, 12 - good)
    results = collect_by_host(filter_urls(pages(host_counts)))
    for host, (good, bad) in list(host_counts.items())[:40]:
        posterior = np.random.default_rng(0).beta(7 + good, 3 + bad, 20_000)
        assert results[host].reputation == pytest.approx(posterior.mean(), abs=0.03)
        assert results[host].upper_bound == pytest.approx(
            np.quantile(posterior, 0.95), abs=0.04
        )


def test_extracts_registered_domains(pages):
    expected_domains = {
        "a.b.example.co.uk": "example.co.uk",
        "user@www.example.org.:8080": "example.org",
        "192.0.2.7": "192.0.2.7",
        "[2001:db8::1]:80": "[2001:db8::1]",
        "localhost": "localhost",
    }
    results = collect_by_host(
        filter_urls(pages(dict.fromkeys(expected_domains, (1, 0))))
    )
    assert {host: row.domain for host, row in results.items()} == expected_domains


def test_handles_empty_table_and_rejects_invalid_rule(pages):
    assert rows(filter_urls(pages({}))) == []
    with pytest.raises(SettingsError):
        filter_urls(pages({}), [UrlRule("maybe", "example")])


def test_pages_inherit_labels_from_documents_with_matching_text(spark, corpus):
    # Synthetic pages, some with malformed HTML.
    html_pages = [
        "<nav>Home</nav><article><h1>Hi</h1><p>Fish &amp; <b>chips.</article><footer>Us</footer>",
        "<script>'<article>'</script><p>Buy<!-- now --> pills",
        "<main>Nobody judged this",
        None,
    ]
    page_rows = [(page_id, None, html) for page_id, html in enumerate(html_pages)]
    pages_df = create_small_dataframe(
        spark, page_rows, "page_id INT, url STRING, html STRING"
    )
    docs = corpus(
        ["Fish & chips.", "Buy pills", "Buy\npills", "Nobody judged this", None]
    )
    label_rows = [(0, 1, None), (1, 1, 0), (2, 1, 1), (3, None, 0), (4, 0, 0)]
    labels_df = create_small_dataframe(
        spark, label_rows, "doc_id BIGINT, quality INT, toxic INT"
    )
    labelled = rows(label_pages(pages_df, docs, labels_df))
    assert [good for *_, good in labelled] == [True, False, None, None]


def test_url_verdicts_query_covers_all_pages_without_python_udfs(spark, small_site):
    verdicts_df = queries.url_verdicts(spark, small_site)
    assert not re.search("Python|Pandas|Arrow", final_plan(verdicts_df))
    assert rows(verdicts_df.select("page_id", "host")) == sorted(
        (page["page_id"], page["url"].split("/")[2])
        for page in read_rows(small_site, "pages")
    )
    assert verdicts_df.where("labelled_pages > 0").count()
