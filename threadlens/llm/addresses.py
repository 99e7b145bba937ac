"""Parse URLs and aggregate counts by host, registered domain and public suffix."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from threadlens.llm.corpus import text_or_empty
from threadlens.operators.joins import skew_join
from threadlens.runtime import cut_lineage

# The most common multi-label public suffixes. Callers can pass a complete list instead.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "gov.uk",
    "org.uk",
)


def extract_host(url_col: str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. The result is empty if the URL has no ``://``.
    """
    host = regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url_col: str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return regexp_extract(text_or_empty(url_col), "://[^/?#]*([^?#]*)", 1)


def normalise_host(host_col: str) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host_col, r"^.*@|\.?(:[0-9]*)?$", "")


def count_site_outcomes(
    df: DataFrame, n_outcomes: int, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Count rows for each zero-based ``outcome`` by ``site``, ``domain`` and ``suffix``.

    The result is materialised and has one row per site, even if all its outcomes are null. Each
    of the three levels has a ``<level>_tally`` array of counts and a ``<level>_total`` column.
    """
    counts_sql = ", ".join(
        f"count_if(outcome = {outcome})" for outcome in range(n_outcomes)
    )
    site_counts = df.groupBy("site").agg(
        expr(f"array({counts_sql}) AS site_tally"), expr("count(outcome) AS site_total")
    )
    sites = cut_lineage(_with_domain_and_suffix(site_counts, suffixes))
    sums_sql = ", ".join(f"sum(site_tally[{outcome}])" for outcome in range(n_outcomes))
    for level in ("domain", "suffix"):
        totals = sites.groupBy(level).agg(
            expr(f"array({sums_sql}) AS {level}_tally"),
            expr(f"sum(site_total) AS {level}_total"),
        )
        sites = cut_lineage(skew_join(sites, totals, [level]))
    return sites


def _with_domain_and_suffix(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the longest public suffix and the registered domain. An IP address is its own domain."""
    suffix_depth = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_known_suffix = substring_index("site", ".", -n_labels).isin(
            [suffix for suffix in suffixes if suffix.count(".") + 1 == n_labels]
        )
        suffix_depth = when(has_known_suffix, n_labels).otherwise(suffix_depth)
    is_ip_address = r"site RLIKE r'^([0-9.]+|\[.*\])$'"
    return sites.withColumn("labels", suffix_depth).selectExpr(
        "* EXCEPT (labels)",
        f"if({is_ip_address}, site, substring_index(site, '.', -labels - 1)) AS domain",
        f"if({is_ip_address}, '', substring_index(site, '.', -labels)) AS suffix",
    )
