"""Filter URLs using allow/block rules and an empirical-Bayes host reputation score.

A host's good-page rate has a beta prior, centred on an estimate from the other hosts in its
registered domain. The domain's rate is in turn shrunk toward the other domains under its suffix,
and the suffix's rate toward the global rate. The prior strength at each level is fitted from the
labels. Only built-in DataFrame operations are used.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    regexp_replace,
    sqrt,
    struct,
    unhex,
    when,
)

from threadlens.errors import SettingsError
from threadlens.llm.addresses import (
    COMPOUND_SUFFIXES,
    extract_host,
    extract_path,
    normalise_host,
    count_site_outcomes,
)
from threadlens.llm.corpus import texts
from threadlens.llm.markup import extract_main_text
from threadlens.operators.joins import skew_join
from threadlens.runtime import cut_lineage

# Lower and upper bounds on prior strength, as an equivalent number of labelled pages.
_WEAKEST, _STRONGEST = 2.0, 500.0


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.5,
    credibility: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``page_id``, ``url`` and ``good`` (null if unlabelled).

    The longest matching rule applies, with ties going to the first one listed. If no rule matches,
    a page is blocked when the upper bound of its host's good-page rate is below ``min_good_share``.
    An unlabelled host therefore inherits the reputation of its domain and suffix.

    Each input row gets its own verdict, so null and duplicate ids pass through unchanged. Null or
    malformed URLs get an empty host and path, and all share one reputation. Extra columns are
    ignored. If there are no labels, only rules can block. Empty input gives an empty result.
    """
    parsed_df = cut_lineage(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            expr("int(boolean(good)) AS outcome"),
        ).withColumn("site", normalise_host("host"))
    )
    reputations_df = score_sites(parsed_df, credibility, suffixes)
    reputation_verdict_sql = f"if(upper_bound < {min_good_share}, 'block', 'allow')"
    return (
        skew_join(parsed_df, reputations_df, ["site"])
        .withColumn("fit", _longest_matching_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fit.rule",
            f"coalesce(fit.verdict, {reputation_verdict_sql}) AS verdict",
            *(column for column in reputations_df.columns if column != "site"),
        )
    )


def score_sites(
    df: DataFrame, credibility: float, suffixes: Sequence[str]
) -> DataFrame:
    """Return the posterior mean and upper bound of the rate of ``outcome`` 1 for each ``site``.

    Spark has no beta quantile function, so this uses a Wilson bound based on the posterior's mean
    and variance.
    """
    sites_df = count_site_outcomes(df, 2, suffixes)
    global_rate = sites_df.selectExpr(
        "(sum(site_tally[1]) + 0.5D) / (sum(site_total) + 1)"
    ).first()[0]
    sites_df = sites_df.withColumn("prior", lit(global_rate or 0.5))
    for level, child in (("suffix", "domain"), ("domain", "site")):
        strength = _fit_prior_strength(sites_df, level)
        # Exclude the child's own labels to avoid double counting.
        good_sql = f"{level}_tally[1] - {child}_tally[1]"
        total_sql = f"{level}_total - {child}_total"
        prior_sql = f"({good_sql} + {strength}D * prior) / ({total_sql} + {strength}D)"
        sites_df = sites_df.withColumn("prior", expr(prior_sql))
    strength = _fit_prior_strength(sites_df, "site")
    z = NormalDist().inv_cdf(credibility)
    effective_count = col("site_total") + strength
    mean = (col("site_tally")[1] + strength * col("prior")) / effective_count
    z2_over_n = z * z / (effective_count + 1)
    upper = (
        mean + z2_over_n / 2 + sqrt(z2_over_n * (mean * (1 - mean) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return sites_df.select(
        "site",
        "domain",
        col("site_total").alias("labelled_pages"),
        mean.alias("reputation"),
        upper.alias("upper_bound"),
    )


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate document labels to pages, returning ``page_id``, ``url`` and ``good``.

    Labels are keyed by document, so pages are joined to documents on a hash of the letters and
    digits in their main text. A page is good if all its labelled matches are of good quality and
    not toxic. ``good`` is null if the page has no labelled match or no text.
    """

    def hash_content(text: Column) -> Column:
        return unhex(md5(regexp_replace(text, r"[^\p{L}\p{N}]+", ""))).alias("content")

    doc_labels_df = labels.selectExpr(
        "doc_id", "quality = 1 AND NOT toxic <=> 1 AS good"
    )
    content_labels_df = (
        texts(docs)
        .select("doc_id", hash_content(col("text")))
        .join(doc_labels_df.distinct(), "doc_id")
        .groupBy("content")
        .agg(expr("if(content = unhex(md5('')), NULL, bool_and(good)) AS good"))
    )
    hashed_pages_df = cut_lineage(
        pages.select("page_id", "url", hash_content(extract_main_text("html")))
    )
    return skew_join(hashed_pages_df, content_labels_df, ["content"], "left").drop(
        "content"
    )


def _fit_prior_strength(sites_df: DataFrame, level: str) -> float:
    """Estimate a level's prior strength (alpha + beta) by the method of moments.

    Uses the overdispersion of the level's groups around their priors: for ``n`` trials, the
    beta-binomial variance is ``1 + (n - 1) / (strength + 1)`` times the binomial variance.
    """
    groups_df = sites_df.selectExpr(
        level, f"{level}_tally[1] AS good", f"{level}_total AS n", "prior"
    )
    excess_var, scale = (
        groups_df.filter("n > 1")
        .distinct()
        .selectExpr(
            "sum(pow(good - n * prior, 2) / n - prior * (1 - prior))",
            "sum((n - 1) * prior * (1 - prior))",
        )
        .first()
    )
    if scale is None:
        return _WEAKEST
    return (
        min(max(scale / excess_var - 1, _WEAKEST), _STRONGEST)
        if excess_var > 0
        else _STRONGEST
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    for verdict, host, path in sorted(
        reversed(rules), key=lambda rule: len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise SettingsError(f"a rule must allow or block, got {verdict!r}")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        best_match = when(
            host_matches & col("path").startswith(path), rule_struct
        ).otherwise(best_match)
    return best_match
