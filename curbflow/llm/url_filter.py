"""Allow or block URLs using explicit rules, falling back to host reputation.

Bad-page rates follow a hierarchical model: each host has a beta prior centred on its registered
domain, each domain on its suffix, and each suffix on the whole crawl. Hosts with few labelled pages
are shrunk towards their domain's rate, while hosts with many are scored on their own data. The
prior strength at each level is estimated from the between-group variance (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from curbflow.llm.beta import beta_quantile
from curbflow.llm.suffixes import with_domains
from curbflow.operators.skew import skew_join
from curbflow.session import materialize

_LEVELS = ("suffix", "domain", "host")

# Prior strength in pseudo-counts: the minimum, the maximum, and the default when data is too sparse.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNINFORMED = 10.0
_MIN_PRIOR = 1e-6


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def estimate_host_reputation(
    hosts: DataFrame, confidence: float = 0.95, suffix_rules: DataFrame | None = None
) -> DataFrame:
    """Estimate each host's posterior mean `bad_rate` and lower credible bound `bad_rate_bound`.

    `hosts` has one row per `host` with its `labelled` and `bad` page counts. The true rate exceeds
    the bound with probability `confidence`. `suffix_rules` holds the lines of a public suffix list;
    see `with_domains`.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1.")
    hosts = materialize(with_domains(hosts, suffix_rules))
    sums = [F.sum(column).alias(column) for column in ("labelled", "bad")]
    n_labelled, n_bad = hosts.agg(*sums).first()

    alpha, beta = col("alpha"), col("beta")
    posteriors, mean = None, alpha / (alpha + beta)
    for depth, level in enumerate(_LEVELS):
        groups = hosts.groupBy(*_LEVELS[: depth + 1]).agg(*sums)
        if posteriors is None:
            groups = groups.withColumn(
                "prior", lit(((n_bad or 0) + 0.5) / ((n_labelled or 0) + 1))
            )
        else:
            parents = posteriors.select(_LEVELS[depth - 1], mean.alias("prior"))
            groups = skew_join(materialize(groups), parents, [_LEVELS[depth - 1]])
        groups = materialize(groups)
        strength = _estimate_prior_strength(groups)
        # Clamp the prior, which can round to 0 or 1 when all pages at a level have the same label.
        prior = least(greatest("prior", lit(_MIN_PRIOR)), lit(1 - _MIN_PRIOR))
        posteriors = groups.select(
            level,
            (strength * prior + col("bad")).alias("alpha"),
            (strength * (1 - prior) + (col("labelled") - col("bad"))).alias("beta"),
        )

    # Hosts with the same domain and counts share a posterior, so compute each quantile only once.
    bound = beta_quantile(1 - confidence, alpha, beta).alias("bad_rate_bound")
    bounds = materialize(
        posteriors.select("alpha", "beta").distinct().select("*", bound)
    )
    with_bounds = skew_join(posteriors, bounds, ["alpha", "beta"])
    return with_bounds.select("host", mean.alias("bad_rate"), "bad_rate_bound")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    **reputation_kwargs,
) -> DataFrame:
    """Assign an allow or block verdict to each page.

    The input has `page_id`, `url` and `bad` (null if unlabelled). The output has one row per input
    row, with `page_id`, `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound`.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked when its host's bound exceeds `max_bad_rate`. A null URL, or one without `://`, has an
    empty host and path. Without labels, only rules can block a page. Rows are not deduplicated,
    URLs are never truncated, other columns are ignored, and empty input returns no rows.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    pages = materialize(
        pages.select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            "bad",
        )
    )
    label_counts = count("bad").alias("labelled"), count_if("bad").alias("bad")
    hosts = estimate_host_reputation(
        pages.groupBy("host").agg(*label_counts), **reputation_kwargs
    )

    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matched_rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return skew_join(pages, hosts, ["host"]).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate one level's prior strength (alpha + beta) by the method of moments.

    For n pages, the beta-binomial variance is 1 + (n - 1) / (strength + 1) times the binomial
    variance. A group that contributes most of its parent's pages is close to the prior regardless
    of its true rate, so all groups are weighted equally and the result is clamped.
    """
    n, prior = col("labelled"), col("prior")
    dispersion = F.pow(col("bad") - n * prior, 2) / (n * prior * (1 - prior))
    informative = groups.filter((n > 1) & (prior > 0) & (prior < 1))
    overdispersion, n_groups = informative.agg(
        avg((dispersion - 1) / (n - 1)), count("*")
    ).first()
    if n_groups < 3:
        return _UNINFORMED
    return max(1 / max(overdispersion, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)
