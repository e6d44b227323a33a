from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest

from curbflow.llm import queries
from curbflow.llm.beta import beta_quantile
from curbflow.llm.suffixes import with_domains
from curbflow.llm.url_filter import filter_urls, estimate_host_reputation
from tests.llm.support import sample_rows, with_conflicting_columns, without_python
from tests.support import collect_dicts, sample_data_dir, collect_sorted_tuples


def reference_rule_match(url: str | None) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def pages(spark, rows):
    """Build a pages DataFrame from (url, bad) rows. All URLs are synthetic."""
    rows_with_ids = [(id_, *row) for id_, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, bad boolean")


def make_site_rows(
    host: str, bad_count: int, good_count: int, unlabelled_count: int = 1
) -> list[tuple]:
    return [
        (f"http://{host}/", label)
        for label in [True] * bad_count
        + [False] * good_count
        + [None] * unlabelled_count
    ]


def test_sample_verdicts_match_reference(spark):
    with without_python(spark):
        result_df = queries.url_verdicts(spark, sample_data_dir("sf0.01"))
        verdicts = collect_sorted_tuples(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    assert verdicts == sorted(
        (row["page_id"], *reference_rule_match(row["url"]))
        for row in sample_rows("pages")
    )
    assert all(
        0.1 < rate < 0.5 for (rate,) in collect_sorted_tuples(result_df, "bad_rate")
    )


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "x://com",
        "x://com/",
        "x://COM?/en/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/1",
        "http://wwww.example.com/en/#x",
        "http://notexample.com/en/",
    ]
    urls += [
        "http://a.net/ES/",
        "http://a.net:80/es/",
        "http://É.net/fr/?a://b",
        "a?b://c.net/es/\nd",
    ]
    urls += ["http://a.net/es/" + "x" * 200_000] * 2
    result_df = filter_urls(
        with_conflicting_columns(pages(spark, [(url, None) for url in urls])),
        queries.URL_RULES,
    )
    assert collect_sorted_tuples(result_df, *result_df.columns[:5]) == [
        (page_id, *reference_rule_match(url)) for page_id, url in enumerate(urls)
    ]


def test_host_inherits_domain_reputation_until_it_has_enough_labels(
    spark, small_pieces
):
    rows = [
        row
        for n in range(8)
        for row in make_site_rows(f"h{n}.good{n % 4}.org", n % 3, 40)
    ]
    rows += (
        make_site_rows("a.spam.co.uk", 60, 2)
        + make_site_rows("b.spam.co.uk", 50, 1)
        + make_site_rows("new.spam.co.uk:80", 0, 0)
    )
    rows += (
        make_site_rows("shop.co.uk", 1, 50)
        + make_site_rows("unlucky.good0.org", 1, 0)
        + make_site_rows("hacked.good1.org", 90, 10)
    )
    rows += make_site_rows("spam.com", 80, 0)
    result_by_host = {
        row["host"]: row
        for row in collect_dicts(filter_urls(pages(spark, rows), queries.URL_RULES))
    }
    blocked = {
        host for host, row in result_by_host.items() if row["verdict"] == "block"
    }
    assert blocked == {
        "a.spam.co.uk",
        "b.spam.co.uk",
        "new.spam.co.uk:80",
        "hacked.good1.org",
    }
    assert (
        result_by_host["spam.com"]["rule"] == "com/"
        and result_by_host["spam.com"]["bad_rate_bound"] > 0.9
    )


def test_shrinkage_estimates_have_lower_error_than_raw_and_pooled_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(
        20 * (domain_rates := np.repeat(rng.beta(2, 4, 60), 10)),
        20 * (1 - domain_rates),
    )
    label_counts = rng.integers(1, 30, len(true_rates))
    bad_counts = rng.binomial(label_counts, true_rates)
    hosts = [
        (f"h{i:03}.d{i // 10}.org", int(label_counts[i]), int(bad_counts[i]))
        for i in range(len(true_rates))
    ]
    actual = collect_sorted_tuples(
        estimate_host_reputation(
            spark.createDataFrame(hosts, "host string, labelled long, bad long")
        )
    )
    rates, bounds = np.array([row[1:] for row in actual]).T
    errors = [
        np.mean((estimate - true_rates) ** 2)
        for estimate in (rates, bad_counts / label_counts, true_rates.mean())
    ]
    assert errors[0] < 0.4 * min(errors[1:])
    assert np.mean(true_rates > bounds) == pytest.approx(0.95, abs=0.05)


def reference_beta_quantile(probability: float, alpha: float, beta: float) -> float:
    """Compute a beta quantile by numerically integrating the density over a fine log-odds grid."""
    log_odds = np.log(alpha / beta) + np.sinh(np.linspace(-25, 25, 2_000_001)) * 1e-3
    midpoints = (log_odds[1:] + log_odds[:-1]) / 2
    log_density = -alpha * np.logaddexp(0, -midpoints) - beta * np.logaddexp(
        0, midpoints
    )
    cumulative_mass = np.cumsum(
        np.exp(log_density - log_density.max()) * np.diff(log_odds)
    )
    return np.exp(
        -np.logaddexp(
            0,
            -np.interp(
                probability * cumulative_mass[-1], cumulative_mass, log_odds[1:]
            ),
        )
    )


@pytest.mark.parametrize("share", [0.001, 0.05, 0.9])
def test_beta_quantile_matches_reference(spark, share):
    shape_params = sorted(product([1e-5, 0.04, 0.75, 3.25, 80.0, 3e6], repeat=2))
    df = spark.createDataFrame(shape_params, "a double, b double")
    actual = collect_sorted_tuples(
        df.select("*", beta_quantile(share, df["a"], df["b"]).alias("quantile"))
    )
    expected = [reference_beta_quantile(share, *params) for params in shape_params]
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-6)


def test_posteriors_shrink_hierarchically_and_three_bad_pages_do_not_block_host(spark):
    counts_by_host = {
        "a.x.org": (3, 3),
        "b.y.org": (1, 60),
        "c.y.org": (1, 1),
        "z.co.id": (0, 0),
    }
    rows = [
        row
        for host, (bad, n) in counts_by_host.items()
        for row in make_site_rows(host, bad, n - bad)
    ]
    result_df = (
        filter_urls(pages(spark, rows)).drop("page_id", "path", "rule").distinct()
    )
    assert result_df.count() == len(counts_by_host)
    for host, verdict, rate, bound in collect_sorted_tuples(result_df):
        mean = 5.5 / 65
        for suffix in (host[-4:], host[-6:], host):
            bad, n = np.sum(
                [
                    counts
                    for name, counts in counts_by_host.items()
                    if name.endswith(suffix)
                ],
                axis=0,
            )
            mean = (10 * mean + bad) / (10 + n)
        quantile = reference_beta_quantile(0.05, mean * (10 + n), (1 - mean) * (10 + n))
        assert (verdict, rate, bound) == (
            "allow",
            pytest.approx(mean),
            pytest.approx(quantile),
        )


@pytest.mark.parametrize(
    ("rules", "domains"),
    [
        (
            None,
            {
                "a.b.co.id": "b.co.id",
                "u@a.com.ar.:80": "a.com.ar",
                "a.co.com": "co.com",
            },
        ),
        (
            [
                "// a comment",
                "",
                "jp",
                "K12.ma.us ",
                "pvt.k12.ma.us",
                "*.kobe.jp",
                "!city.kobe.jp",
            ],
            {
                "w.a.pvt.k12.ma.us": "a.pvt.k12.ma.us",
                "w.a.k12.ma.us": "a.k12.ma.us",
                "w.a.b.kobe.jp": "a.b.kobe.jp",
                "w.city.kobe.jp": "city.kobe.jp",
                "w.a.co.id": "co.id",
                "jp": "jp",
                "": "",
            },
        ),
    ],
)
def test_registered_domains(spark, rules, domains):
    rules_df = rules and spark.createDataFrame(
        [(rule,) for rule in rules], "value string"
    )
    hosts_df = spark.createDataFrame([(host,) for host in domains], "host string")
    assert (
        dict(collect_sorted_tuples(with_domains(hosts_df, rules_df), "host", "domain"))
        == domains
    )


def test_empty_input(spark):
    assert filter_urls(pages(spark, [])).count() == 0
