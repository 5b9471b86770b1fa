"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from commentlens.llm.beta import beta_quantile
from commentlens.llm.jobs import URL_RULES
from commentlens.llm.reputation import fit_reputation
from commentlens.llm.url_filter import Rule, with_url_verdicts
from tests.llm.support import check_and_collect, sort_rows, with_conflicting_columns


def fit_reputation_from_counts(spark, counts):
    rows = [
        (host, page < num_bad)
        for host, (num_pages, num_bad) in counts.items()
        for page in range(num_pages)
    ]
    return fit_reputation(
        spark.createDataFrame(
            [*rows, ("unlabelled.test", None)], "host string, is_bad boolean"
        )
    )


def judged(spark, urls, reputation, rules=()):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url, "old") for url in urls], "url string, host string")
    )
    return with_url_verdicts(pages_df, reputation, rules)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 1_000_000
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            f"https://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("http://a.net/xy", "a.net", "/xy", "net/xy", "block"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [*URL_RULES, Rule("allow", "a.net", "/"), Rule("block", "net", "/xy")]
    result = judged(
        spark, [case[0] for case in cases], fit_reputation_from_counts(spark, {}), rules
    )
    assert check_and_collect(
        result, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)


def test_host_verdict_follows_domain_prior_until_enough_observations(spark):
    counts = {
        f"h{host}.site{site}.co.uk": (20, (host + site) % 4)
        for site in range(20)
        for host in range(4)
    }
    counts |= {f"h{host}.spam.co.uk": (20, 19) for host in range(8)}
    counts |= {
        "once.site1.co.uk": (1, 1),
        "huge.site2.co.uk": (3000, 2900),
        "good.spam.co.uk": (200, 0),
        None: (1, 0),
    }
    counts |= {"192.0.2.7": (50, 50), "198.51.2.7": (50, 0)}
    host_verdicts = {
        "once.site1.co.uk": "allow",
        "huge.site2.co.uk": "block",
        "ann@HUGE.site2.co.uk.:8080": "block",
        "new.site2.co.uk": "allow",
        "new.spam.co.uk": "block",
        "good.spam.co.uk": "allow",
        "unknown.co.uk": "allow",
        "unlabelled.test": "allow",
        "192.0.2.7": "block",
        "203.0.2.7": "allow",
    }
    url_verdicts = {
        f"http://{host}/": verdict for host, verdict in host_verdicts.items()
    }
    assert check_and_collect(
        judged(spark, url_verdicts, fit_reputation_from_counts(spark, counts)),
        "url",
        "verdict",
    ) == sort_rows(url_verdicts.items())


def test_fit_recovers_simulated_priors_and_outperforms_raw_rates(spark):
    rng, true_rates, counts = random.Random(0), {}, {}
    for domain in range(300):
        domain_rate = rng.betavariate(0.3 * 5, 0.7 * 5)
        for host in (f"h{i}.d{domain}.test" for i in range(6)):
            true_rates[host] = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
            counts[host] = (
                num_pages := rng.choice([1, 3, 10, 40])
            ), rng.binomialvariate(num_pages, true_rates[host])
    reputation = fit_reputation_from_counts(spark, counts)
    assert reputation.levels["site"].strength == pytest.approx(20, rel=0.3)
    assert reputation.levels["domain"].strength == pytest.approx(5, rel=0.3)

    rows = judged(spark, [f"http://{host}/" for host in counts], reputation).collect()
    expected_rates = [true_rates[row.host] for row in rows]
    raw_rates = [counts[row.host][1] / counts[row.host][0] for row in rows]
    assert math.dist([row.bad_rate for row in rows], expected_rates) < 0.5 * math.dist(
        raw_rates, expected_rates
    )
    assert sum(row.bad_rate_bound <= true_rates[row.host] for row in rows) > 0.9 * len(
        rows
    )


def compute_lower_bounds(spark, shapes) -> list[float]:
    shapes_df = spark.createDataFrame(
        [(float(a), float(b)) for a, b in shapes], "a double, b double"
    ).coalesce(1)
    return [
        bound
        for (bound,) in shapes_df.select(
            beta_quantile(F.col("a"), F.col("b"), 0.05)
        ).collect()
    ]


def test_lower_bound_has_five_percent_binomial_tail_for_integer_shapes(spark):
    shapes = [(a, b) for a in (1, 2, 2, 7, 300) for b in (1, 3, 40, 500)]
    for (a, b), x in zip(shapes, compute_lower_bounds(spark, shapes), strict=True):
        tail = sum(
            math.comb(a + b - 1, k) * x**k * (1 - x) ** (a + b - 1 - k)
            for k in range(a, a + b)
        )
        assert tail == pytest.approx(0.05, abs=1e-6)


def test_lower_bound_matches_closed_form_for_extreme_shapes(spark):
    expected_bounds = {
        (0.5, 0.5): math.sin(0.05 * math.pi / 2) ** 2,
        (0.3, 1): 0.05 ** (1 / 0.3),
        (1, 0.01): 1 - 0.95**100,
        (1e7, 1): 0.05**1e-7,
        (1e9, 1e9): 0.5 - 1.6448536 * math.sqrt(0.25 / 2e9),
        (0, 5): 0,
        (5, 0): 1,
    }
    assert compute_lower_bounds(spark, expected_bounds) == pytest.approx(
        list(expected_bounds.values()), abs=1e-9
    )


def test_exact_bound_without_observations_matches_arcsine_quantile(spark):
    pages_df = spark.createDataFrame([("http://a.test/",), (None,)], "url string")
    reputation = fit_reputation_from_counts(spark, {})
    bounds = [
        row.bad_rate_bound
        for row in with_url_verdicts(pages_df, reputation, exact_bound=True).collect()
    ]
    assert bounds == pytest.approx([math.sin(0.05 * math.pi / 2) ** 2] * 2)
    assert with_url_verdicts(pages_df.limit(0), reputation, exact_bound=True).isEmpty()
