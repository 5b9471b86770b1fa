"""Empirical Bayes estimation of each host's bad page rate, using beta-binomial priors (after Jewell, 1975).

A host's rate is drawn from a beta distribution centred on its registered domain's rate, the domain's on its public
suffix's, and the suffix's on the overall rate. Each level's prior *strength*, a pseudo-count of pages, is estimated
from the overdispersion among siblings (Kleinman, 1973).

In the bottom-up pass, a child's counts are discounted to their effective sample size for the parent, so one very
large host can't dominate its siblings' reputation. In the top-down pass, a parent's posterior mean is its children's
prior mean. Pages are aggregated before the shuffle, and only a few sums are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.beta import beta_quantile
from commentlens.llm.columns import null_to_empty
from commentlens.operators.joins import join_skewed
from commentlens.scratch import materialize

LEVELS = ("site", "domain", "suffix")
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1000.0
HALF_WEIGHT_PAGES = 5

# Common two-label public suffixes. A host's last label is always treated as a public suffix.
PUBLIC_SUFFIXES = """
ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au
com.br com.cn com.mx com.tr edu.au gov.uk ne.jp net.au org.au org.uk
""".split()


class LevelStats(NamedTuple):
    """Materialised ``pages`` and ``bad`` counts per key at one hierarchy level, and that level's prior strength."""

    counts: DataFrame
    strength: float


@dataclass(frozen=True)
class ReputationModel:
    """Fitted host reputation model, returned by ``fit_reputation``."""

    overall_rate: float
    levels: dict[str, LevelStats]
    suffixes: Sequence[str]

    def rate(
        self, df: DataFrame, confidence: float, exact_bound: bool = False
    ) -> DataFrame:
        """Add the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` for each row's ``host``.

        By default the bound uses a normal approximation with the posterior's mean and variance, which avoids a Python
        UDF. With ``exact_bound`` it is the quantile of the beta posterior, which differs for small samples. An unseen
        host falls back to the prior from its domain, then its suffix, then the overall rate. Each distinct host is
        scored once.
        """
        hosts = materialize(df.groupBy("host").agg(F.count("*").alias("urls")), "hosts")
        rates = _with_host_hierarchy(hosts, self.suffixes).withColumn(
            "bad_rate", F.lit(self.overall_rate)
        )
        for level in reversed(LEVELS):
            counts, strength = self.levels[level]
            sample_size = strength + F.zeroifnull("pages")
            posterior = {
                "evidence": sample_size,
                "bad_rate": (strength * rates.bad_rate + F.zeroifnull("bad"))
                / sample_size,
            }
            rates = (
                join_skewed(rates, counts, level, how="left")
                .withColumns(posterior)
                .drop("pages", "bad")
            )
        bound = _lower_bound(
            F.col("bad_rate"), F.col("evidence"), confidence, exact_bound
        ).alias("bad_rate_bound")
        host_ratings = materialize(
            rates.select("host", "urls", "bad_rate", bound), "host-ratings"
        )
        return join_skewed(df, host_ratings, "host", frequency="urls", how="left").drop(
            "urls"
        )


def fit_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> ReputationModel:
    """Fit a reputation model on one row per labelled page, with ``host`` and ``is_bad`` columns.

    Rows with a null label are ignored, and duplicate rows each count. With no labels, every host gets a rate of 0.5
    under the weakest prior, and therefore a lower bound near zero.
    """
    by_host = outcomes.groupBy("host").agg(
        F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    )
    child_counts = _with_host_hierarchy(by_host.filter("pages > 0"), suffixes)
    levels = {}
    for depth, level in enumerate(LEVELS):
        totals = child_counts.groupBy(*LEVELS[depth:]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        counts = materialize(totals, f"{level}-outcomes")
        strength = _estimate_prior_strength(counts, parent=LEVELS[depth + 1 :])
        levels[level] = LevelStats(counts.select(level, "pages", "bad"), strength)
        discount = (strength + 1) / (strength + F.col("pages"))
        child_counts = counts.withColumns(
            {"pages": discount * F.col("pages"), "bad": discount * F.col("bad")}
        )
    total_pages, bad_pages = child_counts.agg(
        F.zeroifnull(F.sum("pages")), F.zeroifnull(F.sum("bad"))
    ).first()
    return ReputationModel((bad_pages + 0.5) / (total_pages + 1), levels, suffixes)


def _lower_bound(
    mean: Column, sample_size: Column, confidence: float, is_exact: bool
) -> Column:
    if is_exact:
        return beta_quantile(
            mean * sample_size, (1 - mean) * sample_size, 1 - confidence
        )
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        mean * (1 - mean) / (sample_size + 1)
    )
    return F.greatest(mean - margin, F.lit(0.0))


def _estimate_prior_strength(counts: DataFrame, parent: Sequence[str]) -> float:
    """Estimate the prior strength by the method of moments, pooled over all parents.

    Returns ``MIN_STRENGTH`` if there are no siblings to compare. A child's weight saturates with its page count, so
    a very large child does not outweigh other well-sampled ones.
    """
    pages = F.col("pages")
    bad_rate = F.col("bad") / pages
    weight = pages / (pages + HALF_WEIGHT_PAGES)
    total_weight = F.sum(weight)
    mean = F.sum(weight * bad_rate) / total_weight
    parent_stats = counts.groupBy(*parent).agg(
        (F.sum(weight * bad_rate**2) - total_weight * mean**2).alias("scatter"),
        (
            mean
            * (1 - mean)
            * (F.sum(weight / pages) - F.sum(weight**2 / pages) / total_weight)
        ).alias("by_chance"),
        (mean * (1 - mean) * (total_weight - F.sum(weight**2) / total_weight)).alias(
            "at_most"
        ),
    )
    moments = parent_stats.selectExpr(
        "sum(scatter - by_chance)", "sum(at_most - by_chance)"
    )
    excess_variance, scale = moments.first()
    if not scale or scale < 1e-9:
        return MIN_STRENGTH
    return (
        min(max(scale / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess_variance > 0
        else MAX_STRENGTH
    )


def _with_host_hierarchy(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site``, ``domain`` and ``suffix`` columns derived from ``host``.

    ``site`` is the host without user info, port or trailing dot. An IP address is its own domain, with an empty suffix.
    """
    site = F.col("site")

    def last_labels(count: int) -> Column:
        return F.substring_index(site, ".", -count)

    def extract_suffix(extra_labels: int) -> Column:
        label_counts = sorted(
            {suffix.count(".") + 1 for suffix in suffixes}, reverse=True
        )
        matches = [
            F.when(last_labels(n).isin(list(suffixes)), last_labels(n + extra_labels))
            for n in label_counts
        ]
        return F.coalesce(*matches, last_labels(1 + extra_labels))

    is_ip_address = site.rlike(r"^(\[.*|[0-9.]+)$")
    sites = df.withColumn(
        "site", F.regexp_replace(null_to_empty("host"), r"^.*@|\.?(:[0-9]*)?$", "")
    )
    return sites.withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(extract_suffix(1)),
            "suffix": F.when(is_ip_address, "").otherwise(extract_suffix(0)),
        }
    )
