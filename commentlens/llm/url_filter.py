"""URL filtering with explicit allow and block rules, falling back to host reputation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.columns import ascii_lower, null_to_empty, pack_rows, unpack_rows
from commentlens.llm.reputation import ReputationModel

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH, 2)


def with_url_verdicts(
    pages_df: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    exact_bound: bool = False,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches, a URL is blocked
    when the lower bound of its host's bad-page rate, at the given ``confidence``, exceeds ``max_bad_rate``. A single
    bad page therefore doesn't block a host unless its domain has a poor reputation. Null or malformed URLs get an
    empty host and path and are classified normally. For ``exact_bound``, see ``ReputationModel.rate``.

    Returns one row per input row, including duplicates and URLs of any length. Input columns are preserved unless an
    output column has the same name.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    scored_df = reputation.rate(
        pack_rows(pages_df, host=url_host("url"), path=url_path("url")),
        confidence,
        exact_bound,
    )
    with_rule_df = scored_df.withColumn(
        "ruling", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return unpack_rows(
        with_rule_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("ruling.rule"),
        verdict=F.coalesce("ruling.verdict", reputation_verdict),
        bad_rate=F.col("bad_rate"),
        bad_rate_bound=F.col("bad_rate_bound"),
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    rule_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
