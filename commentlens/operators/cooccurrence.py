"""Link frequently co-occurring phrases using an exact similarity join with prefix filtering.

Two phrases are linked if the comments containing them meet both a minimum support and a minimum Jaccard
similarity. Generating all phrase pairs is quadratic in comment length, so the search is pruned
(based on Bayardo, Ma and Srikant, 2007):

* comments with the same phrases are merged into one weighted *basket*, and infrequent phrases are dropped;
* two phrases are paired only if their frequencies are close enough to meet the similarity threshold;
* a phrase that needs t shared comments *defers* up to t - 1 of its longest ones, since any match must
  also share a shorter one. Deferred comments generate no pairs. They are only probed to verify candidates
  that could still meet the thresholds.

The remaining phrases of a long basket are split into blocks, and each pair of blocks is joined in its own task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.operators.frames import union_all
from commentlens.operators.joins import join_salted, join_skewed
from commentlens.scratch import materialize
from commentlens.session import estimate_task_count

# Comments with at most this many phrases are never deferred, because probing them costs more than pairing.
SHORT_BASKET = 24
PHRASES_PER_BLOCK = 256
PAIRS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for a link: ``min_support`` shared comments and a Jaccard similarity of ``min_percent`` percent."""

    min_support: int = 3
    min_percent: int = 5

    def holds(self, shared_count: Column, union_count: Column) -> Column:
        """Check whether the counts meet both thresholds. Integer arithmetic keeps the boundary exact."""
        return (shared_count >= self.min_support) & (
            shared_count * 100 >= union_count * self.min_percent
        )


def phrase_links(
    comments: DataFrame, rule: LinkRule, short_basket: int = SHORT_BASKET
) -> DataFrame:
    """Return each link in both directions: ``phrase``, ``neighbour``, ``weight`` and the phrase's ``comment_count``."""
    baskets = comments.groupBy(F.sort_array("phrases").alias("phrases")).agg(
        F.count("*").alias("copies")
    )
    baskets_with_ids = baskets.withColumns(
        {"basket": F.monotonically_increasing_id(), "length": F.size("phrases")}
    )
    mentions = (
        materialize(baskets_with_ids, "baskets")
        .withColumn("phrase", F.explode("phrases"))
        .drop("phrases")
    )
    phrase_stats = _phrase_profiles(mentions, rule, short_basket)
    profiles = materialize(
        phrase_stats.withColumn("node", F.monotonically_increasing_id()),
        "phrase-profiles",
    )
    members = join_skewed(mentions, profiles, "phrase", frequency="comment_count").drop(
        "phrase"
    )

    is_long = F.col("length") > short_basket
    is_deferred = is_long & (F.col("length") > F.col("longest_paired"))
    candidates = materialize(
        _candidate_pairs(members.filter(~is_deferred), rule), "link-candidates"
    )
    deferred = union_all(
        [members.filter(is_deferred).select("node", "basket"), profiles.select("node")]
    )
    links = _verify_candidates(candidates, deferred, members.filter(is_long), rule)

    bidirectional = links.selectExpr(
        "stack(2, first, second, second, first) AS (node, other)", "weight"
    )
    phrase_lookup = profiles.select("node", "phrase", "comment_count")
    with_phrase = join_skewed(
        bidirectional, phrase_lookup, "node", frequency="comment_count"
    )
    with_neighbour = join_skewed(
        with_phrase,
        phrase_lookup.toDF("other", "neighbour", "frequency"),
        "other",
        frequency="frequency",
    )
    return materialize(
        with_neighbour.select("phrase", "neighbour", "weight", "comment_count"), "links"
    )


def basket_pairs(members: DataFrame) -> DataFrame:
    """Self-join the rows of each ``basket`` into pairs aliased ``a`` and ``b``, with the smaller ``node`` first.

    ``members`` must be materialised and include each basket's ``length``.
    """
    num_blocks = F.ceil(F.col("length") / PHRASES_PER_BLOCK)
    node_block = F.pmod(F.xxhash64("node"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
    num_partitions = estimate_task_count(
        members.sparkSession,
        members.agg(F.sum("length")).first()[0] or 0,
        PAIRS_PER_TASK,
    )
    join_keys = ["basket", "first_block", "second_block"]
    left = members.withColumns(
        {"first_block": node_block, "second_block": all_blocks}
    ).repartition(num_partitions, *join_keys)
    right = members.withColumns(
        {"first_block": all_blocks, "second_block": node_block}
    ).repartition(num_partitions, *join_keys)
    return (
        left.alias("a")
        .join(right.alias("b").hint("merge"), join_keys)
        .filter("a.node < b.node")
    )


def _phrase_profiles(
    mentions: DataFrame, rule: LinkRule, short_basket: int
) -> DataFrame:
    """Compute each frequent phrase's ``comment_count`` and its ``longest_paired`` length cutoff.

    ``deferred`` is the number of the phrase's comments that are longer than the cutoff.
    """
    by_length = mentions.groupBy(
        "phrase", F.greatest("length", F.lit(short_basket)).alias("length")
    ).agg(F.sum("copies").alias("copies"))
    phrase_window = Window.partitionBy("phrase")
    cumulative_count = F.sum("copies").over(phrase_window.orderBy(F.desc("length")))
    is_paired = (F.col("length") == short_basket) | rule.holds(
        cumulative_count, F.sum("copies").over(phrase_window)
    )
    profiles = (
        by_length.withColumn("paired", is_paired)
        .groupBy("phrase")
        .agg(
            F.sum("copies").alias("comment_count"),
            F.max(F.when(F.col("paired"), F.col("length"))).alias("longest_paired"),
            F.sum(F.when(F.col("paired"), 0).otherwise(F.col("copies"))).alias(
                "deferred"
            ),
        )
    )
    return profiles.filter(F.col("comment_count") >= rule.min_support)


def _candidate_pairs(prefix_members: DataFrame, rule: LinkRule) -> DataFrame:
    """Generate the pairs that could meet the thresholds, with their partial co-occurrence count as ``counted``.

    ``first`` is the phrase with the lower length cutoff, so all uncounted shared comments are among its deferred ones.
    """
    frequencies = ("a.comment_count", "b.comment_count")
    passes_size_filter = rule.holds(F.least(*frequencies), F.greatest(*frequencies))
    ordered_pairs = (
        basket_pairs(materialize(prefix_members, "paired-members"))
        .filter(passes_size_filter)
        .selectExpr(
            "IF(a.longest_paired <= b.longest_paired, a.node, b.node) AS first",
            "IF(a.longest_paired <= b.longest_paired, b.node, a.node) AS second",
            "IF(a.longest_paired <= b.longest_paired, a.deferred, b.deferred) AS deferred",
            "a.comment_count + b.comment_count AS mentions",
            "a.copies",
        )
    )
    pair_counts = ordered_pairs.groupBy("first", "second", "deferred", "mentions").agg(
        F.sum("copies").alias("counted")
    )
    return pair_counts.filter(_is_link(rule, F.col("counted") + F.col("deferred")))


def _verify_candidates(
    candidates: DataFrame, deferred: DataFrame, long_members: DataFrame, rule: LinkRule
) -> DataFrame:
    """Probe the deferred comments and return the pairs that meet the thresholds, with their total ``weight``.

    ``deferred`` also has one null-basket row per node, so the join retains pairs that need no probe.
    """
    is_confirmed = _is_link(rule, F.col("counted"))
    with_baskets = join_salted(
        candidates, deferred.toDF("first", "basket"), "first", spread_by="second"
    )
    probes = with_baskets.filter(F.isnotnull("basket") | is_confirmed)
    probe_results = probes.join(
        long_members.selectExpr("basket", "node AS second", "copies"),
        ["basket", "second"],
        "left",
    )
    weighted_pairs = (
        probe_results.filter(F.isnotnull("copies") | is_confirmed)
        .groupBy("first", "second", "mentions", "counted")
        .agg((F.col("counted") + F.coalesce(F.sum("copies"), F.lit(0))).alias("weight"))
    )
    return weighted_pairs.filter(_is_link(rule, F.col("weight")))


def _is_link(rule: LinkRule, shared_count: Column) -> Column:
    return rule.holds(shared_count, F.col("mentions") - shared_count)
