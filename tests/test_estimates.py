"""Verify the error bounds of approximate aggregations against exact SQL results."""

import math
import random

import pytest

from commentlens.plans import estimates, estimates_sql, reclassify, reclassify_sql
from commentlens.sources.warehouse import Warehouse
from tests.support.awkward import populate_edge_case_rows
from tests.support.compare import run_sql
from tests.support.tables import TableFolder, at, stored


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Build edge-case data plus a week with enough authors, scores and phrases to exceed every sketch's capacity."""
    tables = TableFolder(tmp_path_factory.mktemp("crowded"))
    rng = random.Random(5)
    populate_edge_case_rows(tables)

    def build_comment(index: int) -> dict:
        keywords = f"{rng.choice(['bus', 'Rain', 'rain'])},p{int(rng.paretovariate(0.6))},only{index}"
        author = f"author{rng.randrange(30_000)}"
        return stored(
            index,
            keywords,
            rng.uniform(-1, 1),
            author=author,
            api_timestamp=at(days=1 + index % 3),
        )

    for start in range(1_000, 41_000, 10_000):
        tables.add(
            "stored_comments", [build_comment(i) for i in range(start, start + 10_000)]
        )
    return tables.path


def test_author_estimates_are_within_five_percent(spark, crowded, output_dir):
    exact = {
        row[:3]: row[3] for row in run_sql(crowded, estimates_sql.DISTINCT_AUTHORS)
    }
    rows = estimates.approx_distinct_authors(
        spark, crowded, output_dir=output_dir
    ).collect()
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.05, abs=2)
    assert (
        max(
            len(row.sketch)
            for row in Warehouse(spark, output_dir).report("author_sketches").collect()
        )
        < 17_000
    )


def test_duplicate_rows_do_not_change_author_estimates(spark, tables):
    comments = [stored(i, author=f"author{i}") for i in range(6_000)]
    tables.add("stored_comments", comments)
    baseline = sorted(estimates.approx_distinct_authors(spark, tables.path).collect())
    tables.add("stored_comments", comments[::-2])
    assert (
        sorted(estimates.approx_distinct_authors(spark, tables.path).collect())
        == baseline
    )


def test_quantile_rank_error_is_within_one_percent(spark, crowded):
    exact = {
        (topic, country): scores
        for topic, country, scores in run_sql(crowded, estimates_sql.SORTED_SCORES)
    }
    rows = estimates.approx_score_quantiles(spark, crowded).collect()
    assert {row[:2]: row.scored_count for row in rows} == {
        key: len(scores) for key, scores in exact.items()
    }
    for row in rows:
        scores, count = exact[row[:2]], row.scored_count
        for percentile, estimate in zip(estimates.PERCENTILES, row[3:], strict=True):
            min_rank = max(math.floor((percentile - 1) * count / 100), 1)
            max_rank = min(math.ceil((percentile + 1) * count / 100) + 1, count)
            assert scores[min_rank - 1] <= estimate <= scores[max_rank - 1]


def test_includes_all_frequent_phrases_and_excludes_rare_phrases(spark, crowded):
    estimates_by_key = {
        row[:2]: row
        for row in estimates.approx_frequent_phrases(spark, crowded).collect()
    }
    for week, phrase, count, total in run_sql(
        crowded, estimates_sql.WEEKLY_PHRASE_COUNTS
    ):
        if row := estimates_by_key.pop((week, phrase), None):
            assert (
                row.total_occurrences == total
                and abs(row.count_estimate - count) <= 0.001 * total <= count
            )
        else:
            assert count < 0.002 * total
    assert not estimates_by_key


def test_sampled_sentiment_share_is_within_tolerance_and_deterministic(
    spark, crowded, output_dir
):
    rows = sorted(
        reclassify.sampled_sentiment_share(
            spark, crowded, output_dir=output_dir
        ).collect()
    )
    exact = sorted(run_sql(crowded, reclassify_sql.MATCHED_SHARES))
    for row, (country, count, *shares) in zip(rows, exact, strict=True):
        assert row[:3] == (country, count, min(count, 2_000))
        assert list(row[3:]) == pytest.approx(shares, abs=5 if count > 2_000 else 1e-9)
    assert Warehouse(spark, output_dir).report("sampled_comments").count() == sum(
        row.sample_size for row in rows
    )
    assert sorted(reclassify.sampled_sentiment_share(spark, crowded).collect()) == rows


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_distinct_authors,
        estimates.approx_score_quantiles,
        estimates.approx_frequent_phrases,
        reclassify.sampled_sentiment_share,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty, job):
    assert job(spark, empty).collect() == []
