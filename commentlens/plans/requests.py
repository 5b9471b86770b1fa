"""End-to-end topic request pipeline: write the dictionary, rebuild history and compute the dashboard panels."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import panels
from commentlens.operators.dictionaries import OTHER_TOPIC, validate_requests
from commentlens.plans.reclassify import RollupRebuild
from commentlens.plans.topics import submit_latest_request
from commentlens.sources.catalog import (
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    KEYWORD_SUMMARY,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.topic_files import DICTIONARY_FILE
from commentlens.sources.warehouse import Warehouse

SHOWN_ROLLUPS = (COUNTRY_SENTIMENT, COUNTRY_SUMMARY, KEYWORD_SUMMARY)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def request_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    requests_dir: str | None = None,
    now: datetime | None = None,
    last_days: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Submit the latest valid request, rebuild history using its dictionary, and return the metrics for all panels.

    The panels cover every country, the request's topic and ``other``, and the ``last_days`` before ``now``, which
    defaults to the request's timestamp. Requests are read from ``requests_dir`` if given. If there is no valid
    request, nothing is written and the result is empty.
    """
    warehouse = Warehouse(spark, output_dir)
    request = submit_latest_request(
        validate_requests(
            Dataset(spark, requests_dir or data_dir).read("topic_requests")
        ),
        warehouse,
    )
    if request is None:
        return panels.build_panel_metrics(
            *(warehouse.table(rollup).read().limit(0) for rollup in SHOWN_ROLLUPS)
        )

    rebuild = RollupRebuild(
        spark, data_dir, warehouse.path(DICTIONARY_FILE), warehouse.folder
    )
    rebuild.upsert_all(rebuild.open_all())

    end = now or EPOCH + timedelta(microseconds=request.requested_micros)
    period = panels.Selection(end - timedelta(days=last_days), end)
    topic_filter = F.col("topic").isin(request.topic, OTHER_TOPIC)
    return panels.build_panel_metrics(
        *(
            period.of(warehouse.table(rollup).read()).filter(topic_filter)
            for rollup in SHOWN_ROLLUPS
        )
    )
