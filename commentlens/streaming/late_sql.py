"""DuckDB reference query for the keyword rollup with a late-data side output."""

from commentlens.plans.audits_sql import MESSAGES_WITH_LATENESS
from commentlens.streaming.rollups_sql import LABELLED

STREAM_LATE_SIDE_OUTPUT = f"""
WITH {LABELLED}, {MESSAGES_WITH_LATENESS}
SELECT topic, country, matched_keyword, api_timestamp, count(*) FILTER (behind IS NULL OR behind < 0) AS comment_count,
    count(*) FILTER (behind >= 0) AS late_count, count(*) AS repaired_count
FROM labelled JOIN judged USING (msg_offset) GROUP BY ALL
"""
