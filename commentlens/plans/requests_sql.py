"""DuckDB reference query for the dashboard metrics produced by the latest topic request."""

from commentlens.plans.reclassify_sql import REBUILT_TABLES
from commentlens.plans.shared_sql import CLASS_SUMS, SHARES, trim_sql


def _figures(panel: str, source: str, item_expr: str, **measures: str) -> str:
    values = ", ".join(f"{expr}::DOUBLE" for expr in measures.values())
    return f"""SELECT 'panel_{panel}' AS panel, topic, country, {item_expr} AS item, unnest({list(measures)}) AS measure,
    unnest([{values}]) AS value FROM {source}"""


def _panel_rows_sql(table: str) -> str:
    return f"""(SELECT {table}.* FROM {table} JOIN request ON {table}.topic IN (request.topic, 'other')
    AND epoch_us(requested_at) - epoch_us(api_timestamp) BETWEEN 1 AND 30 * 86400000000 - 1)"""


_FORMATTED_TIME = (
    "strftime(make_timestamp(epoch_us(api_timestamp)), '%Y-%m-%d %H:%M:%S')"
)

# The topic_files CTE shadows the table of dictionary versions with the request's dictionary.
REQUEST_TO_DASHBOARD = f"""
WITH request AS (
    FROM topic_requests WHERE {trim_sql("topic")} <> '' AND {trim_sql("keywords_csv")} <> ''
    ORDER BY requested_at DESC, request_id DESC LIMIT 1),
topic_files AS (
    SELECT 1 AS file_id, requested_at AS saved_at, '' AS topic_list,
        json_object(topic, string_split({trim_sql("keywords_csv")}, ','))::VARCHAR AS dictionary_json
    FROM request),
{REBUILT_TABLES},
series AS {_panel_rows_sql("final_sentiment")},
shares AS (SELECT topic, country, {SHARES} FROM (SELECT topic, country, {CLASS_SUMS} FROM series GROUP BY ALL)),
sizes AS (
    SELECT topic, country, try_cast(sum(total_positive) AS INT) AS liked, sum(total_negative) AS disliked
    FROM {_panel_rows_sql("final_summary")} GROUP BY ALL),
frequencies AS (
    SELECT topic, country, matched_keyword, sum(comment_count) AS total FROM {_panel_rows_sql("final_keywords")} GROUP BY ALL)
{_figures("keyword_frequency", "frequencies", "matched_keyword", frequency="total")}
UNION ALL {_figures("sentiment_share", "shares", "''", popularity="popularity", disliked="disliked", neutral="neutral")}
UNION ALL {_figures("positive_intensity", "sizes", "''", size="liked")}
UNION ALL {_figures("negative_intensity", "sizes", "''", size="disliked")}
UNION ALL {_figures("status_series", "series", _FORMATTED_TIME, positive="positive_count", negative="negative_count")}
UNION ALL {_figures("status_series", "series", _FORMATTED_TIME, neutral="neutral_count")}
UNION ALL {_figures("score_series", "series", _FORMATTED_TIME, avg_score="sentiment_score_avg")}
"""
