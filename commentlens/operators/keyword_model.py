"""Generate topic keywords by calling a language model from the executors."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROMPT = "Topic: %s\nList the topic and %d related keywords, in lower case, separated by commas. Write nothing else."
# Matches an apology or refusal sentence returned instead of a keyword list.
REFUSAL_PATTERN = r"(?is)\b(sorry|apologi[sz]e|unable|cannot|can['’]t|won['’]t|will not|as an AI)\b.*[.!?]\s*\z"


def generate_keywords(
    topics: DataFrame,
    model: Callable[[str], str],
    count: int,
    connections: int,
    max_attempts: int = 3,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Return each ``topic`` with the model's response as ``keywords_csv``, or with the last ``error``.

    ``model`` takes a prompt and returns the response; it must be picklable. At most ``connections`` calls run
    concurrently. Failed calls are retried with exponential backoff and never abort the other topics.
    """

    def call_with_retries(prompt: str) -> tuple[str | None, str | None]:
        last_error = None
        for attempt in range(max_attempts):
            time.sleep(pause_seconds * (2**attempt - 1))
            try:
                return model(prompt), None
            except Exception as error:
                last_error = repr(error)
        return None, last_error

    model_udf = F.udf(
        call_with_retries, "keywords_csv string, error string", useArrow=True
    ).asNondeterministic()
    prompt = F.format_string(PROMPT, F.col("topic"), F.lit(count))
    return (
        topics.repartition(connections)
        .select("topic", model_udf(prompt).alias("answer"))
        .select("topic", "answer.*")
    )
