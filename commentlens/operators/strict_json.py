"""Strict JSON parsing that accepts exactly one complete, standard JSON value matching the schema."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.operators.frames import with_column_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}
# Randomly generated so that input data cannot spoof it.
END_SENTINEL = secrets.randbits(63)
# Captures the text before the next number outside a string (group 1) and the number itself (group 2).
NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)([0-9.eE+-]++)'


def with_parsed_json(
    df: DataFrame, output_column: str, json_text: Column, schema: str
) -> DataFrame:
    """Add the parsed JSON value, or null if the input is truncated, mismatches the schema or has trailing content.

    ``from_json`` stops reading after the first value, so the input is wrapped in an array followed by a sentinel
    field. The parser only reaches the sentinel if the input is complete, and the array size reveals extra values.
    """
    wrapped = F.concat(
        F.lit('{"items":['), json_text, F.lit(f'],"seal":{END_SENTINEL}}}')
    )
    parsed = F.from_json(
        wrapped, f"items array<{schema}>, seal bigint, bad string", STRICT_JSON_OPTIONS
    )
    single_value_sql = f"IF(_json.bad IS NULL AND _json.seal = {END_SENTINEL} AND size(_json.items) = 1, get(_json.items, 0), NULL)"
    return (
        with_column_once(df, "_json", parsed)
        .withColumn(output_column, F.expr(single_value_sql))
        .drop("_json")
    )


def restore_number_literals(
    df: DataFrame, json_text: Column, fields: Sequence[str]
) -> DataFrame:
    """Restore the original number literals in ``fields``, string columns parsed from the valid object ``json_text``.

    Spark's parser turns ``1e3`` into ``1000.0`` and rounds long decimals. The rare records with a number, array or
    object in one of these fields are therefore reparsed, with each number wrapped in a sentinel-tagged string.
    """
    needs_reparse = json_text.rlike(rf'"(?:{"|".join(fields)})"\s*:\s*[-0-9\[{{]')
    tagged_json = F.when(
        needs_reparse,
        F.regexp_replace(json_text, NEXT_NUMBER_PATTERN, f'$1"{END_SENTINEL}<$2>"'),
    )
    parsed = with_column_once(
        df,
        "_sealed",
        F.from_json(tagged_json, ", ".join(f"{name} string" for name in fields)),
    )
    restored = {
        name: F.regexp_replace(f"_sealed.{name}", f'"?{END_SENTINEL}<([^>]*)>"?', "$1")
        for name in fields
    }
    return parsed.withColumns(
        {name: F.coalesce(restored[name], name) for name in fields}
    ).drop("_sealed")
