"""Tests for reading and writing topic dictionary files. The language model is stubbed with synthetic responses."""

import json
from pathlib import Path

from commentlens.operators.keyword_model import generate_keywords
from commentlens.plans import dashboard, discovery, maintenance, topics
from commentlens.sources.dataset import Dataset
from commentlens.sources.topic_files import write_dictionary
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming import rollups
from tests.support.tables import at, message, stored


def read_exported_keywords(
    spark, output_dir: str, export_name: str
) -> dict[str, list[str]]:
    lines = spark.read.text(
        Warehouse(spark, output_dir).latest_edition(export_name)
    ).collect()
    return {
        topic: keywords
        for line in lines
        for topic, keywords in json.loads(line.value).items()
    }


def group_keywords_by_topic(df) -> dict[str, list[str]]:
    keywords_by_topic = {}
    for row in sorted(df.collect()):
        keywords_by_topic.setdefault(row.topic, []).append(row.keyword)
    return keywords_by_topic


def test_latest_valid_request_overwrites_topic_files(spark, tables, output_dir):
    tables.add(
        "topic_requests",
        [(1, at(), "An earlier and much longer topic", "with, many, more, keywords")],
    )
    topics.submit_topics(spark, tables.path, output_dir=output_dir)
    raw_topic = ' Café "au\\lait" '
    tables.add(
        "topic_requests",
        [(2, at(1), raw_topic, " a, B,,a\n"), (3, at(2), "Refused", " ")],
    )
    rows = sorted(
        topics.submit_topics(spark, tables.path, output_dir=output_dir).collect()
    )

    file = Path(output_dir, "dictionary.json")
    assert (
        json.loads(file.read_bytes())
        == json.loads(rows[1].dictionary_json)
        == {raw_topic: ["a", " B", "", "a"]}
    )
    assert (
        Path(output_dir, "topic_list.txt").read_text(encoding="utf-8")
        == f"{raw_topic.strip()},other"
    )
    assert (
        Dataset(spark, tables.path).active_dictionary(str(file)).first().first_topic
        == raw_topic
    )

    maintenance.create_word_lists(spark, output_dir)
    choices_df = dashboard.dashboard_variables(spark, output_dir).filter(
        "variable_name = 'topic'"
    )
    assert [row.choice for row in sorted(choices_df.collect())] == [
        raw_topic.strip(),
        "other",
    ]


def test_invalid_dictionaries_are_reported_with_validation_errors(
    spark, tables, output_dir
):
    expected_errors = {
        None: "not_an_object_of_arrays",
        '{"A": ["a"]} x': "not_an_object_of_arrays",
        '{"A": "a"}': "not_an_object_of_arrays",
        '[{"A": ["a"]}]': "not_an_object_of_arrays",
        "{}": "no_topics",
        '{"A": [], "A": ["a"]}': "repeated_topic",
        '{"A": null}': "keywords_not_text",
        '{"A": ["a", null]}': "keywords_not_text",
        '{"A": [["a"]]}': "keywords_not_text",
    }
    tables.add(
        "topic_files",
        [(file_id, at(), text, None) for file_id, text in enumerate(expected_errors)],
    )
    assert topics.load_topic_dictionaries(
        spark, tables.path, output_dir=output_dir
    ).isEmpty()
    report_rows = sorted(
        Warehouse(spark, output_dir).report("invalid_dictionaries").collect()
    )
    assert [row.problem for row in report_rows] == list(expected_errors.values())


def test_keywords_can_contain_quotes_and_backslashes(spark, tables):
    keywords = ["it's", 'say "bus"', "back\\slash", "${topic}", "') or ('"]
    tables.add_dictionary({"Odd": keywords})
    tables.add("stored_comments", [stored(1, ",".join([*keywords, "bus"]))])
    assert (
        topics.match_distinct_topics(spark, tables.path).first().matched_keywords
        == keywords
    )


def test_stream_matches_very_long_keyword(spark, tables):
    keyword = " ".join(["bus"] * 500)
    tables.add_dictionary({"Transit": [keyword]})
    tables.add("comment_messages", [message(1, keyword), message(2, time=128)])
    assert rollups.stream_topic_comment_summary(spark, tables.path).first()[:2] == (
        "Transit",
        keyword,
    )


def test_expanded_keywords_are_exported_in_rank_order(spark, awkward, output_dir):
    expanded = group_keywords_by_topic(
        discovery.expand_topic_keywords(spark, awkward, output_dir=output_dir)
    )
    assert (
        read_exported_keywords(spark, output_dir, "expanded_dictionaries") == expanded
        and len(expanded["bus"]) > 1
    )


def test_hot_topics_are_written_as_one_dictionary(spark, medium, output_dir):
    rows = discovery.discover_and_classify(
        spark, medium, output_dir=output_dir
    ).collect()
    dictionary = json.loads(Path(output_dir, "hot_topics.json").read_bytes())
    assert set(dictionary) == {row.topic for row in rows} and len(dictionary) == 5
    assert all(keywords[0] == topic.lower() for topic, keywords in dictionary.items())


def test_model_is_called_only_for_unanswered_topics(spark, tables, output_dir):
    def first_model(prompt: str) -> str:
        return (
            "Wet, storm,,cloud, wet,drop,mud,rain"
            if "rain" in prompt
            else "Sorry, I can't help with that."
        )

    def second_model(prompt: str) -> str:
        return "a,b,c,d,e,f"

    recorded = "bus,stop,fare,lane,route,depot"
    tables.add(
        "topic_requests",
        [
            (1, at(), "Bus", recorded),
            (2, at(), " RAIN", None),
            (3, at(), "Riddles", ""),
        ],
    )
    expected = {
        "bus": recorded.split(","),
        "rain": "rain wet storm cloud drop mud".split(),
        "riddles": ["riddles"],
    }
    df = discovery.language_model_keywords(
        spark, tables.path, model=first_model, output_dir=output_dir
    )
    assert (
        group_keywords_by_topic(df)
        == read_exported_keywords(spark, output_dir, "model_dictionaries")
        == expected
    )
    assert [row.topic for row in df.filter("NOT answered").collect()] == ["riddles"]

    df = discovery.language_model_keywords(
        spark, tables.path, model=second_model, output_dir=output_dir
    )
    assert group_keywords_by_topic(df) == expected | {"riddles": ["riddles", *"abcdef"]}


def test_failed_model_call_is_retried_without_affecting_other_topics(spark):
    seen_prompts = set()

    def flaky_model(prompt: str) -> str:
        if prompt not in seen_prompts or "hopeless" in prompt:
            seen_prompts.add(prompt)
            raise TimeoutError
        return "a,b"

    topics_df = spark.createDataFrame([("bus",), ("hopeless",)], "topic string")
    responses_df = generate_keywords(
        topics_df, flaky_model, count=2, connections=1, pause_seconds=0
    )
    assert sorted(responses_df.collect()) == [
        ("bus", "a,b", None),
        ("hopeless", None, "TimeoutError()"),
    ]


def test_write_dictionary_handles_many_topics(spark, tmp_path):
    df = spark.range(24_000).selectExpr(
        "string(id div 2) AS topic", "-id AS keyword_rank", "string(id) AS keyword"
    )
    write_dictionary(df, f"{tmp_path}/many.json")
    expected = {
        str(number): [str(2 * number + 1), str(2 * number)] for number in range(12_000)
    }
    assert json.loads((tmp_path / "many.json").read_text()) == expected
