"""Synthetic edge-case data: nulls, ties, duplicates, malformed JSON and skewed keys."""

import random

from tests.support.tables import DICTIONARY, TableFolder, at, message, sighting, stored

WORDS = [
    *"good GOOD Good! bad BAD (bad) fine blasé BLASÉ first-rate unweighted very VERY hardly not isn't but BUT,".split(),
    *"bus bus, night tram train. ticket derby the a of it's 42 _x_ 東京 мир ... !!! 🙂 é".split(),
    "night bus,",
    "é",
]
SEPARATORS = [" ", " ", " ", ", ", "  ", "\t", "\r\n", "\x0b", "\xa0"]
PHRASES = [
    *"bus Bus tram train ticket derby rain snow école 東京 5g".split(),
    *[" night bus ", "late night\tbus", "busy", "", " ", "\ntrain", "rain"],
]
COMMUNITIES = [
    "Ostrevia",
    "Ostrevia",
    "ostrevia",
    "AskOstrevia",
    " Ostrevia",
    "Velmira",
    "elsewhere",
]
COUNTRIES = ["Ostrevia", "Ostrevia", "São Velmira", "Unknown"]
TOPICS = [
    *"Transit Transit transit Transit,Transit Transit,Rain Transit, Rain other".split(),
    "Buses, trams",
]
SCORES = [None, 0.0, 0.05, -0.05, 0.0499, -0.0499, 0.7, -0.7, 1.0]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"42",
    b'{"id": "cut',
    b"\xff\xfe",
    b"{} {}",
    b"{'id': 'x'}",
    b"{}",
]
EDGE_CASE_FIELDS = [
    *[{}] * 12,
    {"id": ""},
    {"id": 7},
    {"subreddit": None},
    {"timestamp": "1731000000"},
    {"timestamp": 1731000000000},
    {"upvotes": 2.0, "downvotes": 2**31, "over_18": "no"},
    {"upvotes": "3", "over_18": True, "flair": {"id": "f"}},
]
MAX_INT = 2**31 - 1


def populate_edge_case_rows(tables: TableFolder, seed: int = 1) -> None:
    """Populate the input tables with edge-case rows, with about a third of the comments sharing one hot ID."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text(word_limit: int = 14) -> str | None:
        text = "".join(
            choice(WORDS) + choice(SEPARATORS) for _ in range(rng.randrange(word_limit))
        )
        return choice([None, "", " "]) if rng.random() < 0.1 else text

    def random_comment_id() -> str:
        return "hot" if rng.random() < 1 / 3 else f"c{rng.randrange(250)}"

    def random_time_bucket() -> int:
        return choice([-9, -8, -7, -3, 8, 9, 14, 15, 16, 21]) * 86400 + 128 * choice(
            [0, 0, 1, 2, 674]
        )

    def random_keywords() -> str | None:
        start = rng.randrange(30)
        chain = [
            f"link{i}" for i in range(start, start + choice([0, 2, 2, 2, 2, 2, 2, 40]))
        ]
        return (
            choice([None, ""])
            if rng.random() < 0.1
            else ",".join(rng.choices(PHRASES, k=rng.randrange(4)) + chain)
        )

    def random_votes() -> int | None:
        return choice([None, -3, 0, 5, MAX_INT])

    def random_permalink() -> str | None:
        return choice(
            [
                None,
                "/r/a/comments/t1/x/",
                "/r/b/comments/T1/",
                "/r/a/comments/t2",
                "/r//comments/t3/",
            ]
        )

    def random_author() -> str | None:
        return choice([None, "deleted", "", "ann", "Ann", "bo"])

    def build_write_log_row(write_id: int) -> dict:
        count_columns = [
            "positive_count",
            "negative_count",
            "neutral_count",
            "total_positive",
            "total_negative",
        ]
        count_columns += ["total_neutral", "comment_count"]
        return {
            column: choice([0, 0, 0, 1, 1, 1, 4, MAX_INT]) for column in count_columns
        } | {
            "write_id": write_id,
            "country": choice(COUNTRIES),
            "topic": choice(TOPICS),
            "matched_keyword": choice(["bus", "bus,bus", "unknown"]),
            "api_timestamp": at(random_time_bucket()),
            "ingest_timestamp": at(choice([0, 1])),
            "sentiment_score_avg": choice(SCORES),
        }

    def build_fetched_comment(fetch_id: int) -> dict:
        return sighting(
            fetch_id, random_text(), random_time_bucket() + choice([0, 63, 64, 65])
        ) | {
            "id": random_comment_id(),
            "author": random_author(),
            "subreddit": choice([*COMMUNITIES, None]),
            "ups": random_votes(),
            "permalink": random_permalink(),
            "feed": choice(["backfill", "live"]),
            "run_started_at": at(random_time_bucket()),
            "fetched_at": at(choice([0, 1])),
        }

    def build_message(offset: int) -> tuple:
        fields = {"id": random_comment_id(), "subreddit": choice(COMMUNITIES)} | choice(
            EDGE_CASE_FIELDS
        )
        row = message(
            offset,
            random_text(),
            random_time_bucket() + choice([0, 64, 64.5]),
            received=offset // 4 * 3600 - 86400,
            **fields,
        )
        return (*row[:2], choice(MALFORMED_PAYLOADS)) if rng.random() < 0.1 else row

    def build_stored_comment(index: int) -> dict:
        return stored(index, random_keywords(), choice(SCORES)) | {
            "id": random_comment_id(),
            "author": random_author(),
            "body": random_text(),
            "subreddit": choice(COMMUNITIES),
            "upvotes": random_votes(),
            "downvotes": random_votes(),
            "permalink": random_permalink(),
            "api_timestamp": at(random_time_bucket()),
            "ingest_timestamp": at(choice([0, 3600])),
            "country": choice(COUNTRIES),
        }

    def build_topic_request(request_id: int) -> tuple:
        topic = choice(
            [
                None,
                " ",
                "Bus",
                " bus\n",
                "rain",
                'a "b", c\\',
                "link7",
                "ÉCOLE",
                "nowhere",
            ]
        )
        return (
            request_id,
            at(choice([0, 1])),
            topic,
            choice([random_keywords(), random_keywords(), " , "]),
        )

    comments = [build_stored_comment(i) for i in range(400)]
    tables.add("stored_comments", comments)
    tables.add("stored_comments", comments[:40] + comments[:1] * 200)
    tables.add(
        "fetched_comments", [build_fetched_comment(fetch_id) for fetch_id in range(300)]
    )
    tables.add("comment_messages", [build_message(offset) for offset in range(300)])
    tables.add(
        "topic_requests", [build_topic_request(request_id) for request_id in range(40)]
    )
    tables.add(
        "documents", [(doc_id, random_text(word_limit=400)) for doc_id in range(30)]
    )
    for log_table in (
        "country_sentiment_writes",
        "country_summary_writes",
        "keyword_summary_writes",
    ):
        tables.add(
            log_table, [build_write_log_row(write_id) for write_id in range(600)]
        )

    dictionary_versions = [
        {"Rain": ["rain", "snow"]},
        {"Rain": ["bus"], "Transit": ["train"]},
        '{"Rain": ["cut off"',
        {"other": ["bus"]},
        {"Empty": [], "Rain": ["rain", "derby"]},
        '{"Twice": ["bus"], "Twice": ["tram"]}',
        {"Rain": ["snow", "école"]},
        DICTIONARY | {"Buses, trams": ["late night"]},
        {"Numbers": ["bus", 5]},
        None,
    ]
    for file_id, content in enumerate(dictionary_versions, start=1):
        tables.add_dictionary(content, file_id, at(file_id // 2 * 7 * 3600))
