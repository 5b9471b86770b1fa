"""Hash-based surrogate keys, which stay deterministic across task retries and batch replays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_uuid(*key_columns: Column | str) -> Column:
    """Hash a record's composite key into a UUID with the name-based (version 3) layout."""
    return F.regexp_replace(
        F.md5(F.concat_ws("|", *key_columns)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-3$3-8$4-$5",
    )


def message_uuid() -> Column:
    """Return the UUID of the record written for a decoded message."""
    return record_uuid(F.lit("message"), "msg_offset", "id")


def stable_comment_id(comment_id: Column | str, permalink: Column | str) -> Column:
    """Return the SHA-256 of a comment's id and permalink, which is the same for every record of that comment."""
    return F.sha2(F.concat_ws("|", comment_id, permalink), 256)
