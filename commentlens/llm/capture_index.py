"""A two-level index of web captures, modelled on the ZipNum indexes used by web archives.

Each capture is one line: a *key*, a space and a JSON object. The key starts with the URL's reversed host, so a
domain's captures are contiguous. Lines are sorted and compressed in blocks, and a sparse *directory* stores each
block's first key and byte range. A lookup binary-searches the directory, reads only the candidate blocks, and
binary-searches those.

Block size scales with the index, so there are at most ``MAX_BLOCKS`` blocks plus one per task, and key length is
capped. This bounds the size of the directory, which is broadcast to every executor.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.columns import null_to_empty
from commentlens.llm.members import ARROW_LOCATION, LOCATION, MemberReader, MemberWriter
from commentlens.session import estimate_task_count
from commentlens.sources.files import Files

LINES_PER_BLOCK = 3000
MAX_BLOCKS = 100_000
LINES_PER_TASK = 1_000_000
BLOCKS_PER_TASK = 100
MAX_KEY_LENGTH = 300
DIRECTORY = f"rank long, first_key string, location {LOCATION}"
# Capture groups: host, non-default port, and path with query string.
URL_PARTS = r"^(?:[^/?#]*://(?:[^/?#]*@)?([^/?#]*?)\.?(?::(?:80|443)|(:[0-9]+))?(?=[/?#]|\z))?/?([^#]*)"
# Upper bound for prefix scans: sorts after every valid UTF-8 byte.
AFTER_ALL = b"\xff"


def url_key(url: Column | str) -> Column:
    """Return a URL's sort key: ``https://Blog.Example.org:443/a?b#c`` becomes ``org,example,blog)/a?b``.

    Scheme, user info, default port and fragment are dropped, and spaces and control characters become ``%20``. Null
    and schemeless URLs get an empty host. Overlong keys are truncated and suffixed with a hash of the full key.
    """
    host, port, path = (
        F.regexp_extract(null_to_empty(url), URL_PARTS, group) for group in (1, 2, 3)
    )
    key = F.regexp_replace(
        F.concat(_reverse_host(host), F.lit(")"), port, F.lit("/"), path),
        r"[\x00-\x20]",
        "%20",
    )
    return F.when(F.length(key) <= MAX_KEY_LENGTH, key).otherwise(
        F.concat(key.substr(1, MAX_KEY_LENGTH), F.md5(key))
    )


def url_prefixes(url: Column | str) -> Column:
    """Return an array of the index line prefixes that match a single URL."""
    return F.array(F.concat(url_key(url), F.lit(" ")))


def domain_prefixes(domain: Column | str) -> Column:
    """Return an array of the index line prefixes that match a host and all its subdomains."""
    return F.array(
        *(
            F.concat(_reverse_host(null_to_empty(domain)), F.lit(delimiter))
            for delimiter in "),"
        )
    )


def write_index(captures: DataFrame, folder: str) -> None:
    """Index a materialized table by ``url``. Sorts on the full line, so one URL's captures can span partitions."""
    spark = captures.sparkSession
    count = captures.count()
    lines = captures.select(
        F.concat_ws(" ", url_key("url"), F.to_json(F.struct("*"))).alias("line")
    )
    ordered = lines.repartitionByRange(
        estimate_task_count(spark, count, LINES_PER_TASK), "line"
    ).sortWithinPartitions("line")
    ranked = ordered.withColumn("rank", F.monotonically_increasing_id())
    block_lines = max(LINES_PER_BLOCK, count // MAX_BLOCKS + 1)
    write_blocks = partial(
        _write_blocks,
        folder_uri=Files(spark).uri(f"{folder}/blocks"),
        block_lines=block_lines,
    )
    ranked.mapInArrow(write_blocks, DIRECTORY).write.parquet(f"{folder}/directory")


def search_index(
    queries: DataFrame, prefixes: Column, folder: str, schema: str
) -> DataFrame:
    """Return the indexed rows that match a query prefix, parsed with ``schema``, once per distinct matching prefix."""
    spark = queries.sparkSession
    blocks = sorted(
        spark.read.schema(DIRECTORY).parquet(f"{folder}/directory").collect()
    )
    first_keys = spark.sparkContext.broadcast(
        [f"{block.first_key} ".encode() for block in blocks]
    )
    locations = spark.sparkContext.broadcast(
        [tuple(block.location) for block in blocks]
    )

    distinct_prefixes = queries.select(
        F.explode(prefixes.cast("array<binary>")).alias("prefix")
    ).distinct()
    lookups = distinct_prefixes.mapInArrow(
        partial(_find_blocks, first_keys=first_keys), "block long, prefix binary"
    )
    by_block = lookups.repartition(
        estimate_task_count(spark, len(blocks), BLOCKS_PER_TASK), "block"
    )
    read_blocks = partial(
        _find_lines,
        folder_uri=Files(spark).uri(f"{folder}/blocks"),
        locations=locations,
    )
    matches = by_block.sortWithinPartitions("block").mapInArrow(
        read_blocks, "json string"
    )
    return matches.select(F.inline(F.array(F.from_json("json", schema))))


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder_uri: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["rank"].to_pylist(), batch["line"].to_pylist())
    )
    with MemberWriter(folder_uri, ".cdxj.gz") as writer:
        for block in batched(rows, block_lines):
            location = writer.append("".join(f"{line}\n" for _, line in block).encode())
            rank, first_line = block[0]
            entry = [
                [rank],
                [first_line.partition(" ")[0]],
                pa.array([location], ARROW_LOCATION),
            ]
            yield pa.record_batch(entry, ["rank", "first_key", "location"])


def _find_blocks(
    batches: Iterator[pa.RecordBatch], first_keys: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each prefix's candidate blocks. Matches can begin one block before the first that starts with it."""
    keys = first_keys.value
    for batch in batches:
        lookups = [
            (block, prefix)
            for prefix in batch["prefix"].to_pylist()
            for block in range(
                max(bisect_left(keys, prefix) - 1, 0),
                bisect_left(keys, prefix + AFTER_ALL),
            )
        ]
        if lookups:
            yield pa.record_batch(list(zip(*lookups)), ["block", "prefix"])


def _find_lines(
    batches: Iterator[pa.RecordBatch], folder_uri: str, locations: Broadcast
) -> Iterator[pa.RecordBatch]:
    lookups = (
        lookup
        for batch in batches
        for lookup in zip(batch["block"].to_pylist(), batch["prefix"].to_pylist())
    )
    with MemberReader(folder_uri) as reader:
        for block, block_lookups in groupby(lookups, itemgetter(0)):
            lines = reader.read(*locations.value[block]).splitlines()
            matches = [
                line.partition(b" ")[2]
                for _, prefix in block_lookups
                for line in lines[
                    bisect_left(lines, prefix) : bisect_left(lines, prefix + AFTER_ALL)
                ]
            ]
            yield pa.record_batch({"json": pa.array(matches, pa.string())})
