"""Format conversations as training text with a loss mask, using a declarative chat template.

A finite-state machine over the roles validates turn order. Long conversations are split into *parts* so that no
task has to hold an unbounded one. Each part computes its end state for every possible start state, and only these
small transition tables are shuffled and composed. Everything is implemented with native Spark expressions.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.columns import null_to_empty
from commentlens.operators.frames import union_all
from commentlens.operators.joins import join_skewed
from commentlens.scratch import materialize

START, REJECTED = "start", "rejected"
LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles to train on, and the allowed turn order. Defaults to ChatML.

    A turn is ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``. To prevent turn injection,
    control strings and ``escape`` itself are replaced in roles and text with the escape character plus a digit.
    ``transitions`` lists (state, role, next state), with initial state ``start``; other transitions are rejected.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    transitions: tuple[tuple[str, str, str], ...] = (
        (START, "system", "instructed"),
        (START, "user", "asked"),
        ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        tokens = self.role_controls
        if (
            len(self.escape) != 1
            or not all(tokens)
            or any(token[0].isdigit() for token in tokens)
        ):
            raise ValueError(
                "the escape must be one character, and no control string empty or led by a digit"
            )
        if any(token.startswith(other) for token, other in permutations(tokens, 2)):
            raise ValueError("no control string may begin with another")
        if (
            any(token[0] in other[1:] for token in tokens for other in tokens)
            or self.turn_start[0] in self.separator
        ):
            raise ValueError(
                "a control string's first character must not stand inside one, or in the separator"
            )
        if len({(state, role) for state, role, _ in self.transitions}) < len(
            self.transitions
        ):
            raise ValueError("a state can have only one transition for a role")

    @property
    def text_controls(self) -> tuple[str, ...]:
        """Control strings to escape in a turn's text."""
        return self.escape, self.turn_start, self.turn_end

    @property
    def role_controls(self) -> tuple[str, ...]:
        """Control strings to escape in a role."""
        return *self.text_controls, self.role_end

    @property
    def states(self) -> list[str]:
        """All state names. A state's ID is its index in this list."""
        names = (
            state
            for source, _, target in self.transitions
            for state in (source, target)
        )
        return list(dict.fromkeys([START, REJECTED, *names]))


CHATML = ChatTemplate()


def format_parts(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    Parts are zero-indexed, and all but a conversation's last have ``turns_per_part`` turns, regardless of turn
    numbering. ``segments`` holds the part's output in order, as structs of ``text`` and ``loss``. The other columns
    describe the whole conversation: ``n_parts``, ``valid_turns`` (the number of turns before the first rejected one)
    and ``status`` (``complete``, ``unfinished`` or ``invalid``). All conversations are formatted; filter on status
    to exclude some.

    Null roles and text are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ID form a single conversation. Text is never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    cleaned = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    by_part = _with_part(cleaned, turns_per_part).groupBy(
        F.struct("conversation.conv_id", "part").alias("key")
    )
    validation = _validate_turn_order(
        by_part.agg(_collect_sorted("turn", "role")["role"].alias("roles")), template
    )
    parts = by_part.agg(_collect_sorted("turn", "role", "text").alias("turns")).join(
        validation, "key"
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: _build_segments(turn, template))
    )
    return parts.select(
        "key.*", "n_parts", "valid_turns", "status", segments.alias("segments")
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation. All its ``segments`` and its full ``text`` must fit in that row.

    Only multi-part conversations are shuffled.
    """
    group_cols = ["conv_id", "valid_turns", "status"]
    all_segments = F.flatten(_collect_sorted("part", "segments")["segments"]).alias(
        "segments"
    )
    merged = parts.filter("n_parts > 1").groupBy(*group_cols).agg(all_segments)
    conversations = (
        parts.filter("n_parts = 1").select(*group_cols, "segments").unionByName(merged)
    )
    return conversations.withColumn("text", full_text("segments"))


def round_trip(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format and re-parse all conversations, returning counts and checksums to validate against the source.

    ``turns_sha256`` hashes every parsed role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover all unescaped text that contributes to the loss.
    """
    parsed = join_parts(format_parts(turns, template)).withColumns(
        {
            "turns": parse_turns("text", template),
            "learned": unescape_text(learned_text("segments"), template),
        }
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def parse_turns(text: Column | str, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into turns, as structs of the original ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        fields = F.split(
            F.substring_index(raw_turn, template.turn_end, 1),
            re.escape(template.role_end),
            2,
        )
        return F.struct(
            unescape_text(fields[0], template).alias("role"),
            unescape_text(fields[1], template).alias("text"),
        )

    return F.transform(
        F.filter(F.split(text, re.escape(template.turn_start)), lambda _, i: i > 0),
        parse_turn,
    )


def full_text(segments: str) -> Column:
    """Concatenate the text of all segments, in order."""
    return F.array_join(F.col(segments)["text"], "")


def learned_text(segments: Column | str) -> Column:
    """Concatenate the segments that contribute to the loss, in order and without unescaping."""
    return F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")


def unescape_text(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Restore an escaped role or text to its original value."""
    for digit, control in reversed(list(enumerate(template.role_controls))):
        text = F.replace(text, F.lit(f"{template.escape}{digit}"), F.lit(control))
    return text


def _escape_text(text: Column, controls: tuple[str, ...], escape: str) -> Column:
    for digit, control in enumerate(controls):
        text = F.replace(text, F.lit(control), F.lit(f"{escape}{digit}"))
    return text


def _with_part(turns: DataFrame, limit: int) -> DataFrame:
    """Add each turn's ``part`` index. Only conversations with more than ``limit`` turns need to be sorted."""
    lengths = materialize(
        turns.groupBy("conversation").count().filter(F.col("count") > limit),
        "long-conversations",
    )
    with_default_part = turns.withColumn("part", F.lit(0).cast("long"))
    if lengths.isEmpty():
        return with_default_part
    joined = join_skewed(
        with_default_part, lengths, "conversation", frequency="count", how="left"
    )
    long_turns = _with_position(joined.filter(F.isnotnull("count")))
    return union_all(
        [
            joined.filter(F.isnull("count")),
            long_turns.withColumn("part", F.expr(f"position div {limit}")),
        ]
    )


def _with_position(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, which can span many partitions, even with duplicate rows.

    The sorted turns are numbered within each partition, then offset by the counts in earlier partitions. Both
    generated IDs are materialized immediately because they are nondeterministic and could change on task retry.
    """
    with_ids = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id()), "long-turns"
    )
    sorted_turns = with_ids.orderBy("conversation", "turn", "role", "text", "copy")
    id_cols = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_turns.withColumns(id_cols), "numbered-turns")
    turns_before = F.sum(F.count("*")).over(
        Window.partitionBy("conversation").orderBy("task")
    ) - F.count("*")
    offsets = numbered.groupBy("conversation", "task").agg(
        (turns_before - F.min("number")).alias("shift")
    )
    return numbered.join(offsets, ["conversation", "task"]).withColumn(
        "position", F.col("number") + F.col("shift")
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    is_trainable = turn["role"].isin(list(template.learned_roles))
    role = _escape_text(turn["role"], template.role_controls, template.escape)
    segments = [
        (
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
            F.lit(False),
        ),
        (
            _escape_text(turn["text"], template.text_controls, template.escape),
            is_trainable,
        ),
        (F.lit(template.turn_end), is_trainable & F.lit(template.learn_turn_end)),
        (F.lit(template.separator), F.lit(False)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _validate_turn_order(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine over each conversation and return its validation result once per part."""
    state_id = template.states.index

    def make_acc(state: Column, accepted: Column) -> Column:
        return F.struct(state.alias("state"), accepted.cast("long").alias("accepted"))

    def apply_turn(acc: Column, role: Column) -> Column:
        cases = [
            F.when(
                (acc["state"] == state_id(state)) & (role == expected_role),
                state_id(next_state),
            )
            for state, expected_role, next_state in template.transitions
        ]
        new_state = F.coalesce(*cases, F.lit(state_id(REJECTED)))
        return make_acc(
            new_state, acc["accepted"] + (new_state != state_id(REJECTED)).cast("int")
        )

    def apply_part(acc: Column, exits: Column) -> Column:
        part_result = exits[acc["state"]]
        return make_acc(part_result["state"], acc["accepted"] + part_result["accepted"])

    states = F.sequence(F.lit(0), F.lit(len(template.states) - 1))
    exits = F.transform(
        states,
        lambda state: F.aggregate("roles", make_acc(state, F.lit(0)), apply_turn),
    )
    chains = (
        parts.withColumn("exits", exits)
        .groupBy("key.conv_id")
        .agg(_collect_sorted("key", "exits").alias("chain"))
    )
    final = chains.withColumn(
        "end",
        F.aggregate(
            "chain.exits", make_acc(F.lit(state_id(START)), F.lit(0)), apply_part
        ),
    )
    status = (
        F.when(F.col("end.state") == state_id(REJECTED), "invalid")
        .when(
            F.col("end.state").isin(
                [state_id(state) for state in template.final_states]
            ),
            "complete",
        )
        .otherwise("unfinished")
    )
    results = final.select(
        F.col("chain.key").alias("keys"),
        F.size("chain").alias("n_parts"),
        F.col("end.accepted").alias("valid_turns"),
        status.alias("status"),
    )
    return results.withColumn("key", F.explode("keys")).drop("keys")


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))
