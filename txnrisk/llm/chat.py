"""Format conversations for fine-tuning from a declarative template, using built-in Spark SQL.

A finite-state machine over roles validates the turn order, and each turn is rendered as text
segments with a loss mask.

A typical conversation is aggregated in one shuffle and run through the state machine. A very long
one is split into *parts* with a fixed number of turns, regardless of how its turns are numbered.
Each part is evaluated from every start state, and the resulting small state maps are composed by
tree reduction. This bounds every group by the part size.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from txnrisk.llm.texts import sanitize_text
from txnrisk.operators.skew import skew_safe_join, with_window_aggregates, sum_of
from txnrisk.storage.workspace import Snapshot

_ESCAPE = "\\"
_INITIAL_STATE = 0
_REJECTED_STATE = -1
_MAX_LONG = 2**63 - 1
_TURN_FIELDS = ("number", "role", "text")
_ROLE_TRANSITIONS = {
    "opening": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn markers, allowed role order and loss masking.

    A turn is rendered as ``turn_start``, role, a newline, text, ``turn_end`` and a newline.
    ``turn_order`` maps each state and role to the next state; its first state is the initial one.
    In the text, backslashes are doubled and a backslash is inserted after the first character of
    any marker or ``reserved`` string. Roles are URL-encoded. As a result, content cannot be
    mistaken for a marker, and formatting is reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    turn_order: Mapping[str, Mapping[str, str]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("answered",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    train_out_of_order: bool = True

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if (
                len(token) < 2
                or first_chars & set(token[1:])
                or {_ESCAPE, "\n"} & set(token)
            ):
                raise ValueError(
                    f"{token!r} cannot be told apart from the text around it"
                )
        targets = {
            state
            for transitions in self.turn_order.values()
            for state in transitions.values()
        }
        if unknown := targets.union(self.final_states) - set(self.turn_order):
            raise ValueError(f"turn_order lacks the states {sorted(unknown)}")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in a turn's text."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return regexp_replace(text, "|".join([re.escape(_ESCAPE), *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's ``role`` and original ``text``."""

        def parse_turn(turn: Column) -> Column:
            fields = split(substring_index(turn, self.turn_end, 1), "\n", 2)
            role = url_decode(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        turns = array_remove(split(formatted, re.escape(self.turn_start)), "")
        return transform(turns, parse_turn)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as one row per conversation part.

    ``part`` is zero-based, and all but the last of a conversation's ``n_parts`` have ``part_turns``
    turns. ``segments`` holds the formatted output as structs of ``text`` and a ``loss`` flag.
    ``status`` applies to the whole conversation: ``complete``, ``unfinished`` if it ends in a
    non-final state, or ``out_of_order``. Conversations are never dropped based on status.

    Turns are sorted by number (nulls last), then role and text. Duplicate rows are kept as repeated
    turns, a null role or text is treated as an empty string, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no rows.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    normalized_df = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_LONG)).alias("number"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_counts_df = normalized_df.groupBy("conv_id").count()
    long_convs = Snapshot(
        turn_counts_df.filter(col("count") > part_turns), longest=F.max("count")
    )
    if long_convs.count:
        short_df, long_df = (
            skew_safe_join(
                normalized_df, long_convs.rows, ["conv_id"], how, long_convs.is_small
            )
            for how in ("anti", "semi")
        )
        chunked_df = _validate_chunked(
            long_df, template, part_turns, long_convs.measured["longest"]
        )
        parts_df = _validate_unchunked(short_df, template).unionByName(chunked_df)
    else:
        long_convs.discard()
        parts_df = _validate_unchunked(normalized_df, template)

    final_state_ids = [
        list(template.turn_order).index(state) for state in template.final_states
    ]
    status = (
        when(col("end.state") == _REJECTED_STATE, "out_of_order")
        .when(col("end.state").isin(final_state_ids), "complete")
        .otherwise("unfinished")
    )
    num_accepted = col("end.accepted") - col("part") * part_turns
    segments = transform(
        "turns",
        lambda turn, index: _build_segments(turn, index < num_accepted, template),
    )
    return parts_df.select(
        "conv_id",
        "part",
        "n_parts",
        status.alias("status"),
        flatten(segments).alias("segments"),
    )


def _validate_unchunked(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one part per conversation, with its ``turns`` and state machine result (``end``)."""
    conversations_df = df.groupBy("conv_id").agg(
        _collect_sorted(*_TURN_FIELDS).alias("turns")
    )
    result = _run_state_machine(col("turns.role"), lit(_INITIAL_STATE), template)
    part_columns = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    return conversations_df.withColumns({**part_columns, "end": result})


def _validate_chunked(
    df: DataFrame, template: ChatTemplate, part_turns: int, max_turns: int
) -> DataFrame:
    """Return parts of ``part_turns`` turns, each with its whole conversation's result (``end``)."""

    def collect_parts(*fields: str) -> DataFrame:
        turn_counts = _collect_sorted(struct(*fields).alias("turn"), "copies")
        repeated = transform(
            turn_counts, lambda x: array_repeat(x["turn"], x["copies"])
        )
        return chunked_df.groupBy("conv_id", "part").agg(
            flatten(repeated).alias("turns")
        )

    def build_state_map(run_from: Callable[[Column], Column]) -> Column:
        return transform(lit([*range(len(template.turn_order))]), run_from).alias(
            "state_map"
        )

    chunked_df = _chunk_turns(df, part_turns).rows
    state_maps_df = collect_parts("number", "role").select(
        "conv_id",
        "part",
        lit(1).alias("n_parts"),
        build_state_map(
            lambda state: _run_state_machine(col("turns.role"), state, template)
        ),
    )
    turns_per_map = part_turns
    while turns_per_map < max_turns:
        grouped_df = state_maps_df.groupBy(
            "conv_id", expr(f"part div {part_turns:d} AS part")
        ).agg(
            F.sum("n_parts").alias("n_parts"),
            _collect_sorted("part", "state_map").alias("maps"),
        )
        composed = build_state_map(
            lambda state: _apply_state_maps(col("maps.state_map"), state)
        )
        state_maps_df = grouped_df.select("conv_id", "part", "n_parts", composed)
        turns_per_map = turns_per_map * part_turns
    results = Snapshot(
        state_maps_df.select(
            "conv_id", "n_parts", col("state_map")[_INITIAL_STATE].alias("end")
        )
    )
    return skew_safe_join(
        collect_parts(*_TURN_FIELDS), results.rows, ["conv_id"], small=results.is_small
    )


def _chunk_turns(df: DataFrame, part_turns: int) -> Snapshot:
    """Return one row per distinct turn and ``part``, with its number of ``copies`` in that part."""
    distinct_df = (
        df.groupBy("conv_id", *_TURN_FIELDS).count().sort("conv_id", *_TURN_FIELDS)
    )
    # Use a numeric surrogate sort key so that the scan's range boundaries contain no text.
    indexed_df = distinct_df.withColumn("place", monotonically_increasing_id())
    with Snapshot(indexed_df, "conv_id") as snapshot:
        prefix_aggs = {"first": sum_of(col("count"))}
        max_rows = snapshot.most_per_key
        ranked_df = with_window_aggregates(
            snapshot.rows, ["conv_id"], ["place"], before=prefix_aggs, at_most=max_rows
        )
        part_expr = f"explode(sequence(first div {part_turns:d}, (first + count - 1) div {part_turns:d})) AS part"
        copies_expr = f"least(first + count, (part + 1) * {part_turns:d}) - greatest(first, part * {part_turns:d})"
        exploded_df = ranked_df.selectExpr("*", part_expr)
        return Snapshot(
            exploded_df.selectExpr(
                "conv_id", "part", *_TURN_FIELDS, f"int({copies_expr}) AS copies"
            )
        )


def _collect_sorted(*fields: str | Column) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _progress(state: Column, num_accepted: Column) -> Column:
    """Build a struct of the current ``state`` and the number of turns ``accepted`` so far."""
    return struct(state.alias("state"), num_accepted.cast("long").alias("accepted"))


def _run_state_machine(
    roles: Column, start_state: Column, template: ChatTemplate
) -> Column:
    """Run the state machine over an array of roles and return the final progress struct."""
    state_ids = {state: index for index, state in enumerate(template.turn_order)}

    def step(acc: Column, next_role: Column) -> Column:
        transitions = [
            when(
                (acc["state"] == state_ids[state]) & (next_role == role),
                state_ids[target],
            )
            for state, targets in template.turn_order.items()
            for role, target in targets.items()
        ]
        state = coalesce(*transitions, lit(_REJECTED_STATE))
        return _progress(
            state, acc["accepted"] + (state != _REJECTED_STATE).cast("int")
        )

    return aggregate(roles, _progress(start_state, lit(0)), step)


def _apply_state_maps(state_maps: Column, start_state: Column) -> Column:
    """Apply an array of state maps in order. Each maps every start state to a progress struct."""

    def apply_map(acc: Column, state_map: Column) -> Column:
        transition = get(state_map, acc["state"])
        updated = _progress(
            transition["state"], acc["accepted"] + transition["accepted"]
        )
        return when(acc["state"] == _REJECTED_STATE, acc).otherwise(updated)

    return aggregate(state_maps, _progress(start_state, lit(0)), apply_map)


def _build_segments(
    turn: Column, is_accepted: Column, template: ChatTemplate
) -> Column:
    include_in_loss = turn["role"].isin(*template.trained_roles) & (
        is_accepted | template.train_out_of_order
    )
    header = concat(lit(template.turn_start), url_encode(turn["role"]), lit("\n"))
    segments = [
        (header, lit(False)),
        (template.escape(turn["text"]), include_in_loss),
        (lit(template.turn_end), include_in_loss & template.train_on_turn_end),
        (lit("\n"), lit(False)),
    ]
    return array(
        *[struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]
    )
