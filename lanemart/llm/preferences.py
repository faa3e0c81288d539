"""Preference pairs for training: one shared prompt, and two completions with loss masks.

Only built-in Spark expressions are used. The turn at which the chosen and rejected sides diverge is
found by comparing hashes, so the texts are shuffled only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as ``opening``, its role, ``separator``, its text and ``closing``.

    The loss mask covers the text and ``closing`` of messages from ``trained_role``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, messages: Column) -> Column:
        """Render the ``messages`` array as a single string."""
        rendered = transform(
            messages, lambda msg: concat(self._header(msg), self._body(msg))
        )
        return array_join(rendered, "")

    def loss_mask(self, messages: Column) -> Column:
        """Return the spans of rendered text to train on, in code points, with ``end`` exclusive."""

        def add_message(acc: Column, message: Column) -> Column:
            start = acc["length"] + length(self._header(message))
            end = start + length(self._body(message))
            span = struct(start.alias("start"), end.alias("end"))
            is_trained = message["role"] == self.trained_role
            spans = when(is_trained, array_append(acc["spans"], span))
            return struct(
                end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
            )

        empty_spans = array().cast("array<struct<start: long, end: long>>")
        initial = struct(
            lit(0).cast("long").alias("length"), empty_spans.alias("spans")
        )
        return aggregate(messages, initial, add_message, lambda acc: acc["spans"])

    def _header(self, message: Column) -> Column:
        return concat(lit(self.opening), message["role"], lit(self.separator))

    def _body(self, message: Column) -> Column:
        return concat(message["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Split each pair of conversations at the first turn in which they differ.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are paired by
    ``conv_id``, and turns are matched by number. The result has ``conv_id``, ``part``, the
    ``fork_turn``, the ``prompt`` of all earlier turns, the ``chosen`` and ``rejected``
    completions, and their loss spans in ``chosen_mask`` and ``rejected_mask``.

    Each row covers ``turns_per_part`` turn numbers, so a typical pair is one row, part 0. Longer
    pairs are split across rows and tasks; concatenate their parts in order to get the full texts.

    Identical conversations have a null ``fork_turn`` and empty completions. An unmatched one has an
    empty prompt. A null role becomes ``unknown`` and a null text becomes empty. Rows with a null
    ``conv_id`` or ``turn`` are dropped. Identical rows are deduplicated, and different messages
    with the same turn number are all kept, ordered by role and text.
    """
    messages = _prepare_messages(chosen, "chosen").unionByName(
        _prepare_messages(rejected, "rejected")
    )
    messages = messages.withColumn("part", floor(col("turn") / turns_per_part))
    message = struct("turn", "role", "text")
    parts = messages.groupBy("conv_id", "part").agg(
        *(_collect_side_values(side, message) for side in _SIDES)
    )
    parts = parts.join(_find_divergence_turns(messages), ["conv_id", "part"])

    def is_completion(msg: Column) -> Column:
        return coalesce(msg["turn"] >= col("fork_turn"), lit(False))

    completions = {side: F.filter(side, is_completion) for side in _SIDES}
    return parts.select(
        "conv_id",
        "part",
        "fork_turn",
        template.render(F.filter("chosen", lambda msg: ~is_completion(msg))).alias(
            "prompt"
        ),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _prepare_messages(turns: DataFrame, side: str) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull() & col("turn").isNotNull()).select(
        lit(side).alias("side"),
        "conv_id",
        col("turn").cast("long"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _collect_side_values(side: str, value: Column) -> Column:
    """Aggregate one side's distinct values into a sorted array."""
    return sort_array(collect_set(when(col("side") == side, value))).alias(side)


def _find_divergence_turns(messages: DataFrame) -> DataFrame:
    """Return, for each part, the first turn of the whole conversation where the sides differ."""
    digest = unhex(sha2(concat(sha2("role", 256), "text"), 256))
    differing_turn = when(col("chosen") != col("rejected"), col("turn"))
    turns = messages.groupBy("conv_id", "turn").agg(
        *(_collect_side_values(side, digest) for side in _SIDES)
    )
    divergence_turns = turns.groupBy("conv_id").agg(
        F.min(differing_turn).alias("fork_turn")
    )
    return (
        messages.select("conv_id", "part").distinct().join(divergence_turns, "conv_id")
    )
