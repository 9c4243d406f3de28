"""Format chosen/rejected conversation pairs for preference training, using only native Spark expressions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_ROW = 1024
SIDES = ("chosen", "rejected")

_SPANS_TYPE = "array<struct<start: int, end: int>>"


class ChatTemplate(NamedTuple):
    """Delimiters placed before the role, after the role, after the text, and between turns. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def header(self, message: Column) -> Column:
        return F.concat(F.lit(self.opening), message["role"], F.lit(self.after_role))

    def body(self, message: Column) -> Column:
        return F.concat(message["text"], F.lit(self.closing))

    def render(self, messages: Column) -> Column:
        turns = F.transform(
            messages,
            lambda message: F.concat(
                self.header(message), self.body(message), F.lit(self.separator)
            ),
        )
        return F.array_join(turns, "")

    def loss_spans(self, messages: Column) -> Column:
        """Return the spans of the ``trained_role`` message bodies in the rendered text, as code point offsets."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["length"] + F.length(self.header(message))
            end = start + F.length(self.body(message))
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(message["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        return F.aggregate(messages, initial, accumulate_spans)["spans"]


def _prepare_messages(
    conversations: DataFrame, side: str, turns_per_row: int
) -> DataFrame:
    return conversations.select(
        # Wrap the id in a struct to make the join key null-safe: null struct fields compare as equal.
        F.struct("conv_id").alias("pair"),
        F.lit(side).alias("side"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("part", F.expr(f"turn div {turns_per_row}"))


def _collect_for_side(side: str, value: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(F.col("side") == side, value)))


def _find_divergence_points(messages: DataFrame, trained_role: str) -> DataFrame:
    """Return each pair's first differing turn and status, one row per part. Texts are hashed before the shuffle."""
    digest = F.struct("role", F.sha2("text", 256))
    is_reply = F.col("role") == trained_role
    turns = messages.groupBy("pair", "part", "turn").agg(
        (
            _collect_for_side("chosen", digest) != _collect_for_side("rejected", digest)
        ).alias("differs"),
        *(
            F.bool_or(is_reply & (F.col("side") == side)).alias(f"{side}_replies")
            for side in SIDES
        ),
    )
    parts = turns.groupBy("pair", "part").agg(
        F.min("turn").alias("first_turn"),
        F.min(F.when(F.col("differs"), F.col("turn"))).alias("fork_turn"),
        *(
            F.max(F.when(F.col(f"{side}_replies"), F.col("turn"))).alias(
                f"{side}_last_reply"
            )
            for side in SIDES
        ),
    )
    divergence_turn = F.min("fork_turn")
    status = (
        F.when(divergence_turn.isNull(), "identical")
        .when(divergence_turn == F.min("first_turn"), "no_prompt")
        .when(
            (F.max("chosen_last_reply") >= divergence_turn)
            & (F.max("rejected_last_reply") >= divergence_turn),
            "ok",
        )
        .otherwise("no_reply")
    )
    pairs = parts.groupBy("pair").agg(
        status.alias("status"), divergence_turn.alias("fork_turn")
    )
    return parts.select("pair", "part").join(pairs, "pair")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each pair's common prefix as the ``prompt``, and each side's remaining turns as its completion.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text`` columns and are aligned on the first two. The
    prompt ends before ``fork_turn``, the first turn that differs or is missing from one side. ``chosen_mask`` and
    ``rejected_mask`` list the completion spans that contribute to the loss: replies and their closing delimiters.

    No pair is dropped. Each gets a ``status`` of ``identical``, ``no_prompt`` (no common prefix, e.g. when one
    side is missing), ``no_reply`` (a completion has nothing to train on) or ``ok``.

    A pair produces one row with ``part`` 0, unless its turn numbers reach ``turns_per_row``. Longer pairs are
    split into parts that can be concatenated in order, so no task has to hold an unbounded conversation in memory.

    Null texts default to empty, null roles to ``unknown`` and null turns to 0. Null ids form one conversation.
    Rows are deduplicated, and distinct messages with the same turn number are ordered by role and text.
    """
    messages = _prepare_messages(chosen, "chosen", turns_per_row).union(
        _prepare_messages(rejected, "rejected", turns_per_row)
    )
    message = F.struct("turn", "role", "text")
    parts = messages.groupBy("pair", "part").agg(
        *(_collect_for_side(side, message).alias(side) for side in SIDES)
    )

    def is_prompt_turn(turn: Column) -> Column:
        return F.coalesce(turn["turn"] < F.col("fork_turn"), F.lit(True))

    completions = {
        side: F.filter(side, lambda turn: ~is_prompt_turn(turn)) for side in SIDES
    }
    return parts.join(
        _find_divergence_points(messages, template.trained_role), ["pair", "part"]
    ).select(
        "pair.conv_id",
        "part",
        "status",
        "fork_turn",
        template.render(F.filter("chosen", is_prompt_turn)).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.loss_spans(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
    )
