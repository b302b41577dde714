"""Expand conversations into training examples, one per reply, with prior turns as context."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A conversation whose examples may exceed this many characters is split across tasks.
_CHARS_PER_CHUNK = 1 << 24
# Each chunk carries a copy of the transcript, which is not worth shuffling for fewer examples.
_MIN_EXAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``role_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by inserting a backslash after the first character of every marker
    or reserved string, and by doubling existing backslashes. This prevents text from injecting a
    fake turn and is always reversible.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(s) < 2 or "\\" in s for s in self._control_strings()):
            raise ValueError(
                "a control string needs two visible characters, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so its start would be unclear"
                )

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self._control_strings()
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.role_start) + 1))
            role, text = (
                F.split(content, re.escape(self.role_end), 2)[part] for part in (0, 1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(turns, parse_turn)

    def _control_strings(self) -> list[str]:
        markers = self.role_start, self.role_end, self.turn_end
        return [control.strip() for control in (*markers, *self.reserved)]


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trained_role`` turn, containing the conversation through that turn.

    Each example has the conversation key, its own ``n_turns``, the formatted ``text``, and a loss
    mask from ``loss_start`` to ``loss_end``. The mask is a zero-based, end-exclusive range of code
    points covering the escaped text of that reply only. With ``keep_unanswered``, a conversation
    that ends with another role also yields an example with all its turns and an empty mask, so no
    turns are dropped. ``is_last`` flags the longest example of each conversation.

    Null roles and texts are treated as empty. Turns are sorted by ``order`` (nulls last), with ties
    broken by role and then text. Duplicate rows count as separate turns, and rows with a null key
    are dropped. Other columns are ignored, and empty input yields no examples.

    The last example contains the whole conversation, which must therefore fit in one row. Total
    output grows quadratically with the number of turns, so examples from long conversations are
    repartitioned across tasks and flagged ``is_spread``. The rest stay partitioned by key.
    """
    rows = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("key"),
        F.col(order).alias("order"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    with_offsets = _with_turn_offsets(rows, template)
    is_reply = F.col("role") == trained_role
    loss_end = F.col("end") - len(template.turn_end)
    example_span = F.struct(
        "n_turns",
        "end",
        (loss_end - F.when(is_reply, F.length("body")).otherwise(0)).alias(
            "loss_start"
        ),
        loss_end.alias("loss_end"),
    )
    formatted_turn = F.struct(
        "n_turns", F.concat("head", "body", F.lit(template.turn_end)).alias("text")
    )
    conversations = with_offsets.groupBy("key").agg(
        F.array_join(F.sort_array(F.collect_list(formatted_turn))["text"], "").alias(
            "transcript"
        ),
        F.sort_array(
            F.collect_list(
                F.when(
                    is_reply | (F.col("is_last") & F.lit(keep_unanswered)), example_span
                )
            )
        ).alias("cuts"),
    )
    conversations = conversations.withColumn(
        "longest", F.array_max(F.col("cuts")["n_turns"])
    )
    examples = _rebalance_long_conversations(conversations).select(
        "*", F.inline("cuts")
    )
    return examples.select(
        F.col("key").alias(key),
        "n_turns",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == F.col("longest")).alias("is_last"),
        "is_spread",
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return template.unescape(F.substr("text", start + 1, end - start))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate(), key: str = "conv_id"
) -> DataFrame:
    """Reconstruct each conversation from its examples for validation against the source.

    ``n_turns`` and ``turns_sha256`` describe the turns parsed from the longest example, with each
    role and text followed by a newline. ``loss_chars`` and ``loss_sha256`` describe all text
    covered by the loss masks, in order. ``formatted_chars`` is the total length of all examples.
    """
    # Aggregate the two sets separately so examples still partitioned by key avoid a shuffle.
    rebalanced = examples.filter("is_spread")
    colocated = examples.filter("NOT is_spread")
    return _reconstruct_conversations(rebalanced, template, key).union(
        _reconstruct_conversations(colocated, template, key)
    )


def _reconstruct_conversations(
    examples: DataFrame, template: ChatTemplate, key: str
) -> DataFrame:
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    turns = F.when(F.col("is_last"), template.parse(F.col("text")))
    parsed = examples.withColumn("turns", turns).select(
        key,
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("loss_start", extract_loss_text(template).alias("text")).alias(
            "reply"
        ),
        F.length("text").alias("length"),
    )
    replies = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed.groupBy(key).agg(
        F.max("n_turns").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        F.sum("length").alias("formatted_chars"),
    )


def _with_turn_offsets(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's formatted ``head`` and ``body``, turn number, end offset and ``is_last``."""
    role = template.escape(F.col("role"))
    head = F.concat(F.lit(template.role_start), role, F.lit(template.role_end))
    turn_window = Window.partitionBy("key").orderBy(
        F.asc_nulls_last("order"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    length = F.length("head") + F.length("body") + len(template.turn_end)
    return rows.withColumns(
        {"head": head, "body": template.escape(F.col("text"))}
    ).withColumns(
        {
            "n_turns": F.row_number().over(turn_window).cast("long"),
            "end": F.sum(length).over(cumulative_window),
            "is_last": F.lead("key").over(turn_window).isNull(),
        }
    )


def _rebalance_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split long conversations into chunks with a bounded number of ``cuts`` and repartition them.

    Short conversations are not shuffled. The partition count is fixed because the size of the data
    before expansion is a poor estimate of the work.
    """
    examples_in_budget = (_CHARS_PER_CHUNK / F.length("transcript")).cast("int")
    chunk_size = F.greatest(examples_in_budget, F.lit(_MIN_EXAMPLES_PER_CHUNK))
    is_long = F.size("cuts") > chunk_size
    chunk_start = F.explode(F.sequence(F.lit(1), F.size("cuts"), chunk_size))
    chunks = conversations.filter(is_long).withColumn("first", chunk_start)
    chunks = chunks.withColumn("cuts", F.slice("cuts", F.col("first"), chunk_size))
    transcript_prefix = F.left("transcript", F.array_max(F.col("cuts")["end"]))
    chunks = chunks.withColumn("transcript", transcript_prefix)
    num_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = chunks.repartition(num_partitions, "key", "first").drop("first")
    short_conversations = conversations.filter(~is_long).withColumn(
        "is_spread", F.lit(False)
    )
    return repartitioned.withColumn("is_spread", F.lit(True)).union(short_conversations)
