"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. If a role or text contains one of
these three markers, it is escaped with a backslash after the ``<``; a marker that already has backslashes there
gets one more. Nothing else is modified, and message content cannot inject a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from starmart.llm.arrays import indexes, struct_of

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def expand_conversations(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = True,
    examples_per_task: int = 32,
) -> DataFrame:
    """Build a training example for every reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (zero-based), ``is_last``, the formatted ``text`` up to the end of the reply, and
    the loss mask as the span from ``loss_start`` to ``loss_end``, which covers only that reply's text. With
    ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an empty mask, so
    that no turn is dropped.

    Turns are ordered by ``turn``, nulls last, with ties broken by role, then text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` are dropped, and other columns are
    ignored. Empty input returns no rows. Nothing is truncated, so a whole conversation must fit in the ``text`` value
    of its last example. Output size is quadratic in conversation length, so long conversations are split across tasks.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn = struct_of(unnumbered=isnull("turn"), turn=col("turn"), role=role, text=text)
    sorted_turns = sort_array(collect_list(turn)).alias("turns")
    conversations = (
        turns.where(isnotnull("conv_id")).groupBy("conv_id").agg(sorted_turns)
    )

    def is_reply(index: Column) -> Column:
        return col("turns")[index]["role"] == target_role

    def ends_example(index: Column) -> Column:
        return is_reply(index) | (lit(keep_unanswered) & (index == size("turns") - 1))

    batch_starts = F.filter(
        indexes(col("targets")), lambda example: example % examples_per_task == 0
    )
    batch_targets = F.slice("targets", col("first") + 1, examples_per_task)
    batches = (
        conversations.withColumn(
            "targets", F.filter(indexes(col("turns")), ends_example)
        )
        .select(
            "*",
            size("targets").alias("n_examples"),
            explode(batch_starts).alias("first"),
        )
        .withColumn("targets", batch_targets)
        .withColumn("turns", F.slice("turns", 1, array_max("targets") + 1))
        .repartition("conv_id", "first")
        .withColumn("written", transform("turns", _format_turn))
    )
    target = col("target")
    examples = batches.select(
        "*", posexplode("targets").alias("offset", "target")
    ).select(
        "conv_id",
        (col("first") + col("offset")).alias("example"),
        (col("first") + col("offset") == col("n_examples") - 1).alias("is_last"),
        array_join(F.slice("written", 1, target + 1), "").alias("text"),
        when(is_reply(target), length(_escape(col("turns")[target]["text"])))
        .otherwise(0)
        .alias("trained"),
    )
    loss_end = length("text") - len(_CLOSE)
    return examples.withColumns(
        {"loss_start": loss_end - col("trained"), "loss_end": loss_end}
    ).drop("trained")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""
    formatted_turns = F.filter(split(text, _CLOSE), lambda turn: turn != "")
    pairs = transform(
        formatted_turns, lambda turn: split(substr(turn, lit(len(_OPEN) + 1)), _TEXT)
    )
    return transform(
        pairs, lambda pair: struct_of(role=_unescape(pair[0]), text=_unescape(pair[1]))
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples alone, for validation against the source.

    ``turns_sha256`` hashes the role and text of each turn in the last example, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss spans of all examples, unescaped and in order.
    """
    loss_text = _unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )
    turns = when(col("is_last"), parse_turns(col("text")))
    parsed = examples.select(
        "conv_id",
        "example",
        turns.alias("turns"),
        loss_text.alias("trained"),
        length("text").alias("n_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    all_loss_text = array_join(
        sort_array(collect_list(struct("example", "trained")))["trained"], ""
    )
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(_OPEN),
        _escape(turn["role"]),
        lit(_TEXT),
        _escape(turn["text"]),
        lit(_CLOSE),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")
