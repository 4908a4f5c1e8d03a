"""Turn conversations into training examples: one per assistant reply, with all earlier turns as its context.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped by
inserting a backslash after the ``<`` of every ``<|``, ``<\\|``, ``<\\\\|`` and so on. This prevents special token
injection and is reversed by removing one backslash. Roles are percent-encoded, which leaves standard roles unchanged.

Uses only built-in functions and a single shuffle by conversation. Each example stores its conversation prefix in one
string, so a conversation, like a document, has to fit in a row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape special token delimiters in the text."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Expand ``turns`` (``conv_id, turn, role, text``) into ``conv_id, n_turns, text, loss_start, loss_end, complete``.

    The loss mask is the zero-based code point range ``[loss_start, loss_end)``. It covers only the last reply, so
    every reply is trained on exactly once. ``complete`` flags an example that contains its whole conversation. With
    ``keep_unanswered``, a conversation that does not end in a reply also gets a complete example, with an empty mask.

    Null texts and roles are treated as empty strings. Turns are sorted by number (nulls last), then by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        return F.concat(header, escape(turn["text"]), F.lit(TURN_END))

    def build_cutoff(turn: Column, index: Column) -> Column:
        reply_length = F.when(
            turn["role"] == TRAINED_ROLE, F.length(escape(turn["text"]))
        )
        is_complete = index + 1 == F.size("turns")
        cutoff = F.struct(
            (index + 1).alias("n_turns"),
            reply_length.alias("reply"),
            is_complete.alias("complete"),
        )
        return F.when(
            (turn["role"] == TRAINED_ROLE) | (is_complete & keep_unanswered), cutoff
        )

    cutoffs = F.array_compact(F.transform("turns", build_cutoff))
    formatted = conversations.select(
        "conv_id",
        F.transform("turns", format_turn).alias("written"),
        cutoffs.alias("endings"),
    )
    examples = formatted.select("conv_id", "written", F.inline("endings"))
    examples = examples.withColumn(
        "text", F.concat_ws("", F.slice("written", 1, F.col("n_turns")))
    )
    loss_end = F.length("text") - len(TURN_END)
    mask = (loss_end - F.zeroifnull("reply")).alias("loss_start"), loss_end.alias(
        "loss_end"
    )
    return examples.select("conv_id", "n_turns", "text", *mask, "complete")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of ``role, text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substring(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples and compute checksums for round-trip validation.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline per turn) come from the complete
    example. ``loss_chars`` and ``loss_sha256`` cover all masked text in order, and ``formatted_chars`` all examples.
    """
    parsed = examples.select(
        "conv_id",
        F.when(F.col("complete"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", trained_text().alias("text")).alias("trained"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.concat_ws("", F.sort_array(F.collect_list("trained"))["text"])
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
