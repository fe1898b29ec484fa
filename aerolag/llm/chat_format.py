"""Format canonical chat turns as training text with a loss mask, and parse them back, using only DataFrame functions.

Each turn is serialized as ``<|role|>``, a newline, its text, ``</s>`` and another newline. Roles and texts are escaped
by doubling backslashes and inserting one after the first character of every control string. This prevents text from
injecting a turn, and unescaping is lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.chat_layouts import LAYOUTS, Layout, with_canonical_turns

_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"

# The chat template's delimiters, plus the special tokens of common tokenizers.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


def escape(text: Column) -> Column:
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for token in CONTROL_STRINGS:
        escaped = F.replace(escaped, F.lit(token), F.lit(f"{token[0]}\\{token[1:]}"))
    return escaped


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one training example per ``conv_id`` from JSON ``record`` strings of any layout, ordered by ``part``.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` and ``unread_records``. Each span covers the escaped text of a
    turn whose role is in ``loss_roles``. Offsets are 0-based: ``start`` and ``length`` are in code points, and
    ``byte_start`` and ``byte_length`` are in UTF-8 bytes.

    Records with an unknown layout are skipped and counted in ``unread_records``. A null ``part`` sorts last, ties
    are broken by role and text, and duplicate records are kept. Null IDs are grouped into one conversation.
    Turns are parsed and escaped before the shuffle, but each example must still fit in a single column value.
    """
    parsed = with_canonical_turns(records.select("conv_id", "part", "record"), layouts)
    turns = parsed.select(
        "conv_id",
        "part",
        F.col("layout").isNull().alias("unread"),
        F.posexplode_outer("turns").alias("number", "turn"),
    )
    escaped_turns = turns.select(
        "conv_id",
        "part",
        "number",
        "unread",
        "turn.role",
        F.concat(
            F.lit(_ROLE_START), escape(F.col("turn.role")), F.lit(_ROLE_END)
        ).alias("header"),
        escape(F.col("turn.text")).alias("body"),
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("part"), "number", "role", "body"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        turn_end = F.sum(length_fn("header") + length_fn("body") + len(_TURN_END)).over(
            cumulative_window
        )
        span_fields.append(
            (turn_end - len(_TURN_END) - length_fn("body"))
            .cast("int")
            .alias(f"{prefix}start")
        )
        span_fields.append(length_fn("body").alias(f"{prefix}length"))
    turns_with_spans = escaped_turns.withColumn("span", F.struct(*span_fields))

    formatted_turn = F.struct(
        "span.start", F.concat("header", "body", F.lit(_TURN_END)).alias("text")
    )
    loss_span = F.when(F.col("role").isin(*loss_roles), F.col("span"))
    return turns_with_spans.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(formatted_turn))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        F.count_if("unread").alias("unread_records"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into an array of (role, text) turns."""

    def parse_turn(segment: Column) -> Column:
        content = F.substr(segment, F.lit(len(_ROLE_START) + 1))
        role, text = (
            unescape(F.split_part(content, F.lit(_ROLE_END), F.lit(part_num)))
            for part_num in (1, 2)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.filter(F.split(formatted, _TURN_END), lambda segment: segment != ""),
        parse_turn,
    )


def audit_chats(examples: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and compute counts and SHA-256 digests for round-trip validation.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text selected by the loss mask.
    """

    def extract_span_text(span: Column) -> Column:
        return unescape(
            F.substr("encoded", span["byte_start"] + 1, span["byte_length"]).cast(
                "string"
            )
        )

    # Explode a single-element array to prevent Spark from re-encoding the whole example for every span.
    encoded = examples.withColumn(
        "encoded", F.explode(F.array(F.col("formatted").cast("binary")))
    )
    parsed = encoded.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", extract_span_text), "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
