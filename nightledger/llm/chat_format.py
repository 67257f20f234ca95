r"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block:

    ### user: Hello<sep>Are you there?</turn>
    ### assistant: Yes.</turn>

If a text contains a delimiter, the delimiter's first character is hex-escaped, as in `\x3c/turn>`.
This prevents message content from opening or closing a turn and keeps the format reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.documents import text_or_empty
from nightledger.llm.expressions import bind, running_totals
from nightledger.operators.joins import null_safe_join
from nightledger.operators.ordered import running_total
from nightledger.sources.scratch import written

_OPEN, _AFTER_ROLE, _SEPARATOR, _CLOSE = "### ", ": ", "<sep>", "</turn>\n"

# Maps each character to a regex matching the occurrences to escape. The backslash must be escaped first.
_TEXT_ESCAPES = {
    "\\": r"\\(?=x(?:5c|23|3c|3a))",
    "#": "#(?=##)",
    "<": "<(?=/turn>|sep>)",
}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ":": ":"}


def _escape(value: Column, escapes: dict[str, str]) -> Column:
    for character, pattern in escapes.items():
        value = F.regexp_replace(value, pattern, rf"\\x{ord(character):x}")
    return value


def unescape(value: Column) -> Column:
    """Unescape a role or text extracted from a formatted conversation."""
    for character in reversed(_ROLE_ESCAPES):
        value = F.replace(value, F.lit(rf"\x{ord(character):x}"), F.lit(character))
    return value


def _header(role: Column) -> Column:
    return F.concat(F.lit(_OPEN), _escape(role, _ROLE_ESCAPES), F.lit(_AFTER_ROLE))


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each `turn` to a `part` and flag long conversations as `divided`, ranking them by range partition.

    Each part also gets a row with a null `turn` per boundary, holding the adjacent `role_before` or `role_after`.
    """
    turn_counts = df.groupBy("conv_id").count()
    long_conv_ids = written(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count")
    )
    no_role = F.lit(None).cast("string")
    defaults = {
        "part": F.lit(0).cast("long"),
        "divided": F.lit(False),
        "role_before": no_role,
        "role_after": no_role,
    }
    if long_conv_ids.isEmpty():
        return df.withColumns(defaults)

    # Use the input partition id as the final tiebreaker so the sort can spread many identical turns across tasks.
    long_convs = null_safe_join(
        df.withColumn("origin", F.spark_partition_id()),
        long_conv_ids,
        ["conv_id"],
        "semi",
    )
    rank_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
        "turns": F.lit(1),
    }
    sorted_df = written(
        long_convs.orderBy("conv_id", "turn", "origin").withColumns(rank_cols)
    )
    ranked_df = running_total(sorted_df, ["conv_id"], "serial", F.col("range"), "turns")
    rank = F.col("total_before")
    part = F.col("part")
    role = F.col("turn.role")
    adjacent_ranks = (
        F.greatest(rank - 1, F.lit(0)),
        rank,
        F.least(rank + 1, F.col("group_total") - 1),
    )
    prev_part, current_part, next_part = (
        F.call_function("div", r, F.lit(turns_per_part)) for r in adjacent_ranks
    )
    split_df = ranked_df.withColumn(
        "part", F.explode(F.sequence(prev_part, next_part))
    ).select(
        "conv_id",
        "part",
        F.lit(True).alias("divided"),
        F.when(part > current_part, role).alias("role_before"),
        F.when(part < current_part, role).alias("role_after"),
        F.when(part == current_part, F.col("turn")).alias("turn"),
    )
    return (
        null_safe_join(df, long_conv_ids, ["conv_id"], "anti")
        .withColumns(defaults)
        .unionByName(split_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each holding a `role` and its consecutive `texts`."""

    def append_boundary(acc: Column, index: Column) -> Column:
        same_role = F.get(turns, index)["role"] == F.get(turns, index - 1)["role"]
        return F.when(same_role, acc).otherwise(F.array_append(acc, index))

    def build_blocks(boundaries: Column) -> Column:
        def build_block(end: Column, index: Column) -> Column:
            start = F.get(boundaries, index)
            texts = F.slice(turns, start + 1, end - start)["text"]
            return F.struct(
                F.get(turns, start)["role"].alias("role"), texts.alias("texts")
            )

        return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_block)

    return bind(
        F.aggregate(
            F.sequence(F.lit(1), F.size(turns)), F.array(F.lit(0)), append_boundary
        ),
        build_blocks,
    )


def _build_segments(
    block: Column, add_header: Column, add_close: Column, trained_roles: Sequence[str]
) -> Column:
    """Build one segment per turn: the escaped `body`, the markup `before` and `after` it, and a `trained` flag."""
    return F.transform(
        block["texts"],
        lambda text, index: F.struct(
            F.when(add_header & (index == 0), _header(block["role"]))
            .otherwise("")
            .alias("before"),
            _escape(text, _TEXT_ESCAPES).alias("body"),
            F.when(add_close & (index == F.size(block["texts"]) - 1), _CLOSE)
            .otherwise(_SEPARATOR)
            .alias("after"),
            block["role"].isin(*trained_roles).alias("trained"),
        ),
    )


def _render(segments: Column) -> Column:
    """Concatenate segments into the `formatted` text and compute the `loss_spans` of the trained bodies."""

    def build_loss_span(end: Column, index: Column) -> Column:
        segment = F.get(segments, index)
        body_end = end - F.length(segment["after"])
        body_span = F.struct(
            (body_end - F.length(segment["body"])).alias("start"), body_end.alias("end")
        )
        return F.when(segment["trained"], body_span)

    texts = F.transform(
        segments,
        lambda segment: F.concat(segment["before"], segment["body"], segment["after"]),
    )
    end_offsets = running_totals(F.transform(texts, lambda text: F.length(text)))
    spans = F.array_compact(F.transform(end_offsets, build_loss_span))
    return F.struct(
        F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
    )


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per `conv_id` and `part` with the `formatted` text and half-open `loss_spans` in code points.

    A conversation with at most `turns_per_part` turns produces one row. Longer ones are flagged as `divided` and
    split across tasks into parts of that size, indexed from 0 regardless of turn numbering. Concatenating the parts
    in order gives the full text. If a part starts mid-block, `continued_role` is that block's role; otherwise it is
    null. The loss mask covers the texts of `trained_roles` and excludes markup.

    Null roles and texts are treated as empty strings. Ties on turn number are broken by role, then text, and
    duplicate rows are preserved. Null turn numbers sort last, and turns with a null conversation id form one
    conversation. Other input columns are ignored, and empty input returns no rows.
    """
    index = F.coalesce(named(turn_col).cast("long"), F.lit(2**63 - 1))
    turn = F.struct(
        index.alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    parts_df = _assign_parts(
        turns.select(named(id_col).alias("conv_id"), turn.alias("turn")), turns_per_part
    )
    grouped_df = parts_df.groupBy("conv_id", "part", "divided").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        *[F.max(name).alias(name) for name in ("role_before", "role_after")],
    )
    joins_prev = F.col("role_before").eqNullSafe(F.element_at("turns", 1)["role"])
    joins_next = F.col("role_after").eqNullSafe(F.element_at("turns", -1)["role"])

    def flatten_blocks(blocks: Column) -> Column:
        def to_segments(block: Column, i: Column) -> Column:
            return _build_segments(
                block,
                (i > 0) | ~joins_prev,
                (i < F.size(blocks) - 1) | ~joins_next,
                trained_roles,
            )

        return F.flatten(F.transform(blocks, to_segments))

    rendered = bind(
        bind(bind(F.col("turns"), _merge_consecutive_turns), flatten_blocks), _render
    )
    continued_role = F.when(joins_prev, F.col("role_before")).alias("continued_role")
    return grouped_df.select(
        "conv_id", "part", "divided", F.inline(F.array(rendered)), continued_role
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or a part with its `continued_role`, into each turn's `role` and `text`."""
    if continued_role is not None:
        # Strip any trailing separator, since the turn it introduces is in the next part.
        formatted = F.concat_ws(
            "",
            _header(continued_role),
            F.regexp_replace(formatted, rf"{_SEPARATOR}\z", ""),
        )

    def parse_block(fields: Column) -> Column:
        role = unescape(F.substr(fields[0], F.lit(len(_OPEN) + 1))).alias("role")
        return F.transform(
            F.split(fields[1], _SEPARATOR),
            lambda text: F.struct(role, unescape(text).alias("text")),
        )

    blocks = F.array_remove(F.split(formatted, _CLOSE), "")
    return F.flatten(
        F.transform(
            blocks, lambda block: bind(F.split(block, _AFTER_ROLE, 2), parse_block)
        )
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
