"""Exact deduplication with hierarchical block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give identical blocks the same integer id (`name`).
Adjacent ids are then paired and assigned new ids, level by level, until each document has one id. Blocks are
compared byte for byte, so different texts never collide; hashes are only used for partitioning.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.documents import assign_unique_keys, text_or_empty
from nightledger.llm.expressions import bind
from nightledger.sources.scratch import written, run_with_checkpoint_cleanup

# Skewed values are salted into parts that are sorted by different tasks. This is the minimum target part size.
_MIN_ROWS_PER_PART = 200
# Part size scales with the table so that at most this many values are salted, into at most twice as many parts.
# This bounds the size of both broadcasts.
_MAX_SPLIT_VALUES = 100_000

_PADDING_ID = -1


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with the document `key`, its `position`, the `last` position, and its binary `value`."""

    def split_bytes(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(
            starts, lambda start: F.substr(content, start, F.lit(block_bytes))
        )

    last_pos = F.call_function(
        "div", F.greatest(F.octet_length("text") - 1, F.lit(0)), F.lit(block_bytes)
    )
    binary_df = texts.select(
        "key",
        last_pos.cast("int").alias("last"),
        F.col("text").cast("binary").alias("content"),
    )
    return binary_df.select(
        "key",
        "last",
        F.posexplode(bind(F.col("content"), split_bytes)).alias("position", "value"),
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values. An unpaired last id is padded with `_PADDING_ID`."""
    pair = [
        F.max(
            F.when(F.col("position") % 2 == side, F.col("name")).otherwise(_PADDING_ID)
        )
        for side in (0, 1)
    ]
    halved = [F.shiftright(name, 1).alias(name) for name in ("position", "last")]
    return ids_df.groupBy("key", *halved).agg(
        F.struct(pair[0].alias("left"), pair[1].alias("right")).alias("value")
    )


def _assign_value_ids(df: DataFrame, row_count: int) -> DataFrame:
    """Replace each `value` with an integer id, `name`: the row id of its first occurrence in sorted order."""
    rows_per_part = max(_MIN_ROWS_PER_PART, row_count // _MAX_SPLIT_VALUES + 1)
    hashed = df.withColumn("route", F.xxhash64("value"))
    hot_keys = hashed.groupBy("route").count().filter(F.col("count") > rows_per_part)
    salt = F.pmod(F.xxhash64("key", "position"), F.ceil(F.col("count") / rows_per_part))
    salted = (
        hashed.join(F.broadcast(hot_keys), "route", "left")
        .withColumn("part", salt)
        .repartition("route", "part")
    )

    # A total ordering keeps the generated ids deterministic across task retries.
    sorted_df = salted.sortWithinPartitions("route", "part", "value", "key", "position")
    value_window = Window.partitionBy("route", "part", "value").orderBy(
        "key", "position"
    )
    numbered = sorted_df.withColumn("serial", F.monotonically_increasing_id())
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = numbered.withColumn("name", F.first("serial").over(running_window))
    salted_value = F.when(
        F.col("part").isNotNull() & (F.col("name") == F.col("serial")), F.col("value")
    )
    local_ids = written(
        numbered.select("key", "position", "last", "name", salted_value.alias("value"))
    )

    # Each part of a salted value received its own id. Use the parts' first rows to map these to one canonical id.
    first_rows = local_ids.filter(F.col("value").isNotNull())
    id_mapping = first_rows.select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    joined = local_ids.join(F.broadcast(id_mapping), "name", "left")
    return joined.select(
        "key", "position", "last", F.coalesce("agreed", "name").alias("name")
    )


def compute_text_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return a (`level`, `name`) id per unique `key`. Two keys share an id if and only if their `text` is equal."""
    block_count = F.floor(F.octet_length("text") / block_bytes) + 1
    row_count = texts.agg(F.sum(block_count)).first()[0] or 0
    level_df = _split_into_blocks(texts, block_bytes)
    results = []
    while True:
        ids_df = _assign_value_ids(level_df, row_count)
        results.append(
            ids_df.filter(F.col("last") == 0).select(
                "key", F.lit(len(results)).alias("level"), "name"
            )
        )
        level_df = written(_pair_adjacent_ids(ids_df.filter(F.col("last") > 0)))
        row_count = level_df.count()
        if not row_count:
            return reduce(DataFrame.union, results)


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4096,
) -> DataFrame:
    """Mark groups of identical texts by adding `keep_id` (the group's largest id), `group_size`, and `kept`.

    Exactly one row per group is marked `kept`. Null text is treated as empty, and null ids sort lowest. Rows with
    duplicate ids are separate documents and are deduplicated by text like any others. Doubling the text length
    adds one level. Empty input returns no rows, and input columns with the same names as results are replaced.
    """
    keyed_docs = assign_unique_keys(docs, id_col, nulls_last=False)

    def find_duplicates() -> DataFrame:
        text_ids = compute_text_ids(
            keyed_docs.select(text=text_or_empty(text_col)), block_bytes
        )
        members = written(text_ids.join(keyed_docs.select(id=named(id_col)), "key"))
        groups = members.groupBy("level", "name").agg(
            F.max("key").alias("keep_key"),
            F.max_by("id", "key").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        # Materialise both sides so adaptive query execution can split the skewed join for a very large group.
        joined = members.join(written(groups), ["level", "name"])
        return joined.select(
            "key",
            "keep_id",
            "group_size",
            (F.col("key") == F.col("keep_key")).alias("kept"),
        )

    return keyed_docs.attach(
        run_with_checkpoint_cleanup(docs.sparkSession, find_duplicates)
    )
