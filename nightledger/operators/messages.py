"""JSON message encoding and decoding. Everything except column inference also supports streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import disambiguate_column_names
from nightledger.functions.payloads import (
    json_object,
    parse_json_record,
    to_single_line,
    normalize_line_endings,
)
from nightledger.operators.filters import add_pushdown_barrier
from nightledger.sources.csv_files import HEADER, CsvRecords, field_name
from nightledger.sources.csv_headers import all_names

# Columns that identify a message within its topic, and columns that sort messages in send order.
POSITION_COLUMNS = ("partition_no", "offset_no")
SEND_ORDER = ("sent_at", *POSITION_COLUMNS)


def encode_records(records: CsvRecords) -> DataFrame:
    """Serialize each record to a flat JSON `payload` whose keys match the record's own header, in order.

    Empty fields are written as empty strings and never omitted, because consumers infer columns from the keys.
    """

    def build_payload(header: str) -> Column:
        values = [
            normalize_line_endings(field_name(name)).alias(name)
            for name in all_names([header])
        ]
        return F.when(F.col(HEADER) == header, F.to_json(F.struct(*values)))

    return records.keep_empty().frame.select(
        F.coalesce(*map(build_payload, records.headers)).alias("payload")
    )


def parse_payload(
    messages: DataFrame, keys: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Parse the payload into a `fields` column: a map by default, or a struct of `keys`, which is faster to read.

    A payload that is not a JSON object yields null, or fails the job if `strict` is set.
    """
    fields = (
        json_object(F.col("payload"))
        if keys is None
        else parse_json_record(F.col("payload"), keys)
    )
    if strict:
        error_message = F.format_string(
            "No JSON object in topic %s, partition %d, offset %d",
            "topic",
            *POSITION_COLUMNS,
        )
        fields = F.coalesce(fields, F.raise_error(error_message))
    return add_pushdown_barrier(messages.withColumn("fields", fields), "fields")


def infer_columns(messages: DataFrame) -> list[str] | None:
    """Return the JSON keys of a topic's first message by partition and offset, or None if the topic is empty."""
    position = messages.select(*POSITION_COLUMNS).orderBy(*POSITION_COLUMNS).first()
    if position is None:
        return None
    # Looking up the position first lets the scan skip the other payloads.
    first_message = messages.filter(
        " AND ".join(f"{name} = {position[name]}" for name in POSITION_COLUMNS)
    )
    return (
        parse_payload(first_message, strict=True)
        .select(F.array_distinct(F.map_keys("fields")))
        .first()[0]
    )


def decode_messages(
    messages: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    skip_unreadable: bool = False,
) -> DataFrame:
    """Select `passthrough_cols` and extract `columns` from each payload as strings. Other keys are dropped.

    A payload that is not a JSON object fails the job, unless `skip_unreadable` is set.
    """
    decoded = parse_payload(messages, columns, strict=not skip_unreadable)
    return (
        decoded.filter(F.col("fields").isNotNull())
        .select(*passthrough_cols, "fields.*")
        .toDF(*passthrough_cols, *disambiguate_column_names(columns))
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Normalize every string value to a single line without tabs, and convert empty strings to null."""
    return df.withColumns(
        {name: to_single_line(name) for name, dtype in df.dtypes if dtype == "string"}
    )
