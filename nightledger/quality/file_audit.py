"""Audit source CSV files for records that the loader would silently pad or truncate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.filters import add_pushdown_barrier
from nightledger.sources.scratch import written

# Matches a quoted field with quotes escaped by doubling. Possessive quantifiers keep matching linear on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'
_FIELD_START_PATTERN = r"(?<![^,\n])"
_HEADER_RECORD_PATTERN = rf"\A(?:\r?\n)*+((?:{_FIELD_START_PATTERN}{_QUOTED_FIELD_PATTERN}|[^\r\n]|\r(?!\n))*+)"


def _count_fields_per_record(content: Column) -> Column:
    """Return an array with the field count of each record, starting with the header."""
    masked_content = F.regexp_replace(
        content, _FIELD_START_PATTERN + _QUOTED_FIELD_PATTERN, "q"
    )
    return F.transform(
        F.array_remove(F.split(masked_content, r"\r?\n"), ""),
        lambda record: F.size(F.split(record, ",")),
    )


def _parse_header_names(content: Column) -> Column:
    header = F.regexp_extract(content, _HEADER_RECORD_PATTERN, 1)
    fields = F.regexp_extract_all(
        F.concat(header, F.lit(",")), F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?[^,]*+),")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.when(header == "", F.array()).otherwise(
        F.array_distinct(F.transform(fields, unquote))
    )


def audit_csv_files(files: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """For each file in `file_names`, count ragged records and columns missing relative to files of the same name."""
    files = files.filter(F.col("file_name").isin(*file_names))
    files = files.withColumn(
        "content", F.ltrim("content", F.lit("\N{BYTE ORDER MARK}"))
    )
    with_field_counts = add_pushdown_barrier(
        files.withColumn("counts", _count_fields_per_record(F.col("content"))), "counts"
    )
    header_width = F.coalesce(F.get("counts", 0), F.lit(0))
    file_stats = with_field_counts.select(
        "file_id",
        "file_name",
        header_width.alias("header_fields"),
        F.greatest(F.size("counts") - 1, F.lit(0)).cast("bigint").alias("record_count"),
        F.size(F.filter("counts", lambda count: count < header_width))
        .cast("bigint")
        .alias("short_records"),
        F.size(F.filter("counts", lambda count: count > header_width))
        .cast("bigint")
        .alias("long_records"),
        _parse_header_names(F.col("content")).alias("names"),
    )
    file_stats = written(file_stats)
    known_columns = file_stats.select(
        "file_name", F.explode_outer("names").alias("name")
    ).groupBy("file_name")
    # Small enough to broadcast: one row per requested file name.
    known_columns = F.broadcast(
        known_columns.agg(F.count_distinct("name").alias("all_names"))
    )
    missing_column_count = (
        (F.col("all_names") - F.size("names")).cast("int").alias("missing_columns")
    )
    return file_stats.join(known_columns, "file_name").select(
        *file_stats.drop("names").columns, missing_column_count
    )
