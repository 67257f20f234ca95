"""Access to the raw tables in a data directory, each stored as a `NAME.parquet` file or directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.sources.bundles import unpack_files
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.topics import MessageLog

# Default as-of date for queries over a data directory.
SNAPSHOT_DATE = date(2025, 9, 23)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a DataFrame."""
    return spark.read.parquet(_table_path(data_dir, name))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files = spark.read.load(
        _table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    file_count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, {digest}"


def message_log(spark: SparkSession, data_dir: str) -> MessageLog:
    """Return a topic reader backed by the `topic_messages` table."""
    return MessageLog(spark, _table_path(data_dir, "topic_messages"))


def extract_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    file_names: Sequence[str],
    gzipped: bool = False,
    output_dir: str | None = None,
) -> str:
    """Extract the named `snapshot_files` to `output_dir` (a new scratch directory by default) and return its path."""
    target_dir = output_dir or create_scratch_folder(spark, "delivery").path
    files = load_table(spark, data_dir, "snapshot_files")
    unpack_files(
        files.filter(F.col("file_name").isin(*file_names)), target_dir, gzipped
    )
    return target_dir
