"""Landing area for idempotent ingestion of source files.

Gzipped and multi-line CSV files are not splittable, so they are converted to Parquet for downstream steps to read
in parallel. A file is committed once it appears in the manifest. The manifest is written last, so partial output
from an interrupted run is ignored.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.columns import text_schema
from nightledger.session import run_concurrently
from nightledger.sources.csv_files import (
    HEADER,
    SOURCE_FILE,
    CsvRecords,
    Layouts,
    describe_files,
    field_name,
    group_by_layout,
    list_files,
    read_layouts,
)
from nightledger.sources.csv_headers import all_names
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.locations import Location, escape_glob
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import Table

# Split large source files into multiple output files that downstream steps can read in parallel.
_RECORDS_PER_FILE = 1_000_000

# `place` is a file's directory within its delivery; `landing_no` increments with each run that ingests new files.
_MANIFEST_SCHEMA = (
    "source_file string, file_name string, place string, snapshot_date date, landing_no int, "
    "header string, batch string, record_count bigint"
)


def _matches_snapshot(snapshot_date: date | None) -> Column:
    return F.col("snapshot_date").eqNullSafe(F.lit(snapshot_date))


def _headers_by_batch(
    batch_header_pairs: Iterable[tuple[str, str]], file_name: str
) -> dict[str, list[str]]:
    headers: dict[str, list[str]] = {}
    for batch, header in sorted(batch_header_pairs):
        headers.setdefault(batch, []).append(header)
    if not headers:
        raise FileNotFoundError(f"No {file_name} has been landed")
    return headers


class LandingArea:
    """Stores ingested records in one batch per run and file name. Undated files form a separate snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._batches = Location(spark, root) / "batches"
        self._manifest = Table(Location(spark, root) / "manifest")

    def files(self) -> DataFrame:
        """Return the manifest, with one row per ingested file."""
        return (
            self._manifest.read()
            if self._manifest.exists()
            else create_local_dataframe(self.spark, [], _MANIFEST_SCHEMA)
        )

    def land_snapshot(
        self,
        source_path: str,
        file_names: Sequence[str],
        snapshot_date: date | None = None,
    ) -> DataFrame:
        """Ingest the source files matching `file_names`, skipping those already ingested for this snapshot.

        Returns `source_file`, `file_name`, `action` ('landed' or 'skipped'), `record_count` and `landing_no` per file.
        """
        source_files = list_files(self.spark, source_path, file_names)
        landing_no = int(self._manifest.label() or 0) + 1
        new_files = source_files.join(
            self.files().filter(_matches_snapshot(snapshot_date)), "source_file", "anti"
        )
        new_files = written(describe_files(new_files))
        if not new_files.isEmpty():
            run_metadata = {
                "snapshot_date": F.lit(snapshot_date).cast("date"),
                "landing_no": F.lit(landing_no),
            }
            self._manifest.append(
                self._land(new_files)
                .withColumns(run_metadata)
                .select(*self.files().columns),
                label=str(landing_no),
            )
        action = F.when(F.col("landing_no") == landing_no, "landed").otherwise(
            "skipped"
        )
        ingested_files = (
            self.files()
            .filter(_matches_snapshot(snapshot_date))
            .join(source_files, "source_file", "semi")
        )
        return ingested_files.select(
            "source_file",
            "file_name",
            action.alias("action"),
            "record_count",
            "landing_no",
        )

    def batches(self, file_name: str) -> dict[str, list[str]]:
        """Return the header lines of each undated batch for `file_name`, keyed by batch name.

        Raises FileNotFoundError if no matching file with a header has been ingested.
        """
        files = self.files().filter(
            (F.col("file_name") == file_name) & _matches_snapshot(None)
        )
        return _headers_by_batch(
            files.select("batch", "header").dropna().distinct().collect(), file_name
        )

    def read(self, headers_by_batch: dict[str, list[str]]) -> CsvRecords:
        """Read the records from some or all of the batches returned by `batches()`."""
        headers = tuple(
            sorted(
                {
                    header
                    for header_lines in headers_by_batch.values()
                    for header in header_lines
                }
            )
        )
        reader = self.spark.read.schema(
            text_schema([*map(field_name, all_names(headers)), SOURCE_FILE, HEADER])
        )
        return CsvRecords(
            reader.parquet(
                *[
                    escape_glob((self._batches / batch).path)
                    for batch in headers_by_batch
                ]
            ),
            headers,
        )

    def current_records(
        self, file_name: str, snapshot_date: date | None = None
    ) -> CsvRecords:
        """Read a snapshot's records for `file_name`. Later deliveries supersede files in the same relative directory.

        Raises FileNotFoundError if no matching file with a header remains.
        """
        files = self.files().filter(
            (F.col("file_name") == file_name) & _matches_snapshot(snapshot_date)
        )
        latest_landing_no = F.max("landing_no").over(Window.partitionBy("place"))
        files = files.withColumn("current", F.col("landing_no") == latest_landing_no)
        batch_rows = (
            files.select("batch", "header", "current").dropna().distinct().collect()
        )
        records = self.read(
            _headers_by_batch([row[:2] for row in batch_rows if row.current], file_name)
        )
        if all(row.current for row in batch_rows):
            return records
        superseded_files = files.filter("NOT current").select(
            F.col("source_file").alias(SOURCE_FILE)
        )
        return replace(
            records,
            frame=records.frame.join(written(superseded_files), SOURCE_FILE, "anti"),
        )

    def _land(self, file_metadata: DataFrame) -> DataFrame:
        """Write one Parquet batch per file name and return `file_metadata` with `batch` and `record_count` added."""

        def write_batch(layouts: Layouts) -> str:
            batch_dir = self._batches.new_folder("batch")
            writer = read_layouts(self.spark, layouts).frame.write.option(
                "maxRecordsPerFile", _RECORDS_PER_FILE
            )
            writer.mode("append").parquet(batch_dir.path)
            return batch_dir.name

        layouts_by_file = group_by_layout(file_metadata)
        batches = run_concurrently(self.spark, write_batch, layouts_by_file.values())
        record_sources = [
            self.read({batch: []}).frame.select(SOURCE_FILE) for batch in batches
        ]
        record_sources = reduce(
            DataFrame.union,
            record_sources,
            create_local_dataframe(self.spark, [], "source_file string"),
        )
        batch_lookup = create_local_dataframe(
            self.spark,
            list(zip(layouts_by_file, batches)),
            "file_name string, batch string",
        )
        record_counts = record_sources.groupBy("source_file").count()
        files_with_counts = file_metadata.join(batch_lookup, "file_name", "left").join(
            record_counts, "source_file", "left"
        )
        return files_with_counts.withColumn("record_count", F.zeroifnull("count"))
