"""Exactly-once streaming ingestion of typed rows into the silver layer."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.parsing import empty_to_null
from nightledger.operators.filters import all_present, filter_by_segment
from nightledger.operators.messages import POSITION_COLUMNS, parse_payload
from nightledger.plans.entities import ENTITIES, REVIEW_RECORD_COLUMNS, REVIEWS, Entity
from nightledger.plans.silver import cast_leniently
from nightledger.session import run_concurrently
from nightledger.sources.csv_files import SOURCE_FILE, watch_csv_files
from nightledger.sources.warehouse import SILVER, Table, Warehouse
from nightledger.streaming.runs import build_foreach_batch_writer

DEAD_LETTERS_TABLE = "dead_letters"


@dataclass(frozen=True)
class ParquetAppendSink:
    """An append-only Parquet sink for a stateless stream. Its metadata log hides files from uncommitted batches."""

    rows: DataFrame
    path: str

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)


def read_review_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream valid, typed records from review files as they arrive under `landing_path`."""
    records = watch_csv_files(
        spark, landing_path, REVIEWS.file_name, REVIEW_RECORD_COLUMNS
    )
    return cast_leniently(records, REVIEWS, [F.col(SOURCE_FILE).alias("source_file")])


def accepted_table_name(entity: Entity) -> str:
    """Return the name of the silver table where `route_messages` appends an entity's valid messages."""
    return f"accepted_{entity.name}"


def _rejection_reason(entity: Entity) -> Column:
    """Return a record's rejection reason, or null if it is valid. Values that fail to parse are malformed."""
    has_required_fields = all_present([field.source for field in entity.required])
    parse_failures = [
        F.col(entity.name)[field.name].isNull()
        & field.rule.claims_value(F.col(field.source))
        for field in entity.parsed
    ]
    return F.when(~has_required_fields, "missing_key").when(
        reduce(or_, parse_failures), "malformed_value"
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a parsed struct column per entity, and a `reason` column with the first validation error or null."""
    sources = list(
        dict.fromkeys(source for entity in ENTITIES for source in entity.sources)
    )
    fields = F.col("fields")
    records = parse_payload(messages, sources).withColumns(
        {source: empty_to_null(fields[source]) for source in sources}
    )
    entity_structs = {
        entity.name: F.struct(*[field.lenient for field in entity.fields])
        for entity in ENTITIES
    }

    reason = F.when(fields.isNull(), "not_an_object")
    for entity in ENTITIES:
        reason = reason.when(F.col("topic") == entity.topic, _rejection_reason(entity))
    validated = records.withColumns(entity_structs).withColumn(
        "reason", reason.otherwise("unknown_topic")
    )
    return validated.select(*messages.columns, *entity_structs, "reason")


def route_messages(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid messages to their entity's table and invalid ones, with a reason, to the dead-letter table."""
    dead_letters = warehouse.table(SILVER, DEAD_LETTERS_TABLE)
    accepted_tables = {
        entity: warehouse.table(SILVER, accepted_table_name(entity))
        for entity in ENTITIES
    }
    is_rejected = F.col("reason").isNotNull()

    def process_batch(batch: DataFrame, label: str) -> None:
        rows_by_table = {
            dead_letters: batch.filter(is_rejected).select(
                "topic", *POSITION_COLUMNS, "reason", "payload"
            )
        }
        for entity, table in accepted_tables.items():
            valid = filter_by_segment(batch, "topic", entity.topic).filter(~is_rejected)
            rows_by_table[table] = valid.select(
                *POSITION_COLUMNS, "sent_at", f"{entity.name}.*"
            )

        def append_idempotently(table: Table) -> None:
            if table.label() != label:
                table.append(rows_by_table[table], label=label)

        run_concurrently(warehouse.spark, append_idempotently, rows_by_table)

    validated = validate_messages(messages).withColumn(
        "payload", F.when(is_rejected, F.col("payload"))
    )
    return build_foreach_batch_writer(
        validated, process_batch, dead_letters, *accepted_tables.values()
    )
