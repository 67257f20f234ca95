"""Helpers for adding an operator's result columns to a document DataFrame with any schema.

Every document operator returns its input rows with extra columns. An input column with the same name as a result
column is replaced; all others pass through unchanged and are never sent to Python.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from nightledger.functions.columns import named
from nightledger.llm.batches import SLICE_BYTES, byte_lengths, slice_by_size
from nightledger.sources.scratch import written

# Per-row overhead added to the text size, since even the shortest text has fixed-size results such as a signature.
_ROW_BYTES = 256


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(column).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with unique 64-bit integer keys that follow id order. `key` is the name of the key column.

    The keys equal the document ids unless `renumbered` is true.
    """

    rows: DataFrame
    key: str
    renumbered: bool = False

    def select(self, **columns: Column) -> DataFrame:
        """Select the key column, aliased as `key`, and the given columns."""
        return self.rows.select(
            F.col(self.key).alias("key"),
            *[value.alias(name) for name, value in columns.items()],
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left-join `results`, which must have at most one row per `key`, onto the documents and drop the key."""
        result_cols = [name for name in results.columns if name != "key"]
        # Never broadcast: results grow with the corpus and compress so well that file size is a poor estimate.
        results = results.withColumnRenamed("key", self.key).hint("merge")
        return (
            self.rows.drop(*result_cols).join(results, self.key, "left").drop(self.key)
        )


def assign_unique_keys(
    docs: DataFrame, id_col: str, nulls_last: bool = True
) -> KeyedDocuments:
    """Assign a unique key to every row.

    Unique, non-null integer ids are used directly. Otherwise surrogate keys are generated and materialised, so rows
    with duplicate or null ids remain separate documents. Rows with the same id are ordered by content hash.
    """
    key = unique_column_name(docs, "_key")
    doc_id = named(id_col)
    if isinstance(docs.select(doc_id).schema[0].dataType, IntegralType):
        id_counts = docs.groupBy(doc_id.alias("id")).count()
        if not id_counts.where(F.col("id").isNull() | (F.col("count") > 1)).count():
            return KeyedDocuments(docs.withColumn(key, doc_id.cast("long")), key)
    content_hash = F.xxhash64(F.struct(*map(named, docs.columns)).cast("string"))
    # Use the input partition id as the final tiebreaker so the sort can spread many identical rows across tasks.
    sorted_df = docs.withColumn(key, F.spark_partition_id()).orderBy(
        doc_id.asc_nulls_last() if nulls_last else doc_id.asc_nulls_first(),
        content_hash,
        key,
    )
    return KeyedDocuments(
        written(sorted_df.withColumn(key, F.monotonically_increasing_id())),
        key,
        renumbered=True,
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already configures a size.

    Tasks process smaller slices anyway, and both the JVM and Python hold several batch-sized buffers.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


def with_partition_results(
    docs: DataFrame,
    compute: Callable[[Iterator[list[pa.Array]]], Iterator[Sequence]],
    schema: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by streaming slices of each partition through `compute` in an Arrow UDF.

    Each slice has one array per input column and is sized so that the first holds about `slice_bytes`. For each
    slice, `compute` must yield one array per result column.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def slice_batches(batches: Iterator[pa.StructArray]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            for row_slice in slice_by_size(
                byte_lengths(batch.field(0)) + _ROW_BYTES, slice_bytes
            ):
                yield batch[row_slice].flatten()

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(slice_batches(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Release memory because the Python worker outlives the task and may sit idle for entire stages.
        pa.default_memory_pool().release_unused()

    temp_col = unique_column_name(docs, "_results")
    udf_input = F.struct(
        *[column.alias(f"argument_{n}") for n, column in enumerate(input_cols)]
    )
    result_cols = {field.name: F.col(temp_col)[field.name] for field in fields}
    return (
        docs.withColumn(temp_col, compute_udf(udf_input))
        .drop(*result_cols)
        .withColumns(result_cols)
        .drop(temp_col)
    )


def with_results(
    docs: DataFrame, compute: Callable[..., Sequence], schema: str, *input_cols: Column
) -> DataFrame:
    """Like `with_partition_results`, but call `compute` once per slice with that slice's arrays."""
    return with_partition_results(
        docs, lambda slices: starmap(compute, slices), schema, *input_cols
    )
