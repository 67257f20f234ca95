"""SHA-256 digests of multi-part texts, for reporting on texts too large to fit in a single value."""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from nightledger.llm.documents import set_default_arrow_batch_size


def digest_parts(
    df: DataFrame, key_col: str, text_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, summing `count_cols` and hashing each of the concatenated `text_cols` as `NAME_sha256`.

    A key that is not `divided` has one row, which Spark hashes without a shuffle. Partial SHA-256 digests cannot be
    merged, so the rows of any other key are streamed through a single task in `part` order, one batch at a time.
    """
    counts = [F.col(name).cast("long") for name in count_cols]
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in text_cols]
    unsplit = df.where(~F.col("divided")).select(key_col, *counts, *digests)
    split = df.where("divided")
    if split.isEmpty():
        return unsplit
    schema = to_arrow_schema(unsplit.schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter(key_col),
        ):
            totals, hashers = Counter(), {name: hashlib.sha256() for name in text_cols}
            for row in rows:
                totals.update({name: row[name] for name in count_cols})
                for name, hasher in hashers.items():
                    hasher.update(row[name].encode())
            hex_digests = {
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **totals, **hex_digests}], schema
            )

    set_default_arrow_batch_size(df.sparkSession)
    return unsplit.union(
        split.repartition(key_col)
        .sortWithinPartitions(key_col, "part")
        .mapInArrow(digest, unsplit.schema)
    )
