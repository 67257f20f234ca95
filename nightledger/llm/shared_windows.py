"""Search for word windows (n-grams) shared between documents, using one record per window and two shuffles.

The first shuffle buckets records by hash to co-locate identical windows. The second buckets the shared records by
document. Each task packs its records for a bucket into one binary value, to avoid paying Spark's per-row overhead for
every word. It also resolves duplicates within each batch on the map side and sends at most two records per distinct
window to the hash bucket, so even a passage found in a third of the corpus does not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.batches import byte_lengths, combine, run_offsets, slice_by_size

# Approximate number of text bytes whose windows go into one task batch or one bucket.
_TEXT_BYTES = 1 << 22

_PACKET_SCHEMA = "bucket long, settled boolean, records binary"


@dataclass(frozen=True)
class WindowSearch:
    """A distributed search for shared windows, with callbacks for extracting and reporting them.

    `windows` returns the records for a batch of rows and a 64-bit hash of each. The `record` dtype includes the
    document `key` and a `fingerprint`, which distinguishes windows within a bucket. A window is shared if it occurs
    with different values in the `group` field. `report` receives all shared records for a subset of the documents and
    returns rows matching `schema`.

    With `later_only`, only groups other than a window's minimum group are reported, at least once each. Otherwise
    every occurrence is reported, possibly along with windows that only repeat within one group.
    """

    record: np.dtype
    windows: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    report: Callable[[np.ndarray], pa.Table]
    schema: str
    group: str = "key"
    later_only: bool = False

    def run(self, df: DataFrame, text_col: str, text_bytes: int) -> DataFrame:
        """Run the search on `df`, which must have a unique `key`. `text_bytes` is the total size of `text_col`."""
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(shuffle_partitions, text_bytes // _TEXT_BYTES)

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in slice_by_size(
                    byte_lengths(batch[text_col]), _TEXT_BYTES
                ):
                    yield from self._send(
                        *self.windows(batch[batch_slice]), num_buckets
                    )

        def find_shared_records(packets: pa.Table) -> pa.Table:
            is_resolved = packets["settled"].to_numpy()
            records = self._unpack(packets.filter(~is_resolved))
            records = records[np.argsort(records["fingerprint"])]
            is_shared, _ = self._compare(records["fingerprint"], records[self.group])
            shared_records = np.concatenate(
                [records[is_shared], self._unpack(packets.filter(is_resolved))]
            )
            return pa.Table.from_batches(
                [_pack_by_document_bucket(shared_records, num_buckets)]
            )

        def build_report(packets: pa.Table) -> pa.Table:
            return self.report(self._unpack(packets))

        # A task's output depends on its batches, so sort the rows to make task retries deterministic.
        window_packets = df.sortWithinPartitions("key").mapInArrow(
            emit_packets, _PACKET_SCHEMA
        )
        shared_packets = window_packets.groupBy("bucket").applyInArrow(
            find_shared_records, _PACKET_SCHEMA
        )
        return shared_packets.groupBy("bucket").applyInArrow(build_report, self.schema)

    def _send(
        self, records: np.ndarray, hashes: np.ndarray, num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        order = np.argsort(hashes)
        records = records.take(order)
        hashes = hashes[order]
        is_shared, is_representative = self._compare(hashes, records[self.group])
        if self.later_only:
            is_resolved = is_shared
        elif self.group == "key":
            is_resolved = is_shared | ~is_representative
        else:
            # The minimum group may have rows in other batches, which are only marked as shared if the hash bucket sees
            # a second group, so also send a record from the maximum group. Bitwise NOT reverses the group order.
            is_representative |= (
                is_shared & self._compare(hashes, ~records[self.group])[1]
            )
            is_resolved = ~is_representative
        yield _pack_by_document_bucket(records[is_resolved], num_buckets)
        yield _pack_by_bucket(
            records.compress(is_representative),
            _hash_to_bucket(hashes[is_representative], num_buckets),
            settled=False,
        )

    def _compare(
        self, hashes: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the shared records and for one representative per hash, taken from its minimum group.

        `hashes` must be sorted.
        """
        offsets = run_offsets(hashes)
        starts, sizes = offsets[:-1], np.diff(offsets)
        in_later_group = groups > np.repeat(np.minimum.reduceat(groups, starts), sizes)
        min_group_indices = np.flatnonzero(~in_later_group)
        is_representative = np.zeros(len(hashes), bool)
        is_representative[
            min_group_indices[run_offsets(hashes[min_group_indices])[:-1]]
        ] = True
        return (
            in_later_group
            if self.later_only
            else np.repeat(np.logical_or.reduceat(in_later_group, starts), sizes)
        ), is_representative

    def _unpack(self, packets: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(packets["records"].to_numpy()), self.record)


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to bucket ids using their upper 32 bits. The mapping preserves sort order."""
    return (hashes >> np.uint64(32)).astype(np.int64) * num_buckets >> 32


def _pack_by_bucket(
    records: np.ndarray, bucket_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same bucket id into one row."""
    runs = run_offsets(bucket_ids)
    byte_offsets = pa.array(runs * records.itemsize, pa.int32()).buffers()[1]
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(runs) - 1,
        [None, byte_offsets, pa.py_buffer(records.tobytes())],
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[runs[:-1]],
            "settled": np.full(len(packed), settled),
            "records": packed,
        }
    )


def _pack_by_document_bucket(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack shared records into buckets by document key."""
    bucket_ids = _hash_to_bucket(
        combine(records["key"].astype(np.uint64), 0), num_buckets
    )
    order = np.argsort(bucket_ids)
    records = records.take(order)
    # The fingerprints are no longer needed, so zero them to improve shuffle compression.
    records["fingerprint"] = 0
    return _pack_by_bucket(records, bucket_ids[order], settled=True)
