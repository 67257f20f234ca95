"""Near-duplicate clustering by weighted Jaccard similarity, with BagMinHash LSH candidates verified by exact overlap.

Documents that share an LSH band go to a bucket keyed by the shortest of them, the leader. Buckets are split into tiles
of bounded size, and a task links the similar documents in a tile with a spanning forest, so pairs are never
materialised. If a bucket spans several tiles and still has multiple clusters, the documents that could still match are
compared in a second pass. Bucket size is not capped, and a bucket of near duplicates or of texts with a common passage
takes time linear in its size.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.bag_minhash import (
    ShingleBags,
    compute_bag_signatures,
    build_shingle_bags,
    hash_shingles,
)
from nightledger.llm.batches import (
    combine,
    dense_ranks,
    counts_to_offsets,
    concat_ranges,
)
from nightledger.llm.documents import assign_unique_keys, text_or_empty, with_results
from nightledger.llm.shared_windows import WindowSearch
from nightledger.operators.graph import connected_components
from nightledger.sources.scratch import written, run_with_checkpoint_cleanup

# Prevents floating-point error from rejecting a similarity that equals the threshold.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity `s` shares no band with probability `(1 - s ** band_slots) ** bands`; by default 3 in a
    million at the threshold. A tile holds one or two blocks, each limited to about `block_documents` documents or
    `block_shingles` shingles, whichever is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_documents: int = 250
    block_shingles: int = 500_000

    def reached(
        self, overlap: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether `overlap / union` meets the similarity threshold."""
        return overlap >= (self.threshold - _FLOAT_TOLERANCE) * union

    def load(self) -> Column:
        """Return the block capacity, in shingles, that a document of the given `size` uses."""
        return F.greatest("size", F.lit(self.block_shingles // self.block_documents))


def _find_lsh_candidates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the documents that share an LSH band, with their `size` and their buckets.

    The `crowds` column lists the buckets, each as a `leader` and a number of `blocks`.
    """

    def compute_band_hashes(batch: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        bags = build_shingle_bags(batch, config.shingle_words)
        signatures = compute_bag_signatures(bags, config.bands * config.band_slots)[
            bags.sizes > 0
        ]
        band_hashes = reduce(
            combine, signatures.view(np.uint64).reshape(-1, config.band_slots).T
        )
        offsets = counts_to_offsets((bags.sizes > 0) * config.bands)
        return bags.sizes, pa.ListArray.from_arrays(
            offsets, band_hashes.astype(np.int64)
        )

    hashed = written(
        with_results(
            texts, compute_band_hashes, "size int, bands array<long>", F.col("text")
        ).drop("text")
    )
    members = hashed.select("key", "size", F.explode("bands").alias("band"))
    leader = F.min(F.struct("size", "key"))["key"].alias("leader")
    band_stats = members.groupBy("band").agg(
        leader, F.sum(config.load()).alias("load"), F.count("*").alias("n")
    )
    # A bucket is at least as large as its leader's largest band, and at most as large as all those bands combined.
    leader_window = Window.partitionBy("leader")
    bucket_load = F.sqrt(F.max("load").over(leader_window)) * F.sqrt(
        F.sum("load").over(leader_window)
    )
    bucket = F.struct(
        "leader", F.ceil(bucket_load / config.block_shingles).alias("blocks")
    )
    shared_bands = written(
        band_stats.filter(F.col("n") > 1).select("band", bucket.alias("crowd"))
    )
    grouped = members.join(shared_bands, "band").repartition("key").groupBy("key")
    return written(
        grouped.agg(
            F.max("size").alias("size"), F.collect_set("crowd").alias("crowds")
        ).join(texts, "key")
    )


def _merge_similar_labels(
    bags: ShingleBags, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge the clusters of similar bags, and return the minimum label of each bag's merged cluster."""
    shingle_ids = dense_ranks(bags.shingles)
    entry_labels = labels[bags.owners]
    label_by_shingle = np.empty(len(shingle_ids), np.int64)
    label_by_shingle[shingle_ids] = entry_labels
    # Only shingles that occur under multiple labels can contribute to an overlap that merges two clusters.
    shared = np.flatnonzero(
        np.bincount(shingle_ids, entry_labels != label_by_shingle[shingle_ids])[
            shingle_ids
        ]
    )
    shingle_ids = shingle_ids[shared]
    bag_indices = bags.owners[shared]
    weights = bags.weights[shared]
    counts = np.bincount(bag_indices, minlength=len(labels))
    shared_weights = np.bincount(bag_indices, weights, len(labels))
    offsets = counts_to_offsets(counts)
    labels = labels.copy()
    sizes = bags.sizes

    pending = np.flatnonzero(config.reached(shared_weights, sizes))
    pivot_weights = np.zeros(len(label_by_shingle), np.int64)
    while (labels[pending] != labels[pending[:1]]).any():
        pivot, pending = pending[0], pending[1:]
        max_overlaps = np.minimum(shared_weights[pending], shared_weights[pivot])
        can_match = config.reached(
            max_overlaps, sizes[pending] + sizes[pivot] - max_overlaps
        )
        candidates = pending[can_match & (labels[pending] != labels[pivot])]
        if not len(candidates):
            continue
        pivot_entries = slice(offsets[pivot], offsets[pivot + 1])
        candidate_entries = concat_ranges(offsets[candidates], counts[candidates])
        pivot_weights[shingle_ids[pivot_entries]] = weights[pivot_entries]
        min_weights = np.minimum(
            weights[candidate_entries], pivot_weights[shingle_ids[candidate_entries]]
        )
        pivot_weights[shingle_ids[pivot_entries]] = 0
        overlaps = np.add.reduceat(
            min_weights, counts_to_offsets(counts[candidates])[:-1]
        )
        matches = candidates[
            config.reached(overlaps, sizes[candidates] + sizes[pivot] - overlaps)
        ]
        labels_to_merge = np.append(labels[matches], labels[pivot])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _find_edges_in_tiles(tiled: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges that connect the labels of similar texts within each (`leader`, `tile`) group."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        merged = _merge_similar_labels(bags, labels, config)
        changed = merged != labels
        return pa.table({"label": labels[changed], "merged": merged[changed]})

    tiles = tiled.select("leader", "tile", "label", "text").groupBy("leader", "tile")
    return tiles.applyInArrow(find_edges, "label long, merged long")


def _relabel_by_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(
        connected_components(edges), F.col("label") == F.col("node"), "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "node", "component"
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "key"), num_blocks)


def _explode_buckets(documents: DataFrame) -> DataFrame:
    """Return one row per document and bucket."""
    return documents.select(*documents.drop("crowds").columns, F.inline("crowds"))


def _build_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block of a bucket, replicating the leader to every tile."""
    num_blocks = F.col("blocks")
    tile_ids = F.when(
        F.col("key") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(_block_id(num_blocks)))
    return _explode_buckets(candidates).withColumn("tile", F.explode(tile_ids))


def _get_multi_block_documents(candidates: DataFrame) -> DataFrame:
    """Return the documents in multi-block buckets, deduplicated by text since identical texts have the same buckets.

    The duplicates may not have shared a tile yet, so their representative keeps all their labels in `copy_labels`.
    """
    multi_block = candidates.withColumn(
        "crowds", F.filter("crowds", lambda bucket: bucket["blocks"] > 1)
    )
    by_text = multi_block.filter(F.size("crowds") > 0).groupBy("text")
    representative = F.min(F.struct("key", "size", "crowds", "label")).alias("least")
    return by_text.agg(
        representative, F.collect_set("label").alias("copy_labels")
    ).select("least.*", "text", "copy_labels")


def _filter_by_shingle_overlap(
    documents: DataFrame, text_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Keep the documents that share enough shingles with other clusters to possibly match a document in one."""
    record_dtype = np.dtype([("fingerprint", "<u4"), ("label", "<i8"), ("key", "<i8")])

    def build_shingle_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, sizes = hash_shingles(batch["text"], config.shingle_words)
        records = np.empty(len(hashes), record_dtype)
        records["fingerprint"] = hashes
        records["label"], records["key"] = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("label", "key")
        )
        return records, hashes

    def count_shared_shingles(records: np.ndarray) -> pa.Table:
        return pa.table(
            np.unique(records["key"], return_counts=True), names=["key", "reach"]
        )

    search = WindowSearch(
        record_dtype,
        build_shingle_records,
        count_shared_shingles,
        "key long, reach long",
        group="label",
    )
    shared_counts = search.run(documents, "text", text_bytes)
    return documents.join(shared_counts, "key").filter(
        config.reached(F.col("reach"), F.col("size"))
    )


def _build_cross_block_tiles(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build one tile per pair of blocks in each bucket that still has multiple labels.

    Pairs in which both blocks hold only the bucket's main (largest) cluster are skipped.
    """
    members = _explode_buckets(documents)
    rest_blocks = F.col("rest_blocks")
    main_blocks = F.col("main_blocks")
    label_loads = members.groupBy("leader", "label").agg(
        F.sum(config.load()).alias("load")
    )
    buckets = label_loads.groupBy("leader").agg(
        F.max(F.struct("load", "label"))["label"].alias("main_label"),
        F.ceil(F.max("load") / config.block_shingles).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / config.block_shingles).alias(
            "rest_blocks"
        ),
    )
    has_main_label = F.col("label") == F.col("main_label")
    block = F.when(has_main_label, rest_blocks + _block_id(main_blocks)).otherwise(
        _block_id(rest_blocks)
    )
    partner_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(has_main_label, rest_blocks).otherwise(rest_blocks + main_blocks)
            - 1,
        ),
        block,
    )
    paired = members.join(
        written(buckets.filter(rest_blocks > 0)), "leader"
    ).withColumn("partner", F.explode(partner_blocks))
    return paired.withColumn(
        "tile",
        F.shiftleft(F.least(block, "partner"), 32) + F.greatest(block, "partner"),
    )


def _cluster_near_duplicates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `key` of each LSH candidate, with the minimum key of its cluster as its `label`."""
    candidates = _find_lsh_candidates(texts, config).withColumn("label", F.col("key"))
    labelled = _relabel_by_component(
        candidates, _find_edges_in_tiles(_build_leader_tiles(candidates), config)
    )
    multi_block_docs = written(_get_multi_block_documents(labelled))
    if text_bytes := multi_block_docs.agg(F.sum(F.octet_length("text"))).first()[0]:
        matchable_docs = written(
            _filter_by_shingle_overlap(
                multi_block_docs.drop("copy_labels"), text_bytes, config
            )
        )
        duplicate_edges = multi_block_docs.select("label", F.explode("copy_labels"))
        labelled = _relabel_by_component(
            labelled,
            _find_edges_in_tiles(
                _build_cross_block_tiles(matchable_docs, config), config
            ).union(duplicate_edges),
        )
    return labelled.select("key", "label")


def mark_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id`, the minimum id in each document's connected component of near duplicates, and a `kept` flag.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingle counts meets the threshold.
    Case and whitespace type are ignored. Exactly one row per cluster is kept: the one with the minimum id.

    A text shorter than one shingle matches only identical texts. A text that is null or has no words matches nothing.
    Null ids sort last, and rows with duplicate ids are separate documents. Empty input gives empty output, and
    existing columns named like the output columns are overwritten.
    """
    documents = assign_unique_keys(docs, id_col)

    def assign_clusters() -> DataFrame:
        clusters = _cluster_near_duplicates(
            documents.select(text=text_or_empty(text_col)), config
        )
        ids = documents.select(class_id=named(id_col)).withColumnRenamed("key", "label")
        return clusters.join(ids, "label").select(
            "key", "class_id", (F.col("key") == F.col("label")).alias("kept")
        )

    singleton_defaults = {"class_id": named(id_col), "kept": F.lit(True)}
    marked = documents.attach(
        run_with_checkpoint_cleanup(docs.sparkSession, assign_clusters)
    )
    return marked.withColumns(
        {name: F.coalesce(name, value) for name, value in singleton_defaults.items()}
    )
