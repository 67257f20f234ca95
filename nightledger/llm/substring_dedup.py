"""Substring deduplication: remove long passages that appear in an earlier document, using window doubling.

A long window can only repeat if all the shorter windows inside it do. The first pass therefore compares short windows
across the whole corpus and keeps the passages made up of repeated windows as candidates. Each later pass searches only
the candidates, at twice the window length, until none remain or the target length is reached. Longer duplicates need
no extra pass, because they are sequences of overlapping target-length windows.
"""

import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.batches import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    TextSegments,
    combine,
    window_coverage_mask,
    dense_ranks,
    list_lengths,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
    window_hashes,
)
from nightledger.llm.documents import (
    assign_unique_keys,
    text_or_empty,
    unique_column_name,
    with_results,
)
from nightledger.llm.shared_windows import WindowSearch
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import written, run_with_checkpoint_cleanup

_REPEATS_SCHEMA = "key long, positions array<int>"
_WORD_WITH_WHITESPACE_PATTERN = re.compile(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*")


def _extract_windows(
    passages: pa.ListArray, starts: pa.ListArray, length: int
) -> tuple[TextSegments, np.ndarray, np.ndarray, np.ndarray]:
    """Return the passages' words and each window's first word index, row index and position in the document."""
    words = split_words(passages.flatten())
    window_starts = words.window_starts(length)
    passage_indices = words.owners[window_starts]
    position_offsets = (
        starts.flatten().to_numpy() - counts_to_offsets(words.counts)[:-1]
    )
    return (
        words,
        window_starts,
        counts_to_parent_indices(list_lengths(passages))[passage_indices],
        window_starts + position_offsets[passage_indices],
    )


def _group_positions_by_document(records: np.ndarray) -> pa.Table:
    records = records[np.argsort(records["key"])]
    key_offsets = run_offsets(records["key"])
    positions = pa.ListArray.from_arrays(key_offsets, records["position"])
    return pa.table({"key": records["key"][key_offsets[:-1]], "positions": positions})


def _find_repeated_windows(
    candidates: DataFrame, text_bytes: int, length: int, decisive: bool
) -> DataFrame:
    """Return each document's repeated window `positions`; if `decisive`, only those matching an earlier document.

    A hash collision in an intermediate pass only keeps a candidate for one more pass, so a 32-bit fingerprint plus the
    bucket is enough. The final (`decisive`) pass uses 64 bits from an independent hash.
    """
    record_dtype = np.dtype(
        [
            ("fingerprint", "<u8" if decisive else "<u4"),
            ("position", "<i4"),
            ("key", "<i8"),
        ]
    )

    def build_window_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, window_starts, row_indices, positions = _extract_windows(
            batch["passages"], batch["starts"], length
        )
        hashes = window_hashes(words.hashes(), length)[window_starts]
        records = np.empty(len(window_starts), record_dtype)
        records["fingerprint"] = (
            window_hashes(words.hashes(seed=1), length)[window_starts]
            if decisive
            else hashes
        )
        records["key"], records["position"] = (
            batch["key"].to_numpy()[row_indices],
            positions,
        )
        return records, hashes

    search = WindowSearch(
        record_dtype,
        build_window_records,
        _group_positions_by_document,
        _REPEATS_SCHEMA,
        later_only=decisive,
    )
    return written(search.run(candidates, "passages", text_bytes))


def _extract_candidate_passages(
    passages: pa.ListArray,
    starts: pa.ListArray,
    repeats: pa.ListArray,
    length: int,
    window: int,
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each row's passages of at least `window` words whose `length`-word windows all repeat, and their starts."""
    words, window_starts, row_indices, positions = _extract_windows(
        passages, starts, length
    )
    repeat_keys = (
        counts_to_parent_indices(list_lengths(repeats)) << 32
        | repeats.flatten().to_numpy()
    )
    is_repeated = np.zeros(len(window_starts), bool)
    is_repeated[np.searchsorted(row_indices << 32 | positions, repeat_keys)] = True
    repeat_indices = np.flatnonzero(is_repeated)

    # Gaps and islands: this value is constant across consecutive windows of a passage and increases at each break.
    run_bounds = run_offsets(
        repeat_indices
        - np.arange(len(repeat_indices))
        + words.owners[window_starts[repeat_indices]]
    )
    run_starts = repeat_indices[run_bounds[:-1]]
    word_counts = np.diff(run_bounds) + length - 1
    run_starts = run_starts[word_counts >= window]
    word_counts = word_counts[word_counts >= window]
    candidate_words = pa.ListArray.from_arrays(
        counts_to_offsets(word_counts),
        words.values.take(concat_ranges(window_starts[run_starts], word_counts)),
    )
    row_offsets = counts_to_offsets(
        np.bincount(row_indices[run_starts], minlength=len(passages))
    )
    texts = pc.binary_join(candidate_words, " ")
    return pa.ListArray.from_arrays(row_offsets, texts), pa.ListArray.from_arrays(
        row_offsets, positions[run_starts]
    )


def _find_copied_windows(texts: DataFrame, window: int, first_length: int) -> DataFrame:
    """Return each document's `positions` of windows found in an earlier document, at least one per distinct window."""
    candidates = texts.select(
        "key", F.array("text").alias("passages"), F.array(F.lit(0)).alias("starts")
    )
    length = min(first_length, window)
    while text_bytes := candidates.agg(
        F.sum(F.octet_length(F.array_join("passages", "")))
    ).first()[0]:
        repeats = _find_repeated_windows(
            candidates, text_bytes, length, decisive=length == window
        )
        if length == window:
            return repeats
        next_candidates = with_results(
            candidates.join(repeats, "key"),
            partial(_extract_candidate_passages, length=length, window=window),
            "passages array<string>, starts array<int>",
            *map(F.col, ("passages", "starts", "positions")),
        )
        candidates = written(next_candidates.drop("positions")).filter(
            F.size("starts") > 0
        )
        length = min(2 * length, window)
    return create_local_dataframe(texts.sparkSession, [], _REPEATS_SCHEMA)


def _exclude_same_id_matches(
    copied: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Drop the `copied` windows that only match earlier rows with the same `id`.

    A window appears under a smaller id if and only if it was also flagged in the first row of its own id that contains
    it, so only texts with duplicate ids are rescanned.
    """

    def hash_windows(batch: pa.StringArray) -> list[pa.ListArray]:
        words = split_words(batch)
        hashes = window_hashes(words.hashes(), window)[words.window_starts(window)]
        return [
            pa.ListArray.from_arrays(
                counts_to_offsets(np.maximum(words.counts - window + 1, 0)),
                hashes.astype(np.int64),
            )
        ]

    duplicate_ids = written(texts.groupBy("id").count().filter(F.col("count") > 1))
    same_id_docs = with_results(
        texts.join(duplicate_ids, "id", "semi"),
        hash_windows,
        "hashes array<long>",
        F.col("text"),
    )
    same_id_docs = written(same_id_docs.drop("text"))
    windows = same_id_docs.select("id", "key", F.explode("hashes").alias("hash"))
    first_occurrences = windows.groupBy("id", "hash").agg(F.min("key").alias("key"))

    position_hashes = F.transform(
        "positions",
        lambda pos: F.struct(pos.alias("position"), F.get("hashes", pos).alias("hash")),
    )
    matches = written(
        same_id_docs.join(copied, "key").select("id", "key", F.inline(position_hashes))
    )
    cross_id_matches = written(
        first_occurrences.join(matches, ["id", "hash", "key"], "semi").drop("key")
    )
    confirmed_positions = (
        matches.join(cross_id_matches, ["id", "hash"], "semi")
        .groupBy("key")
        .agg(F.collect_list("position"))
    )
    return copied.join(same_id_docs, "key", "anti").union(confirmed_positions)


def _remove_windows(
    texts: pa.StringArray, copied: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Remove the windows at the `copied` positions and their other occurrences in the same document."""
    words = split_words(texts)
    match_counts = list_lengths(copied)
    offsets = counts_to_offsets(words.counts)
    window_starts = words.window_starts(window)
    window_starts = window_starts[match_counts[words.owners[window_starts]] > 0]
    window_ids = dense_ranks(
        combine(
            window_hashes(words.hashes(), window)[window_starts],
            words.owners[window_starts],
        )
    )
    is_duplicate = np.zeros(len(window_ids), bool)
    is_duplicate[
        window_ids[
            np.searchsorted(
                window_starts,
                np.repeat(offsets[:-1], match_counts) + copied.flatten().to_numpy(),
            )
        ]
    ] = True
    remove_mask = window_coverage_mask(
        window_starts[is_duplicate[window_ids]], window, len(words.values)
    )

    deduped_texts = texts.to_pylist()
    for row in np.flatnonzero(match_counts):
        keep_mask = (~remove_mask[offsets[row] : offsets[row + 1]]).tolist()
        deduped_texts[row] = "".join(
            compress(
                _WORD_WITH_WHITESPACE_PATTERN.findall(deduped_texts[row]), keep_mask
            )
        )
    return words.counts, words.total(remove_mask), deduped_texts


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, removing `window`-word spans found in a document with a smaller id.

    Words are compared without normalisation and windows are matched against the original input, so the first document
    keeps every occurrence of a passage. Remaining words keep their trailing whitespace, and a text with no removals is
    unchanged. `first_length`, the window length of the first pass, affects only performance.

    Null text is treated as empty. Rows that share an id are processed separately and are not deduplicated against each
    other. Rows with a null id sort last, in a deterministic order. Empty input gives empty output, and input columns
    that share a name with an output column are overwritten.
    """
    documents = assign_unique_keys(docs, id_col)
    positions_col = unique_column_name(docs, "_positions")

    def find_duplicates() -> DataFrame:
        texts = documents.select(id=named(id_col), text=text_or_empty(text_col))
        matches = _find_copied_windows(texts, window, first_length)
        return (
            _exclude_same_id_matches(matches, texts, window)
            if documents.renumbered
            else matches
        )

    copied = run_with_checkpoint_cleanup(docs.sparkSession, find_duplicates)
    return with_results(
        documents.attach(copied.withColumnRenamed("positions", positions_col)),
        partial(_remove_windows, window=window),
        "n_words long, n_removed long, kept_text string",
        text_or_empty(text_col),
        F.col(positions_col),
    ).drop(positions_col)
