"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.batches import (
    TextSegments,
    byte_lengths,
    combine,
    concatenated_bytes,
    list_lengths,
    counts_to_offsets,
    duplicate_mask,
    split_lines,
    split_words,
    window_hashes,
)
from nightledger.llm.chain_crf import ChainCrf, fit_chain_crf
from nightledger.llm.documents import text_or_empty, with_results
from nightledger.sources.scratch import scratch_scope, written

# The fraction of a line's bytes in each of these classes is a feature. Other letters make up the remainder.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Non-letter classes are rare in prose. Scale their ratios up so regularisation affects all features similarly.
_SHARE_SCALE = 5

_LINES_PER_TRAINING_CHAIN = 32


def _extract_shape_features(lines: TextSegments) -> list[np.ndarray]:
    """Return each line's log length, character class ratios, and flags for a sentence-like start and end."""
    sizes = byte_lengths(lines.values)
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    flat_idx = (
        np.repeat(np.arange(len(sizes)) * num_classes, sizes)
        + byte_to_class[concatenated_bytes(lines.values)]
    )
    ratios = (
        np.bincount(flat_idx, minlength=len(sizes) * num_classes)
        .reshape(-1, num_classes)
        .T[1:]
        / sizes
    )
    starts = pc.match_substring_regex(lines.values, r"^\s*\p{Lu}").to_numpy(
        zero_copy_only=False
    )
    ends = pc.match_substring_regex(lines.values, r"[^.!?][.!?。][\"')]?\s*$").to_numpy(
        zero_copy_only=False
    )
    return [np.log10(sizes) - 2, *np.minimum(_SHARE_SCALE * ratios, 2), starts, ends]


def _extract_repetition_features(lines: TextSegments) -> list[np.ndarray]:
    """Measure word repetition within each line, and trigrams or whole lines repeated from earlier in its document."""
    words = split_words(lines.values)
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    trigram_keys = combine(
        window_hashes(hashes, 3)[trigram_starts],
        lines.owners[words.owners[trigram_starts]],
    )
    repeat_indices = (
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]],
        np.flatnonzero(duplicate_mask(combine(hashes, words.owners))),
        trigram_starts[duplicate_mask(trigram_keys)],
    )
    ratios = [
        np.bincount(words.owners[idx], minlength=len(words.counts)) / words.counts
        for idx in repeat_indices
    ]
    return [*ratios, duplicate_mask(combine(lines.hashes(), lines.owners))]


def extract_line_features(lines: TextSegments) -> np.ndarray:
    """Return one row per line with its own features, those of the previous and next lines, and a bias term.

    The first and last lines of a document reuse their own features for the missing neighbour.
    """
    features = np.column_stack(
        [*_extract_shape_features(lines), *_extract_repetition_features(lines)]
    )
    index = np.arange(len(features))
    offsets = counts_to_offsets(lines.counts)
    prev_idx = np.maximum(index - 1, offsets[lines.owners])
    next_idx = np.minimum(index + 1, offsets[lines.owners + 1] - 1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )


def _extract_flat_features(texts: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
    lines = split_lines(texts)
    features = extract_line_features(lines)
    return lines.counts, pa.ListArray.from_arrays(
        counts_to_offsets(lines.counts) * features.shape[1], features.ravel()
    )


def _sample_training_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample the documents with the lowest id hashes and return their `label` and flattened line `features`."""
    label_ranges = labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_ranges.filter(F.col("label") == F.col("highest")).join(
        texts.select("id").distinct(), "id"
    )
    sampled_ids = (
        eligible.select("id", "label", F.xxhash64("id").alias("draw"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample_df = (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    features_df = with_results(
        sample_df,
        _extract_flat_features,
        "n_lines long, features array<float>",
        F.col("text"),
    )
    with scratch_scope():
        features_df = written(features_df.drop("text")).filter(
            F.col("n_lines") <= max_lines
        )
        cumulative_lines = features_df.select(
            "draw", F.sum("n_lines").over(Window.orderBy("draw")).alias("lines")
        )
        within_limit = cumulative_lines.filter(F.col("lines") <= max_lines)
        return (
            features_df.join(F.broadcast(within_limit), "draw", "semi")
            .toArrow()
            .sort_by("draw")
        )


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> ChainCrf:
    """Fit the CRF on a sample of at most `max_documents` whole labelled documents and `max_lines` total lines.

    Labels are 1 for good and 0 for bad, and each line inherits its document's label. Training chains cross document
    boundaries so the model can learn where labels change. Null or invalid labels, null ids and ids with conflicting
    labels are ignored. For duplicate ids, the lexicographically smallest text is used. Without training data, the
    model scores every line 0.5.
    """
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    doc_labels = labels.select(
        named(id_col).alias("id"), named(label_col).try_cast("int").alias("label")
    )
    sample = _sample_training_documents(
        texts, doc_labels.filter(F.col("label").isin(0, 1)), max_documents, max_lines
    )

    dim = extract_line_features(split_lines(pa.array([], pa.string()))).shape[1]
    features = sample["features"].combine_chunks()
    line_labels = np.repeat(sample["label"].to_numpy(), list_lengths(features) // dim)
    lengths = np.bincount(np.arange(len(line_labels)) // _LINES_PER_TRAINING_CHAIN)
    return fit_chain_crf(
        features.flatten().to_numpy().astype(float).reshape(-1, dim),
        lengths,
        line_labels,
        penalty,
    )


def score_quality(
    docs: DataFrame, model: ChainCrf, text_col: str = "text"
) -> DataFrame:
    """Add `line_scores` (each line's probability of being good) and `score` (their length-weighted mean).

    Lines without words are skipped, and texts that are null or have no words score 0. Each full text is scored
    independently, so duplicate rows get identical results and empty input returns no rows. Input columns with the
    same names as results are replaced.
    """

    def score_batch(texts: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        lines = split_lines(texts)
        line_scores = model.marginals(extract_line_features(lines), lines.counts)
        lengths = pc.utf8_length(lines.values).to_numpy()
        doc_scores = np.bincount(
            lines.owners, line_scores * lengths, len(texts)
        ) / np.maximum(lines.total(lengths), 1)
        return doc_scores, pa.ListArray.from_arrays(
            counts_to_offsets(lines.counts), line_scores
        )

    return with_results(
        docs,
        score_batch,
        "score double, line_scores array<double>",
        text_or_empty(text_col),
    )
