"""Rule-based quality filtering on word counts, repetition and compression ratio.

Prose has a predictable compression ratio for its length. Text that compresses far better is repetitive, and text that
compresses far worse is encoded or random.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.batches import (
    combine,
    window_coverage_mask,
    dense_ranks,
    counts_to_parent_indices,
    duplicate_mask,
    split_lines,
    split_words,
    window_hashes,
)
from nightledger.llm.documents import text_or_empty, with_results

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 8
_ZSTANDARD_LEVEL = 3

# Expected ratio of compressed to raw size for prose, as (length in bytes, minimum ratio, maximum ratio).
# Short texts have higher ratios because the compressor has less context to work with.
PROSE_COMPRESSION_BANDS = (
    (32, 0.40, 1.50),
    (64, 0.35, 1.25),
    (128, 0.32, 1.02),
    (256, 0.30, 0.92),
    (512, 0.26, 0.82),
    (1024, 0.22, 0.76),
    (4096, 0.18, 0.68),
    (16384, 0.15, 0.64),
    (65536, 0.12, 0.62),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, band_side int, repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Compression bands are interpolated on log length and clamped outside their range."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3


def _compute_text_counts(texts: pa.StringArray) -> list[np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)
    starts = words.window_starts(_REPEAT_WINDOW)
    window_ids = dense_ranks(
        combine(
            window_hashes(words.hashes(), _REPEAT_WINDOW)[starts], words.owners[starts]
        )
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return [
        words.counts,
        words.total(pc.utf8_length(words.values).to_numpy()),
        pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy(),
        lines.total(duplicate_mask(combine(lines.hashes(), lines.owners))),
        words.total(
            window_coverage_mask(repeated_starts, _REPEAT_WINDOW, len(words.values))
        ),
    ]


def _check_compression_bands(
    payloads: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each payload's size, its compression ratio, and -1, 0 or 1 for a ratio below, within or above its band.

    Payloads shorter than the first band are mostly frame header once compressed, so they count as within the band.
    """
    compress = zstandard.ZstdCompressor(
        _ZSTANDARD_LEVEL, write_content_size=False
    ).compress
    sizes = np.array([max(len(payload), 1) for payload in payloads])
    ratios = (
        np.array([len(compress(payload)) if payload else 1 for payload in payloads])
        / sizes
    )
    lengths, *bounds = np.array(rules.bands).T
    min_ratios, max_ratios = (
        np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds
    )
    return (
        sizes,
        ratios,
        np.select(
            [sizes < lengths[0], ratios < min_ratios, ratios > max_ratios], [0, -1, 1]
        ),
    )


def _compute_quality_metrics(
    texts: pa.StringArray, rules: QualityRules
) -> list[np.ndarray]:
    payloads = texts.cast(pa.binary()).to_pylist()
    step = rules.chunk_bytes
    sizes, ratios, band_sides = _check_compression_bands(payloads, rules)
    chunks = [
        payload[start : start + step]
        for payload in payloads
        for start in range(0, len(payload), step)
    ]
    chunk_sizes, _, chunk_sides = _check_compression_bands(chunks, rules)
    doc_indices = counts_to_parent_indices(
        np.array([-(-len(payload) // step) for payload in payloads])
    )
    fractions = [
        np.bincount(doc_indices, chunk_sizes * (chunk_sides == side), len(texts))
        / sizes
        for side in (-1, 1)
    ]
    return [*_compute_text_counts(texts), ratios, band_sides, *fractions]


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics computed over each full text, a `kept` flag and the rejection `reason`.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one)
    and `n_repeat_words` (words in an 8-gram that repeats within the text); `base_failed` marks texts that fail the
    count-based rules. `band_side` is -1, 0 or 1 for a `compression_ratio` below, within or above its band.
    `repetitive_share` and `incompressible_share` are the fractions of bytes in chunks below and above their bands.

    A value equal to its threshold passes. Null is treated as empty text, which has ratio 1 and too few words. Rows
    are evaluated independently, so duplicate rows get the same results and empty input gives empty output. Existing
    columns named like the output columns are overwritten.
    """
    with_metrics = with_results(
        docs,
        partial(_compute_quality_metrics, rules=rules),
        _METRICS_SCHEMA,
        text_or_empty(text_col),
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    too_many_outlier_chunks = (
        F.col("repetitive_share") + F.col("incompressible_share")
        > rules.max_odd_chunk_share
    )
    reason = (
        F.when(too_short, "too_few_words")
        .when(too_many_repeats, "repeated_phrases")
        .when(F.col("band_side") < 0, "repetitive")
        .when(F.col("band_side") > 0, "incompressible")
        .when(too_many_outlier_chunks, "odd_chunks")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )
