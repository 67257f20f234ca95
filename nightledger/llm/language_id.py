"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.batches import byte_lengths, run_offsets, slice_by_size
from nightledger.llm.documents import (
    set_default_arrow_batch_size,
    text_or_empty,
    with_results,
)

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Multiplier for 32-bit Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

# An unknown language is modelled as uniform over buckets. Text in a known language also contains names and noise,
# so when comparing the two, its n-gram probabilities are floored at a tenth of the uniform probability.
_LOG_UNIFORM_PROB = -math.log(_BUCKETS)
_LOG_BACKGROUND_PROB = _LOG_UNIFORM_PROB + math.log(0.1)

# Limits the size of the broadcast matrix, which takes 0.5 MB per language.
MAX_LANGUAGES = 256

# Sized so that a block's n-grams fit in CPU cache and each (row, bucket) index pair packs into 32 bits.
_BLOCK_BYTES = 1 << (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: per-language log priors and a (language, n-gram bucket) log probability matrix."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _to_normalized_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their row indices, collapsing each run of non-letter ASCII to one space."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = ~(is_separator[1:] & is_separator[:-1] & (rows[1:] == rows[:-1]))
    return (
        np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask],
        rows[keep_mask],
    )


def _count_ngrams(
    texts: pa.StringArray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed n-gram counts as blocks of a sparse CSR matrix: (row slice, row offsets, buckets, counts)."""
    for block in slice_by_size(byte_lengths(texts), _BLOCK_BYTES):
        code_points, rows = _to_normalized_code_points(texts[block])
        packed_keys = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(_LONGEST_NGRAM):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _MULTIPLIER
            same_row = rows[offset:] == rows[: len(hashes)]
            packed_keys.append(
                ((rows[offset:] << _BUCKET_BITS) | (hashes >> (32 - _BUCKET_BITS)))[
                    same_row
                ]
            )
        packed_keys = np.sort(np.concatenate(packed_keys))
        runs = run_offsets(packed_keys)
        packed_keys = packed_keys[runs[:-1]].astype(np.int64)
        yield block, run_offsets(
            packed_keys >> _BUCKET_BITS
        ), packed_keys % _BUCKETS, np.diff(runs)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra trailing bucket holds the document count."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for language in batch["lang"].unique():
            texts = batch["text"].filter(
                pc.and_(pc.equal(batch["lang"], language), has_letter)
            )
            total = totals[language.as_py()]
            total[_BUCKETS] += len(texts)
            for _, _, buckets, counts in _count_ngrams(texts):
                np.add.at(total, buckets, counts)
    for language, total in totals.items():
        buckets = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": total[buckets],
            }
        )


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit the model on the full text of every labelled row containing a letter. Duplicate rows are all counted.

    If no row qualifies, the model has no languages. Raises `ValueError` for more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = docs.select(
        text_or_empty(text_col).alias("text"),
        named(lang_col).cast("string").alias("lang"),
    ).dropna()
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} languages")
    set_default_arrow_batch_size(docs.sparkSession)
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS + 1))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["n"].to_numpy()
    ngram_counts = counts[:, :_BUCKETS]
    doc_counts = counts[:, _BUCKETS]
    # Give unseen buckets the same probability in every language. Smoothing alone would favour the one with least data.
    seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen] + smoothing
    log_probabilities = np.full(ngram_counts.shape, _LOG_BACKGROUND_PROB, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` (the full text's most likely language), `score` (its posterior probability), and `familiarity`.

    A language is predicted even for scripts absent from the training data. `familiarity` is the probability that
    the text is in the predicted language rather than an unknown one.

    Null texts and texts without letters get `und` with both scores 0, as do all texts if the model has no languages.
    Ties go to the first language by name. Rows are scored independently, so duplicate rows get identical results
    and empty input returns no rows. Input columns with the same names as results are replaced.
    """
    if not model.languages:
        return docs.withColumns(
            {
                "lang_pred": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "familiarity": F.lit(0.0),
            }
        )
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = np.array(model.languages, object)
    log_priors = model.log_priors

    def predict(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = np.tile(log_priors, (len(texts), 1))
        log_odds = np.zeros(len(texts))
        for block, offsets, buckets, counts in _count_ngrams(texts):
            for lang_idx, log_probabilities in enumerate(log_probs_bc.value):
                logits[block, lang_idx] += np.add.reduceat(
                    log_probabilities[buckets] * counts, offsets[:-1]
                )
            best_idx = np.repeat(logits[block].argmax(axis=1), np.diff(offsets))
            log_ratios = (
                np.maximum(log_probs_bc.value[best_idx, buckets], _LOG_BACKGROUND_PROB)
                - _LOG_UNIFORM_PROB
            )
            log_odds[block] = np.add.reduceat(log_ratios * counts, offsets[:-1])
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        familiarity = np.exp(-np.logaddexp(0, -log_odds))
        valid = _has_letter(texts)
        return (
            np.where(valid, languages[logits.argmax(axis=1)], UNDETERMINED),
            posterior * valid,
            familiarity * valid,
        )

    return with_results(
        docs,
        predict,
        "lang_pred string, score double, familiarity double",
        text_or_empty(text_col),
    )
