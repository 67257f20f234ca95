"""Source mixing to target weights by entropy balancing, using only DataFrame operations.

Of all ways to upsample and downsample documents so that each source meets its target word count, this picks the one
with the lowest KL divergence from using every document once. A document's sampling rate is then `exp(tilt * size)`,
capped at `max_copies`, with one tilt parameter per source. The tilts minimise the convex dual of that problem, whose
gradient is each source's word count minus its target. See Hainmueller, "Entropy Balancing for Causal Effects" (2012).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.batches import WORD_PATTERN
from nightledger.llm.documents import (
    assign_unique_keys,
    text_or_empty,
    unique_column_name,
)
from nightledger.operators.joins import null_safe_join
from nightledger.operators.ordered import running_total
from nightledger.sources.scratch import written, run_with_checkpoint_cleanup

_MAX_NEWTON_STEPS = 100
# A source has converged once its residual is within this many words or this fraction of its target.
_WORD_TOLERANCE, _RELATIVE_TOLERANCE = 0.25, 1e-9

# Documents are ranked for an extra copy in bands of their log odds. A band holds at most about 0.1% of a source.
_BANDS_PER_UNIT = 256


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by repeating `weight_cycle` over the sources in code point order, nulls last.

    There may be as many sources as web hosts, so they are range-partitioned and each task ranks one partition.
    """
    sources = (
        docs.select(named(source_col).alias("source"))
        .distinct()
        .orderBy(F.col("source").asc_nulls_last())
    )
    ranking_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
        "sources": F.lit(1),
    }
    ranked = running_total(
        written(sources.withColumns(ranking_cols)),
        [],
        "serial",
        F.col("range"),
        "sources",
    )
    cycle_index = (F.col("total_before") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), cycle_index).alias(
            "weight"
        ),
    )


def _allocate_targets(
    sources: DataFrame, size_ratio: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` word count, redistributing any excess over its cap to the other sources by weight."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = max_copies * F.col("source_size")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_words = size_ratio * F.sum(size) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        capped_count, next_words_per_weight = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight))),
        ).first()
        if capped_count <= prev_capped_count or next_words_per_weight is None:
            return sources.select(
                "source",
                size,
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = next_words_per_weight
        prev_capped_count = capped_count


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected number of copies. Excluded and fully capped sources have no finite tilt."""
    max_rate = F.lit(float(max_copies))
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") <= 0, 0.0)
        .when(F.col("target") >= max_rate * F.col("source_size"), max_rate)
        .otherwise(F.least(F.exp(F.col("tilt") * F.col("size")), max_rate))
    )


def _newton_step(
    size_counts: DataFrame, duals: DataFrame, max_copies: int
) -> DataFrame:
    """Aggregate each source's gradient and curvature, and update its tilt unless it has converged (`balanced`).

    The cap on copies makes the dual's curvature discontinuous, so a step that leaves the (`low`, `high`) bracket
    falls back to bisection.
    """
    rate = _sampling_rate(max_copies)
    tilt = F.col("tilt")
    target = F.col("target")
    words = rate * F.col("size") * F.col("documents")
    totals = (
        null_safe_join(size_counts, duals, ["source"])
        .groupBy("source", "source_size", "target", "tilt", "low", "high")
        .agg(
            F.sum(words).alias("words"),
            F.sum(F.when(rate < max_copies, words * F.col("size"))).alias("curvature"),
        )
    )
    residual = F.col("words") - target
    converged = F.abs(residual) <= F.greatest(
        F.lit(_WORD_TOLERANCE), _RELATIVE_TOLERANCE * target
    )
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    # Solve log(words / target) = 0 instead of words = target, as it is much closer to linear in the tilt.
    newton_tilt = tilt - F.try_divide(
        F.log(F.try_divide("words", target)) * F.col("words"), "curvature"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    return totals.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "balanced": converged}
    ).drop("words", "curvature")


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt`, given its count of `documents` per `size`."""
    # The initial bounds bracket the solution even if every document has only one word.
    low = F.least(F.log(F.try_divide("target", "source_size")), F.lit(0.0)) - 1
    duals = targets.withColumns(
        {"tilt": F.lit(0.0), "low": low, "high": F.lit(math.log(max_copies))}
    )
    for _ in range(_MAX_NEWTON_STEPS):
        duals = written(_newton_step(size_counts, duals, max_copies))
        if duals.filter(~F.col("balanced")).isEmpty():
            return duals.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"The sources are not balanced after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _round_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Round each `rate` to an integer number of `copies` by Pareto order sampling (Rosén, 1997).

    Every document gets the floor of its rate. Documents are then ranked in a pseudo-random order that favours large
    fractional parts, and each gets one extra copy as long as that brings its source closer to the target.
    """

    def log_odds(probability: Column) -> Column:
        return F.log((probability + 1e-12) / (1 - probability + 1e-12))

    base_copies, size = F.floor("rate"), F.col("size")
    uniform_draw = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / 2.0**53
    sort_key = log_odds(uniform_draw) - log_odds(F.col("rate") - base_copies)
    extra_words = F.when(F.col("rate") > base_copies, size).otherwise(0)
    banded = written(
        rates.withColumns(
            {
                "place": sort_key,
                "band": F.floor(sort_key * _BANDS_PER_UNIT),
                "offer": extra_words,
            }
        )
    )

    band_totals = banded.groupBy("source", "band").agg(
        F.sum("offer").alias("offer"), F.sum(base_copies * size).alias("certain")
    )
    source_window = Window.partitionBy("source")
    band_offset = (
        F.sum("certain").over(source_window)
        + F.sum("offer").over(source_window.orderBy("band"))
        - F.col("offer")
    )
    with_offsets = null_safe_join(
        banded,
        band_totals.select("source", "band", band_offset.alias("before")),
        ["source", "band"],
    )
    cumulative_words = F.col("before") + F.sum("offer").over(
        Window.partitionBy("source", "band").orderBy("place", "key")
    )
    has_extra_copy = (F.col("offer") > 0) & (
        cumulative_words - size / 2 < F.col("target")
    )
    return with_offsets.select(
        "key",
        "size",
        "source_size",
        "target",
        "rate",
        (base_copies + has_extra_copy.cast("long")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's `size` in words, `source_size`, source `target`, sampling `rate` and number of `copies`.

    `weights` has `source` and `weight` columns. Weights of duplicate sources are summed, and a source without a
    positive weight contributes no words. The mix has `size_ratio` times the input word count, subject to
    `max_copies`. Each source misses its target by at most half the size of one of its documents. The result is
    deterministic for a given input and seed.

    Null is treated as a separate source. A null or empty text has size 0 and gets one copy. Rows with duplicate or
    null ids are separate documents, and sampling ties go to the smaller id. Empty input gives empty output, and
    existing columns named like the output columns are overwritten.
    """
    documents = assign_unique_keys(docs, id_col)

    def compute_copies() -> DataFrame:
        word_count = F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast(
            "long"
        )
        doc_sizes = written(documents.select(source=named(source_col), size=word_count))
        size_counts = written(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
        )
        sources = size_counts.groupBy("source").agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size")
        )
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted_sources = null_safe_join(
            sources, source_weights, ["source"], "left"
        ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
        tilts = _solve_tilts(
            size_counts,
            _allocate_targets(written(weighted_sources), size_ratio, max_copies),
            max_copies,
        )
        # Round for reproducibility: the last digits of the tilts depend on the order in which task results are summed.
        rate = F.round(_sampling_rate(max_copies), 9)
        return _round_rates(
            null_safe_join(doc_sizes, tilts, ["source"]).withColumn("rate", rate), seed
        )

    return documents.attach(
        run_with_checkpoint_cleanup(docs.sparkSession, compute_copies)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Replicate each row `copies` times."""
    copy_col = unique_column_name(mixed, "_copy")
    return mixed.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(copy_col)
