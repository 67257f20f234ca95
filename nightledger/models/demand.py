"""Forecasting of review volume, the best public proxy for market demand."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import written

_MONTHS_PER_YEAR = 12

# Exponential decay half-lives in months: longer for market trend and seasonality, shorter for a neighbourhood's level.
_PATTERN_HALF_LIFE = 24
_LEVEL_HALF_LIFE = 6

# Noise floor: the standard deviation of log monthly volume around the fit, even for large counts.
_MONTHLY_NOISE = 0.01


def _predict_log_market_volume(
    monthly_totals: dict[int, int], months: np.ndarray
) -> np.ndarray:
    """Return the log of the expected market volume for `months`, given all historical monthly totals.

    Fits trend and seasonality by weighted ridge regression. The less history there is, the more both shrink to zero.
    """
    design_matrix = np.column_stack(
        [
            np.ones(len(months)),
            months / _MONTHS_PER_YEAR,
            np.eye(_MONTHS_PER_YEAR)[months % _MONTHS_PER_YEAR],
        ]
    )
    volume = np.array([monthly_totals.get(month, 0) for month in months]) + 0.5
    # The variance of a log count is approximately 1 / count.
    weighted_design = design_matrix.T * (
        (months < 0)
        * 0.5 ** (-months / _PATTERN_HALF_LIFE)
        / (1 / volume + _MONTHLY_NOISE**2)
    )
    penalty = np.diag([0.0] + [1.0] * (1 + _MONTHS_PER_YEAR))
    return design_matrix @ np.linalg.solve(
        weighted_design @ design_matrix + penalty, weighted_design @ np.log(volume)
    )


def review_demand_forecast(monthly_counts: DataFrame, first_month: date) -> DataFrame:
    """Forecast twelve months of reviews per neighbourhood from the history before `first_month`, alongside actuals.

    Individual neighbourhoods are too noisy to estimate seasonality, so each uses the market's trend and seasonality,
    scaled to its own recent level. Only the market's monthly totals are collected to the driver.
    """
    counts = written(
        monthly_counts.withColumn(
            "ahead", F.months_between("month", F.lit(first_month)).cast("int")
        )
    )
    month_offset = F.col("ahead")
    history = counts.filter(month_offset < 0)
    monthly_totals = dict(history.groupBy("ahead").sum("review_count").collect())
    months = np.arange(min(monthly_totals, default=-1), _MONTHS_PER_YEAR)
    log_market_volume = _predict_log_market_volume(monthly_totals, months)

    # A neighbourhood's level is the ratio of its reviews to the fitted market volume since its first review, both decayed.
    log_decayed_volume = (log_market_volume + np.log(2) * months / _LEVEL_HALF_LIFE)[
        months < 0
    ]
    log_cumulative_volume = np.logaddexp.accumulate(log_decayed_volume[::-1])[
        ::-1
    ].tolist()
    volume_lookup = create_local_dataframe(
        counts.sparkSession,
        list(zip(months.tolist(), log_cumulative_volume)),
        "ahead int, log_volume double",
    )
    decayed_reviews = F.sum(
        F.col("review_count") * 0.5 ** (-month_offset / _LEVEL_HALF_LIFE)
    )
    neighbourhood_stats = history.groupBy("neighbourhood").agg(
        decayed_reviews.alias("reviews"), F.min(month_offset).alias("ahead")
    )
    level = F.col("reviews") * F.exp(-F.col("log_volume"))
    levels = neighbourhood_stats.join(volume_lookup, "ahead").select(
        "neighbourhood", level.alias("level")
    )

    forecasts = levels.select(
        "*",
        F.posexplode(F.lit(np.exp(log_market_volume[months >= 0]))).alias(
            "ahead", "volume"
        ),
    )
    return forecasts.join(counts, ["neighbourhood", "ahead"], "left").select(
        "neighbourhood",
        F.add_months(F.lit(first_month), month_offset).alias("month"),
        F.zeroifnull("review_count").alias("actual_count"),
        (F.col("level") * F.col("volume")).alias("forecast_count"),
    )
