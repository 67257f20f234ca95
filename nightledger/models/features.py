"""Feature engineering for listing attributes, fitted on training rows only to avoid data leakage."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

# Every row whose id is divisible by this is held out for testing.
_FOLDS = 5


def assign_train_test_split(id_col: str) -> Column:
    """Assign each row to the train or test split deterministically by id."""
    return F.when(F.col(id_col) % _FOLDS == 0, TEST).otherwise(TRAIN)


def safe_log1p(value: Column | str) -> Column:
    """Return ln(1 + x) of a count or amount, or null for null and negative values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value >= 0, F.log1p(value))


def build_feature_vector(
    train: DataFrame,
    numeric_features: Mapping[str, Column],
    max_z_score: float | None = 5.0,
) -> Column:
    """Build a vector column of missing-value indicators and numeric features standardised with `train` statistics.

    Z-scores are clipped to +/- `max_z_score` so that a single outlier, such as two billion beds, cannot dominate
    a prediction. Pass None to disable clipping.
    """
    values = {name: value.cast("double") for name, value in numeric_features.items()}
    stats = train.agg(
        *[
            F.array(F.avg(value), F.stddev_pop(value)).alias(name)
            for name, value in values.items()
        ]
    )
    features = []
    for value, (mean, stddev) in zip(values.values(), stats.first()):
        features.append(value.isNull())
        if stddev:
            z_score = F.zeroifnull((value - mean) / stddev)
            features.append(
                F.signum(z_score) * F.least(F.abs(z_score), F.lit(max_z_score))
            )
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
