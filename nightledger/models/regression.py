"""Linear regression with a random effect for each neighbourhood, host or other group.

Group cardinality is too high to fit a coefficient per group in one model, so the effects are kept in DataFrames. Each
is the group's mean residual, with smaller groups shrunk more strongly towards zero (empirical Bayes).
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.models.features import build_feature_vector
from nightledger.operators.filters import drop_missing_values
from nightledger.sources.scratch import written

# Number of feature hashing buckets. Every categorical value is hashed, with no minimum frequency.
_CATEGORY_BUCKETS = 1024


def fit_and_predict(
    df: DataFrame,
    numbers: Mapping[str, Column],
    categories: Sequence[str],
    groups: Sequence[str],
    penalty: float,
    scale: tuple[float, float] | None = None,
) -> DataFrame:
    """Fit on the rows with a `label` and add a `prediction` to every row, null only if no row is labelled.

    Group effects are added in the order given, so list `groups` from coarsest to finest. `penalty` is the ridge
    penalty, expressed as the number of pseudo-observations for a zero coefficient. For bounded labels such as ratings,
    pass `scale` as (min, max) to clip predictions to that range.
    """
    label_stats = df.agg(
        F.count("label"), F.min("label"), F.avg("label"), F.max("label")
    )
    train_count, label_min, label_mean, label_max = label_stats.first()
    if label_min == label_max:
        return df.withColumn("prediction", F.lit(label_min).cast("double"))

    train = drop_missing_values(df, ["label"])
    numeric_vector = build_feature_vector(train, numbers)
    hasher = FeatureHasher(
        inputCols=list(categories),
        outputCol="categories",
        numFeatures=_CATEGORY_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=["numbers", "categories"], outputCol="features"
    )

    def add_features(input_df: DataFrame) -> DataFrame:
        return assembler.transform(
            hasher.transform(input_df.withColumn("numbers", numeric_vector))
        )

    # Subtract the coarsest group's effect from the labels so that no feature gains weight as a proxy for the group.
    group_baseline = _add_group_effect(
        train.withColumn("prediction", F.lit(label_mean)), groups[0]
    )
    adjusted_train = add_features(group_baseline).select(
        "features", (F.col("label") - F.col("prediction") + label_mean).alias("label")
    )
    model = LinearRegression(solver="normal", regParam=penalty / train_count).fit(
        adjusted_train
    )
    predictions = model.transform(add_features(df)).select(*df.columns, "prediction")
    for group_col in groups:
        predictions = _add_group_effect(written(predictions), group_col)
    if scale is None:
        return predictions
    return predictions.withColumn(
        "prediction",
        F.least(F.greatest("prediction", F.lit(scale[0])), F.lit(scale[1])),
    )


def _add_group_effect(df: DataFrame, group_col: str) -> DataFrame:
    residual = F.col("label") - F.col("prediction")
    size = F.col("size")
    mean = F.col("mean")
    group_stats = (
        drop_missing_values(df, ["label", group_col])
        .groupBy(group_col)
        .agg(
            F.count("*").alias("size"),
            F.avg(residual).alias("mean"),
            F.var_pop(residual).alias("variance"),
        )
    )
    # Estimate the within-group and between-group variance components by one-way ANOVA.
    pooled_var = F.try_divide(F.sum(size * F.col("variance")), F.sum(size - 1))
    within_var, between_var = group_stats.agg(
        pooled_var,
        (F.sum(size * mean * mean) - F.count("*") * pooled_var) / F.sum(size),
    ).first()
    if between_var is None or between_var <= 0:
        return df
    effects = group_stats.select(
        group_col, (mean * size / (size + within_var / between_var)).alias("effect")
    )
    # Materialise the effects so that adaptive query execution can split a skewed group in the join.
    joined = df.join(written(effects), group_col, "left")
    return joined.withColumn(
        "prediction", F.col("prediction") + F.zeroifnull("effect")
    ).drop("effect")
