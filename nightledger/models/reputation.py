"""Rating imputation and superhost prediction for cleaned listings."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.models.features import (
    TRAIN,
    safe_log1p,
    build_feature_vector,
    assign_train_test_split,
)
from nightledger.models.regression import fit_and_predict
from nightledger.operators.filters import (
    has_plausible_price,
    filter_by_segment,
    drop_missing_values,
)
from nightledger.sources.scratch import written

_BEST_SCORE = 5
_FASTEST_RESPONSE_TIME = "within an hour"


def rating_imputation(listings: DataFrame) -> DataFrame:
    """Estimate a rating for every listing. Review features are excluded because unrated listings have none."""
    rating = F.col("review_scores_rating")
    split = F.when(
        rating.between(0, _BEST_SCORE), assign_train_test_split("listing_id")
    ).otherwise("unrated")
    raw_feature_cols = (
        "host_is_superhost",
        "host_response_rate",
        "host_acceptance_rate",
        "instant_bookable",
    )
    numeric_features = {
        **{name: F.col(name) for name in raw_feature_cols},
        **{name: safe_log1p(name) for name in ("accommodates", "minimum_nights")},
        "host_since": F.unix_date("host_since"),
        "price": F.when(has_plausible_price(), F.log("price")),
    }
    predictions = fit_and_predict(
        listings.withColumns(
            {"usage": split, "label": F.when(split == TRAIN, rating.cast("double"))}
        ),
        numeric_features,
        categories=["room_type", "property_type", "host_response_time"],
        groups=["neighbourhood", "host_id"],
        penalty=20,
        scale=(0, _BEST_SCORE),
    )
    predicted_rating = F.col("prediction").alias("predicted_rating")
    return predictions.select(
        "listing_id", "usage", rating.alias("rating"), predicted_rating
    )


def superhost_prediction(listings: DataFrame, penalty: float = 10) -> DataFrame:
    """Predict each host's probability of being a superhost from ratings, responsiveness and review volume.

    `penalty` is the logistic regression's ridge penalty, expressed as a number of pseudo-observations.
    """
    # Ratings are concentrated just below the maximum score, so use the log-scaled gap to the maximum.
    log_rating_gap = safe_log1p(10 * (_BEST_SCORE - F.col("review_scores_rating")))
    feature_aggs = {
        "mean_shortfall": F.avg(log_rating_gap),
        "response_rate": F.avg("host_response_rate"),
        "acceptance_rate": F.avg("host_acceptance_rate"),
        "responds_fast": F.avg(
            (F.col("host_response_time") == _FASTEST_RESPONSE_TIME).cast("int")
        ),
        "reviews": safe_log1p(F.sum("number_of_reviews")),
        "review_pace": F.avg(safe_log1p("reviews_per_month")),
        "listings": safe_log1p(F.count("*")),
    }
    hosts = (
        drop_missing_values(listings, ["host_id"])
        .groupBy("host_id")
        .agg(
            F.bool_or("host_is_superhost").alias("is_superhost"),
            *[expr.alias(name) for name, expr in feature_aggs.items()]
        )
    )
    hosts = written(hosts.withColumn("usage", assign_train_test_split("host_id")))
    train = filter_by_segment(hosts, "usage", TRAIN).withColumn(
        "label", F.col("is_superhost").cast("double")
    )
    train_count, superhost_count = train.agg(
        F.count("*"), F.count_if("is_superhost")
    ).first()

    if superhost_count in (0, train_count):
        scored = hosts.withColumn(
            "score", F.lit((superhost_count + 1) / (train_count + 2))
        )
    else:
        features = build_feature_vector(
            train, {name: F.col(name) for name in feature_aggs}
        )
        model = LogisticRegression(regParam=penalty / train_count, tol=1e-5).fit(
            train.withColumn("features", features)
        )
        # Score manually: the model references its session, which is not serialisable once an `Observation` has been used.
        terms = F.zip_with(
            vector_to_array(F.col("features")),
            F.lit(model.coefficients.toArray()),
            lambda x, w: x * w,
        )
        log_odds = F.aggregate(
            terms, F.lit(model.intercept), lambda acc, term: acc + term
        )
        scored = hosts.withColumn("features", features).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )
    return scored.select("host_id", "usage", "is_superhost", "score")
