"""Explanatory and predictive models of nightly prices for cleaned listings."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.models.features import TRAIN, safe_log1p, assign_train_test_split
from nightledger.models.regression import fit_and_predict
from nightledger.operators.filters import has_plausible_price, drop_missing_values
from nightledger.sources.local import create_local_dataframe

_PLAIN_FACTORS = (
    "accommodates",
    "bedrooms",
    "review_scores_rating",
    "host_is_superhost",
    "instant_bookable",
)
# Dummy-encoded room types. All other types, mostly entire homes, form the reference category.
_ROOM_FACTORS = {
    "private_room": "Private room",
    "shared_room": "Shared room",
    "hotel_room": "Hotel room",
}


def price_factor_model(listings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each factor's effect on log price by ridge regression with neighbourhood fixed effects.

    Unpenalised per-neighbourhood intercepts are equivalent to centring every variable within its neighbourhood, so
    one aggregation yields the normal equations, whose size depends only on the number of factors.
    """
    factors = {name: F.col(name) for name in _PLAIN_FACTORS}
    factors |= {
        name: F.col("room_type") == room_type
        for name, room_type in _ROOM_FACTORS.items()
    }
    variables = {**factors, "log_price": F.log("price")}
    complete_cases = drop_missing_values(
        listings.filter(has_plausible_price()),
        ["neighbourhood", "room_type", *_PLAIN_FACTORS],
    )
    model_input = complete_cases.select(
        "neighbourhood",
        *[value.cast("double").alias(name) for name, value in variables.items()],
    )

    names = list(variables)
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    scatter_exprs = [
        F.expr(f"covar_pop({names[i]}, {names[j]}) * count(*) AS s_{i}_{j}")
        for i, j in index_pairs
    ]
    neighbourhood_scatter = model_input.groupBy("neighbourhood").agg(
        F.count("*"), *scatter_exprs
    )
    listing_count, *scatter_sums = (
        neighbourhood_scatter.drop("neighbourhood").groupBy().sum().first()
    )

    result_rows = []
    if listing_count:
        scatter_matrix = np.zeros((len(names), len(names)))
        for (i, j), value in zip(index_pairs, scatter_sums):
            scatter_matrix[i, j] = scatter_matrix[j, i] = value
        coefficients = np.linalg.solve(
            scatter_matrix[:-1, :-1] + penalty * np.eye(len(factors)),
            scatter_matrix[:-1, -1],
        )
        result_rows = [
            (name, round(float(coef), 9), listing_count)
            for name, coef in zip(factors, coefficients)
        ]
    return create_local_dataframe(
        listings.sparkSession,
        result_rows,
        "factor string, coefficient double, listing_count bigint",
    )


def price_prediction(listings: DataFrame) -> DataFrame:
    """Predict a fair price for every listing, using a log-price model fitted on training rows with plausible prices."""
    split = F.when(
        has_plausible_price(), assign_train_test_split("listing_id")
    ).otherwise("unpriced")
    log_feature_cols = (
        "accommodates",
        "bedrooms",
        "beds",
        "minimum_nights",
        "reviews_per_month",
    )
    raw_feature_cols = (
        "accommodates",
        "review_scores_rating",
        "review_scores_location",
        "host_is_superhost",
        "instant_bookable",
    )
    predictions = fit_and_predict(
        listings.withColumns(
            {"usage": split, "label": F.when(split == TRAIN, F.log("price"))}
        ),
        numbers={f"log_{name}": safe_log1p(name) for name in log_feature_cols}
        | {name: F.col(name) for name in raw_feature_cols},
        categories=["room_type", "property_type"],
        groups=["neighbourhood", "host_id"],
        penalty=5,
    )
    return predictions.select(
        "listing_id", "usage", "price", F.exp("prediction").alias("predicted_price")
    )
