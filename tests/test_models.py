"""Tests for model accuracy on held-out rows, data leakage and edge-case inputs."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from nightledger.analytics.neighbourhoods import monthly_review_counts
from nightledger.models import demand, prices, queries, reputation, segments, themes
from nightledger.plans import silver
from nightledger.plans.entities import LISTINGS, REVIEWS
from nightledger.plans.queries import clean_listings, clean_reviews
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import written
from tests.builders import make_listing, make_bronze_df, make_review
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def market(spark, large_data_dir) -> pd.DataFrame:
    return clean_listings(spark, large_data_dir).toArrow().to_pandas()


def make_clean_listings(spark, rows):
    return written(silver.clean_listings(make_bronze_df(spark, LISTINGS, rows)))


def make_dirty_listings(spark, holdout_overrides):
    """Build 60 listings with missing and out-of-range values, applying `holdout_overrides` to held-out rows."""
    rng = random.Random(8)
    rows = []
    for listing_id in range(1, 61):
        values = {
            "price": rng.choice(
                ["", "$0", "$99,999", *[f"${40 + 3 * listing_id}"] * 9]
            ),
            "neighbourhood": rng.choice(["North", "South", None, f"Only {listing_id}"]),
            "room_type": rng.choice(["Private room", "Entire home/apt", None]),
            "accommodates": rng.choice([1, 2, 4, None, -1, 2147483647]),
            "review_scores_rating": rng.choice([None, 4.1, 4.6, 4.9, 97]),
            "host_is_superhost": rng.choice("tf"),
        }
        rows.append(
            make_listing(
                listing_id,
                host_id=listing_id,
                **values | ({} if listing_id % 5 else holdout_overrides),
            )
        )
    return make_clean_listings(spark, rows)


def test_price_factors_match_direct_least_squares_fit(spark, any_data_dir):
    listings = clean_listings(spark, any_data_dir).toArrow().to_pandas()
    feature_columns = [
        "accommodates",
        "bedrooms",
        "review_scores_rating",
        "host_is_superhost",
        "instant_bookable",
    ]
    rows = listings.dropna(
        subset=["price", "neighbourhood", "room_type", *feature_columns]
    ).query("0 < price <= 10000")
    room_dummies = {
        f"{kind.lower()}_room": rows.room_type == f"{kind} room"
        for kind in ("Private", "Shared", "Hotel")
    }
    factors = rows[feature_columns].assign(**room_dummies)
    design_matrix = np.hstack([factors, pd.get_dummies(rows.neighbourhood)]).astype(
        float
    )
    ridge_matrix = np.vstack([design_matrix, np.eye(8, design_matrix.shape[1])])
    coefficients = np.linalg.lstsq(
        ridge_matrix, np.append(np.log(rows.price.astype(float)), np.zeros(8))
    )[0]

    fitted = queries.price_factor_model(spark, any_data_dir).collect()

    assert {row.factor: row.coefficient for row in fitted} == pytest.approx(
        dict(zip(factors, coefficients)), abs=2e-9
    )
    assert {row.listing_count for row in fitted} == {len(rows)}


def test_price_prediction_beats_median_baseline_on_holdout(
    spark, large_data_dir, market
):
    result = queries.price_prediction(spark, large_data_dir).toPandas()
    assert (
        len(result) == len(market) and np.isfinite(np.log(result.predicted_price)).all()
    )
    train, test = (
        result[result.usage == split].astype({"price": float})
        for split in ("train", "test")
    )
    predictions = test.predicted_price, train.price.median()
    model_error, baseline_error = (
        np.log(prediction / test.price).abs().mean() for prediction in predictions
    )
    assert model_error <= 0.75 * baseline_error


def test_rating_imputation_beats_mean_baseline_on_holdout(
    spark, large_data_dir, market
):
    result = queries.rating_imputation(spark, large_data_dir).toPandas()
    assert len(result) == len(market) and result.predicted_rating.between(0, 5).all()
    train, test = (
        result[result.usage == split].astype({"rating": float})
        for split in ("train", "test")
    )
    model_error, baseline_error = (
        np.linalg.norm(prediction - test.rating)
        for prediction in (test.predicted_rating, train.rating.mean())
    )
    assert model_error <= 0.97 * baseline_error


def test_superhost_prediction_meets_auc_threshold_on_holdout(spark, large_data_dir):
    result = queries.superhost_prediction(spark, large_data_dir).toPandas()
    assert result.host_id.is_unique and result.score.between(0, 1).all()
    test = result[result.usage == "test"]
    score_diffs = np.subtract.outer(
        test.score[test.is_superhost].values, test.score[~test.is_superhost].values
    )
    assert np.heaviside(score_diffs, 0.5).mean() >= 0.75


@pytest.mark.parametrize(
    ("model", "change", "bounds"),
    [
        (prices.price_prediction, {"price": "$7"}, (1, 10_000)),
        (
            reputation.rating_imputation,
            {"review_scores_rating": 1, "number_of_reviews": 9},
            (0, 5),
        ),
        (reputation.superhost_prediction, {"host_is_superhost": "t"}, (0, 1)),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, model, change, bounds):
    before = {
        row[0]: row[-1] for row in model(make_dirty_listings(spark, {})).collect()
    }
    after = {
        row[0]: row[-1] for row in model(make_dirty_listings(spark, change)).collect()
    }
    assert len(before) == 60 and all(
        bounds[0] <= value <= bounds[1] for value in before.values()
    )
    assert after == pytest.approx(before)


def test_models_handle_zero_or_one_training_row(spark):
    holdout_listing = make_listing(5, review_scores_rating=3)
    holdout_only_df = make_clean_listings(spark, [holdout_listing])
    assert collect_sorted(prices.price_prediction(holdout_only_df)) == [
        (5, "test", 100, None)
    ]
    assert collect_sorted(
        reputation.superhost_prediction(holdout_only_df), "score"
    ) == [(0.5,)]
    assert collect_sorted(prices.price_factor_model(holdout_only_df)) == []
    assert collect_sorted(segments.market_segments(holdout_only_df)) == [(5, 0)]
    one_training_row_df = make_clean_listings(
        spark, [holdout_listing, make_listing(1, review_scores_rating=4.5)]
    )
    assert collect_sorted(reputation.rating_imputation(one_training_row_df)) == [
        (1, "train", 4.5, 4.5),
        (5, "test", 3, 4.5),
    ]


def test_segments_are_compact_and_assign_listings_to_nearest_centroid(
    spark, large_data_dir, market
):
    rows = market.merge(queries.market_segments(spark, large_data_dir).toPandas())
    features = (
        rows[["price", "accommodates", "minimum_nights", "reviews_per_month"]]
        .astype(float)
        .fillna(0)
    )
    log_features = np.log1p(features.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(rows.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == rows.segment).mean() >= 0.9
    assert (
        squared_distances[rows.index, rows.segment].sum()
        <= 0.5 * (scaled_features.values**2).sum()
    )


def test_identical_listings_share_segment_with_fewer_distinct_points_than_segments(
    spark,
):
    rows = [
        make_listing(1, "$50"),
        make_listing(2, "$50"),
        make_listing(3, "$900"),
        make_listing(4, "$0"),
        make_listing(5, accommodates=None),
    ]
    assert collect_sorted(
        segments.market_segments(make_clean_listings(spark, rows))
    ) == [(1, 0), (2, 0), (3, 1)]


def test_forecast_beats_constant_baseline(spark, large_data_dir):
    result = queries.review_demand_forecast(spark, large_data_dir).toPandas()
    counts_df = monthly_review_counts(
        clean_reviews(spark, large_data_dir), clean_listings(spark, large_data_dir)
    )
    last_year_df = (
        counts_df.where(F.col("month").between("2023-09-01", "2024-08-01"))
        .groupBy("neighbourhood")
        .sum()
    )
    baseline_forecast = (
        result.neighbourhood.map(dict(last_year_df.collect())).fillna(0) / 12
    )
    model_error, baseline_error = (
        (prediction - result.actual_count).abs().sum()
        for prediction in (result.forecast_count, baseline_forecast)
    )
    assert model_error <= 0.9 * baseline_error


def test_forecast_extrapolates_known_seasonality_and_trend(spark):
    months = [
        date(year, month, 1) for year in range(2020, 2026) for month in range(1, 13)
    ]
    rows = [
        (
            name,
            month,
            round(base_count * 1.02**month_index * (3 if month.month in (7, 8) else 1)),
        )
        for name, base_count in (("Large", 900), ("Small", 60))
        for month_index, month in enumerate(months)
    ]
    counts_df = create_local_dataframe(
        spark, rows, "neighbourhood string, month date, review_count bigint"
    )
    result = demand.review_demand_forecast(counts_df, date(2024, 9, 1)).toPandas()
    assert list(result.forecast_count) == pytest.approx(
        list(result.actual_count), rel=0.02
    )


@pytest.mark.parametrize("months", [23, 200])
def test_forecast_uses_full_history_regardless_of_length(spark, months):
    def run_forecast(first_month_count):
        month_starts = pd.date_range(end="2024-08-01", periods=months, freq="MS").date
        rows = [("North", month_starts[0], first_month_count)] + [
            ("North", day, 300 if day.month == 7 else 100) for day in month_starts[1:]
        ]
        counts_df = create_local_dataframe(
            spark, rows, "neighbourhood string, month date, review_count bigint"
        )
        return dict(
            collect_sorted(
                demand.review_demand_forecast(counts_df, date(2024, 9, 1)),
                "month",
                "forecast_count",
            )
        )

    baseline_forecast = run_forecast(100)
    assert (
        baseline_forecast[date(2025, 6, 1)],
        baseline_forecast[date(2025, 7, 1)],
    ) == pytest.approx((100, 300), rel=0.02)
    assert run_forecast(900) != pytest.approx(baseline_forecast)


def test_price_prediction_fits_separate_effect_per_property_type(spark):
    rows = [
        make_listing(
            5 * n + 1, f"${50 + 100 * (n % 2)}", property_type=f"Type {n % 30}"
        )
        for n in range(600)
    ]
    result = prices.price_prediction(make_clean_listings(spark, rows)).toPandas()
    assert list(result.predicted_price) == pytest.approx(
        list(result.price.astype(float)), rel=0.05
    )


def test_themes_include_rare_words_and_all_neighbourhoods(spark):
    # Synthetic vocabulary: 6,000 common words and 2,000 that occur once.
    rows = [
        (n, "Common", [f"common{(6 * n + k) % 6000}" for k in range(6)])
        for n in range(3000)
    ]
    rows += [(-n, "Rare", [f"rare{n}"]) for n in range(1, 2001)] + [
        (9999, "Silent", [])
    ]
    comments_df = create_local_dataframe(
        spark, rows, "review_id bigint, neighbourhood string, words array<string>"
    )
    result = themes.extract_comment_themes(comments_df, theme_count=2)
    counts = set(
        collect_sorted(result, "neighbourhood", "review_count", "wordless_count")
    )
    assert counts == {("Common", 3000, 0), ("Rare", 2000, 0), ("Silent", 0, 1)}


def test_forecast_uses_only_data_before_cutoff(spark):
    def run_forecast(rows):
        counts_df = create_local_dataframe(
            spark, rows, "neighbourhood string, month date, review_count bigint"
        )
        return collect_sorted(
            demand.review_demand_forecast(counts_df, date(2024, 9, 1)).drop(
                "actual_count"
            )
        )

    history = [("North", date(2024, 8, 1), 6), ("Dormant", date(1900, 1, 1), 1)]
    baseline_forecast = run_forecast(history)
    assert len(baseline_forecast) == 24 and all(
        0 <= row[-1] < 100 for row in baseline_forecast
    )
    assert (
        run_forecast(
            [*history, ("North", date(2024, 9, 1), 900), ("New", date(2025, 1, 1), 5)]
        )
        == baseline_forecast
    )


def test_themes_separate_neighbourhoods_with_distinct_vocabularies(spark):
    # Each synthetic comment is sampled from its neighbourhood's vocabulary.
    vocabularies = {
        "Coast": ["beach", "sand", "waves", "surf", "ocean", "pier"],
        "Peak": ["snow", "ski", "lift", "slope"],
    }
    rng = random.Random(9)
    listings = [
        make_listing(listing_id, neighbourhood=name)
        for listing_id, name in enumerate(vocabularies)
    ]
    reviews = [
        make_review(
            listing_id,
            1000 * listing_id + review_index,
            comments="The <br/>" + " and ".join(rng.choices(vocabulary, k=8)),
        )
        for listing_id, vocabulary in enumerate(vocabularies.values())
        for review_index in range(150)
    ]
    edge_case_reviews = [
        *reviews[:5],
        make_review(0, 5000, comments=""),
        make_review(0, 5001, comments="?!"),
        make_review(9, 5002, comments="ski"),
    ]
    comments_df = themes.tokenize_review_comments(
        make_bronze_df(spark, REVIEWS, reviews + edge_case_reviews),
        make_clean_listings(spark, listings),
    )

    result = themes.extract_comment_themes(comments_df, theme_count=2).toPandas()

    assert set(result.review_count) == {150}
    assert list(result.groupby("neighbourhood").theme_share.sum()) == pytest.approx(
        [1, 1]
    )
    dominant_themes = result[result.theme_share > 0.8]
    assert (
        sorted(dominant_themes.neighbourhood) == list(vocabularies)
        and (dominant_themes.lift > 1.5).all()
    )
    assert all(
        row.theme_terms.split(", ")[0] in vocabularies[row.neighbourhood]
        for row in dominant_themes.itertuples()
    )
    assert themes.extract_comment_themes(comments_df.limit(0)).isEmpty()


def test_superhost_prediction_succeeds_after_session_uses_observation(spark, data_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert all(
        0 < row.score < 1
        for row in queries.superhost_prediction(spark, data_dir).collect()
    )
