"""Market segmentation of cleaned listings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.models.features import safe_log1p
from nightledger.operators.filters import has_plausible_price

_FEATURES = ("price", "accommodates", "minimum_nights", "reviews_per_month")


def market_segments(
    listings: DataFrame, segment_count: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on standardised log price, size, minimum stay and review frequency. Segment 0 is the cheapest."""
    valid_listings = listings.filter(
        has_plausible_price()
        & (F.col("accommodates") > 0)
        & (F.col("minimum_nights") > 0)
    )
    log_features = [F.zeroifnull(safe_log1p(name)) for name in _FEATURES]
    stats = valid_listings.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return valid_listings.select("listing_id", F.lit(0).alias("segment"))

    z_scores = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    vectors = valid_listings.select(
        "listing_id", array_to_vector(F.array(*z_scores)).alias("features")
    )
    model = KMeans(k=segment_count, seed=seed, maxIter=40, tol=0.01).fit(vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(vectors).select(
        "listing_id", F.get(segment_by_cluster, "prediction").alias("segment")
    )
