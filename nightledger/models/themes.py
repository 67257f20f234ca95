"""Theme extraction by clustering review comments, which the silver layer drops.

Feature hashing keeps the model size fixed without truncating the vocabulary. Each training iteration is a full pass
over the comments.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.filters import drop_missing_values
from nightledger.operators.grouping import (
    top_n_per_key,
    count_by_key,
    keep_max_row_per_key,
)
from nightledger.operators.joins import salted_join
from nightledger.plans.entities import REVIEWS
from nightledger.plans.silver import cast_leniently
from nightledger.sources.scratch import written

_LANGUAGES = (
    "english",
    "french",
    "german",
    "italian",
    "portuguese",
    "russian",
    "spanish",
)
_MARKUP_PATTERN = r"</?[A-Za-z][^<>]*+>"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"
_TOP_TERM_COUNT = 6

# Relevance penalty for words common to all themes when ranking top terms (Sievert and Shirley, "LDAvis", 2014).
_COMMON_WORD_DISCOUNT = 0.4


def tokenize_review_comments(reviews_raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the `neighbourhood` and tokenized `words` of each cleaned review with a comment and a known listing.

    Markup, stop words and single letters are removed.
    """
    typed_reviews = cast_leniently(reviews_raw, REVIEWS, ["comments"])
    deduped_reviews = keep_max_row_per_key(
        typed_reviews.select(*REVIEWS.columns, "comments"), REVIEWS.key
    )
    comments = drop_missing_values(deduped_reviews, not_empty=["comments"]).select(
        "listing_id", "review_id", "comments"
    )
    joined = salted_join(
        comments, listings.select("listing_id", "neighbourhood"), ["listing_id"]
    )
    plain_text = joined.withColumn(
        "comments", F.regexp_replace("comments", _MARKUP_PATTERN, " ")
    )
    tokens = RegexTokenizer(
        inputCol="comments", outputCol="tokens", pattern=_WORD_PATTERN, gaps=False
    ).transform(plain_text)
    stop_words = [
        word
        for language in _LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    return remover.transform(tokens).select("review_id", "neighbourhood", "words")


def _assign_clusters(
    comments: DataFrame, theme_count: int, num_features: int, seed: int
) -> DataFrame:
    """Add a `cluster` column, which is null for comments with no words."""
    has_words = F.size("words") > 0
    empty_comments = comments.filter(~has_words).withColumn(
        "cluster", F.lit(None).cast("int")
    )
    if comments.filter(has_words).isEmpty():
        return empty_comments
    # Deterministic partitioning and row order make the seeded fit reproducible.
    num_partitions = int(comments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_comments = (
        comments.filter(has_words)
        .repartition(num_partitions, "review_id")
        .sortWithinPartitions("review_id")
    )
    vectors = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    ).transform(sorted_comments)
    model = KMeans(
        k=theme_count,
        seed=seed,
        distanceMeasure="cosine",
        tol=1e-3,
        predictionCol="cluster",
    ).fit(vectors)
    return model.transform(vectors).drop("features").unionByName(empty_comments)


def _get_top_terms(clustered: DataFrame) -> dict[int, str]:
    """Return each cluster's top terms, favouring words that are both frequent in it and specific to it."""
    cluster_words = clustered.select(
        "cluster", F.explode(F.array_distinct("words")).alias("word")
    )
    doc_frequency = F.sum("row_count").over(Window.partitionBy("word"))
    relevance = F.log("row_count") - _COMMON_WORD_DISCOUNT * F.log(doc_frequency)
    scored = count_by_key(cluster_words, ["cluster", "word"]).withColumn(
        "relevance", relevance
    )
    top_terms = top_n_per_key(
        scored, ["cluster"], [F.desc("relevance"), "word"], _TOP_TERM_COUNT
    ).groupBy("cluster")
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank_no", "word")))
    return dict(top_terms.agg(F.array_join(ranked_terms["word"], ", ")).collect())


def extract_comment_themes(
    comments: DataFrame, theme_count: int = 8, num_features: int = 2**16, seed: int = 1
) -> DataFrame:
    """Cluster `tokenize_review_comments` output by spherical k-means and return one row per neighbourhood and theme.

    `review_count` counts the neighbourhood's comments with at least one word, and `wordless_count` counts the rest.
    `theme_share` is the theme's share of `review_count`, `market_share` its share across all neighbourhoods, and `lift`
    their ratio. Themes are numbered by descending size. A neighbourhood whose comments have no words has null shares.
    """
    clustered = written(
        _assign_clusters(written(comments), theme_count, num_features, seed)
    )
    top_terms = _get_top_terms(clustered)
    cluster_sizes = dict(
        clustered.dropna(subset="cluster").groupBy("cluster").count().collect()
    )
    theme_structs = [
        F.struct(
            F.lit(theme_no).alias("theme_no"),
            F.lit(top_terms.get(cluster, "")).alias("theme_terms"),
            F.count("cluster").alias("review_count"),
            (F.count("*") - F.count("cluster")).alias("wordless_count"),
            F.try_divide(
                F.count_if(F.col("cluster") == cluster), F.count("cluster")
            ).alias("theme_share"),
            F.try_divide(
                F.lit(cluster_sizes.get(cluster, 0)), F.lit(sum(cluster_sizes.values()))
            ).alias("market_share"),
        )
        for theme_no, cluster in enumerate(
            sorted(
                cluster_sizes, key=lambda cluster: (-cluster_sizes[cluster], cluster)
            )
            or [0],
            start=1,
        )
    ]
    neighbourhood_themes = clustered.groupBy("neighbourhood").agg(
        F.array(*theme_structs).alias("themes")
    )
    shares = neighbourhood_themes.select("neighbourhood", F.inline("themes"))
    return shares.withColumn("lift", F.col("theme_share") / F.col("market_share"))
