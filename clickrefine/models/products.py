"""Product category prediction and embeddings based on co-occurrence."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import has_price, has_session
from clickrefine.graph.components import relabel
from clickrefine.graph.shop import filter_product_transitions, count_view_transitions
from clickrefine.operators.joins import lookup
from clickrefine.operators.ranking import number_by_frequency
from clickrefine.scratch import stage

# Vote weight of each context type. Integers keep the sums deterministic across runs.
SESSION_VOTES = 10_000
BRAND_VOTES = 20_000
PRICE_BAND_VOTES = 1_000
# Smoothing term, roughly one product's weight, that down-weights contexts with few products.
ABSTAIN_WEIGHT = 8

MIN_BLOCKS = 8
# About 200 MB of packed ratings, which a task holds in memory at once.
RATINGS_PER_BLOCK = 16_000_000


def predict_categories(events: DataFrame, held_out: Column) -> DataFrame:
    """Return each product's predicted top category, and its known one if a majority of its events agree.

    Each session, brand and price band a product occurs in casts weighted votes, split across the categories
    of its labelled products. Popular products are down-weighted because they co-occur with every category.
    The categories of `held_out` products are returned but never used for prediction.
    """
    products = stage(
        _get_known_categories(events).withColumn("held_out", held_out),
        events=F.sum("events"),
    )
    training_products = products.rows.filter(
        ~F.col("held_out") & F.col("known_category").isNotNull()
    )
    idf_weight = F.floor(F.log2(F.lit(products.measures["events"]) / F.col("events")))
    examples = stage(
        training_products.select(
            "product_id",
            F.col("known_category").alias("category"),
            idf_weight.alias("say"),
        )
    )
    contexts = stage(_get_product_contexts(events)).rows
    category_weights = (
        lookup(contexts, examples, ["product_id"])
        .groupBy("context", "votes", "category")
        .agg(F.sum("say").alias("say"))
    )
    # Each window partition has only one row per category.
    share = F.col("say") / (
        F.sum("say").over(Window.partitionBy("context")) + ABSTAIN_WEIGHT
    )
    context_votes = category_weights.select(
        "context", "category", F.ceil(F.col("votes") * share).alias("votes")
    )
    predictions = (
        lookup(contexts.drop("votes"), context_votes, ["context"])
        .groupBy("product_id", "category")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product_id")
        .agg(
            F.max_by("category", F.struct("votes", "category")).alias(
                "predicted_category"
            )
        )
    )
    fallback_category = examples.rows.agg(
        F.mode("category", deterministic=True)
    ).scalar()
    result = products.rows.drop("events").join(predictions, "product_id", "left")
    return result.withColumn(
        "predicted_category", F.coalesce("predicted_category", fallback_category)
    )


def _get_known_categories(events: DataFrame) -> DataFrame:
    most_frequent_category = F.nullif(F.max_by("top_category", "count"), F.lit(""))
    counts = events.groupBy("product_id", "top_category").count()
    is_majority = 2 * F.max("count") > F.sum("count")
    return counts.groupBy("product_id").agg(
        F.when(is_majority, most_frequent_category).alias("known_category"),
        F.sum("count").alias("events"),
    )


def _get_product_contexts(events: DataFrame) -> DataFrame:
    """Return each product's distinct contexts as hashes, with their vote weights."""
    brand = F.lower(F.trim("brand"))
    context_types = {
        "session": (has_session(), F.col("user_session"), SESSION_VOTES),
        "brand": (brand != "", brand, BRAND_VOTES),
        "price band": (has_price(), F.floor(F.log2("price")), PRICE_BAND_VOTES),
    }
    contexts = [
        F.struct(
            F.when(is_present, F.xxhash64(F.lit(context_type), value)).alias("context"),
            F.lit(votes).alias("votes"),
        )
        for context_type, (is_present, value, votes) in context_types.items()
    ]
    return events.select("product_id", F.inline(F.array(*contexts))).dropna().distinct()


def embed_products(
    events: DataFrame,
    dimensions: int = 32,
    window_size: int = 3,
    iterations: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length `vector` for each viewed product. Products with similar co-views get similar vectors.

    Factorises the co-occurrence matrix of products viewed within `window_size` views of each other. ALS keeps
    the factors distributed, whereas Spark's Word2Vec holds the whole catalogue's vectors on one machine.
    Products with no co-views get a zero vector.
    """
    transitions = stage(count_view_transitions(events, window_size)).rows
    views = (F.sum("weight") / window_size).cast("long")
    view_counts = transitions.groupBy(F.col("source").alias("product_id")).agg(
        views.alias("views")
    )
    # ALS only supports 32-bit ids, so map products to integer indices.
    products = stage(number_by_frequency(view_counts, "product_id", "views", "id"))
    cooccurrences = (
        relabel(
            filter_product_transitions(transitions),
            products.narrowed("product_id", "id"),
            "source",
            "target",
        )
        .groupBy(
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        )
        .agg(F.log1p(F.sum("weight")).alias("rating"))
    )
    pairs = stage(cooccurrences)
    zero_vector = F.array_repeat(F.lit(0.0), dimensions)
    if not pairs.row_count:
        return products.rows.select("product_id", "views", zero_vector.alias("vector"))

    ratings = pairs.rows.selectExpr("stack(2, a, b, b, a) AS (user, item)", "rating")
    als = ALS(rank=dimensions, maxIter=iterations, implicitPrefs=True, seed=seed)
    model = als.setNumBlocks(choose_num_blocks(2 * pairs.row_count)).fit(ratings)
    vectors = model.userFactors.withColumn(
        "length", F.sqrt(_dot(F.col("features"), F.col("features")))
    )
    unit_vector = F.when(
        F.col("length") > 0,
        F.transform("features", lambda value: value / F.col("length")),
    )
    embeddings = products.rows.join(vectors, "id", "left")
    return embeddings.select(
        "product_id", "views", F.coalesce(unit_vector, zero_vector).alias("vector")
    )


def choose_num_blocks(num_ratings: int) -> int:
    """Choose as few blocks as task memory allows, since each ALS iteration shuffles nearly every vector to every block."""
    return max(MIN_BLOCKS, math.ceil(num_ratings / RATINGS_PER_BLOCK))


def find_similar_products(
    embeddings: DataFrame, product_id: int, top_k: int = 10
) -> DataFrame:
    """Return the `top_k` products closest to `product_id` by cosine similarity of their `embed_products` vectors."""
    is_query_product = F.col("product_id") == product_id
    query_vector = embeddings.filter(is_query_product).select("vector").scalar()
    candidates = embeddings.filter(~is_query_product).withColumn(
        "its_vector", query_vector
    )
    scored = candidates.select(
        "product_id", _dot(F.col("vector"), F.col("its_vector")).alias("similarity")
    ).dropna()
    return scored.orderBy(F.desc("similarity"), "product_id").limit(top_k)


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
