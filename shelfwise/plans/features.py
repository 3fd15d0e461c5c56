"""Jobs that derive features for every catalog row, and the reports that summarize them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    monotonically_increasing_id,
    unwrap_udt,
)

from shelfwise.functions.catalog import top_category
from shelfwise.functions.numbers import assign_fold
from shelfwise.functions.reviews import START_OF_2018
from shelfwise.functions.text import UNKNOWN_TITLE
from shelfwise.operators.categories import preprocess_products, with_flat_columns
from shelfwise.operators.distributions import (
    mean_variance,
    mean_variance_nulls,
    null_count,
)
from shelfwise.operators.feature_vectors import VectorLayout
from shelfwise.operators.imputation import (
    evaluate_imputation,
    with_category_median_price,
    with_imputed_columns,
)
from shelfwise.operators.ratings import StoredRatings, with_ratings
from shelfwise.operators.related import with_related_features
from shelfwise.operators.title_classifier import TitleClassifier
from shelfwise.sources.inputs import PROCESSED_PRODUCTS, PRODUCTS, REVIEWS
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import ScratchTable, scratch_scope

FEATURE_TABLE_COLUMNS = (
    "asin",
    "mean_rating",
    "count_rating",
    "category",
    "best_sales_rank",
    "count_also_viewed",
    "mean_price_also_viewed",
    "median_imputed_price",
    "unknown_imputed_title",
)


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product's mean rating and rating count for every catalog row."""
    return with_ratings(
        PRODUCTS.read(spark, data_dir, "asin"),
        REVIEWS.read(spark, data_dir, "asin", "overall"),
    )


def product_ratings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics of both rating features."""
    report = product_ratings(spark, data_dir).agg(
        count("*").alias("count_total"),
        *mean_variance_nulls("mean_rating"),
        *mean_variance_nulls("count_rating"),
    )
    return OutputFolder.of(spark, data_dir, output_dir).save_report(
        "product_ratings_report", report
    )


def merge_product_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Incrementally merge the input reviews into the stored rating features, without rereading earlier reviews.

    ``batch`` identifies the input batch. If omitted, the input is treated as an initial load and merged as two
    batches: reviews before 2018, and all others. A batch merged by an earlier run is skipped, and reusing its
    name for different reviews is rejected.
    """
    stored_ratings = StoredRatings(
        spark, OutputFolder.resumable(spark, output_dir).path("product_ratings")
    )
    reviews = REVIEWS.read(spark, data_dir)
    review_time = col("unix_review_time")
    if batch is None:
        stored_ratings.merge(reviews.where(review_time < START_OF_2018), "before 2018")
        stored_ratings.merge(
            reviews.where((review_time >= START_OF_2018) | review_time.isNull()),
            "from 2018",
        )
    else:
        stored_ratings.merge(reviews, batch)
    return stored_ratings.read()


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested categories and sales ranks into three scalar columns."""
    flattened = with_flat_columns(
        PRODUCTS.read(spark, data_dir, "asin", "categories", "sales_rank")
    )
    return flattened.select(
        "asin", "category", "best_sales_category", "best_sales_rank"
    )


def flatten_catalog_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics of the flattened columns."""
    report = flatten_catalog(spark, data_dir).agg(
        count("*").alias("count_total"),
        *mean_variance("best_sales_rank"),
        null_count("category"),
        count_distinct("category").alias("count_distinct_category"),
        null_count("best_sales_category"),
        count_distinct("best_sales_category").alias(
            "count_distinct_best_sales_category"
        ),
    )
    return OutputFolder.of(spark, data_dir, output_dir).save_report(
        "flatten_catalog_report", report
    )


def also_viewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and mean price of the also-viewed list for every catalog row."""
    products = PRODUCTS.read(spark, data_dir, "asin", "price", "related")
    features = with_related_features(products.select("asin", "related"), products)
    return features.select("asin", "mean_price_also_viewed", "count_also_viewed")


def also_viewed_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics of both also-viewed features."""
    report = also_viewed_features(spark, data_dir).agg(
        count("*").alias("count_total"),
        *mean_variance_nulls("mean_price_also_viewed"),
        *mean_variance_nulls("count_also_viewed"),
    )
    return OutputFolder.of(spark, data_dir, output_dir).save_report(
        "also_viewed_report", report
    )


def impute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the mean and with the median, and missing titles with ``'unknown'``."""
    imputed = with_imputed_columns(
        PRODUCTS.read(spark, data_dir, "asin", "title", "price")
    )
    return imputed.select(
        "asin", "mean_imputed_price", "median_imputed_price", "unknown_imputed_title"
    )


@scratch_scope()
def impute_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics of the imputed columns."""
    report = impute_products(spark, data_dir).agg(
        count("*").alias("count_total"),
        *mean_variance_nulls("mean_imputed_price"),
        *mean_variance_nulls("median_imputed_price"),
        count_if(col("unknown_imputed_title") == UNKNOWN_TITLE).alias(
            "num_unknown_titles"
        ),
    )
    return OutputFolder.of(spark, data_dir, output_dir).save_report(
        "impute_report", report
    )


def impute_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the category median, falling back to the catalog median."""
    products = PRODUCTS.read(spark, data_dir, "asin", "categories", "price")
    return with_category_median_price(products).select(
        "asin", "category", "imputed_price", "price_source"
    )


def price_fill_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price imputation strategies by holding out the prices of a random 25% of the products."""
    return evaluate_imputation(
        PRODUCTS.read(spark, data_dir), hidden=assign_fold("asin") == 0
    )


def prepare_processed_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flat table of id, title and category used by the embedding and encoding jobs."""
    table = OutputFolder.of(spark, data_dir, output_dir).table("products_processed")
    return table.replace(preprocess_products(PRODUCTS.read(spark, data_dir)))


@scratch_scope()
def product_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table with the rating, category, rank, also-viewed and imputed columns for every catalog row.

    The previous table is replaced only if the new row count matches the catalog's.
    """
    products = PRODUCTS.read(spark, data_dir)
    base_features = with_imputed_columns(with_flat_columns(products)).select(
        "asin",
        "category",
        "best_sales_rank",
        "median_imputed_price",
        "unknown_imputed_title",
        "related",
    )
    # Materialize the rows with a surrogate join key to avoid shuffling titles with every also-viewed entry.
    keyed = ScratchTable(
        base_features.withColumn("number", monotonically_increasing_id())
    ).rows
    enriched = keyed.drop("related").join(
        with_related_features(keyed.select("number", "related"), products), "number"
    )
    features = with_ratings(
        enriched, REVIEWS.read(spark, data_dir, "asin", "overall"), skewed_like=products
    )
    table = OutputFolder.of(spark, data_dir, output_dir).table("product_features")
    return table.replace(
        features.select(*FEATURE_TABLE_COLUMNS), expected_rows=products.count()
    )


@scratch_scope()
def product_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every catalog row's rating, rank, price, category and brand as one sparse vector for Spark ML.

    The table's ``legend`` part maps vector indices to features. Returns each stored vector's size, indices and values.
    """
    products = PRODUCTS.read(
        spark, data_dir, "asin", "brand", "price", "categories", "sales_rank"
    )
    layout = VectorLayout.fit(products)
    vectors = layout.assemble(
        products, REVIEWS.read(spark, data_dir, "asin", "overall")
    )
    table = OutputFolder.of(spark, data_dir, output_dir).table(
        "product_feature_vectors"
    )
    vector_fields = [
        unwrap_udt("features")[name].alias(f"vector_{name}")
        for name in ("size", "indices", "values")
    ]
    return table.replace(vectors, legend=layout.legend()).select("asin", *vector_fields)


def impute_category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a title classifier on the processed catalog, and impute missing categories in the nested catalog."""
    classifier = TitleClassifier.fit(
        PROCESSED_PRODUCTS.read(spark, data_dir, "title", "category")
    )
    products = PRODUCTS.read(spark, data_dir, "asin", "title", "categories")
    predicted = classifier.predict(
        products.select("asin", "title", top_category().alias("category"))
    )
    return predicted.withColumn(
        "imputed_category", coalesce("category", "predicted_category")
    )
