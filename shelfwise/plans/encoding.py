"""Jobs that encode categories as numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.catalog import top_category
from shelfwise.operators.encoding import CategoryDictionary
from shelfwise.sources.inputs import PROCESSED_PRODUCTS, PRODUCTS
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import scratch_scope


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories by frequency, with the count and share of each."""
    return CategoryDictionary.fit(
        PROCESSED_PRODUCTS.read(spark, data_dir)
    ).with_shares()


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index and one-hot vector of every product that has a category."""
    products = PROCESSED_PRODUCTS.read(spark, data_dir, "asin", "category")
    encoded = CategoryDictionary.fit(products).encode(products, components=0)
    return encoded.select("asin", "category", "category_index", "category_one_hot")


def category_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the one-hot vector of every product that has a category onto 15 principal components."""
    products = PROCESSED_PRODUCTS.read(spark, data_dir, "asin", "category")
    encoded = CategoryDictionary.fit(products).encode(products)
    return encoded.select("asin", "category", "category_index", "category_pca")


@scratch_scope()
def category_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each of the 15 principal components of the one-hot vectors."""
    return CategoryDictionary.fit(
        PROCESSED_PRODUCTS.read(spark, data_dir)
    ).explained_variance()


@scratch_scope()
def category_encoding_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mean one-hot vector and mean PCA vector of all products that have a category."""
    report = CategoryDictionary.fit(
        PROCESSED_PRODUCTS.read(spark, data_dir)
    ).mean_vectors()
    return OutputFolder.of(spark, data_dir, output_dir).save_report(
        "category_encoding_report", report
    )


@scratch_scope()
def encode_new_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the processed catalog's category dictionary, and use the saved copy to index the nested catalog."""
    fitted_dictionary = CategoryDictionary.fit(PROCESSED_PRODUCTS.read(spark, data_dir))
    table = OutputFolder.of(spark, data_dir, output_dir).table("category_dictionary")
    saved_dictionary = CategoryDictionary.of(table.replace(fitted_dictionary.entries))
    products = PRODUCTS.read(spark, data_dir).select(
        "asin", top_category().alias("category")
    )
    return saved_dictionary.index(products).select(
        "asin", "category", "status", "category_index"
    )
