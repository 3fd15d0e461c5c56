"""Jobs that analyze the related-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import related
from shelfwise.operators.graph import (
    ProductGraph,
    connected_components,
    pagerank,
    propagated_prices,
)
from shelfwise.sources.inputs import PRODUCTS, REVIEWS


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``related`` into one row per product, relation and related id, keeping products with no links."""
    return related.explode_related(PRODUCTS.read(spark, data_dir))


def relation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean price and mean rating of each list of related products."""
    return related.compute_relation_features(
        PRODUCTS.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def also_viewed_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inbound also-viewed references to each catalog product."""
    return related.count_inbound_references(PRODUCTS.read(spark, data_dir))


def also_viewed_report_unreferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize also-viewed prices as legacy reports did, with unreferenced products as an extra group."""
    return related.price_summary_with_unreferenced(PRODUCTS.read(spark, data_dir))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links and their price differences by source and target top-level category."""
    return related.aggregate_category_links(PRODUCTS.read(spark, data_dir))


def also_viewed_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the also-viewed graph."""
    return connected_components(ProductGraph.of(PRODUCTS.read(spark, data_dir)))


def also_viewed_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the also-viewed graph as a measure of popularity."""
    return pagerank(ProductGraph.of(PRODUCTS.read(spark, data_dir)))


def propagate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices from also-viewed products, propagating over as many hops as needed."""
    return propagated_prices(ProductGraph.of(PRODUCTS.read(spark, data_dir)))
