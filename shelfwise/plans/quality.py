"""Data quality jobs for the product catalog and its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import quality
from shelfwise.operators.audit import audit_catalog, build_audit_document
from shelfwise.operators.frames import union_with_label
from shelfwise.operators.sketches import find_frequent_values
from shelfwise.sources.csv_records import read_product_records, read_review_records
from shelfwise.sources.inputs import PRODUCTS, REVIEWS
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import scratch_scope


@scratch_scope()
def catalog_audit_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit missing values, prices, categories and referential integrity in the raw CSV.

    The results are saved as a table and as a nested report.
    """
    reviews = read_review_records(spark, data_dir).typed()
    products = read_product_records(spark, data_dir).typed()
    output = OutputFolder.of(spark, data_dir, output_dir)
    audit_df = output.table("catalog_audit_report").replace(
        audit_catalog(reviews, products)
    )
    document = build_audit_document(
        audit_df, products=products.columns, reviews=reviews.columns
    )
    output.save_document("catalog_audit_report", document)
    return audit_df


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six ``catalog_audit_report`` checks on the typed reviews and products."""
    return audit_catalog(REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of the typed reviews and products."""
    return union_with_label(
        "table_name",
        reviews=quality.missing_value_counts(REVIEWS.read(spark, data_dir)),
        products=quality.missing_value_counts(PRODUCTS.read(spark, data_dir)),
    )


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product ids in the catalog that have no reviews."""
    return quality.find_unreviewed_ids(
        PRODUCTS.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product ids that have reviews but are missing from the catalog."""
    return quality.find_orphan_review_ids(
        REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def dangling_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that are referenced as related products but are missing from the catalog."""
    return quality.find_dangling_ids(PRODUCTS.read(spark, data_dir))


def repeated_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate product ids in the catalog, which would cause fan-out when joined to reviews."""
    return quality.find_duplicate_ids(
        PRODUCTS.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewer-product pairs with multiple reviews, distinguishing duplicates from distinct reviews."""
    return quality.find_duplicate_review_pairs(REVIEWS.read(spark, data_dir))


def catalog_gaps_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing titles, brands, prices, reviews and related products per top-level category."""
    return quality.count_gaps_by_category(
        PRODUCTS.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def frequent_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products and reviewers that dominate per-review statistics.

    Ids with at least 0.4% of the reviews are always reported; ids with less than 0.3% never are.
    """
    return find_frequent_values(
        REVIEWS.read(spark, data_dir),
        ["asin", "reviewer_id"],
        share=0.0035,
        error=0.0005,
    )
