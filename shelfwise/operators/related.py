"""Features derived from related-product lists.

The catalog is always aggregated to one row per id before a list is joined to it. An id that is both
frequently referenced and duplicated in the catalog therefore adds weight to a sum without causing join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    struct,
    when,
)

from shelfwise.functions.catalog import ALSO_VIEWED, related_ids, top_category
from shelfwise.functions.numbers import (
    finite_or_null,
    zero_if_null,
    ratio_of_sums,
    total,
)
from shelfwise.operators.distributions import mean_variance
from shelfwise.operators.joins import (
    ROW_ID,
    aggregate_array_lookup,
    distinct_ids,
    lookup_join,
    estimate_partition_count,
    with_row_id,
)
from shelfwise.operators.ratings import ratings_per_product
from shelfwise.session import shuffle_partitions
from shelfwise.sources.workspace import ScratchTable


def explode_related(
    products: DataFrame, columns: Sequence[Column | str] = ("asin",)
) -> DataFrame:
    """Explode each product to one row per ``relation`` and ``related_id``. Null or empty collections yield nulls."""
    lists_df = products.select(
        *columns, explode_outer("related").alias("relation", "ids")
    )
    return lists_df.withColumn("related_id", explode_outer("ids")).drop("ids")


def with_related_features(
    products: DataFrame, catalog: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Replace the ``related`` column with ``count_<relation>`` and ``mean_price_<relation>``.

    The count is the raw length of the list. The mean is taken over every match between a list entry
    and a catalog row with that id and a finite price.
    """
    ids = related_ids(relation)
    lists_df = products.withColumns(
        {f"count_{relation}": array_size(ids), "related": ids}
    )
    mean_price = {f"mean_price_{relation}": ratio_of_sums("price_sum", "priced_rows")}
    return aggregate_array_lookup(
        lists_df, "related", _aggregate_prices_by_id(catalog), "asin", **mean_price
    )


def compute_relation_features(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the list length and the referenced products' mean price and rating, per product and relation."""
    targets_df = _aggregate_prices_by_id(products).join(
        ratings_per_product(reviews).select("asin", "mean_rating"), "asin", "left"
    )
    lists_df = (
        products.select("asin", explode("related").alias("relation", "ids"))
        .where(col("ids").isNotNull())
        .withColumn("list_length", array_size("ids"))
    )
    # Materialize the lists with row ids, so that only the row id is shuffled with each entry.
    materialized = ScratchTable(with_row_id(lists_df), entries=total("list_length"))
    spark = products.sparkSession
    partitions = max(
        shuffle_partitions(spark),
        estimate_partition_count(spark, materialized.metrics["entries"]),
    )
    rated_listings = when(col("mean_rating").isNotNull(), col("listings"))
    features_df = aggregate_array_lookup(
        materialized.rows.select(ROW_ID, "ids"),
        "ids",
        targets_df.repartition(partitions, "asin"),
        "asin",
        partitions=partitions,
        listed_entries=count("listings").cast("int"),
        mean_price=ratio_of_sums("price_sum", "priced_rows"),
        mean_rating=ratio_of_sums(col("mean_rating") * rated_listings, rated_listings),
    )
    return (
        materialized.rows.drop("ids")
        .join(features_df.hint("merge"), ROW_ID)
        .drop(ROW_ID)
    )


def count_inbound_references(
    products: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Count the references and distinct referencing products per catalog id. Both are 0 for unreferenced ids."""
    reference_counts_df = (
        _explode_relation(products, relation)
        .groupBy("asin")
        .agg(
            count("*").alias("mentions"),
            count_distinct("lister").alias("listing_products"),
        )
    )
    joined_df = distinct_ids(products).join(reference_counts_df, "asin", "left")
    return joined_df.withColumns(
        {name: zero_if_null(name) for name in ("mentions", "listing_products")}
    )


def price_summary_with_unreferenced(
    products: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Summarize the mean related-product price as legacy reports did, for comparison with them.

    Those reports take one mean per referencing id, not per row, and group all unreferenced rows
    under the null id, which then counts as one more product.
    """
    feature = f"mean_price_{relation}"
    references_df = _explode_relation(products, relation)
    prices_df = _aggregate_prices_by_id(products)
    referenced_ids_df = references_df.select(
        "asin", lit(True).alias("mentioned")
    ).distinct()

    def if_unreferenced(name: str) -> Column:
        return when(col("mentioned").isNull(), col(name))

    null_group_df = prices_df.join(referenced_ids_df, "asin", "left").select(
        col("listings").alias("count_total"),
        if_unreferenced("listings").alias("unreferenced_rows"),
        if_unreferenced("price_sum").alias("price_sum"),
        if_unreferenced("priced_rows").alias("priced_rows"),
    )
    row_counts = [
        total(name).alias(name) for name in ("count_total", "unreferenced_rows")
    ]
    null_count = (total("count_total") - count(feature)).alias(f"num_nulls_{feature}")
    return (
        lookup_join(references_df, prices_df, "asin", "inner")
        .unionByName(null_group_df, allowMissingColumns=True)
        .groupBy("lister")
        .agg(*row_counts, ratio_of_sums("price_sum", "priced_rows").alias(feature))
        .agg(*row_counts, *mean_variance(feature), null_count)
    )


def aggregate_category_links(products: DataFrame) -> DataFrame:
    """Compute the link count and mean price difference per relation and pair of top-level categories."""
    sources_df = (
        explode_related(products, [top_category().alias("source_category"), "price"])
        .groupBy("relation", "source_category", col("related_id").alias("asin"))
        .agg(struct(*_price_aggregates()).alias("source"))
    )
    targets_df = products.groupBy("asin", top_category().alias("target_category")).agg(
        struct(*_price_aggregates()).alias("target")
    )
    source, target = col("source"), col("target")
    price_diff_sum = (
        target["price_sum"] * source["priced_rows"]
        - source["price_sum"] * target["priced_rows"]
    )
    return (
        sources_df.join(targets_df, "asin")
        .groupBy("relation", "source_category", "target_category")
        .agg(
            total(source["listings"] * target["listings"]).alias("links"),
            ratio_of_sums(
                price_diff_sum, source["priced_rows"] * target["priced_rows"]
            ).alias("mean_price_gap"),
        )
    )


def _explode_relation(products: DataFrame, relation: str) -> DataFrame:
    return products.select(
        col("asin").alias("lister"), explode(related_ids(relation)).alias("asin")
    )


def _aggregate_prices_by_id(products: DataFrame) -> DataFrame:
    return products.groupBy("asin").agg(*_price_aggregates())


def _price_aggregates() -> list[Column]:
    price = finite_or_null(col("price"))
    return [
        count("*").alias("listings"),
        count(price).alias("priced_rows"),
        F.sum(price).alias("price_sum"),
    ]
