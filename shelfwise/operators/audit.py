"""Audit a catalog and its reviews, producing a report with six sections.

====  =========================================================================
q1    percentage of missing values in every column except each table's first
q2    correlation between rating and price
q3    mean, standard deviation, median, minimum and maximum price
q4    product count per top-level category
q5    1 if any product has no reviews
q6    1 if any related id is missing from the catalog
====  =========================================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, signum, when

from shelfwise.functions.catalog import all_related_ids, top_category
from shelfwise.functions.numbers import round_half_even, total
from shelfwise.operators.correlation import (
    compute_pair_moments,
    pearson_correlation,
    pool_moments,
    price_moments,
    rating_moments,
)
from shelfwise.operators.distributions import describe
from shelfwise.operators.frames import union_with_label
from shelfwise.operators.joins import anti_join_aggregated, distinct_ids
from shelfwise.operators.quality import missing_flags
from shelfwise.session import run_concurrently
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import ScratchTable

PRICE_ITEMS = {"mean": "mean", "std": "std", "50%": "p50", "min": "min", "max": "max"}


def audit_catalog(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per audit ``section`` and ``item``, with its raw ``value`` and ``rounded`` value.

    Each input is scanned once to avoid repeated CSV parsing. If an input has a ``missing`` struct,
    as produced by ``CsvRecords.typed``, those flags determine which values count as missing.
    """
    spark = reviews.sparkSession
    review_flags = _missing_flags_by_column(reviews)
    product_flags = _missing_flags_by_column(products)
    review_stats, catalog = run_concurrently(
        spark,
        [
            lambda: _aggregate_reviews(reviews, review_flags),
            lambda: _project_products(products, product_flags),
        ],
    )
    missing_percentages = _missing_percent(
        "reviews", review_stats, review_flags
    ) + _missing_percent("products", catalog, product_flags)

    price_stats = describe(catalog.rows, ["price"]).select(
        [col(name).alias(item) for item, name in PRICE_ITEMS.items()]
    )
    category_counts = catalog.rows.groupBy(col("category").alias("item")).agg(
        F.count("*").alias("value")
    )
    product_moments = price_moments(catalog.rows.where(col("asin").isNotNull())).join(
        review_stats.rows, "asin", "left"
    )
    related_ids = catalog.rows.select(explode("related_ids").alias("asin"))
    sections = {
        "q1": create_local_df(spark, missing_percentages, "item string, value double"),
        "q2": pool_moments(compute_pair_moments(product_moments)).select(
            lit("correlation").alias("item"), pearson_correlation().alias("value")
        ),
        "q3": price_stats.unpivot([], None, "item", "value"),
        "q4": category_counts.where(col("item").isNotNull()),
        "q5": _check_missing_ids(
            "unreviewed", distinct_ids(catalog.rows), review_stats.rows
        ),
        "q6": _check_missing_ids(
            "dangling", distinct_ids(related_ids), distinct_ids(catalog.rows)
        ),
    }
    return union_with_label("section", **sections).withColumn(
        "rounded", round_half_even(col("value"))
    )


def build_audit_document(audit: DataFrame, **columns: list[str]) -> dict:
    """Build a nested dict of rounded values from stored ``audit_catalog`` output, with each table's ``columns`` in order.

    Only the category counts grow with the catalog, so they are returned as an iterator that loads one
    partition at a time.
    """
    is_category = col("section") == "q4"
    category_counts = (
        audit.where(is_category)
        .select("item", col("rounded").cast("long"))
        .orderBy("item")
    )
    sections: dict[str, dict] = {f"q{number}": {} for number in range(1, 7)}
    for row in audit.where(~is_category).collect():
        sections[row["section"]][row["item"]] = row["rounded"]
    missing_percentages = {
        table: {
            name: sections["q1"][f"{table}.{name}"]
            for name in names
            if f"{table}.{name}" in sections["q1"]
        }
        for table, names in columns.items()
    }
    return {
        "q1": missing_percentages,
        "q2": sections["q2"]["correlation"],
        "q3": {item: sections["q3"][item] for item in PRICE_ITEMS},
        "q4": category_counts.toLocalIterator(),
        "q5": int(sections["q5"]["unreviewed"]),
        "q6": int(sections["q6"]["dangling"]),
    }


def compute_review_totals(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate reviews into one mergeable row of audit statistics, given the catalog's ``price_moments``."""
    missing_counts = {
        f"missing_{name}": count_if(flag)
        for name, flag in missing_flags(reviews).items()
    }
    counts = [
        count.alias(name)
        for name, count in {"review_rows": F.count("*"), **missing_counts}.items()
    ]
    is_orphan = col("asin").isNotNull() & col("count_price").isNull()
    product_moments = (
        rating_moments(reviews, *counts)
        .join(prices, "asin", "left")
        .withColumn("orphan_rows", when(is_orphan, col("review_rows")))
    )
    return pool_moments(
        compute_pair_moments(product_moments),
        counters=["review_rows", *missing_counts, "orphan_rows"],
    )


def merge_review_totals(totals: DataFrame) -> DataFrame:
    """Merge ``compute_review_totals`` results for disjoint sets of reviews into one row."""
    return pool_moments(totals, counters=_counter_columns(totals))


def compute_review_metrics(totals: DataFrame) -> DataFrame:
    """Return the counts, number of ``pairs`` and ``correlation`` from a ``compute_review_totals`` row."""
    return totals.select(
        *_counter_columns(totals), "pairs", pearson_correlation().alias("correlation")
    )


def _counter_columns(totals: DataFrame) -> list[str]:
    return [
        "review_rows",
        *[name for name in totals.columns if name.startswith("missing_")],
        "orphan_rows",
    ]


def _missing_flags_by_column(df: DataFrame) -> dict[str, Column]:
    if "missing" in df.columns:
        flags = {name: col("missing")[name] for name in df.select("missing.*").columns}
    else:
        flags = missing_flags(df)
    return dict(list(flags.items())[1:])


def _aggregate_reviews(reviews: DataFrame, flags: dict[str, Column]) -> ScratchTable:
    counts = {
        "rows": F.count("*"),
        **{f"missing_{name}": count_if(flag) for name, flag in flags.items()},
    }
    product_moments = rating_moments(
        reviews, *[count.alias(name) for name, count in counts.items()]
    )
    return ScratchTable(product_moments, **{name: total(name) for name in counts})


def _project_products(products: DataFrame, flags: dict[str, Column]) -> ScratchTable:
    projected = products.select(
        "asin",
        "price",
        when(col("categories").isNotNull(), coalesce(top_category(), lit(""))).alias(
            "category"
        ),
        all_related_ids().alias("related_ids"),
        *[flag.alias(f"missing_{name}") for name, flag in flags.items()],
    )
    missing_counts = {f"missing_{name}": count_if(f"missing_{name}") for name in flags}
    return ScratchTable(projected, rows=F.count("*"), **missing_counts)


def _missing_percent(
    table_name: str, scratch_table: ScratchTable, flags: dict[str, Column]
) -> list[dict]:
    row_count = scratch_table.metrics["rows"]
    return [
        {
            "item": f"{table_name}.{name}",
            "value": (
                100 * scratch_table.metrics[f"missing_{name}"] / row_count
                if row_count
                else None
            ),
        }
        for name in flags
    ]


def _check_missing_ids(
    item: str, ids: DataFrame, reference_ids: DataFrame
) -> DataFrame:
    missing_ids = anti_join_aggregated(ids, reference_ids, "asin")
    return missing_ids.agg(lit(item).alias("item"), signum(F.count("*")).alias("value"))
