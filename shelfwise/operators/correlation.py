"""The correlation of rating and price over all pairs of a review and a listing of its product.

The pairs are never formed. Each side is reduced to its moments per product, which settles the
moments of that product's pairs, and these are pooled. So the join is one to one however many
reviews or listings a product has, and stored moments can absorb later reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.numbers import (
    finite_or_null,
    zero_if_null,
    ratio_of_sums,
    total,
)

VARIABLES = ("rating", "price")
SECOND_MOMENTS = {
    "variance_rating": ("mean_rating", "mean_rating"),
    "variance_price": ("mean_price", "mean_price"),
    "covariance": ("mean_rating", "mean_price"),
}


def rating_moments(reviews: DataFrame, *further: Column) -> DataFrame:
    """Per ``asin``: the moments of its finite ratings, and any further aggregates."""
    return reviews.groupBy("asin").agg(
        *_moment_aggregates(col("overall"), "rating"), *further
    )


def price_moments(products: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``asin`` and ``keys``: the moments of the finite prices."""
    return products.groupBy("asin", *keys).agg(
        *_moment_aggregates(col("price"), "price")
    )


def rating_price_correlation(
    reviews: DataFrame, products: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Per group of the products' ``keys``: ``pairs``, ``mean_rating``, ``mean_price``, ``correlation``."""
    products_paired = compute_pair_moments(
        rating_moments(reviews).join(price_moments(products, keys), "asin")
    )
    pooled = pool_moments(products_paired.where(col("pairs") > 0), keys)
    return pooled.select(
        *keys,
        "pairs",
        "mean_rating",
        "mean_price",
        pearson_correlation().alias("correlation"),
    )


def compute_pair_moments(both_sides: DataFrame) -> DataFrame:
    """The moments of a product's pairs. Every rating meets every price, so the two do not covary."""
    pairs = zero_if_null(col("count_rating") * col("count_price"))
    return both_sides.withColumns({"pairs": pairs, "covariance": lit(0.0)})


def pool_moments(
    parts: DataFrame, keys: Sequence[str] = (), counters: Sequence[str] = ()
) -> DataFrame:
    """Combine the moments of disjoint sets of pairs per group, and add up the columns ``counters``.

    Sums of squares would cancel badly, and Spark's stable aggregates take no weights. So parts of
    equal size are pooled by those aggregates first. That leaves one row per distinct size, at most
    the square root of twice the number of pairs, to be weighed around their common mean.
    """
    extremes = {
        f"{side.__name__}_{variable}": side
        for variable in VARIABLES
        for side in (F.min, F.max)
    }
    means = [f"mean_{variable}" for variable in VARIABLES]
    plain = [total(name).alias(name) for name in ("pairs", *counters)]
    plain += [
        side(when(col("pairs") > 0, col(name))).alias(name)
        for name, side in extremes.items()
    ]

    by_size = parts.groupBy(*keys, col("pairs").alias("size")).agg(
        *plain,
        *[avg(name).alias(name) for name in means],
        *[
            (avg(name) + covar_pop(x, y)).alias(name)
            for name, (x, y) in SECOND_MOMENTS.items()
        ],
    )
    within_sizes = by_size.groupBy(*keys).agg(
        *plain,
        *[
            ratio_of_sums(col(name) * col("pairs"), "pairs").alias(name)
            for name in (*means, *SECOND_MOMENTS)
        ],
        collect_list(when(col("pairs") > 0, struct("pairs", *means))).alias("sizes"),
    )

    def between_sizes(x: str, y: str) -> Column:
        def add(so_far: Column, size: Column) -> Column:
            return so_far + size["pairs"] * (size[x] - col(x)) * (size[y] - col(y))

        return try_divide(F.aggregate("sizes", lit(0.0), add), col("pairs"))

    whole = {
        name: col(name) + between_sizes(x, y) for name, (x, y) in SECOND_MOMENTS.items()
    }
    return within_sizes.withColumns(whole).drop("sizes")


def pearson_correlation() -> Column:
    """The correlation from pooled moments; null if either variable is constant."""
    both_vary = (col("min_rating") < col("max_rating")) & (
        col("min_price") < col("max_price")
    )
    ratio = try_divide(
        col("covariance"), sqrt("variance_rating") * sqrt("variance_price")
    )
    return when(both_vary, when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio))


def _moment_aggregates(number: Column, variable: str) -> list[Column]:
    aggregates = {
        "count": count,
        "mean": avg,
        "variance": var_pop,
        "min": F.min,
        "max": F.max,
    }
    return [
        aggregate(finite_or_null(number)).alias(f"{name}_{variable}")
        for name, aggregate in aggregates.items()
    ]
