"""Imputation of missing prices and titles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from shelfwise.functions.catalog import top_category
from shelfwise.functions.numbers import finite_or_null, root_mean_squared_error
from shelfwise.functions.text import title_or_unknown
from shelfwise.operators.distributions import describe
from shelfwise.operators.frames import aggregate_to_rows
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.related import with_related_features
from shelfwise.sources.workspace import ScratchTable


@dataclass(frozen=True)
class PriceImputer:
    """Imputes prices with the catalog mean and exact lower median. Both are ``None`` if there are no prices."""

    mean: float | None
    median: float | None

    @classmethod
    def fit(cls, products: DataFrame) -> PriceImputer:
        """Compute the mean and median in one pass, from prices cast to 32-bit floats."""
        price_stats = describe(
            products.select(_float_price().alias("price")), ["price"]
        )
        return cls(*price_stats.select("mean", "lower_median").first())

    def apply(self, products: DataFrame) -> DataFrame:
        """Add ``mean_imputed_price`` and ``median_imputed_price``, as 32-bit floats."""
        fill_values = {
            "mean_imputed_price": self.mean,
            "median_imputed_price": self.median,
        }
        return products.withColumns(
            {
                name: coalesce(_float_price(), lit(value).cast("float"))
                for name, value in fill_values.items()
            }
        )


def with_imputed_columns(products: DataFrame) -> DataFrame:
    """Add mean- and median-imputed prices, fitted on ``products``, and ``unknown_imputed_title``."""
    imputed = PriceImputer.fit(products).apply(products)
    return imputed.withColumn("unknown_imputed_title", title_or_unknown(col("title")))


def with_category_median_price(products: DataFrame) -> DataFrame:
    """Add ``category``, ``imputed_price`` and ``price_source``.

    Missing prices are imputed with the lower median of the top-level category, falling back to that of
    the whole catalog. ``price_source`` is ``own``, ``category``, ``catalog`` or ``none``.
    """
    categorized = products.withColumn("category", top_category())
    # Also include every price in the null category, so that group yields the catalog-wide median.
    category = col("category")
    null_category = lit(None)
    groups = when(category.isNull(), array(category)).otherwise(
        array(category, null_category)
    )
    price_stats = describe(
        categorized.select(explode(groups).alias("category"), "price"),
        ["price"],
        ["category"],
    )
    medians = ScratchTable(
        price_stats.select("category", "lower_median"),
        catalog=F.max(when(category.isNull(), col("lower_median"))),
    )
    candidates = {
        "own": finite_or_null(col("price")),
        "category": col("lower_median"),
        "catalog": lit(medians.metrics["catalog"]).cast("double"),
    }
    source = coalesce(
        *[when(price.isNotNull(), name) for name, price in candidates.items()],
        lit("none"),
    )
    return (
        lookup_join(categorized, medians, "category")
        .withColumns(
            {"imputed_price": coalesce(*candidates.values()), "price_source": source}
        )
        .drop("lower_median")
    )


def evaluate_imputation(products: DataFrame, hidden: Column) -> DataFrame:
    """Mask the prices of rows matching ``hidden``, impute them, and return the MAE and RMSE per ``method``."""
    price = finite_or_null(col("price"))
    masked = products.select(
        "asin",
        "categories",
        "related",
        when(~hidden, price).alias("price"),
        when(hidden, price).alias("actual"),
    )
    imputer = PriceImputer.fit(masked)
    holdout = with_category_median_price(masked).where(col("actual").isNotNull())
    predictions = with_related_features(
        holdout.select("actual", "imputed_price", "related"), masked
    )
    methods = {
        "mean": lit(imputer.mean),
        "median": lit(imputer.median),
        "category_median": col("imputed_price"),
        "also_viewed_mean": coalesce("mean_price_also_viewed", "imputed_price"),
    }
    metrics = [
        struct(
            lit(method).alias("method"),
            count("*").alias("hidden_rows"),
            avg(F.abs(col("actual") - prediction)).alias("mean_absolute_error"),
            root_mean_squared_error(col("actual"), prediction).alias("rmse"),
        )
        for method, prediction in methods.items()
    ]
    return aggregate_to_rows(predictions, metrics)


def _float_price() -> Column:
    return finite_or_null(col("price").cast("float"))
