"""A rating model trained only on a product catalog and its reviews."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.catalog import best_sales_rank, top_category
from shelfwise.functions.numbers import (
    NUM_FOLDS,
    finite_or_null,
    assign_fold,
    ratio_of_sums,
)
from shelfwise.functions.reviews import START_OF_2018
from shelfwise.functions.vectors import zeros
from shelfwise.operators.embeddings import EmbeddingSettings, WordVectors
from shelfwise.operators.encoding import CategoryDictionary
from shelfwise.operators.evaluation import filter_dated_ratings
from shelfwise.operators.imputation import PriceImputer
from shelfwise.operators.related import with_related_features
from shelfwise.operators.selection import DepthSearch
from shelfwise.operators.trees import RatingTree
from shelfwise.session import run_concurrently
from shelfwise.sources import files
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import ScratchTable

VALIDATION_FOLD = 0
TEST_FOLD = -1
# Sentinel for a missing feature. It is below any real count, price or rank, so a single split isolates it.
MISSING_FEATURE_VALUE = -1.0


@dataclass(frozen=True)
class ProductEncoder:
    """Encodes products as numeric feature vectors, using transformers fitted on a catalog."""

    prices: PriceImputer
    words: WordVectors
    categories: CategoryDictionary

    @classmethod
    def fit(
        cls, products: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
    ) -> ProductEncoder:
        """Fit the price imputer, the word vectors and the category dictionary."""
        fit_jobs = [
            lambda: PriceImputer.fit(products),
            lambda: WordVectors.fit(products, settings),
            lambda: CategoryDictionary.fit(
                products.select(top_category().alias("category"))
            ),
        ]
        return cls(*run_concurrently(products.sparkSession, fit_jobs))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ProductEncoder:
        """Load an encoder written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/encoder.json")
        word_vectors = WordVectors(
            spark.read.parquet(f"{folder}/word_vectors"),
            metadata["word_count"],
            metadata["vector_size"],
        )
        categories = CategoryDictionary.of(spark.read.parquet(f"{folder}/categories"))
        return cls(PriceImputer(**metadata["prices"]), word_vectors, categories)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoder to a folder that does not already contain one."""
        self.words.table.write.parquet(f"{folder}/word_vectors")
        self.categories.entries.write.parquet(f"{folder}/categories")
        metadata = {
            "prices": asdict(self.prices),
            "word_count": self.words.word_count,
            "vector_size": self.words.size,
        }
        files.write_json(spark, f"{folder}/encoder.json", metadata)

    def encode(self, products: DataFrame) -> DataFrame:
        """Return one row per ``asin`` with its ``product_features``.

        The features are the sales rank, the imputed price, the length and mean price of the also-viewed
        list, the title vector and the category's PCA components. Duplicate ids use the mean of each
        numeric feature and the category that sorts first.
        """
        numeric_cols = (
            "best_sales_rank",
            "median_imputed_price",
            "count_also_viewed",
            "mean_price_also_viewed",
        )
        imputed_df = self.prices.apply(products.where(col("asin").isNotNull())).select(
            "asin",
            "related",
            "median_imputed_price",
            best_sales_rank().alias("best_sales_rank"),
            top_category().alias("category"),
        )
        per_product_df = (
            with_related_features(imputed_df, products)
            .groupBy("asin")
            .agg(
                _feature_vector([avg(name) for name in numeric_cols]).alias("numbers"),
                F.min("category").alias("category"),
            )
        )
        components = coalesce("category_pca", zeros(len(self.categories.components())))
        return (
            self.categories.encode(per_product_df, keep_unknown=True)
            .join(self.words.embed_products(products), "asin")
            .select(
                "asin",
                concat("numbers", "title_vector", components).alias("product_features"),
            )
        )


def build_rating_examples(
    reviews: DataFrame, product_features: DataFrame, test_from: int = START_OF_2018
) -> DataFrame:
    """Build one weighted example per catalog product and review ``fold``.

    Reviews in such a group share their features, so a tree gives the same splits and predictions from their
    count (``weight``) and mean (``overall``) as from the individual reviews. Even the most reviewed product
    yields at most five rows. The ``variance`` within a row is irreducible error.

    The features begin with the mean and count of the product's training ratings. For training examples,
    these exclude both the example's own fold and the validation fold to prevent target leakage.
    Counts are scaled up to all folds, so split thresholds are consistent across training, testing and inference.
    """
    is_test = col("unix_review_time") >= test_from
    fold = col("fold")
    assigned_fold = when(is_test, TEST_FOLD).otherwise(assign_fold(*reviews.columns))
    fold_stats_df = (
        filter_dated_ratings(reviews)
        .groupBy("asin", assigned_fold.alias("fold"))
        .agg(
            F.count("*").alias("weight"),
            avg("overall").alias("overall"),
            var_pop("overall").alias("variance"),
        )
    )

    def sum_out_of_fold(amount: Column) -> Column:
        def fold_contribution(fold_id: int) -> Column:
            is_included = (
                fold == TEST_FOLD if fold_id == VALIDATION_FOLD else fold != fold_id
            )
            fold_sum = F.sum(when(fold == fold_id, amount).otherwise(0)).over(
                Window.partitionBy("asin")
            )
            return when(is_included, fold_sum).otherwise(0)

        return sum(map(fold_contribution, range(NUM_FOLDS)))

    count = sum_out_of_fold(col("weight"))
    rating_sum = sum_out_of_fold(col("weight") * col("overall"))
    folds_used = (
        when(fold == TEST_FOLD, NUM_FOLDS)
        .when(fold == VALIDATION_FOLD, NUM_FOLDS - 1)
        .otherwise(NUM_FOLDS - 2)
    )
    return (
        fold_stats_df.withColumn(
            "rating_features",
            _feature_vector(
                [try_divide(rating_sum, count), count * NUM_FOLDS / folds_used]
            ),
        )
        .join(product_features, "asin")
        .withColumn("features", concat("rating_features", "product_features"))
        .select("fold", "weight", "overall", "variance", "features")
    )


@dataclass(frozen=True)
class CatalogRatingModel:
    """A rating tree bundled with its product feature encoder."""

    encoder: ProductEncoder
    tree: RatingTree

    @classmethod
    def tune(
        cls,
        reviews: DataFrame,
        products: DataFrame,
        test_from: int = START_OF_2018,
        settings: EmbeddingSettings = EmbeddingSettings(),
    ) -> tuple[CatalogRatingModel, DataFrame]:
        """Tune tree depth on a held-out quarter of the training reviews. Return the model and its one-row test report."""
        encoder = ProductEncoder.fit(products, settings)
        examples_df = ScratchTable(
            build_rating_examples(reviews, encoder.encode(products), test_from)
        ).rows
        fold = col("fold")
        label = col("overall")
        weight = col("weight")
        train_df = examples_df.where(fold != TEST_FOLD)
        test_df = examples_df.where(fold == TEST_FOLD)

        search = DepthSearch.run(train_df, fold == VALIDATION_FOLD)
        test_rows, group_mean_rmse = search.best_tree.evaluate(test_df)
        baseline_residual = (
            label - train_df.agg(ratio_of_sums(weight * label, weight)).scalar()
        )
        within_group_std, baseline_rmse = test_df.agg(
            sqrt(ratio_of_sums(weight * col("variance"), weight)),
            sqrt(
                ratio_of_sums(weight * (col("variance") + baseline_residual**2), weight)
            ),
        ).first()
        report = {
            "train_rows": search.train_rows,
            "test_rows": test_rows,
            "best_depth": search.best_depth,
            "test_rmse": (
                None
                if group_mean_rmse is None
                else math.hypot(group_mean_rmse, within_group_std)
            ),
            "baseline_rmse": baseline_rmse,
        }
        schema = "train_rows bigint, test_rows bigint, best_depth int, test_rmse double, baseline_rmse double"
        return cls(encoder, search.best_tree), create_local_df(
            reviews.sparkSession, [report], schema
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CatalogRatingModel:
        """Load a model written by ``save``."""
        return cls(ProductEncoder.load(spark, folder), RatingTree.load(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tree and its encoder to a folder that does not already contain them."""
        run_concurrently(
            spark,
            [
                lambda: self.encoder.save(spark, folder),
                lambda: self.tree.save(spark, folder),
            ],
        )

    def predict(self, reviews: DataFrame, products: DataFrame) -> DataFrame:
        """Return a ``prediction`` of the next rating for each ``asin``, given its review history."""
        rating = finite_or_null(col("overall"))
        history_df = reviews.groupBy("asin").agg(
            avg(rating).alias("mean"), F.count(rating).alias("count")
        )
        features = concat(
            _feature_vector([col("mean"), coalesce("count", lit(0))]),
            "product_features",
        )
        features_df = (
            self.encoder.encode(products)
            .join(history_df, "asin", "left")
            .withColumn("features", features)
        )
        return self.tree.score(features_df).select("asin", "prediction")


def _feature_vector(columns: list[Column]) -> Column:
    return array(
        *[
            coalesce(finite_or_null(column.cast("double")), lit(MISSING_FEATURE_VALUE))
            for column in columns
        ]
    )
