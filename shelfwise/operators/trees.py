"""A Spark ML regression tree for predicting ratings, with inspectable nodes and an adjustable depth limit."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.errors import IllegalArgumentException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, sqrt, when

from shelfwise.functions.numbers import SEED, ratio_of_sums, total
from shelfwise.functions.vectors import constant_vector, is_valid_vector, zeros
from shelfwise.sources import files
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import create_scratch_folder

DEFAULT_DEPTH = 5

# Minimum variance reduction for a split. Anything smaller is rounding error.
MIN_GAIN = 1e-12

NODE_SCHEMA = "node_id int, feature_index int, threshold double, train_rows bigint, prediction double, impurity double"


@dataclass(frozen=True)
class Node:
    """A tree node. The root has id 1; node i routes rows with feature <= threshold to 2i and the rest to 2i + 1."""

    node_id: int
    feature_index: int | None
    threshold: float | None
    train_rows: int
    prediction: float
    impurity: float

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1


@dataclass(frozen=True)
class RatingTree:
    """A fitted tree truncated at ``max_depth``. If fitted on empty input, it has no model and predicts null."""

    model: DecisionTreeRegressionModel | None
    grown_nodes: Mapping[int, Node]
    max_depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, max_depth: int = DEFAULT_DEPTH, seed: int = SEED
    ) -> RatingTree:
        """Fit on valid examples. An optional ``weight`` column gives the number of identical examples a row represents."""
        regressor = DecisionTreeRegressor(
            featuresCol="_vector",
            labelCol="overall",
            maxDepth=max_depth,
            minInfoGain=MIN_GAIN,
            seed=seed,
        )
        columns = ["overall", array_to_vector("features").alias("_vector")]
        if "weight" in examples.columns:
            regressor.setWeightCol("weight")
            columns.append("weight")
        # Spark ML scans its input to count rows, choose thresholds and bin features. Persisting to disk serves
        # all three passes and leaves memory free for the binned rows.
        vectors = examples.select(*columns).persist(StorageLevel.DISK_ONLY)
        try:
            model = regressor.fit(vectors)
        except IllegalArgumentException:
            # The regressor raises on empty input. Checking up front would add a Spark job to every fit.
            if not vectors.isEmpty():
                raise
            return cls(None, {}, max_depth)
        finally:
            vectors.unpersist()
        model.setPredictionCol("").setLeafCol("_leaf")
        # Saving the model is the only public way to access its internal nodes.
        path = f"{create_scratch_folder(examples.sparkSession)}/tree"
        model.save(path)
        return cls(model, _read_nodes(examples.sparkSession, path), max_depth)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingTree:
        """Load a tree written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/tree.json")
        path = f"{folder}/tree"
        if not metadata["fitted"]:
            return cls(None, {}, metadata["max_depth"])
        return cls(
            DecisionTreeRegressionModel.load(path),
            _read_nodes(spark, path),
            metadata["max_depth"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tree to ``folder``, which must not already contain one."""
        if self.model:
            self.model.save(f"{folder}/tree")
        files.write_json(
            spark,
            f"{folder}/tree.json",
            {"fitted": bool(self.model), "max_depth": self.max_depth},
        )

    def limited_to(self, max_depth: int) -> RatingTree:
        """Return the tree truncated at ``max_depth``, equivalent to refitting with that smaller limit."""
        return replace(self, max_depth=min(max_depth, self.max_depth))

    @property
    def nodes(self) -> list[Node]:
        """The nodes within the depth limit, in preorder. Leaves have no feature or threshold."""
        return [
            (
                node
                if node.depth < self.max_depth
                else replace(node, feature_index=None, threshold=None)
            )
            for node in self.grown_nodes.values()
            if node.depth <= self.max_depth
        ]

    @property
    def depth(self) -> int:
        """The actual depth of the tree."""
        return max((node.depth for node in self.nodes), default=0)

    @property
    def train_rows(self) -> int:
        return self.grown_nodes[1].train_rows if self.model else 0

    @property
    def train_mean(self) -> float | None:
        return self.grown_nodes[1].prediction if self.model else None

    @property
    def train_rmse(self) -> float | None:
        """The training RMSE, computed from the leaf variances without scanning the data."""
        squared_error = sum(
            node.impurity * node.train_rows
            for node in self.nodes
            if node.feature_index is None
        )
        return math.sqrt(squared_error / self.train_rows) if self.model else None

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's number of ``splits`` and its share of the total reduction in squared error."""
        squared_errors = {
            node.node_id: node.impurity * node.train_rows for node in self.nodes
        }
        gains: list[list[float]] = [
            [] for _ in range(self.model.numFeatures if self.model else 0)
        ]
        for node in self.nodes:
            if node.feature_index is not None:
                children_error = (
                    squared_errors[2 * node.node_id]
                    + squared_errors[2 * node.node_id + 1]
                )
                gains[node.feature_index].append(
                    squared_errors[node.node_id] - children_error
                )
        total_gain = sum(map(sum, gains))
        rows = [
            {
                "feature_index": index,
                "splits": len(split_gains),
                "importance": sum(split_gains) / total_gain if split_gains else 0.0,
            }
            for index, split_gains in enumerate(gains)
        ]
        return create_local_df(
            spark, rows, "feature_index int, splits int, importance double"
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame."""
        return create_local_df(spark, map(asdict, self.nodes), NODE_SCHEMA)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``scored`` to a batch or streaming DataFrame. Incomplete features give a null prediction."""
        predicted = (
            self._with_leaf(df)
            .withColumn("prediction", self._prediction())
            .drop("_leaf")
        )
        return predicted.withColumn("scored", col("prediction").isNotNull())

    def evaluate(self, examples: DataFrame) -> tuple[int, float | None]:
        """Return the count and root mean squared error of the given valid examples."""
        example_count, rmse_by_depth = self.evaluate_depths(examples, [self.max_depth])
        return example_count, rmse_by_depth[self.max_depth]

    def evaluate_depths(
        self, examples: DataFrame, depths: Sequence[int]
    ) -> tuple[int, dict[int, float | None]]:
        """Like ``evaluate``, but for several depth limits in one pass."""
        weight = col("weight") if "weight" in examples.columns else lit(1)
        residuals = [
            col("overall") - self.limited_to(depth)._prediction() for depth in depths
        ]
        rmse_exprs = [
            sqrt(ratio_of_sums(weight * residual * residual, weight)).alias("rmse")
            for residual in residuals
        ]
        example_count, *rmse = (
            self._with_leaf(examples).agg(total(weight), *rmse_exprs).first()
        )
        return example_count, dict(zip(depths, rmse))

    def _with_leaf(self, df: DataFrame) -> DataFrame:
        if not self.model:
            return df
        num_features = self.model.numFeatures
        is_valid = is_valid_vector(col("features"), num_features)
        vector = array_to_vector(
            when(is_valid, col("features")).otherwise(zeros(num_features))
        )
        transformed = self.model.transform(df.withColumn("_vector", vector)).drop(
            "_vector"
        )
        return transformed.withColumn("_leaf", when(is_valid, col("_leaf").cast("int")))

    def _prediction(self) -> Column:
        """Map each leaf of the full tree to its prediction. Leaves beyond the depth limit use their ancestor at that depth."""
        if not self.model:
            return lit(None).cast("double")
        leaves = [
            node for node in self.grown_nodes.values() if node.feature_index is None
        ]
        ancestors = [
            self.grown_nodes[leaf.node_id >> max(0, leaf.depth - self.max_depth)]
            for leaf in leaves
        ]
        return get(constant_vector([node.prediction for node in ancestors]), "_leaf")


def _read_nodes(spark: SparkSession, model_path: str) -> dict[int, Node]:
    """Read a saved model's nodes (at most 2 ** (depth + 1)), keyed by id and ordered to match its leaf indices."""
    rows_by_id = {
        row["id"]: row
        for row in spark.read.parquet(f"{model_path}/data").toArrow().to_pylist()
    }
    nodes, stack = {}, [(rows_by_id[0], 1)]
    while stack:
        row, node_id = stack.pop()
        feature_index = threshold = None
        if row["leftChild"] >= 0:
            feature_index, (threshold,) = (
                row["split"]["featureIndex"],
                row["split"]["leftCategoriesOrThreshold"],
            )
            stack += [
                (rows_by_id[row["rightChild"]], 2 * node_id + 1),
                (rows_by_id[row["leftChild"]], 2 * node_id),
            ]
        # Recompute the impurity, because the saved value is -1 for a leaf that had no valid split.
        row_count, label_sum, sum_of_squares = row["impurityStats"]
        impurity = max(
            (sum_of_squares - label_sum * label_sum / row_count) / row_count, 0.0
        )
        nodes[node_id] = Node(
            node_id,
            feature_index,
            threshold,
            int(row_count),
            row["prediction"],
            impurity,
        )
    return nodes
