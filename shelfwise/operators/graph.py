"""Product graph algorithms: connected components, PageRank and price propagation.

Iterative algorithms checkpoint their state to shared storage at least every few iterations. This
truncates the query plan and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from shelfwise.functions.catalog import ALSO_VIEWED, related_ids
from shelfwise.functions.numbers import finite_or_null, zero_if_null, total
from shelfwise.operators.components import compute_component_labels
from shelfwise.operators.frames import union_all
from shelfwise.operators.joins import SaltedRows, anti_join_aggregated, lookup_join
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame, ScratchTable

MAX_UNION_WIDTH = 32
MIN_EDGES_PER_TASK = 100_000
CHECKPOINT_INTERVAL = 4


@dataclass(frozen=True)
class ProductGraph:
    """Directed graph of related products.

    ``nodes`` has one row per catalog product, with a numeric ``node`` ID, ``asin`` and mean ``price``.
    ``links`` has the distinct edges, as ``source`` and ``target`` node IDs, where one product lists another.
    """

    nodes: ScratchTable
    links: DataFrame

    @classmethod
    def of(cls, products: DataFrame, relation: str = ALSO_VIEWED) -> ProductGraph:
        """Build the graph, dropping duplicate edges, self-loops, null IDs and IDs missing from the catalog."""
        valid_products = products.where(col("asin").isNotNull())
        mean_prices = valid_products.groupBy("asin").agg(
            avg(finite_or_null(col("price"))).alias("price")
        )
        nodes = ScratchTable(
            mean_prices.withColumn("node", monotonically_increasing_id())
        )
        node_ids = nodes.select("asin", "node")
        adjacency = lookup_join(
            valid_products.select("asin", related_ids(relation).alias("ids")),
            node_ids,
            "asin",
            "inner",
        )
        exploded = adjacency.select(
            col("node").alias("source"), explode("ids").alias("asin")
        )
        target_asins = valid_products.select(
            explode(related_ids(relation)).alias("asin")
        )
        matched = lookup_join(
            exploded, node_ids, "asin", "inner", skewed_like=target_asins
        )
        edges = matched.select("source", col("node").alias("target"))
        return cls(nodes, edges.where(col("source") != col("target")).distinct())


def connected_components(graph: ProductGraph) -> DataFrame:
    """Return each product's weakly connected component, labelled by its smallest ``asin``, and the component size."""
    labels = compute_component_labels(graph.links)
    labelled = graph.nodes.rows.join(labels.rows, "node", "left")
    members = ScratchTable(
        labelled.select("asin", coalesce("label", "node").alias("family")),
        replacing=labels,
    )
    components = members.rows.groupBy("family").agg(
        F.min("asin").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(
        members.rows, CountedFrame(components, members.row_count), "family"
    ).drop("family")


def pagerank(
    graph: ProductGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``out_degree`` and PageRank ``score`` per ``asin``. Dangling nodes distribute their score uniformly.

    Each score is a base shared by all nodes plus the contributions from incoming edges. Only the
    contributions are stored; the base is derived so that scores sum to 1. Scores are expressed as multiples
    of the base, so every iteration reuses the same generated code. Edges are shuffled once and cached.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    edges = ScratchTable(graph.links)
    degrees = ScratchTable(
        edges.rows.groupBy("source").agg(F.count("*").cast("int").alias("out_degree"))
    )
    salted_edges = SaltedRows.of(
        lookup_join(edges.rows, degrees, "source", "inner"),
        "source",
        skewed_like=edges.rows,
    )
    weighted_edges = salted_edges.persisted(
        max_partitions=1 + edges.row_count // MIN_EDGES_PER_TASK
    )

    node_count = max(graph.nodes.row_count, 1)
    base = 1 / node_count
    checkpoint = None
    cached_dfs = []
    contributions = create_local_df(
        edges.rows.sparkSession, [], "source bigint, received double"
    )
    score = 1 + damping * zero_if_null("received")
    contribution_sum = F.sum(score / col("out_degree")).alias("sum")
    try:
        for remaining_iterations in reversed(range(iterations)):
            sums = (
                weighted_edges.join(contributions, "left")
                .groupBy("target")
                .agg(contribution_sum)
            )
            if remaining_iterations % CHECKPOINT_INTERVAL:
                cached_dfs.append(sums.persist())
                total_contribution = sums.agg(total("sum")).first()[0]
            else:
                new_checkpoint = ScratchTable(sums, all=total("sum"))
                _unpersist_all(cached_dfs)
                if checkpoint:
                    checkpoint.discard()
                sums, total_contribution, checkpoint = (
                    new_checkpoint.rows,
                    new_checkpoint.metrics["all"],
                    new_checkpoint,
                )
            previous_base, base = (
                base,
                (1 - damping * base * total_contribution) / node_count,
            )
            contributions = sums.select(
                "target", col("sum") * (previous_base / base)
            ).toDF("source", "received")
    finally:
        _unpersist_all([weighted_edges.rows, *cached_dfs])
        edges.discard()

    node_degrees = graph.nodes.rows.withColumnRenamed("node", "source").join(
        degrees.rows, "source", "left"
    )
    return node_degrees.join(contributions, "source", "left").select(
        "asin",
        zero_if_null("out_degree").alias("out_degree"),
        (base * score).alias("score"),
    )


def propagated_prices(graph: ProductGraph) -> DataFrame:
    """Return ``filled_price`` and ``fill_round``, the number of hops from a known price, per ``asin``.

    Prices propagate breadth-first: an unpriced product takes the mean of its earliest-priced neighbours.
    Edges from unpriced products are partitioned by target once and cached, so each join shuffles only the frontier.
    """
    nodes = graph.nodes.rows
    priced_nodes = nodes.where(col("price").isNotNull()).select(
        "node", "price", lit(0).alias("step")
    )
    priced_sources = CountedFrame(
        priced_nodes.select(col("node").alias("source")), graph.nodes.row_count
    )
    edges = ScratchTable(graph.links)
    unpriced_edges = ScratchTable(
        lookup_join(edges.rows, priced_sources, "source", "left_anti"), replacing=edges
    )
    salted_edges = SaltedRows.of(unpriced_edges.rows, "target").persisted(
        1 + unpriced_edges.row_count // MIN_EDGES_PER_TASK
    )
    frontier, filled_tables = priced_nodes, []
    try:
        for step in count(1):
            neighbour_prices = salted_edges.join(
                frontier.select(col("node").alias("target"), "price"), "inner"
            )
            mean_prices = neighbour_prices.groupBy(col("source").alias("node")).agg(
                avg("price").alias("price")
            )
            if filled_tables:
                mean_prices = anti_join_aggregated(
                    mean_prices, _scan_tables(filled_tables), "node"
                )
            if len(filled_tables) >= MAX_UNION_WIDTH:
                filled_tables = [ScratchTable(_scan_tables(filled_tables))]
            filled_tables.append(
                ScratchTable(mean_prices.withColumn("step", lit(step)))
            )
            if not filled_tables[-1].row_count:
                break
            frontier = filled_tables[-1].rows
    finally:
        salted_edges.rows.unpersist()
        unpriced_edges.discard()

    prices = union_all([priced_nodes, _scan_tables(filled_tables)]).toDF(
        "node", "filled_price", "fill_round"
    )
    return nodes.join(prices, "node", "left").select(
        "asin", "filled_price", "fill_round"
    )


def _unpersist_all(cached_dfs: list[DataFrame]) -> None:
    """Unpersist in reverse order, since Spark replans any cached DataFrame that depends on an unpersisted one."""
    while cached_dfs:
        cached_dfs.pop().unpersist()


def _scan_tables(tables: list[ScratchTable]) -> DataFrame:
    """Read tables that share a schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[table.path for table in tables]
    )
