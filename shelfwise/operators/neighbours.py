"""Exact and approximate nearest neighbour search by cosine similarity.

Inputs must have a unique ``id`` and a non-zero ``vector``. Results have ``id``, ``neighbours`` and
``similarities``, in descending order of similarity and excluding self-matches. Rows are partitioned
into tiles of bounded size. Each task scores a tile by matrix multiplication and emits only the
top hits per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.functions.numbers import assign_fold
from shelfwise.operators import neighbour_tasks
from shelfwise.operators.frames import union_all
from shelfwise.operators.joins import lookup_join
from shelfwise.session import shuffle_partitions
from shelfwise.sources.workspace import ScratchTable

# Approximate maximum number of queries, and of candidates, per tile.
TILE_ROWS = 16_384

MAX_LEVELS = 6
SAMPLE_PER_BRANCH = 100


@dataclass(frozen=True)
class SearchSettings:
    """Approximate search settings: target cell size, and the target recall and maximum branches per split."""

    cell_rows: int = 2000
    recall: float = 0.93
    max_branches: int = 1024


def exact_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``k`` most similar candidates per query by brute force. Intended for small query sets."""
    query_tiles, candidate_tiles = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, candidates)
    )
    flagged_dfs = [
        _unit_vectors(df).withColumns(
            {"is_query": lit(is_query), "is_candidate": lit(not is_query)}
        )
        for df, is_query in ((queries, True), (candidates, False))
    ]
    single_cell_cols = {
        "cell": lit(1),
        "query_tiles": lit(query_tiles),
        "candidate_tiles": lit(candidate_tiles),
    }
    return _search_cells(union_all(flagged_dfs).withColumns(single_cell_cols), k)


def all_exact_neighbours(
    vectors: DataFrame, k: int, cell_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of every row in a materialized table.

    K-means partitions the rows into cells. Each row searches its own cell first, then probes only
    the cells whose boundary is closer than its current k-th nearest hit.
    """
    unit_vectors = _unit_vectors(vectors)
    cell_count = min(
        math.ceil(vectors.count() / cell_rows), SearchSettings.max_branches
    )
    if cell_count <= 1:
        return exact_neighbours(vectors, vectors, k)
    sample = (
        unit_vectors.orderBy(xxhash64("id"))
        .limit(SAMPLE_PER_BRANCH * cell_count)
        .toArrow()
    )
    centroids = neighbour_tasks.fit_cell_centroids(sample["unit"], cell_count)

    @arrow_udf("bigint")
    def assign_cell(unit_vector: pa.Array) -> pa.Array:
        return neighbour_tasks.assign_cells(unit_vector, centroids)

    @arrow_udf("array<bigint>")
    def find_probe_cells(unit_vector: pa.Array, min_similarity: pa.Array) -> pa.Array:
        return neighbour_tasks.find_cells_to_probe(
            unit_vector, min_similarity, centroids
        )

    def find_hits(queries: DataFrame) -> DataFrame:
        role_flags = {
            "is_query": col("is_query").isNotNull(),
            "is_candidate": col("is_query").isNull(),
        }
        rows = union_all(
            [queries.withColumn("is_query", lit(True)), assigned]
        ).withColumns(role_flags)
        sizes = rows.groupBy("cell").agg(
            count_if("is_query").alias("q"), count_if("is_candidate").alias("c")
        )
        tile_counts = sizes.select(
            "cell",
            _tile_count("q").alias("query_tiles"),
            _tile_count("c").alias("candidate_tiles"),
        )
        return _search_tiles(rows.join(broadcast(tile_counts), "cell"), k)

    assigned = ScratchTable(unit_vectors.withColumn("cell", assign_cell("unit"))).rows
    same_cell_hits = ScratchTable(_merge_top_k_hits(find_hits(assigned), k)).rows
    min_similarity = coalesce(-get("hits", k - 1)["distance"], lit(-1.0))
    probes = assigned.join(same_cell_hits, "id").select(
        "id", "unit", find_probe_cells("unit", min_similarity).alias("cells")
    )
    probe_queries = ScratchTable(probes).rows.select(
        "id", "unit", explode("cells").alias("cell")
    )
    return _to_neighbour_lists(
        _merge_top_k_hits(union_all([same_cell_hits, find_hits(probe_queries)]), k)
    )


def approximate_neighbours(
    vectors: DataFrame, k: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours of every row in a materialized table, at near-linear cost.

    Hierarchical k-means partitions the rows into cells, recursively splitting oversized ones. Each row is a
    candidate in its own cell and a query in the few nearest cells. The probe count is estimated from the data.
    """
    unit_vectors = _unit_vectors(vectors).withColumn("direction", xxhash64("unit"))
    rows = _with_candidate_flag(unit_vectors, k).select(
        "id",
        "unit",
        lit(1).cast("bigint").alias("cell"),
        lit(1).alias("detour"),
        "is_candidate",
    )

    leaf_dfs = []
    for level in range(MAX_LEVELS + 1):
        needs_split = (col("candidates") > 4 * settings.cell_rows) & lit(
            level < MAX_LEVELS
        )
        cells = ScratchTable(
            rows.groupBy("cell").agg(
                count("*").alias("queries"),
                count_if("is_candidate").alias("candidates"),
            ),
            large=count_if(needs_split),
        )
        if cells.metrics["large"] < cells.row_count or not cells.row_count:
            leaf_dfs.append(
                lookup_join(rows, cells.rows.where(~needs_split), "cell", "inner")
            )
        if not cells.metrics["large"]:
            break
        rows = ScratchTable(
            _split_cells(rows, cells.rows.where(needs_split), k, settings)
        ).rows

    tile_cols = {
        "query_tiles": _tile_count("queries"),
        "candidate_tiles": _tile_count("candidates"),
        "is_query": lit(True),
    }
    return _search_cells(union_all(leaf_dfs).withColumns(tile_cols), k)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    # ``zip_with`` evaluates the norm once per row, whereas ``transform`` would evaluate it per element.
    unit_vector = zip_with(
        "vector",
        array_repeat(norm, array_size("vector")),
        lambda x, divisor: x / divisor,
    )
    return vectors.select("id", unit_vector.cast("array<float>").alias("unit"))


def _with_candidate_flag(unit_vectors: DataFrame, k: int) -> DataFrame:
    """Flag the rows that may be returned as neighbours. All rows remain queries.

    Clustering cannot separate duplicate vectors, so only the first ``k + 1`` in each group of duplicates
    are candidates. That is enough to fill any neighbour list with the same similarities.
    """
    duplicate_rank = row_number().over(Window.partitionBy("direction").orderBy("id"))
    last_candidates = unit_vectors.withColumn("copy", duplicate_rank).where(
        col("copy") == k + 1
    )
    cutoffs = ScratchTable(
        last_candidates.select("direction", col("id").alias("last_id"))
    ).rows
    return lookup_join(unit_vectors, cutoffs, "direction").withColumn(
        "is_candidate", col("id") <= coalesce("last_id", "id")
    )


def _tile_count(row_count_col: str) -> Column:
    return greatest(ceil(col(row_count_col) / TILE_ROWS), lit(1)).cast("int")


def _split_cells(
    assigned: DataFrame, cells: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Fit centroids on a bounded sample of each cell, then route its rows to child cells in bounded slices."""
    recall = settings.recall
    max_branches = settings.max_branches
    branch_count = least(
        ceil(col("candidates") / settings.cell_rows), lit(max_branches)
    )
    cells = cells.withColumns(
        {"branches": branch_count, "slices": _tile_count("queries")}
    )
    rows = lookup_join(assigned, cells, "cell", "inner")

    sample = (
        rows.withColumn("draw", xxhash64("cell", "id"))
        .where(
            col("is_candidate")
            & (pmod("draw", "candidates") < SAMPLE_PER_BRANCH * col("branches"))
        )
        .select("cell", "branches", "draw", "unit")
    )
    centroids = _repartition_and_group(sample, "cell").applyInArrow(
        lambda cell_sample: neighbour_tasks.fit_branch_centroids(
            cell_sample, min_members=2 * (k + 1), recall=recall
        ),
        "cell bigint, branch bigint, centre array<double>, probes bigint",
    )
    # A large cell has many slices, so repartition first to replicate its centroids in parallel.
    partitioned = centroids.join(cells, "cell").repartition(
        shuffle_partitions(cells.sparkSession), "cell", "branch"
    )
    centroids_per_slice = partitioned.select(
        *centroids.columns, explode(sequence(lit(0), col("slices") - 1)).alias("slice")
    )
    sliced = rows.select(
        *assigned.columns, assign_fold("id", folds=col("slices")).alias("slice")
    )
    return (
        _repartition_and_group(sliced, "cell", "slice")
        .cogroup(centroids_per_slice.groupBy("cell", "slice"))
        .applyInArrow(
            lambda batch, cell_centroids: neighbour_tasks.route_to_centroids(
                batch, cell_centroids, max_branches
            ),
            assigned.schema,
        )
    )


def _search_cells(rows: DataFrame, k: int) -> DataFrame:
    return _to_neighbour_lists(_merge_top_k_hits(_search_tiles(rows, k), k))


def _search_tiles(rows: DataFrame, k: int) -> DataFrame:
    """Score each query-candidate pair of a cell in exactly one tile and return the top ``hits`` per query and tile."""

    def assign_tiles(tile_count_col: str, replicate_col: str) -> tuple[Column, Column]:
        tile_index = assign_fold("id", folds=col(tile_count_col))
        return tile_index, explode(
            when(
                col(replicate_col), sequence(lit(0), col(tile_count_col) - 1)
            ).otherwise(array(tile_index))
        )

    assigned_row, tile_rows = assign_tiles("query_tiles", "is_candidate")
    assigned_column, tile_columns = assign_tiles("candidate_tiles", "is_query")
    tiled = (
        rows.withColumn("tile_row", tile_rows)
        .withColumn("is_query", col("is_query") & (col("tile_row") == assigned_row))
        .withColumn("tile_column", tile_columns)
        .withColumn(
            "is_candidate",
            col("is_candidate") & (col("tile_column") == assigned_column),
        )
        .select(
            "cell", "tile_row", "tile_column", "id", "unit", "is_query", "is_candidate"
        )
    )
    return _repartition_and_group(
        tiled, "cell", "tile_row", "tile_column"
    ).applyInArrow(
        lambda tile: neighbour_tasks.find_nearest_candidates(tile, k),
        "id string, hits array<struct<distance: float, id: string>>",
    )


def _merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return hits.groupBy("id").agg(
        F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    )


def _to_neighbour_lists(top_hits: DataFrame) -> DataFrame:
    similarities = transform(
        "hits.distance",
        lambda distance: greatest(least(-distance, lit(1.0)), lit(-1.0)),
    )
    return top_hits.select(
        "id", col("hits.id").alias("neighbours"), similarities.alias("similarities")
    )


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` across all shuffle partitions, since AQE would size them by bytes rather than compute cost."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)
