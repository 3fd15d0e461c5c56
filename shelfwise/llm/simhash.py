"""Near-duplicate clustering with SimHash and bit-sliced fingerprint comparison.

Fingerprints are split into more *parts* than the maximum Hamming distance, so near duplicates match exactly
on several parts (Manku, Jain and Das Sarma, 2007). Each combination of parts assigns a fingerprint to one
*bucket*, and comparing only within buckets misses no edge. Buckets are hashed into *cells* of a few thousand
rows, the unit of work. To handle skew, an oversized cell is split into tiles and each pair of tiles is
compared in its own group, which bounds group size without dropping any candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwise.llm.documents import id_type, text_hash, text_or_empty
from shelfwise.llm.tasks.bit_slices import find_edges_within_buckets
from shelfwise.llm.tasks.fingerprints import with_fingerprints
from shelfwise.operators.components import compute_component_labels
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.workspace import CountedFrame, ScratchTable


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``shingle_words`` and ``radius`` determine the result; the others only tune performance.

    With ``radius=3`` and ``agreeing_parts=2``, each fingerprint gets 10 bucket keys of 25 or 26 bits. For 30
    billion uniformly distributed fingerprints, a bucket holds 450 to 900 of them, or 7 to 14 blocks.
    """

    shingle_words: int = 3
    radius: int = 3
    agreeing_parts: int = 2
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words, self.radius + 1, self.agreeing_parts, self.tile_rows
            )
            < 1
        ):
            raise ValueError(
                "The radius must be at least 0, and the other settings at least 1."
            )

    @property
    def bucket_masks(self) -> list[int]:
        """Signed 64-bit masks, one per combination of ``agreeing_parts`` parts."""
        part_count = self.radius + self.agreeing_parts
        part_masks = [
            sum(1 << bit for bit in range(part, 64, part_count))
            for part in range(part_count)
        ]
        return [
            (sum(subset) + 2**63) % 2**64 - 2**63
            for subset in combinations(part_masks, self.agreeing_parts)
        ]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a signed 64-bit ``fingerprint`` of the full text for each row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Null text and text with no words have fingerprint 0.
    """
    texts = docs.select(
        "doc_id", text_hash(), text_or_empty().cast("binary").alias("text")
    )
    schema = f"doc_id {id_type(docs)}, text_hash bigint, fingerprint bigint"
    return texts.mapInArrow(
        partial(with_fingerprints, shingle_words=shingle_words), schema
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Extend ``compute_fingerprints`` with ``component_id`` (the connected component's smallest id) and ``kept``.

    Texts with no words are clustered normally. Rows with duplicate ids are each clustered by their own
    text and are ``kept`` if that id is the component's smallest. Null ids sort last. Text is never
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    fingerprints = ScratchTable(compute_fingerprints(docs, settings.shingle_words)).rows
    fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_fingerprints = ScratchTable(fingerprint_counts)
    labels = compute_component_labels(
        find_spanning_edges(distinct_fingerprints, settings)
    )

    # A fingerprint with one row and no edges is a singleton cluster and needs no further join.
    labelled_df = distinct_fingerprints.rows.join(
        labels.rows.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    duplicates = labelled_df.where(col("label").isNotNull() | (col("copies") > 1))
    members = ScratchTable(
        duplicates.withColumn("label", coalesce("label", "fingerprint")),
        replacing=labels,
    )
    component_ids = members.rows.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = lookup_join(
        members.rows, CountedFrame(component_ids, members.row_count), "label"
    ).select("fingerprint", "component_id")
    distinct_fingerprints.discard()

    clustered_df = lookup_join(
        fingerprints, ScratchTable(clusters, replacing=members), "fingerprint"
    )
    component_id = coalesce("component_id", "doc_id")
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return clustered_df.select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
        "text_hash",
    )


def find_spanning_edges(
    distinct_fingerprints: CountedFrame, settings: SimHashSettings
) -> DataFrame:
    """Return enough (``source``, ``target``) edges to connect every pair of fingerprints within the Hamming radius."""
    masks = settings.bucket_masks
    radius = settings.radius
    tile_rows = settings.tile_rows
    buckets = array(
        *[xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )
    cell_count = max(
        math.ceil(distinct_fingerprints.row_count * len(masks) / tile_rows), 1
    )
    entries = distinct_fingerprints.rows.select(
        "fingerprint", explode(buckets).alias("bucket")
    )
    entries = entries.withColumn("cell", pmod("bucket", lit(cell_count)))

    cell_sizes = entries.groupBy("cell").agg(
        ceil(count("*") / tile_rows).cast("int").alias("tiles")
    )
    skewed_cells = ScratchTable(cell_sizes.where(col("tiles") > 2))
    tile_count = coalesce("tiles", lit(2))
    tiled_df = lookup_join(entries, skewed_cells, "cell").withColumn(
        "own", pmod(xxhash64("fingerprint"), tile_count).cast("int")
    )
    paired_df = tiled_df.withColumn(
        "other", explode(sequence(lit(0), tile_count - 1))
    ).where("own != other")
    tile_pair_id = greatest("own", "other").cast("long") * tile_count + least(
        "own", "other"
    )
    groups = paired_df.select(
        "cell", tile_pair_id.alias("meeting"), "bucket", "fingerprint"
    ).groupBy("cell", "meeting")
    edges = groups.applyInArrow(
        lambda group: find_edges_within_buckets(group, radius),
        "source bigint, target bigint",
    )
    return edges.distinct()
