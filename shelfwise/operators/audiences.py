"""Count reviewers per label, such as brand, when some product ids map to many labels.

Joining each review of such a *shared* id to all of its labels would cause a row explosion. Instead, shared ids
with the same label set are grouped into a *range*, reviewers with the same review counts in the same ranges are
grouped into an *audience*, and only audiences are joined to labels. Sets are compared by 128-bit digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from shelfwise.operators.joins import (
    count_row_occurrences,
    join_many_to_many,
    lookup_join,
    estimate_partition_count,
)
from shelfwise.sources.workspace import ScratchTable

# Ids with more labels than this are treated as shared. This caps the join fan-out per review for all other ids.
MAX_DIRECT_LABELS = 4


@dataclass(frozen=True)
class Audiences:
    """Reviewers of shared ids, grouped into audiences.

    ``members`` maps each ``reviewer_id`` to an ``audience``. ``credits`` has one row per ``audience`` and
    associated ``label``, with the review count per member (``credit``) and the number of ``members``.
    """

    members: ScratchTable
    credits: ScratchTable


def split_shared_id_reviews(
    reviews: DataFrame, labels: ScratchTable
) -> tuple[DataFrame, Audiences | None]:
    """Return ``direct`` review counts of non-shared ids per ``reviewer_id`` and ``label``, and any shared-id audiences.

    ``labels`` holds distinct ``asin`` and ``label`` pairs. The partition count scales with the row count.
    """

    def count_reviews_by(
        group_column: str, lookup_table: ScratchTable, count_column: str
    ) -> DataFrame:
        matched_reviews = lookup_join(
            reviews_with_reviewer,
            lookup_table,
            "asin",
            "inner",
            partitions=num_partitions,
        ).select("reviewer_id", group_column)
        return count_row_occurrences(
            matched_reviews,
            "reviewer_id",
            num_partitions,
            skewed_like=reviews_with_reviewer,
        ).withColumnRenamed("count", count_column)

    num_partitions = estimate_partition_count(
        reviews.sparkSession, reviews.count() + labels.row_count
    )
    reviews_with_reviewer = reviews.where(col("reviewer_id").isNotNull()).select(
        "asin", "reviewer_id"
    )
    label_counts = labels.rows.groupBy("asin").agg(
        count("*").alias("width"), _set_digest("label").alias("range")
    )
    shared_ids = ScratchTable(
        label_counts.where(col("width") > MAX_DIRECT_LABELS).drop("width")
    )
    if not shared_ids.row_count:
        shared_ids.discard()
        return count_reviews_by("label", labels, "direct"), None

    review_counts = ScratchTable(count_reviews_by("range", shared_ids, "credit"))
    members = ScratchTable(
        review_counts.rows.groupBy("reviewer_id").agg(
            _set_digest("range", "credit").alias("audience")
        )
    )
    by_audience_range = lookup_join(
        review_counts.rows, members, "reviewer_id", partitions=num_partitions
    ).groupBy("audience", "range", "credit")
    audiences = ScratchTable(
        by_audience_range.agg(count("*").alias("members")), replacing=review_counts
    )
    range_labels = ScratchTable(
        lookup_join(labels.rows, shared_ids, "asin", "inner")
        .select("range", "label")
        .distinct()
    )
    by_audience_label = join_many_to_many(
        audiences.rows, range_labels.rows, "range"
    ).groupBy("audience", "label")
    credits = ScratchTable(
        by_audience_label.agg(
            F.sum("credit").alias("credit"), F.max("members").alias("members")
        ),
        audiences,
    )
    direct_labels = ScratchTable(
        lookup_join(labels.rows, shared_ids, "asin", "left_anti"), replacing=shared_ids
    )
    range_labels.discard()
    return count_reviews_by("label", direct_labels, "direct"), Audiences(
        members, credits
    )


def _set_digest(*columns: str) -> Column:
    """Return an order-independent 128-bit hash aggregate over a group of distinct rows."""
    return struct(
        *[
            bit_xor(xxhash64(lit(half), *columns)).alias(half)
            for half in ("high", "low")
        ]
    )
