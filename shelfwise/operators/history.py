"""Point-in-time review features, computed only from data available before each review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from shelfwise.operators.evaluation import filter_dated_ratings
from shelfwise.operators.ordering import Timeline
from shelfwise.sources.workspace import CountedFrame

ENTITY_KEYS = {"product": "asin", "reviewer": "reviewer_id"}


def with_rating_history(reviews: DataFrame) -> DataFrame:
    """Return rated, dated reviews with the count and mean of strictly earlier ratings per product and reviewer.

    Adds ``product_count_before``, ``product_mean_before`` and their ``reviewer`` equivalents. These are null
    if there is no earlier rating or the ID is null.
    """
    ratings = filter_dated_ratings(reviews)
    row_count = ratings.count()
    features = ratings
    for entity, key in ENTITY_KEYS.items():
        timeline = Timeline.of(
            CountedFrame(ratings, row_count), key, "unix_review_time"
        )
        running_totals = timeline.with_totals_before(
            features, _count=lit(1), _stars=col("overall")
        )
        prior_count = nullif(col("_count"), lit(0))
        history_cols = {
            f"{entity}_count_before": prior_count,
            f"{entity}_mean_before": col("_stars") / prior_count,
        }
        features = running_totals.withColumns(history_cols).drop("_count", "_stars")
    return features
