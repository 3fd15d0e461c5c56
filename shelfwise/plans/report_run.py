"""Resumable runner for all feature and model reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.examples import FEATURE_COUNT
from shelfwise.plans import encoding, features, models, titles
from shelfwise.session import run_concurrently
from shelfwise.sources.inputs import (
    PROCESSED_PRODUCTS,
    PRODUCTS,
    RATING_TEST,
    RATING_TRAIN,
    REVIEWS,
)
from shelfwise.sources.local import create_local_df
from shelfwise.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


def run_report_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = titles.QUERY_WORDS,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Run the eight feature and model reports, skipping any already saved in the output directory.

    All inputs are validated before any task starts. The result is built from the saved reports.
    """
    REVIEWS.read(spark, data_dir, "asin", "overall")
    PRODUCTS.read(
        spark, data_dir, "asin", "title", "price", "categories", "sales_rank", "related"
    )
    for table in (PROCESSED_PRODUCTS, RATING_TRAIN, RATING_TEST):
        table.read(spark, data_dir)

    output = OutputFolder.resumable(spark, output_dir)
    # Submit the slowest tasks first so the faster ones run concurrently with them.
    tasks = {
        "title_embedding_report": partial(titles.title_embedding_report, words=words),
        "tree_depth_search": partial(
            models.tree_depth_search, feature_count=feature_count
        ),
        "rating_tree_report": partial(
            models.rating_tree_report, feature_count=feature_count
        ),
        "category_encoding_report": encoding.category_encoding_report,
        "impute_report": features.impute_report,
        "also_viewed_report": features.also_viewed_report,
        "product_ratings_report": features.product_ratings_report,
        "flatten_catalog_report": features.flatten_catalog_report,
    }
    pending = [
        name
        for name in tasks
        if _get_report_row_count(output.load_report(name)) is None
    ]
    log.info("Running %d of %d tasks: %s", len(pending), len(tasks), ", ".join(pending))
    run_concurrently(
        spark, [partial(tasks[name], spark, data_dir, output.root) for name in pending]
    )

    counts = {name: _get_report_row_count(output.load_report(name)) for name in tasks}
    rows = [
        {
            "task": name,
            "reports_saved": int(counts[name] is not None),
            "rows_used": counts[name],
        }
        for name in tasks
    ]
    return create_local_df(
        spark, rows, "task string, reports_saved int, rows_used bigint"
    )


def _get_report_row_count(report: dict | None) -> int | None:
    return report.get("count_total", report.get("train_rows")) if report else None
