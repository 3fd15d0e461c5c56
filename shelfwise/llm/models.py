"""Train the toxicity and secret detection models from the labelled tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from shelfwise.llm.documents import DOCUMENTS, LABELS
from shelfwise.llm.secret_scan import SecretForest
from shelfwise.llm.starter_findings import starter_findings
from shelfwise.llm.toxicity import Lexicon
from shelfwise.sources import files
from shelfwise.sources.inputs import InputTable

REVIEWED_FINDINGS = InputTable(
    "secret_findings",
    {
        "value": "string",
        "before": "string",
        "after": "string",
        "path": "string",
        "is_secret": "boolean",
    },
)


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out for evaluating the lexicon."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the lexicon on labelled documents, excluding the holdout set."""
    train_labels = LABELS.read(spark, data_dir, "doc_id", "toxic").where(~is_held_out())
    return Lexicon.fit(DOCUMENTS.read(spark, data_dir, "doc_id", "text"), train_labels)


def train_secret_forest(spark: SparkSession, data_dir: str) -> SecretForest:
    """Fit the random forest on the starter findings, plus the ``secret_findings`` table if it exists."""
    findings = starter_findings(spark)
    if files.exists(spark, REVIEWED_FINDINGS.path(data_dir)):
        findings = findings.unionByName(REVIEWED_FINDINGS.read(spark, data_dir))
    return SecretForest.fit(findings)
