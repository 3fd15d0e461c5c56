"""End-to-end pipeline tests on a synthetic corpus that exercises every stage, and on the sample corpus."""

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfwise.llm.secret_scan import MASK
from tests.llm.odd_rows import documents, library_ids, prose, write_corpus


def ids_by_document(chunks):
    ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    return ids


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    training_texts = [
        f"{prose(n, 30)} {'nitwit' if n < 50 else ''} {prose(-n - 1000, 30)}"
        for n in range(400)
    ]
    data_dir = write_corpus(
        tmp_path, training_texts, toxic=[int(n < 50) for n in range(400)]
    )
    long_text = prose(500, 20_000)
    # The password is a dummy test value.
    retained_texts = {
        1: long_text,
        4: None,
        7: "twice",
        None: "no id",
        9: "log in with password=7f3a9c1e5b2d8a4c60 now",
    }
    dropped_by_stage = {
        "toxicity": [(0, f"nitwit {prose(501, 20)} n1tw1t")],
        "exact_dedup": [(2, long_text.replace(" ", "\n ")), (5, ""), (7, "twice")],
        "simhash_near_dedup": [(3, f"{long_text} more"), (6, " ")],
        "secret_scans": [],
    }
    rows = [
        *retained_texts.items(),
        *(row for dropped_rows in dropped_by_stage.values() for row in dropped_rows),
    ]
    docs = documents(spark, rows).withColumn("source", lit(None).cast("string"))
    expected_dtypes = docs.dtypes
    expected_count = len(rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name in dropped_by_stage:
            expected_count -= len(dropped_by_stage[name])
            assert (docs.dtypes, docs.count()) == (expected_dtypes, expected_count)
    retained_texts[9] = f"log in with password={MASK} now"
    assert ids_by_document(docs.collect()) == {
        doc_id: [*library_ids(text), 0] for doc_id, text in retained_texts.items()
    }


def test_pipeline_packs_most_documents_without_duplicates(spark, plain_corpus):
    ids = ids_by_document(corpus_pipeline.run(spark, plain_corpus).collect())
    input_count = spark.read.parquet(f"{plain_corpus}/documents.parquet").count()
    assert (
        0.7 * input_count
        <= len(set(map(tuple, ids.values())))
        == len(ids)
        <= 0.9 * input_count
    )
