"""The whole corpus pipeline, each stage on what the one before kept."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tern.llm import jobs
from tern.llm.tables import stored


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] > 0
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == kept[-1]
