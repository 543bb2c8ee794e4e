"""Check that held-out evaluation labels do not leak into classifier training."""

import pytest
from pyspark.sql import functions as F

from sensorfuse.llm import queries
from sensorfuse.llm.frames import in_fold, sample_labelled_documents
from sensorfuse.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents


@pytest.mark.parametrize(
    ("job", "table", "column", "wrong", "fold"),
    [
        (queries.quality_rules, "labels", "quality", "1 - quality", (5, 0)),
        (queries.toxic_sentences, "labels", "toxic", "1 - toxic", (4, 2)),
        (queries.language_id, "documents", "lang", "'xx'", (5, 0)),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_labels_do_not_affect_scores(
    spark, small_study, tmp_path, job, table, column, wrong, fold
):
    for name in ("documents", "labels"):
        df = read_table(spark, small_study, name)
        if name == table:
            df = df.withColumn(
                column,
                F.when(in_fold("doc_id", *fold), F.expr(wrong)).otherwise(
                    F.col(column)
                ),
            )
        df.write.parquet(table_path(tmp_path, name))
    results = (
        job(spark, data_dir).drop("toxic_sentences")
        for data_dir in (small_study, str(tmp_path))
    )
    assert_same_rows(*results)


def test_labelled_sample_is_bounded_and_spread_across_ids(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS good")
    sample = sample_labelled_documents(
        make_documents(spark, ["x"] * 1000), labels, "good", 100, "doc_id", "text"
    )
    ids = [row.id for row in sample.collect()]
    assert (
        len(set(ids)) == len(ids) == 100
        and 30 < sum(doc_id < 500 for doc_id in ids) < 70
    )
