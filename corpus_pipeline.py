"""Build a training mixture from raw documents in five sequential stages.

Each stage takes the session, the full output of the previous stage and the directory of the other tables. Its output is
checkpointed as Parquet in the shared checkpoint directory before the next stage reads it, so losing an executor
recomputes at most part of one stage.

Every stage processes texts without truncation and drops all input columns outside ``DOCUMENT_COLUMNS``, regardless of
their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.llm.decontamination import find_leaks
from sensorfuse.llm.domains import fit_domain_classifier
from sensorfuse.llm.frames import WORD_PATTERN
from sensorfuse.llm.language import UNDETERMINED, fit_language_model
from sensorfuse.llm.line_dedup import remove_duplicate_line_runs
from sensorfuse.llm.mixing import mix_to_targets
from sensorfuse.llm.simhash import select_representatives
from sensorfuse.sources.scratch import (
    output_folder,
    scratch_folder,
    scratch_scope,
    write_and_read,
)
from sensorfuse.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill null ``lang`` values.

    The model is trained on the labelled documents; if there are none, all documents are dropped. Null and empty texts
    and extra columns are dropped. Duplicate rows are kept or dropped together. Empty input produces empty output.
    """
    predictions = fit_language_model(docs).identify(docs)
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED)
        & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left with no words as a result.

    Null and empty texts pass through unchanged. Duplicate rows count as one document and are kept or dropped together.
    Extra columns are dropped. Empty input produces empty output.
    """
    deduped = remove_duplicate_line_runs(docs.select(*DOCUMENT_COLUMNS))
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Removing lines can hide a near duplicate, so modified texts are also compared using their original version in the
    ``documents`` table. Null and empty texts form one cluster, as do duplicate rows. Extra columns are dropped. Empty
    input produces empty output.
    """
    raw_docs = read_table(spark, sf_dir, "documents")
    return select_representatives(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2, uncut=raw_docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Extra columns are dropped. Empty input
    produces empty output.
    """
    flagged = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that language and source shares are proportional to the square root of their size.

    Each row includes its document's sampling ``rate``, its ``copy`` number, and whether the rates ``converged`` on the
    targets. A report in the shared directory shows how closely each target is met. Null and empty texts and extra
    columns are dropped. Duplicate rows get the same random draw. Empty input produces empty output.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixture = mix_to_targets(docs, fit_domain_classifier(docs, "lang"))
    mixture.write_report(output_folder(spark, "source_mixing"))
    return mixture.sample().select(
        *DOCUMENT_COLUMNS, "rate", "copy", F.lit(mixture.converged).alias("converged")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each checkpoint is deleted once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        checkpoint_dir = scratch_folder(spark)
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, sf_dir), checkpoint_dir / name)
        if previous_dir:
            previous_dir.remove()
        previous_dir = checkpoint_dir
    return docs
