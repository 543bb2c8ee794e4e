"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_ID = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOT_KEYS_PER_TASK = 4
COUNT_MERGE_BATCH_SIZE = 5 << 19


def working_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def text_bytes(text_col: str) -> Column:
    """Encode the text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def total_bytes(docs: DataFrame, text_col: str) -> int:
    """Return the total UTF-8 size of all texts, including one terminator byte per text."""
    return docs.agg(F.sum(F.length(text_bytes(text_col)) + 1)).first()[0] or 0


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``folds``, equals ``fold``. Null ids belong to no fold."""
    assigned_fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    return F.coalesce(assigned_fold == fold, F.lit(False))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies documents and sorts them by id (nulls last), breaking ties by text hash."""
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID))
    return F.struct(
        doc_id.alias("id"), F.xxhash64(text_bytes(text_col)).alias("version")
    )


def left_join_replacing_columns(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> DataFrame:
    """Left-join ``lookup``, which must be unique on its ``key`` column, replacing columns of the same name."""
    key_col = working_name("key")
    value_cols = [column for column in lookup.columns if column != "key"]
    return (
        df.withColumn(key_col, join_key)
        .drop(*value_cols)
        .join(lookup.withColumnRenamed("key", key_col), key_col, "left")
        .drop(key_col)
    )


def skew_aware_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Inner-join a materialised ``lookup`` that has one row per key, with the key's row count in ``df`` as ``n_rows``.

    Hot keys, those with more than a quarter of an average partition's rows, use a broadcast join so that their rows
    are not shuffled to one partition. There are fewer than four hot keys per partition, which bounds the broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, max_key_rows = lookup.agg(F.sum("n_rows"), F.max("n_rows")).first()
    skew_threshold = (total_rows or 0) // (HOT_KEYS_PER_TASK * n_partitions)
    if (max_key_rows or 0) <= skew_threshold:
        return df.join(lookup.drop("n_rows"), list(keys))
    is_hot_key = F.col("n_rows") > skew_threshold
    hot_lookup = lookup.where(is_hot_key).drop("n_rows")
    cold_lookup = lookup.where(~is_hot_key).drop("n_rows")
    shuffle_joined = df.join(F.broadcast(hot_lookup), list(keys), "left_anti").join(
        cold_lookup, list(keys)
    )
    return shuffle_joined.unionByName(df.join(F.broadcast(hot_lookup), list(keys)))


def aggregate_counts(
    df: DataFrame, count_fn: Callable[..., Iterator[pa.RecordBatch]], *keys: str
) -> DataFrame:
    """Sum ``n`` per key, where ``count_fn`` maps a partition's batches to partial counts by the binary ``keys``.

    Each task pre-aggregates ``COUNT_MERGE_BATCH_SIZE`` counts at a time, so Spark does not need its own partial
    aggregation before the shuffle.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_fn(batches)
        for first_batch in counts:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < COUNT_MERGE_BATCH_SIZE
                and (next_batch := next(counts, None)) is not None
            ):
                buffer.append(next_batch)
            groups = pa.Table.from_batches(buffer).group_by(keys, use_threads=False)
            yield from groups.aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "n"}
            ).to_batches(1 << 15)

    partial_counts = df.mapInArrow(
        pre_aggregate, ", ".join([*(f"{key} binary" for key in keys), "n long"])
    )
    return partial_counts.repartition(*keys).groupBy(*keys).agg(F.sum("n").alias("n"))


def arrow_struct_column(
    batch_fn: Callable[..., dict], schema: str, *inputs: Column
) -> Column:
    """Apply ``batch_fn`` as a struct-valued Arrow UDF. For each batch it must return the ``schema`` fields by name."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def evaluate_batch(*arrays: pa.Array) -> pa.Array:
        results = batch_fn(*arrays)
        return pa.StructArray.from_arrays(
            [pa.array(results[field.name], field.type) for field in fields],
            fields=fields,
        )

    return F.arrow_udf(evaluate_batch, struct_type)(*inputs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    struct_col = working_name("results")
    df = df.withColumn(struct_col, struct)
    # Flatten with a generator so that filter pushdown cannot cause the Python UDF to be evaluated twice.
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", F.inline(F.array(struct_col)))
        .drop(struct_col)
    )


def with_arrow_results(
    df: DataFrame, batch_fn: Callable[..., dict], schema: str, *inputs: Column
) -> DataFrame:
    return with_struct_fields(df, arrow_struct_column(batch_fn, schema, *inputs))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return (id, text, label), where label is 0 or 1.

    Null ids and labels are ignored. Rows are deduplicated by id, keeping the highest label and the last text in sort
    order. The row limit allows the labels to be broadcast, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"),
            (F.col(label_col).cast("double") > 0).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
