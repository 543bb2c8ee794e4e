"""Jobs that run the corpus operators on a directory of Parquet tables.

``documents`` has doc_id, text, lang and source; ``labels`` has quality and toxic for a subset of them; ``benchmark``
has item_id and text; ``pages`` has page_id, url and html; ``embeddings`` has vec_id, embedding and label. Jobs that
train a model hold out one fold of the documents, assigned by the CRC-32 of the id, and flag it for evaluation.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.llm.collocations import mine_collocations
from sensorfuse.llm.context_mixing import TABLE_BITS, fit_context_mixing
from sensorfuse.llm.decontamination import find_leaks
from sensorfuse.llm.domains import fit_domain_classifier
from sensorfuse.llm.frames import in_fold, skew_aware_join
from sensorfuse.llm.language import fit_language_model
from sensorfuse.llm.line_dedup import remove_duplicate_line_runs
from sensorfuse.llm.mixing import mix_to_targets
from sensorfuse.llm.packing import ID_BYTES, pack_documents
from sensorfuse.llm.quality import fit_rule_ensemble
from sensorfuse.llm.simhash import group_near_duplicates
from sensorfuse.llm.top_k import quantise, top_inner_products
from sensorfuse.llm.toxicity import fit_toxicity_model
from sensorfuse.llm.unigrams import fit_unigrams
from sensorfuse.llm.vector_codes import compress_vectors
from sensorfuse.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    resolve_executor_uri,
    write_archives,
)
from sensorfuse.sources.scratch import (
    materialize,
    output_folder,
    scratch_folder,
    scratch_scope,
)
from sensorfuse.sources.tables import read_table

DECISION_THRESHOLD = 0.3
# The pages table has no capture timestamps, but the WARC format requires one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col(score_col) >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
        *extra_cols,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(docs), "quality_score", held_out)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def toxic_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and its toxic sentences, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        model.score(docs), "toxicity_score", held_out, "toxic_sentences"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by inner product, with a quantisation step of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise(F.col("embedding"), 256)
    )
    neighbours = top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (three-word shingles, Hamming distance at most 2)."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing the matched items and their edit distances."""
    flagged_docs = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select("doc_id", "contaminated", "leaks")


def context_mixing_scores(
    spark: SparkSession, data_dir: str, table_bits: int = TABLE_BITS
) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and a unigram baseline.

    Both models are trained on 90% of the documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 10, 0)
    train_docs = docs.filter(~held_out)
    baseline = fit_unigrams(train_docs)
    model = fit_context_mixing(train_docs, table_bits=table_bits)
    return baseline.score(docs.withColumn("mixed", model.column(spark))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("mixed.log10_probability").alias("score"),
        "mixed.bits_per_byte",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC archives and return each record's metadata, read back through the index."""
    output_uri = resolve_executor_uri(
        output_folder(spark, "archived_pages", output_dir)
    )
    with scratch_scope():
        archives = write_archives(
            read_table(spark, data_dir, "pages"),
            scratch_folder(spark).path,
            UNKNOWN_DATE,
        )
        if (
            error_row := normalise_archives(archives, output_uri)
            .filter(F.col("error").isNotNull())
            .head()
        ):
            raise OSError(f"{error_row.source} is damaged: {error_row.error}")
    fields = F.col("fields")
    is_response = F.col("fields")["warc-type"] == "response"
    declared_bytes = F.col("http_fields")["content-length"].cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return read_records(read_index(spark, output_uri)).select(
        fields["page-id"].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line runs and return each document's remaining text and removed line ranges."""
    deduped = remove_duplicate_line_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "text", "removed_lines", "removed_runs")


def mixing_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each document's sampling rate and copy count to rebalance languages and sources.

    The domain classifier is trained on documents with a known language. Target shares for both languages and sources
    are proportional to the square root of their token counts. ``converged`` indicates whether the rates meet the
    targets, and the report's ``targets`` table shows how closely each is met.
    """
    docs = read_table(spark, data_dir, "documents")
    mixture = mix_to_targets(docs, fit_domain_classifier(docs, "lang"))
    mixture.write_report(output_folder(spark, "mixing_rates", output_dir))
    rates = mixture.docs.select(
        "doc_id", "source", "tokens", "domain_posteriors", "rate", "copies"
    )
    return rates.withColumn("converged", F.lit(mixture.converged))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with a minimum count of 10.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its lowest-scoring split,
    and ``n`` is the total word count for the language.
    """
    phrases = mine_collocations(
        read_table(spark, data_dir, "documents"), max_words=3, min_count=10, top=2000
    )
    return phrases.withColumnsRenamed(
        {"phrase_count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return one row per chunk with a checksum of its packed token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(
        docs,
        tokenizer_path,
        END_OF_DOCUMENT,
        window=4096,
        pad_powers_of_two=False,
        by_word=True,
    )

    def with_checksum(chunk: Column) -> Column:
        byte_offset, n_bytes = (
            ID_BYTES * chunk[name].cast("int") for name in ("offset", "length")
        )
        return chunk.withField(
            "ids_crc32", F.crc32(F.substring("token_ids", byte_offset + 1, n_bytes))
        )

    padded_length = (
        (F.length("token_ids") / ID_BYTES).cast("long").alias("padded_length")
    )
    chunks = sequences.select(
        "sequence_id",
        padded_length,
        F.transform("pieces", with_checksum).alias("pieces"),
    )
    return chunks.select("*", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's product quantisation code and reconstruction error.

    Vectors are quantised in steps of 1/4096 and encoded as eight indices into 16-entry codebooks. ``label_error`` is
    the total error of all vectors with the same label, and ``codebooks_sha256`` identifies the codebooks.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        quantise(F.col("embedding"), 4096).alias("embedding"),
        F.struct("label").alias("label"),
    )
    compressed = compress_vectors(vectors, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    label_stats = materialize(
        compressed.rows.groupBy("label").agg(label_error, F.count("*").alias("n_rows"))
    )
    return skew_aware_join(compressed.rows, label_stats, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
