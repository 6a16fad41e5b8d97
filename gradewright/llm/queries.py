"""Jobs that run the corpus operators on a directory containing the ``documents`` and ``benchmark`` tables.

Each job returns one compact row per document, with counts and digests instead of text, so results are cheap to store
and to compare between runs. Call the operators directly to get the texts, spans and files.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradewright.llm.identifiers import KINDS
from gradewright.llm.language import detect_language, learn_profiles
from gradewright.llm.licences import scan_licences
from gradewright.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from gradewright.llm.near_duplicates import cluster_near_duplicates
from gradewright.llm.phrase_index import measure_contamination
from gradewright.llm.privacy import TERM, sanitise
from gradewright.llm.repeated_bytes import remove_repeated_bytes
from gradewright.llm.repeated_words import remove_repeated_words
from gradewright.llm.token_files import read_token_files, write_token_files
from gradewright.sources.scratch import resolve_output_folder, scratch_scope
from gradewright.sources.tables import read_table

# Training mix: source weights (assigned round-robin), size as a multiple of the corpus, and maximum epochs per source.
WEIGHT_CYCLE = (3, 1, 2)
BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_N_REMOVED = (
    "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them from profile training to measure accuracy."""
    held_out_expr = "coalesce(crc32(string(doc_id)) % 4 = 2, false) AS held_out"
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    predictions = docs.withColumn(
        "guess",
        detect_language(col("text"), learn_profiles(docs.filter("NOT held_out"))),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def detect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers by kind, and list the spans of identifiers and the terms that disclose them."""

    def serialise_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    identifier_spans = f"filter(spans, span -> span.kind != '{TERM}')"
    return sanitise(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_spans, KINDS),
        f"sha2({serialise_spans(identifier_spans)}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
        count_spans(TERM),
    )


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the number of matching items."""
    return measure_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    return store_and_verify(read_documents(spark, data_dir), output_dir, tokenizer_dir)


def count_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one retained from each cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def report_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, along with its source's target."""
    return plan_training_mix(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def count_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 50-word sequences against earlier documents."""
    return remove_repeated_words(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", _N_REMOVED, "sha2(kept, 256) AS kept_sha256"
    )


def label_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions and the score of its best licence notice match."""
    return scan_licences(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.start)) AS first_word",
        "bigint(array_max(phrases.start)) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Build the training mix plan for a corpus."""
    with scratch_scope() as materialize:
        doc_sizes = compute_document_sizes(docs)
        return materialize(
            plan_mix(
                doc_sizes,
                assign_cyclic_weights(doc_sizes, WEIGHT_CYCLE),
                BUDGET,
                MAX_EPOCHS,
            )
        )


def store_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a corpus to ``tokens`` in the output directory and read it back.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokens_dir = f"{resolve_output_folder(docs.sparkSession, output_dir)}/tokens"
    write_token_files(
        docs,
        tokens_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    stored_tokens = read_token_files(docs.sparkSession, tokens_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
