"""Queries that run each corpus operator on a dataset directory with production settings.

Where an operator returns text, its query returns the text's SHA-256 instead, which is small enough
to store for every run and compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lower, lpad, sha2, size

from smeltery.llm.bpe import encode_documents
from smeltery.llm.corpus import read_corpus_table
from smeltery.llm.graph_search import search
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from smeltery.llm.mixing import Mix, cyclic_weights, plan_mix
from smeltery.llm.neighbour_graph import build_graph
from smeltery.llm.quality_rules import evaluate_documents, learn_quality_rules
from smeltery.llm.simhash import find_near_duplicate_groups
from smeltery.llm.substring_dedup import remove_repeated_word_runs
from smeltery.llm.suffix_dedup import remove_duplicate_substrings
from smeltery.llm.warc import extract_page_id, read_archives, write_archives
from smeltery.sources.dataset import SNAPSHOT_TIME
from smeltery.sources.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def standard_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size using :data:`SOURCE_WEIGHTS`, with at most two passes."""
    return plan_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), volume=1.5, max_passes=2
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), tokenizer_path(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in ten or more documents."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents=10)
    ).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component.

    Edges connect fingerprints with a Hamming distance of at most four.
    """
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, and its source's target."""
    usage = standard_mix(_read_documents(spark, data_dir)).usage()
    return usage.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_documents(documents, rules)
    return evaluated.select(
        "row.doc_id", *stat_cols, "base_failed", "kept", "rejected_by"
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once."""
    return remove_repeated_word_runs(
        _read_documents(spark, data_dir), min_words=35
    ).select(
        "doc_id",
        col("size").alias("n_words"),
        _total_span_length("spans").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir))


def earlier_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        col("size").alias("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and verify each page's record."""
    archive_dir = scratch_path(spark, "archives")
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archives(pages, archive_dir, SNAPSHOT_TIME, min_revisit_bytes=1000)
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _total_span_length(spans_col: str) -> Column:
    return expr(
        f"aggregate({spans_col}, 0L, (so_far, span) -> so_far + span.end - span.start)"
    )
