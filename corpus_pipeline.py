"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last return the five document columns and drop any extra input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from smeltery.llm.bpe import encode_documents
from smeltery.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from smeltery.llm.line_dedup import drop_shared_lines
from smeltery.llm.mixing import build_mixed_documents
from smeltery.llm.quality_rules import drop_rejected, learn_quality_rules
from smeltery.llm.queries import standard_mix, tokenizer_path
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and the rules learned from the dataset's labels."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return drop_rejected(docs.select(DOCUMENT_COLUMNS), rules)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    return drop_shared_lines(docs.select(DOCUMENT_COLUMNS), min_documents=10)


def dedup_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. An id may be repeated or dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return build_mixed_documents(docs, standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token count, token ids and the SHA-256 hash of the decoded text."""
    return encode_documents(docs, tokenizer_path(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
