"""End-to-end tests for the corpus pipeline, from synthetic documents to token IDs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm.corpus import DOCUMENT_COLUMNS
from smeltery.llm.queries import tokenizer_path
from smeltery.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    make_arrow_table,
    to_multiset,
    collect_rows,
    override_spark_conf,
)

FOOTER = "Subscribe to our newsletter"
CLEAN_TEXTS = {n: generate_text(n, 400) for n in range(30)}
LOW_QUALITY_TEXTS = {
    n: generate_text(n, 400).replace(" ", "### ") for n in range(100, 112)
}


def write_table(directory, name, rows, schema):
    pq.write_table(
        make_arrow_table(rows, StructType.fromDDL(schema)),
        directory / f"{name}.parquet",
    )


@pytest.fixture
def labelled(spark, tmp_path) -> str:
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 109)]
    write_table(tmp_path, "labels", labels, "doc_id long, quality int")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, labelled):
    rows = [
        (n, f"{text}\n{FOOTER}", ["a", "b", None][n % 3])
        for n, text in CLEAN_TEXTS.items()
    ]
    rows += [
        (50, CLEAN_TEXTS[0], "a"),
        (51, CLEAN_TEXTS[1].capitalize(), "b"),
        rows[2],
        (None, CLEAN_TEXTS[3], "a"),
    ]
    n_clean = len(rows)
    rows += [*LOW_QUALITY_TEXTS.items(), *enumerate(EDGE_CASE_TEXTS, 200)]
    docs_df, outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, docs_df, labelled)))
        docs_df = with_conflicting_columns(outputs[-1])
    assert all(output_df.columns == DOCUMENT_COLUMNS for output_df in outputs[:-1])

    filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(output_df.select("doc_id", "text")) for output_df in outputs[:-1]
    )
    assert to_multiset(filtered) == to_multiset(row[:2] for row in rows[:n_clean])
    assert to_multiset(line_deduped) == to_multiset(
        (n, text.removesuffix(f"\n{FOOTER}")) for n, text in filtered
    )
    assert to_multiset(doc_deduped) == to_multiset(CLEAN_TEXTS.items())
    words_per_source = [
        sum(len(split_words(text)) for n, text in mixed if n % 3 == source)
        for source in range(3)
    ]
    assert words_per_source == [8000, 3333, 6667]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids) for n, text in mixed
    ]
    assert sorted(collect_rows(outputs[-1].select("doc_id", "ids"))) == sorted(expected)


def test_each_stage_handles_all_null_rows(spark, labelled):
    nulls_df = spark.createDataFrame([(None,) * 5] * 2, DOCUMENTS_SCHEMA)
    counts = [
        stage(spark, nulls_df, labelled).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 2, 1, 0, 2]


def test_handles_empty_corpus(spark, labelled, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, labelled).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_near_duplicates, corpus_pipeline.mix_sources]
)
def test_text_column_is_shuffled_only_once(spark, labelled, stage):
    result_df = stage(
        spark, materialize(documents(spark, list(CLEAN_TEXTS.items()))), labelled
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_nodes = [
            result_df.select("*")._jdf.queryExecution().executedPlan().initialPlan()
        ]
    n_text_shuffles = 0
    for node in plan_nodes:
        n_text_shuffles += (
            node.nodeName() == "Exchange" and "text" in node.schema().toDDL()
        )
        plan_nodes += map(node.children().apply, range(node.children().size()))
    assert n_text_shuffles == 1
