"""Tests for the document-to-shard pipeline stages and the operators' physical plans."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from botsift.llm import queries
from botsift.session import create_local_dataframe
from botsift.storage import materialize
from tests.llm.support import capture_physical_plans, generate_text
from tests.support import read_sample_table


def test_each_stage_removes_only_expected_rows(spark, data):
    sample = read_sample_table(data, "documents").to_pylist()
    vocabulary = " ".join(doc["text"] for doc in sample if doc["lang"] == "en").split()
    clean_text = " ".join(vocabulary[::97][:400])
    other_text = " ".join(vocabulary[::89][:400])
    benchmark_text = read_sample_table(data, "benchmark")["text"][0].as_py()
    # Synthetic rows: IDs -1 and None should pass the filters; each other row targets one stage.
    synthetic_rows = [
        (-1, clean_text, None, None, None),
        (-1, clean_text, None, None, None),
        (None, " ".join(vocabulary[::83][:400]), "en", "src1", 0),
        (10_001, None, "en", "src1", 0),
        (10_002, "12345 678", "en", "src1", 0),
        (10_003, generate_text(200, 1, "αβγδεζη"), None, "src1", 0),
        (10_004, f"{clean_text} and more", "en", "src1", 0),
        (10_005, f"{other_text} {benchmark_text}", "en", "src1", 0),
    ]
    docs = queries.read(spark, data, "documents")
    docs = docs.union(
        create_local_dataframe(spark, synthetic_rows, docs.schema.toDDL())
    )
    conflicting_columns = (
        "row",
        "rejected",
        "score",
        "kept",
        "epoch",
        "n_tokens",
        "path",
        "shard",
    )
    docs = docs.withColumns({name: lit(name) for name in conflicting_columns})
    columns, removed = docs.columns, {}
    ids = [row.doc_id for row in docs.select("doc_id").collect()]

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs, previous_ids = materialize(stage(spark, docs, data), name), ids
        ids = [row.doc_id for row in docs.select("doc_id").collect()]
        removed[name] = set(previous_ids) - set(ids)

    assert {10_001, 10_002, 10_003} <= removed["language_id"] and len(
        removed["language_id"]
    ) < 15
    assert 10_004 in removed["near_dedup"] and len(removed["near_dedup"]) < 150
    assert 10_005 in removed["decontamination"] and len(removed["decontamination"]) < 40
    assert not {-1, None} & (
        removed["language_id"] | removed["near_dedup"] | removed["decontamination"]
    )
    assert 0.1 < len(removed["mixing"]) / len(sample) < 0.3
    assert not removed["sharding"] and len(set(ids)) == len(ids)
    assert docs.select("shard").distinct().count() == queries.NUM_SHARDS
    assert docs.select(*conflicting_columns[:-1]).distinct().collect() == [
        conflicting_columns[:-1]
    ]


def test_empty_tables_produce_no_shards(spark, small_data, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            read_sample_table(small_data, name)[:0], tmp_path / f"{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[-2:] == ["shard", "slot"]


def format_conversations(spark, data):
    return queries.conversation_digests(queries.read(spark, data, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        format_conversations,
        queries.training_mixture,
        queries.benchmark_leaks,
    ],
)
def test_sql_only_operators_avoid_python_execution_and_cross_joins(
    spark, small_data, query
):
    plans = capture_physical_plans(lambda: query(spark, small_data))
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plans
    )
