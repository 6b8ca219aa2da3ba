"""Test that each pipeline stage removes exactly the expected rows."""

import os
import random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pingrid.execution import stage
from pingrid.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_arrow_table,
    generate_toxic_text,
    generate_low_quality_text,
    generate_prose,
)
from tests.llm.test_packing import expected_pieces, validate_and_count_tokens

# Input columns whose names conflict with columns the stages use internally.
CONFLICTING_COLUMNS = ("selected", "clean", "fingerprint", "listed", "length")
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.int32()),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write(data_dir, documents, labels):
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ):
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a synthetic corpus and return its directory and each stage's expected input rows."""
    rng = random.Random(0)
    clean = [(n, generate_prose(rng)) for n in range(400)]
    clean += [(400, generate_prose(rng, 60_000)), (None, generate_prose(rng))]
    low_quality = [(n, generate_low_quality_text(rng)) for n in range(1000, 1100)]
    toxic = [(n, generate_toxic_text(rng)) for n in range(2000, 2100)]
    duplicates = [(3000 + n, clean[7][1]) for n in range(300)]
    duplicates += [(3500, f"{clean[400][1]} Ba."), clean[9]]
    blank = [(4000, None), (4001, "")]
    labeled_groups = (
        (clean[:400], 1, 0),
        (low_quality, 0, 0),
        (toxic, 1, 1),
        (blank, None, None),
    )
    labels = [
        (doc_id, *label) for rows, *label in labeled_groups for doc_id, _ in rows[::2]
    ]

    def make_rows(*groups):
        return [(*row, 1, None, 3, 4, 5) for group in groups for row in group]

    inputs = [
        make_rows(clean, duplicates, *rest)
        for rest in ([toxic, low_quality, blank], [toxic], [])
    ]
    return write(tmp_path_factory.mktemp("corpus"), inputs[0], labels), [
        *inputs,
        make_rows(clean),
    ]


@pytest.mark.parametrize(
    "number", range(3), ids=[name for name, _ in corpus_pipeline.STAGES[:3]]
)
def test_filter_stage_keeps_only_expected_rows(spark, corpus, number):
    data_dir, inputs = corpus
    table = make_arrow_table(DOCUMENTS_SCHEMA, inputs[number])
    filtered = corpus_pipeline.STAGES[number][1](
        spark, spark.createDataFrame(table), data_dir
    )
    assert filtered.columns == DOCUMENTS_SCHEMA.names
    assert_same_rows(filtered, inputs[number + 1])


def test_end_to_end_run_packs_clean_documents(spark, corpus, tokenizer, monkeypatch):
    (data_dir, inputs), staged_paths = corpus, []

    def stage_with_cleanup_check(df):
        assert sum(map(os.path.exists, staged_paths)) <= 1
        staged, metrics = stage(df)
        staged_paths.append(urlparse(staged.inputFiles()[0]).path)
        return staged, metrics

    monkeypatch.setattr(corpus_pipeline, "stage", stage_with_cleanup_check)
    session = spark.newSession()
    original_conf = session.conf.getAll
    packed = corpus_pipeline.run(session, data_dir)
    assert list(map(os.path.exists, staged_paths)) == [False, False, True]
    assert session.conf.getAll == original_conf
    expected = list(expected_pieces(tokenizer, [row[:2] for row in inputs[-1]]))
    assert_same_rows(packed["doc_id", "piece", "start", "length", "ids"], expected)
    validate_and_count_tokens(packed)


def test_read_texts_repartitions_only_with_too_few_input_files(spark, tmp_path):
    rng = random.Random(0)
    parallelism = spark.sparkContext.defaultParallelism
    documents = [(n, rng.randbytes(1_000).hex()) for n in range(1_000)]
    repartitioned = queries.read_texts(spark, write(tmp_path, documents, []))
    assert (
        repartitioned.selectExpr("spark_partition_id()").distinct().count()
        == parallelism
    )
    assert_same_rows(repartitioned["doc_id", "text"], documents)

    repartitioned.write.parquet(str(tmp_path / "many" / "documents.parquet"))
    reloaded = queries.read_texts(spark, str(tmp_path / "many"))
    assert reloaded.sameSemantics(
        queries.read_table(spark, str(tmp_path / "many"), "documents")
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write(tmp_path, [], []))) == []
