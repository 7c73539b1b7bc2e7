import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from venuemill.llm.scratch import materialize

ITEM = generate_text(100, 30)
LONG = generate_text(101, 3000)
INJECTED_TEXTS = {
    20: "12345 !!!",
    21: "щщщ жжж ъъъ",
    22: generate_text(102, 80, "ba ko mi tu"),
    23: generate_text(102, 80, "ba ko mi tu").upper(),
    24: LONG,
    25: f"{LONG} ba",
    26: f"{generate_text(103, 40)} {ITEM}",
    27: f"{generate_text(104, 2000)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = {seed: generate_text(seed, 80) for seed in range(20)} | INJECTED_TEXTS
    rows = [
        {"doc_id": doc_id, "text": text, "lang": None if doc_id == 21 else "xx"}
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_filter_stages_drop_expected_rows_and_preserve_the_rest(spark, folder):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"),
        "score original spans kept _position",
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22}, {25}, {26}]
    ):
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.columns == docs.columns
        assert sorted(filtered_df.collect()) == sorted(
            row for row in docs.collect() if row.doc_id not in dropped_ids
        )
        docs = filtered_df


def test_run_packs_only_retained_documents(spark, folder):
    assert {piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()} == {
        *range(20),
        23,
        24,
        27,
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, -5, 0, 0, 4, 5, 6, 9]),
        ("exact_dedup", [-5, 0, *range(2, 10)]),
        ("simhash_near_dedup", [-5, 0, 1, *range(4, 10)]),
        ("benchmark_decontamination", [None, -5, 0, *range(10)]),
        ("packing", [None, -5, 0, *range(10)]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_documents_df(
        spark, with_edge_case_rows([generate_text(0, 50)])
    ).withColumn("lang", lit("xx"))
    result_df = stage(spark, docs, folder)
    assert [
        row.doc_id
        for row in result_df.orderBy("doc_id").collect()
        if not row.asDict().get("start")
    ] == ids
    assert stage(spark, docs.filter("doc_id = 99"), folder).collect() == []
