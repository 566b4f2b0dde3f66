"""End-to-end tests for the corpus pipeline stages. The email address and benchmark are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import make_documents, make_numbered_rows, generate_text, table

BENCHMARK_ITEM = generate_text("item", 25)


def write_benchmark(folder):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )


def test_packs_only_clean_documents_and_redacts_pii(spark, tmp_path):
    clean = [generate_text(n, 300) for n in range(6)]
    dropped = [
        None,
        "spam " * 99,
        clean[0],
        clean[1].replace(" ", "  "),
        f"{generate_text(7, 99)} {BENCHMARK_ITEM}",
    ]
    pii_template = generate_text(8, 40) + " {}"
    rows = make_numbered_rows(
        [*clean, pii_template.format("ann@mail.example.com"), *dropped]
    )
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    write_benchmark(tmp_path)

    packed = defaultdict(tuple)
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        packed[segment.doc_id] += tuple(np.frombuffer(segment.ids, "<u4"))

    expected_docs = enumerate([*clean, pii_template.format("[EMAIL]")])
    assert packed == {
        doc_id: (*plain.token_ids(text), 2) for doc_id, text in expected_docs
    }


def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, rows, tmp_path):
    write_benchmark(tmp_path)
    docs, n_rows = make_documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert name == "packing" or result.dtypes == docs.dtypes
        n_rows[name] = len(
            (result.filter("start = 0") if name == "packing" else result).collect()
        )
        assert (
            name != "personal_data"
            or result.filter("n_chars <> length(text)").isEmpty()
        )
    assert (
        n_rows["decontamination"]
        == n_rows["personal_data"]
        == n_rows["packing"]
        == len(rows)
    )
    assert not rows or 0 < n_rows["quality_rules"] < n_rows["simhash_dedup"] < len(rows)
