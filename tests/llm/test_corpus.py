"""Tests for keeping and dropping documents by key, and the Bloom filter applied before the join."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from eventloom.llm import bloom
from eventloom.llm.corpus import (
    document_key,
    drop_documents,
    keep_documents,
    join_documents,
    text_digest,
)
from eventloom.llm.tasks import IntermediateTables
from tests.llm.corpora import (
    make_documents,
    make_numbered_rows,
    generate_text,
    count_document_rows,
)


@pytest.mark.parametrize("n_copies", [1, 200])
def test_join_returns_one_document_per_key(spark, like_a_cluster, n_copies):
    rows = [
        *make_numbered_rows(generate_text(n, 5) for n in range(9)),
        *[(None, "copy", "b")] * n_copies,
    ]
    docs = make_documents(spark, rows)
    keys_df = (
        docs.filter("doc_id IS NULL OR doc_id < 2").select(document_key()).distinct()
    )
    assert count_document_rows(
        join_documents(docs, keys_df).select("doc.*")
    ) == Counter([*rows[:2], rows[-1]])


def test_exact_duplicates_trigger_skew_join(spark, like_a_cluster, settings, capsys):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "1k" for name in size_configs})
    docs = make_documents(
        spark, [(1, generate_text(1, 200), "a")] * 900 + [(2, "other", "a")]
    )
    joined_df = join_documents(docs, docs.select(document_key()).distinct())
    assert len(joined_df.collect()) == 2
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("max_cells", [1, 1024])
def test_drops_only_rejected_documents_regardless_of_bloom_saturation(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(bloom, "_MAX_CELLS", max_cells)
    rows = make_numbered_rows(map(str, range(300)))
    docs = make_documents(spark, rows)
    rejected_df = docs.filter("doc_id % 2 = 1").select(text_digest())
    assert count_document_rows(
        drop_documents(docs, text_digest(), rejected_df)
    ) == Counter(rows[::2])


@pytest.mark.parametrize("n_chosen, max_cells", [(2, 1024), (28, 1024), (28, 1)])
def test_keep_documents_deduplicates_small_and_large_selections(
    spark, like_a_cluster, monkeypatch, n_chosen, max_cells
):
    monkeypatch.setattr(bloom, "_MAX_CELLS", max_cells)
    unique_rows = make_numbered_rows(map(str, range(30)))
    null_id_row = (None, None, "b")
    docs = make_documents(
        spark, [*unique_rows, unique_rows[0], unique_rows[-1], null_id_row, null_id_row]
    )
    keys_df = (
        docs.filter(f"doc_id IS NULL OR doc_id < {n_chosen}")
        .select(document_key())
        .distinct()
    )
    result_df = keep_documents(
        docs, docs.select(document_key()), keys_df, IntermediateTables(spark)
    )
    assert count_document_rows(result_df) == Counter(
        [*unique_rows[:n_chosen], null_id_row]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(5000).select(xxhash64("id"))
    bloom_filter = bloom.BloomFilter(hashes_df)
    assert bloom_filter.passes(hashes_df.toArrow()[0].to_numpy()).all()
    assert (
        bloom_filter.passes(
            np.random.default_rng(0).integers(-(2**63), 2**63, 10**5)
        ).mean()
        < 0.001
    )
