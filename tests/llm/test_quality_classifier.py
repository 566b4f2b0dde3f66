"""Tests for the quality classifier's solver, edge cases and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest

from eventloom.llm import queries
from eventloom.llm.linear import fit_hinge
from eventloom.llm.quality_classifier import (
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tests.llm.corpora import (
    count_rows_by,
    make_documents,
    make_numbered_rows,
    generate_text,
    sample_folder,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_coordinate_descent_converges_to_minimum():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [2, -1, 0] + rng.normal(size=80))

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(0, 1 - signs * (points @ weights)).sum()
        )

    examples = [(np.arange(3), point) for point in points]
    fitted_weights = fit_hinge(
        examples, signs, 3, cost=1.0, tolerance=1e-7, max_passes=100_000
    )
    perturbed_weights = fitted_weights + rng.normal(scale=0.01, size=(500, 3))
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights))


def test_log_count_ratios():
    actual = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([2])], [1, 1, -1], 4
    )
    assert np.exp(actual) == pytest.approx(
        [(3 / 6) / (1 / 4), (2 / 6) / (1 / 4), 1 / 3, 1]
    )


def test_handles_edge_case_rows_and_labels(spark, rows):
    label_rows = [
        (1, 0),
        (2, 0),
        (6, 1),
        (8, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (10, 1),
        (11, None),
        (None, 1),
    ]
    docs = make_documents(spark, rows)
    labels = spark.createDataFrame([*label_rows, (99, 1)], LABELS_SCHEMA)
    scored = score_quality(docs, fit_quality_model(docs, labels))
    assert count_rows_by(scored.filter("score BETWEEN 0 AND 1"), "doc_id") == Counter(
        r[:1] for r in rows
    )
    assert scored.filter("doc_id IN (1, 2, 3)").select(
        "score"
    ).distinct().count() == bool(rows)


@pytest.mark.parametrize(
    ("labelled", "side"), [([], 0), ([(0, 1)], 1), ([(0, 0), (1, 0)], -1)]
)
def test_handles_single_class_or_empty_labels(spark, labelled, side):
    docs = make_documents(
        spark, make_numbered_rows([generate_text(n, 30) for n in range(3)] + [None])
    )
    model = fit_quality_model(docs, spark.createDataFrame(labelled, LABELS_SCHEMA))
    assert {
        np.sign(row.score - 0.5) for row in score_quality(docs, model).collect()
    } == {side}


def test_capped_training_sample_retains_suffix_features_of_long_texts(spark):
    # Only the suffix distinguishes the classes.
    suffixes = ["click here to win", "sources are listed below"]
    docs = make_documents(
        spark,
        make_numbered_rows(
            f"{generate_text(0, 3000)} {n} {suffixes[n % 2]}" for n in range(120)
        ),
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    model = fit_quality_model(
        docs, labels, max_examples=50, max_example_features=150_000
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in score_quality(docs, model).collect()
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_table("labels")}
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    scored = queries.quality_classifier(spark, sample_folder()).collect()
    predictions = {row.doc_id: row for row in scored}
    assert {doc_id for doc_id in labels if predictions[doc_id].held_out} == held_out
    for quality in (0, 1):
        class_doc_ids = [doc_id for doc_id in held_out if labels[doc_id] == quality]
        assert (
            np.mean(
                [predictions[doc_id].predicted == quality for doc_id in class_doc_ids]
            )
            > 0.7
        )
    assert (
        np.mean(
            [predictions[doc_id].predicted == labels[doc_id] for doc_id in held_out]
        )
        > 0.93
    )

    flipped = [
        (doc_id, quality ^ (doc_id in held_out)) for doc_id, quality in labels.items()
    ]
    spark.createDataFrame(flipped, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder()}/documents.parquet")
    rescored = queries.quality_classifier(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rescored} == predictions
