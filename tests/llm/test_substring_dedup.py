"""Test seed-and-extend substring deduplication against a brute-force comparison of all windows."""

import random
from collections import Counter

import duckdb
import pytest

from eventloom.llm import queries
from eventloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import plain
from tests.llm.corpora import (
    count_rows_by,
    make_documents,
    apply_random_edits,
    make_numbered_rows,
    generate_text,
    sample_folder,
)


def assert_matches_reference(spark, rows, min_words=35, **options):
    expected = Counter()
    texts = [text for _, text, _ in rows]
    for (doc_id, text, _), removed in zip(
        rows, plain.find_repeated_positions(texts, min_words)
    ):
        words = plain.split_words(text)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        expected[
            doc_id, len(words), len(removed), tuple(zip(starts, ends)), kept_text
        ] += 1
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), min_words, **options
    ).collect()
    assert (
        Counter((*row[:3], tuple(row.repeats), row.kept_text) for row in actual)
        == expected
    )


def test_handles_edge_case_rows(spark, rows):
    assert_matches_reference(spark, rows)


def test_enforces_min_words_and_removes_repeats_within_a_document(spark):
    too_short = generate_text("short", 34)
    long_enough = generate_text("enough", 35)
    texts = [
        f"a {too_short} b",
        f"c {too_short} d",
        f"e {long_enough} f {long_enough}",
        "la " * 35,
        "lu " * 36,
    ]
    actual = remove_duplicate_substrings(
        make_documents(spark, make_numbered_rows(texts))
    )
    assert dict(actual.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 0,
        2: 70,
        3: 0,
        4: 36,
    }


@pytest.mark.parametrize(
    ("min_words", "seed_words", "seeds_per_pivot"),
    [(12, 3, 256), (13, 6, 3), (11, 11, 1)],
)
def test_handles_shared_anchors_from_two_word_vocabulary(
    spark, like_a_cluster, min_words, seed_words, seeds_per_pivot
):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    options = {"seed_words": seed_words, "seeds_per_pivot": seeds_per_pivot}
    assert_matches_reference(spark, make_numbered_rows(texts), min_words, **options)


def test_handles_frequent_passage_and_near_duplicates_split_across_pivots(
    spark, like_a_cluster
):
    passage = generate_text("passage", 30)
    page = generate_text("page", 150)
    texts = [
        f"{generate_text(n % 40, 4)} {passage} {generate_text(f'after {n % 70}', 3)} {n}"
        for n in range(100)
    ]
    texts += [
        apply_random_edits(apply_random_edits(page, n % 20, 6), f"own {n}", 3)
        for n in range(30)
    ]
    assert_matches_reference(spark, make_numbered_rows(texts), seeds_per_pivot=8)


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.substring_dedup_sql())
        actual = queries.substring_dedup(spark, sample_folder())
        assert count_rows_by(actual, *expected.columns) == Counter(expected.fetchall())
