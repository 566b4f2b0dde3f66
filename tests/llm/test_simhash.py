"""Test that SimHash pigeonhole blocking finds all close pairs and that grouping is transitive."""

import random
from collections import Counter
from itertools import combinations

import pytest

from eventloom.llm import queries
from eventloom.llm.components import find_connected_components
from eventloom.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from eventloom.llm.tasks import IntermediateTables
from tests.llm import plain
from tests.llm.corpora import (
    count_rows_by,
    make_documents,
    count_document_rows,
    sample_folder,
    read_sample_documents,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def group_near_duplicates(rows):
    fingerprints = {plain.fingerprint(text) for _, text, _ in rows}
    for component in plain.connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    ):
        members = [row for row in rows if plain.fingerprint(row[1]) in component]
        yield members, min(
            (row[0] for row in members if row[0] is not None), default=None
        )


def expected_components(rows, format_fingerprint):
    return Counter(
        (doc_id, format_fingerprint(plain.fingerprint(text)), min_doc_id)
        for members, min_doc_id in group_near_duplicates(rows)
        for doc_id, text, _ in members
    )


def test_handles_edge_case_rows(spark, rows):
    actual = find_near_duplicates(make_documents(spark, rows))
    assert count_rows_by(actual, "*") == expected_components(rows, signed)


def test_keeps_exactly_one_document_per_group(spark, rows, like_a_cluster):
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    actual = list(count_document_rows(deduplicated).elements())
    assert deduplicated.dtypes == docs.dtypes
    for members, min_doc_id in group_near_duplicates(rows):
        assert [row[0] for row in actual if row in members] == [min_doc_id]


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 6), (3, 64), (0, 1)])
def test_finds_all_pairs_in_oversized_buckets(spark, max_distance, bucket_size):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 11)]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 6))
        for n in range(400)
    }
    fingerprints |= {0, 1 << 63, *(rng.getrandbits(64) for _ in range(50))}
    expected = Counter(
        (max(signed(a), signed(b)), min(signed(a), signed(b)))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    fingerprints_df = spark.createDataFrame(
        [[signed(value)] for value in fingerprints], "fingerprint long"
    )
    with IntermediateTables(spark) as intermediates:
        assert (
            count_rows_by(
                find_close_pairs(
                    fingerprints_df, max_distance, bucket_size, intermediates
                ),
                "*",
            )
            == expected
        )


def test_connected_components_of_long_chain_and_random_edges(spark):
    rng = random.Random(2)
    edges = {(node + 1, node) for node in range(-70, -1)}
    edges |= {
        tuple(sorted(rng.sample(range(150), 2), reverse=True)) for _ in range(100)
    }
    nodes = {node for edge in edges for node in edge}
    components = plain.connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    with IntermediateTables(spark) as intermediates:
        actual = find_connected_components(
            spark.createDataFrame(list(edges), "high long, low long"), intermediates
        )
        assert count_rows_by(actual, "*") == Counter(
            (n, min(c)) for c in components for n in c - {min(c)}
        )


def test_query_matches_reference_on_sample(spark):
    actual = queries.simhash_dedup(spark, sample_folder())
    assert count_rows_by(actual, "*") == expected_components(
        read_sample_documents(), "{:016x}".format
    )
