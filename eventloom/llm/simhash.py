"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into more than d blocks, at most d blocks
can differ. Each combination of all but d blocks is therefore used as a join key, and Hamming
distance is computed only for the resulting candidate pairs (Manku, Jain and Das Sarma, 2007).

A large cluster of near duplicates produces a few oversized buckets. Instead of self-joining or
truncating them, the same blocking is applied recursively to the bits that still vary within each
bucket, until every bucket is within the size limit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from eventloom.functions import sql
from eventloom.llm import ragged
from eventloom.llm.components import find_connected_components
from eventloom.llm.corpus import keep_documents, text_digest, select_texts
from eventloom.llm.tasks import IntermediateTables, materialize, map_slices
from eventloom.llm.words import Words, hash_strings
from eventloom.operators.frames import aggregate, union_all
from eventloom.operators.skew import first_per_key, lookup

_BITS = 64
_HASH_SEED = 42

# At distance 2, using three of five blocks gives 38-bit join keys, which keeps collisions between
# unrelated fingerprints rare up to about 10^11 documents.
_BLOCKS_PER_KEY = 3


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 64,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (64 bits in a bigint) and `component_id`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles. Text shorter than a shingle counts as one shingle, and null or blank
    text has fingerprint zero. Documents are connected if their Hamming distance is at most
    `max_distance`. `component_id` is the smallest id in the connected component, or null if all
    its ids are null. Duplicate rows are preserved. `bucket_size` affects only performance.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    with IntermediateTables(docs.sparkSession) as tables:
        clustered = _cluster_fingerprints(
            fingerprints, max_distance, bucket_size, tables
        )
        component_ids = aggregate(clustered, ["root"], "min(doc_id) AS component_id")
        components = materialize(
            lookup(clustered, component_ids, "root").select(
                "fingerprint", "component_id"
            )
        )
    return lookup(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 64,
) -> DataFrame:
    """Keep exactly one document per `find_near_duplicates` component, preserving all columns.

    The document with the smallest id is kept. Null ids sort last; ties are broken by text digest.
    """
    with IntermediateTables(docs.sparkSession) as tables:
        fingerprints = tables.keep(_compute_fingerprints(docs, shingle_words))
        key_expr = "(doc_id, digest) AS key"
        clustered = _cluster_fingerprints(
            fingerprints, max_distance, bucket_size, tables
        )
        canonical_keys = _first_document(clustered, "root").selectExpr(key_expr)
        # The result is evaluated lazily, so the tables it reads must outlive this context.
        return keep_documents(
            docs,
            fingerprints.selectExpr(key_expr),
            canonical_keys,
            IntermediateTables(docs.sparkSession),
        )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_size: int,
    tables: IntermediateTables,
) -> DataFrame:
    """Return all pairs (`high` > `low`) of distinct `fingerprint` values within `max_distance`."""
    if not 0 <= max_distance < _BITS or bucket_size < 1:
        raise ValueError(
            "The distance must be from 0 to 63 bits, and the bucket size positive."
        )
    members = union_all(
        _iter_bounded_buckets(fingerprints, max_distance, bucket_size, tables)
    )
    high, low = (
        members.withColumnRenamed("fingerprint", name) for name in ("high", "low")
    )
    candidates = high.join(low, ["mask", "bits"])
    close_pairs = candidates.filter(
        f"high > low AND bit_count(high ^ low) <= {max_distance}"
    )
    return close_pairs.select("high", "low").distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_fn = partial(_fingerprint_slice, width=shingle_words)
    schema = "doc_id long, digest binary, fingerprint long"
    return map_slices(select_texts(docs, text_digest()), fingerprint_fn, schema)


def _fingerprint_slice(part: pa.RecordBatch, width: int) -> dict:
    words = Words(pc.ascii_lower(part["text"]))
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    rows = ragged.owners(n_shingles)
    sizes = np.minimum(words.counts, width)[rows]
    starts = ragged.concat_ranges(words.bounds[:-1], n_shingles)
    hashes = hash_strings(
        words.joined(ragged.concat_ranges(starts, sizes), sizes), _HASH_SEED
    )

    # A histogram per byte takes 8 passes, whereas counting each bit would take 64.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(part) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    )
    return {
        "doc_id": part["doc_id"],
        "digest": part["digest"],
        "fingerprint": majority.view("<i8"),
    }


def _cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_size: int,
    tables: IntermediateTables,
) -> DataFrame:
    """Return each distinct fingerprint with its first document and its component's `root`."""
    nodes = tables.keep(_first_document(fingerprints, "fingerprint"))
    edges = find_close_pairs(
        nodes.select("fingerprint"), max_distance, bucket_size, tables
    )
    roots = find_connected_components(edges, tables).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = nodes.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _first_document(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df, [key], "struct(doc_id IS NULL, doc_id, digest)")


def _iter_bounded_buckets(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_size: int,
    tables: IntermediateTables,
) -> Iterator[DataFrame]:
    """Yield bucket members at each split level. A bucket's members share `bits` under `mask`."""
    # More than 2^d distinct fingerprints must vary in more than d bits, so their bucket can be split.
    limit = max(bucket_size, 2**max_distance)
    initial_masks_expr = _build_block_masks(
        "-1L", min(max_distance + _BLOCKS_PER_KEY, _BITS), max_distance
    )
    [initial_masks] = fingerprints.sparkSession.sql(
        f"SELECT {initial_masks_expr}"
    ).first()
    masks = sql.typed_literal(initial_masks, "array<bigint>")
    members = fingerprints.selectExpr("fingerprint", f"explode({masks}) AS mask")
    while True:
        members = members.withColumn("bits", expr("fingerprint & mask"))
        varying_expr = "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
        bucket_stats = aggregate(
            members, ["mask", "bits"], "count(*) AS size", varying_expr
        ).filter("size > 1")
        # Hint a sort-merge join: Spark underestimates the exploded rows and might broadcast them.
        with_stats = lookup(members.hint("merge"), bucket_stats, "mask", "bits")
        members = tables.keep(with_stats.filter("size > 1"))
        yield members.filter(col("size") <= limit).select("fingerprint", "mask", "bits")
        oversized = members.filter(col("size") > limit)
        if oversized.isEmpty():
            return
        masks = _build_block_masks("varying", max_distance + 1, max_distance)
        members = oversized.selectExpr(
            "fingerprint", f"explode({masks}) AS mask"
        ).distinct()


def _build_block_masks(varying_bits: str, n_blocks: int, max_distance: int) -> str:
    """Build SQL for masks such that close fingerprints differing only in `varying_bits` match on one.

    Those bits are assigned round-robin to `n_blocks` blocks; each mask omits `max_distance` blocks.
    """
    positions = (
        f"filter(sequence(0, {_BITS - 1}), place -> getbit({varying_bits}, place) = 1)"
    )
    block_positions = f"filter(places, (place, turn) -> turn % {n_blocks} = block)"
    block = f"aggregate({block_positions}, 0L, (so_far, place) -> so_far | shiftleft(1L, place))"
    blocks = sql.let(
        "places", positions, f"transform(sequence(0, {n_blocks - 1}), block -> {block})"
    )
    exclusions = combinations([f"blocks[{i}]" for i in range(n_blocks)], max_distance)
    masks = sql.array(f"~({' | '.join(['0L', *excluded])})" for excluded in exclusions)
    return sql.let("blocks", blocks, masks)
