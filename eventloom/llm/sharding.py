"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing.

Each group starts as a partial partition: one shard holds the group and the others are empty. The
two partitions with the largest spread are repeatedly merged, pairing the largest shard of one with
the smallest of the other, until one partition remains.

To distribute the work, groups are processed in tiers of similar size, largest first, and each tier
is split into buckets that run in parallel. Each bucket also receives its share of the shard loads
from earlier tiers as an extra partial partition, so small groups collectively offset a very large
one. If all groups fit in one bucket, the result matches the single-process algorithm exactly.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    crc32,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from eventloom.llm.corpus import document_id, text_digest, text_or_empty
from eventloom.llm.tasks import IntermediateTables, materialize, prepare_executors
from eventloom.operators.frames import aggregate, union_all
from eventloom.operators.skew import RunningAggregate, lookup, with_running_aggregates

# Sizes within a class differ by at most this factor, so no single group dominates its bucket.
_SIZE_CLASS_RATIO = 16


class _Tier(NamedTuple):
    least_class: int
    greatest_class: int
    n_groups: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    groups_per_bucket: int = 2048,
) -> DataFrame:
    """Build a manifest with each document's `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 byte length plus one for a separator. Documents with the same
    `group_key` (the text digest by default) share a shard, even if that causes skew. Slots are
    zero-based within each shard and ordered by id (nulls first), then size and checksum.

    Null text is treated as empty, null keys form one group, and duplicate rows each get a slot.
    If there are fewer groups than shards, some shards are empty.
    """
    if min(n_shards, groups_per_bucket) < 1:
        raise ValueError("There must be at least one shard, and one group in a bucket.")
    doc_metadata = docs.select(
        document_id(),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        struct(
            (text_digest() if group_key is None else group_key).alias("value")
        ).alias("group"),
        monotonically_increasing_id().alias("row_no"),
    )
    with IntermediateTables(docs.sparkSession) as tables:
        doc_metadata = tables.keep(doc_metadata)
        groups = tables.keep(aggregate(doc_metadata, ["group"], "sum(size) AS size"))
        shards = _balance_shards(groups, n_shards, groups_per_bucket, tables).select(
            "group", "shard"
        )
        assigned = tables.keep(lookup(doc_metadata, shards, "group").drop("group"))
        sort_key = "struct(doc_id, size, text_crc32, row_no)"
        manifest = with_running_aggregates(
            assigned, ["shard"], sort_key, tables, slot=RunningAggregate("sum", "1")
        )
        return materialize(manifest.drop("row_no"))


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Assign each size to a shard by the largest differencing method, given existing `loads`."""
    n_shards = len(loads)

    def make_heap_entry(entry_id: int, subsets: list[tuple[int, list[int]]]) -> tuple:
        subsets.sort(key=lambda subset: -subset[0])
        return subsets[-1][0] - subsets[0][0], entry_id, subsets

    # Each subset is a (total size, item ids) pair. Ids below n_shards represent the shards.
    heap = [make_heap_entry(0, [(load, [shard]) for shard, load in enumerate(loads)])]
    for item, size in enumerate(sizes, n_shards):
        heap.append(
            make_heap_entry(item, [(size, [item])] + [(0, [])] * (n_shards - 1))
        )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, entry_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        pairs = zip(first, reversed(second))
        merged = [
            (a + b, items_a + items_b if items_b else items_a)
            for (a, items_a), (b, items_b) in pairs
        ]
        heapq.heappush(heap, make_heap_entry(entry_id, merged))

    shard_by_item = {}
    for _, items in heap[0][2]:
        shard_by_item.update(dict.fromkeys(items, min(items)))
    return [shard_by_item[item] for item in range(n_shards, len(shard_by_item))]


def _balance_shards(
    groups: DataFrame, n_shards: int, groups_per_bucket: int, tables: IntermediateTables
) -> DataFrame:
    """Assign a `shard` to each group. Only the shard totals are carried between tiers."""
    size_class = floor(log(float(_SIZE_CLASS_RATIO), "size"))
    assignments = [groups.withColumn("shard", lit(None).cast("int")).limit(0)]
    loads = [0] * n_shards
    for tier in _build_tiers(
        dict(groups.groupBy(size_class).count().collect()), groups_per_bucket
    ):
        n_buckets = math.ceil(tier.n_groups / groups_per_bucket)
        tier_groups = groups.filter(
            size_class.between(tier.least_class, tier.greatest_class)
        )
        assignments.append(
            tables.keep(_assign_tier_shards(tier_groups, tuple(loads), n_buckets))
        )
        for shard, size in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += size
    return union_all(assignments)


def _build_tiers(
    group_counts_by_class: dict[int, int], groups_per_bucket: int
) -> list[_Tier]:
    """Build tiers from size classes, largest first, merging classes while they fit in one bucket."""
    tiers = []
    for size_class, n_groups in sorted(group_counts_by_class.items(), reverse=True):
        if tiers and tiers[-1].n_groups + n_groups <= groups_per_bucket:
            previous = tiers.pop()
            tiers.append(
                _Tier(size_class, previous.greatest_class, previous.n_groups + n_groups)
            )
        else:
            tiers.append(_Tier(size_class, size_class, n_groups))
    return tiers


def _assign_tier_shards(
    groups: DataFrame, loads: Sequence[int], n_buckets: int
) -> DataFrame:
    def assign_bucket_shards(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("hash").drop_columns("hash")
        # Round so that the per-bucket shares sum exactly to each shard's load.
        bucket_loads = [(load + key[0].as_py()) // n_buckets for load in loads]
        shards = partition_by_differencing(bucket["size"].to_pylist(), bucket_loads)
        return bucket.append_column("shard", pa.array(shards, pa.int32()))

    prepare_executors(groups.sparkSession)
    buckets = groups.withColumn("hash", xxhash64("group")).groupBy(
        pmod("hash", n_buckets)
    )
    return buckets.applyInArrow(
        assign_bucket_shards, StructType(list(groups.schema)).add("shard", "integer")
    )
