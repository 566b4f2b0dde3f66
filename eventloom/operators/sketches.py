"""Probabilistic sketches for approximate queries over message traffic."""

import math

from pyspark.sql import DataFrame

from eventloom.functions import sql
from eventloom.operators.envelope import FUND_ID, read_events
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14

_SKETCHES_PER_MERGE = 1000

# 12 bits and 8 hashes per id give a false positive rate of about 0.3 percent.
_BITS_PER_ID = 12
_HASHES_PER_ID = 8

# Minimum and maximum bitmap size in bytes. The maximum matches Spark's built-in bitmaps.
_BITMAP_BYTES = (64, 4096)


def summarize_traffic(messages: DataFrame) -> DataFrame:
    """Count events and build HyperLogLog sketches of ids and funds per domain and arrival day."""
    # The sketches skip empty strings, so each id gets a prefix.
    return aggregate(
        read_events(messages).selectExpr("*", f"{FUND_ID} AS fund_id"),
        ["domain_nm", "CAST(received_at AS DATE) AS day"],
        "count(*) AS n_events",
        f"hll_sketch_agg(concat('#', event_id), {_HLL_PRECISION}) AS event_ids",
        f"hll_sketch_agg(fund_id, {_HLL_PRECISION}) AS funds",
    )


def estimate_traffic(summaries: DataFrame) -> DataFrame:
    """Merge summaries to estimate distinct ids and funds per domain, by day and over ALL days."""
    return aggregate(
        summaries.selectExpr(
            "*", "explode(array(CAST(day AS STRING), 'ALL')) AS traffic_day"
        ),
        ["domain_nm", "traffic_day"],
        "sum(n_events) AS n_events",
        "hll_sketch_estimate(hll_union_agg(event_ids)) AS approx_event_ids",
        "hll_sketch_estimate(hll_union_agg(funds)) AS approx_funds",
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all keys with at least `min_share` of the keyed messages, and none with half that.

    A single pass builds a frequent-items sketch per task, with a count error below a tenth of
    `min_share`. Only the sketches are shuffled, and they are merged in two stages.
    """
    top_k = int(2 / min_share) + 1
    n_tracked = int(40 / min_share)
    keyed = messages.filter("msg_key IS NOT NULL")
    sketches = aggregate(
        keyed.selectExpr(
            "msg_key", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS merge_no"
        ),
        ["merge_no"],
        f"approx_top_k_accumulate(msg_key, {n_tracked}) AS sketch",
        "count(*) AS n_keyed",
    )
    summary = sketches.selectExpr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {top_k}) AS top",
        "sum(n_keyed) AS n_keyed",
    )
    key_counts = summary.selectExpr(
        "inline(top) AS (msg_key, approx_messages)", "n_keyed"
    )
    return key_counts.filter(f"approx_messages >= {0.75 * min_share} * n_keyed")


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter on `event_id` as a table of bitmaps: `(bucket, bitmap, n_buckets)`.

    All bits for an id are in its bucket's bitmap, which covers about 2,700 ids. The filter can
    therefore be built by aggregation and probed with a join, and never has to fit on one machine.
    """
    n_ids = ids.selectExpr("approx_count_distinct(event_id, 0.02)").first()[0]
    n_bytes = max(n_ids * _BITS_PER_ID // 8, min(_BITMAP_BYTES))
    n_buckets = math.ceil(n_bytes / max(_BITMAP_BYTES))
    size = n_bytes // n_buckets
    bits = ids.selectExpr(
        _bucket_expr(n_buckets), f"explode({sql.array(_bit_positions(size))}) AS bit"
    )
    bitmaps = aggregate(
        bits, ["bucket"], f"substr(bitmap_construct_agg(bit), 1, {size}) AS bitmap"
    )
    return bitmaps.selectExpr("*", f"{n_buckets}L AS n_buckets")


def probe_bloom_filter(
    ids: DataFrame, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: true for every `event_id` in the filter, with rare false positives."""
    n_buckets, size = bloom_filter.selectExpr(
        "n_buckets", "length(bitmap)"
    ).first() or (1, 1)
    all_bits_set = " AND ".join(
        f"getbit(int(conv(hex(substr(bitmap, {bit} div 8 + 1, 1)), 16, 10)), int({bit} % 8)) <=> 1"
        for bit in _bit_positions(size)
    )
    joined = lookup(
        ids.selectExpr("*", _bucket_expr(n_buckets)), bloom_filter, "bucket"
    )
    return joined.selectExpr(*ids.columns, f"{all_bits_set} AS {output_col}")


def _bucket_expr(n_buckets: int) -> str:
    return f"pmod(xxhash64(event_id), {n_buckets}) AS bucket"


def _bit_positions(n_bytes: int) -> list[str]:
    return [
        f"pmod(xxhash64(event_id, {salt}), {8 * n_bytes})"
        for salt in range(_HASHES_PER_ID)
    ]
