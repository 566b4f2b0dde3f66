"""Substring deduplication using seed-and-extend matching.

1. Winnowing selects one anchor per window of `min_words` words: the n-gram of `seed_words` words
   with the minimum hash. Equal windows have equal anchors; about one word in twelve starts one.
2. Texts are joined on anchors that occur more than once. Each occurrence (a seed) includes the
   words of the windows that selected it as context.
3. Each seed is extended left and right, word by word, against one pivot seed with the same anchor.
   A match of at least `min_words` words is a duplicate in both.
4. A window that doesn't match its pivot may still match another seed. These few candidates are
   resolved by counting their hashes, which finds every duplicate without comparing more pairs.
5. Each text's matches are merged into maximal duplicate spans.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from eventloom.llm import ragged
from eventloom.llm.corpus import (
    document_key,
    join_documents,
    text_digest,
    select_texts,
    text_or_empty,
)
from eventloom.llm.tasks import (
    Batches,
    IntermediateTables,
    materialize,
    map_partitions,
    map_slices,
    slice_batches,
    rebatch_by_key,
)
from eventloom.llm.words import Words, window_hashes, window_starts
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup, semi_join

_SEEDS_SCHEMA = (
    "text_no long, anchor long, n_seeds long, start long, n_before long, context string"
)
_MATCHES_SCHEMA = "text_no long, start long, end long, anchor long, window long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>, kept_text string"
)


class _MatchLengths(NamedTuple):
    window: int
    seed: int

    @property
    def flank(self) -> int:
        """Maximum number of words on either side of the anchor within a window."""
        return self.window - self.seed


class _Anchors(NamedTuple):
    """Each anchor's hash and position, and the word span of the windows that selected it."""

    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 35,
    seed_words: int = 12,
    seeds_per_pivot: int = 256,
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once.

    All occurrences are removed, including those within a single document. Returns `doc_id`,
    `n_words`, `n_removed`, `repeats` (maximal removed word spans, end-exclusive) and `kept_text`
    (the remaining words joined by single spaces) for each document.

    Nothing is removed from null or empty texts, or those shorter than `min_words`. Rows with the
    same text are duplicates regardless of id. `seed_words` and `seeds_per_pivot` affect only
    performance; anchors with more than `seeds_per_pivot` seeds are salted across several pivots.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("A seed has at least one word and at most min_words.")
    lengths = _MatchLengths(min_words, seed_words)
    with IntermediateTables(docs.sparkSession) as tables:
        distinct_texts = tables.keep(_index_distinct_texts(docs, lengths))
        seeds = _seeds(docs, tables.keep(_find_shared_anchors(distinct_texts)), lengths)
        matches = tables.keep(_extend_seeds(seeds, lengths, seeds_per_pivot))
        spans_expr = "collect_set(struct(start, end)) AS spans"
        spans_by_text = aggregate(_resolve_matches(matches), ["text_no"], spans_expr)
        affected = distinct_texts.join(spans_by_text, "text_no", "left").filter(
            "is_copied OR spans IS NOT NULL"
        )
        duplicates = materialize(affected.select("digest", "is_copied", "spans"))
    annotated = lookup(select_texts(docs, text_digest()), duplicates, "digest").drop(
        "digest"
    )
    return map_slices(annotated, _remove_repeated_spans, _RESULT_SCHEMA)


def _index_distinct_texts(docs: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Return the anchors of each distinct text. Exact duplicates collapse into one flagged row."""

    def list_anchors(part: pa.RecordBatch) -> dict:
        words = Words(part["text"])
        anchors = _winnow(words, lengths)
        offsets = np.searchsorted(anchors.places, words.bounds)
        return {"key": part["key"], "anchors": ragged.to_lists(anchors.hashes, offsets)}

    schema = "key struct<doc_id: long, digest: binary>, anchors array<long>"
    doc_anchors = map_slices(
        docs.select(document_key(), text_or_empty()), list_anchors, schema
    )
    distinct_texts = aggregate(
        doc_anchors.filter("size(anchors) > 0"),
        ["key.digest AS digest"],
        "min(key) AS key",
        "count(*) > 1 AS is_copied",
        "first(anchors) AS anchors",
    )
    return distinct_texts.withColumn("text_no", monotonically_increasing_id())


def _winnow(words: Words, lengths: _MatchLengths) -> _Anchors:
    hashes = window_hashes(words.hashes, lengths.seed).view(np.int64)
    # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
    minima = hashes << 32 | np.arange(len(hashes))
    lookahead = 0
    while lookahead < lengths.flank:
        step = min(lookahead + 1, lengths.flank - lookahead)
        minima = np.minimum(minima[:-step], minima[step:])
        lookahead = lookahead + step
    starts = window_starts(words.bounds, lengths.window)
    min_positions = minima[starts] & 0xFFFFFFFF
    run_offsets = ragged.run_bounds(min_positions)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    positions = min_positions[first]
    return _Anchors(
        hashes[positions], positions, starts[first], starts[last] + lengths.window
    )


def _find_shared_anchors(distinct_texts: DataFrame) -> DataFrame:
    """Return each text's non-unique anchors and their counts, omitting texts that have none."""
    anchors = distinct_texts.selectExpr(
        "text_no", "posexplode(anchors) AS (anchor_no, anchor)"
    )
    shared_counts = aggregate(anchors, ["anchor"], "count(*) AS n_seeds").filter(
        "n_seeds > 1"
    )
    seeds = lookup(anchors, shared_counts, "anchor").filter("n_seeds > 1")
    seeds_by_text = aggregate(
        seeds, ["text_no"], "collect_list(struct(anchor_no, n_seeds)) AS shared"
    )
    return seeds_by_text.join(distinct_texts.select("text_no", "key"), "text_no")


def _seeds(
    docs: DataFrame, shared_anchors: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Return one row per shared anchor occurrence, at word offset `n_before` in its `context`."""

    def extract_contexts(part: pa.RecordBatch) -> dict:
        words = Words(part["text"])
        anchors = _winnow(words, lengths)
        rows, anchor_nos, n_seeds = ragged.from_structs(part["shared"])
        indices = np.searchsorted(anchors.places, words.bounds)[rows] + anchor_nos
        starts = anchors.starts[indices]
        sizes = (anchors.ends - anchors.starts)[indices]
        return {
            "text_no": part["text_no"].take(rows),
            "anchor": anchors.hashes[indices],
            "n_seeds": n_seeds,
            "start": starts - words.bounds[rows],
            "n_before": anchors.places[indices] - starts,
            "context": words.joined(ragged.concat_ranges(starts, sizes), sizes),
        }

    candidate_docs = join_documents(select_texts(docs), shared_anchors).select(
        "text_no", "shared", "doc.text"
    )
    return map_slices(candidate_docs, extract_contexts, _SEEDS_SCHEMA)


def _extend_seeds(
    seeds: DataFrame, lengths: _MatchLengths, seeds_per_pivot: int
) -> DataFrame:
    """Return confirmed duplicate word spans and unresolved candidates (non-null `window` hash)."""

    def extend_partition(batches: Batches) -> Batches:
        for part in rebatch_by_key(slice_batches(batches, "context"), "group"):
            extension = _SeedExtension(part, lengths)
            yield extension.repeats()
            yield extension.doubts(seeds_per_pivot)

    salt = f"pmod(xxhash64(text_no, start), ceil(n_seeds / {seeds_per_pivot}))"
    salted = seeds.withColumn("group", expr(f"anchor ^ {salt}"))
    sorted_seeds = salted.repartition("group").sortWithinPartitions("group", "anchor")
    return map_partitions(sorted_seeds, extend_partition, _MATCHES_SCHEMA)


class _SeedExtension:
    """Extend seeds in both directions against their group's first seed. Groups must be complete."""

    def __init__(self, seeds: pa.RecordBatch, lengths: _MatchLengths):
        self._seeds, self._lengths = seeds, lengths
        self._words = Words(seeds["context"])
        self._n_before = seeds["n_before"].to_numpy()
        group_offsets = np.union1d(
            *(ragged.run_bounds(seeds[name].to_numpy()) for name in ("group", "anchor"))
        )
        self._pivots = group_offsets[:-1]

        # Build one row of word codes per seed, aligned so all anchors start in the same column.
        flank, rows = lengths.flank, self._words.owners
        aligned = np.full((len(seeds), flank + lengths.window), -1, np.int32)
        aligned[
            rows, ragged.concat_ranges(flank - self._n_before, self._words.counts)
        ] = self._words.codes
        matches_pivot = (
            aligned == aligned[np.repeat(self._pivots, np.diff(group_offsets))]
        ) & (aligned >= 0)
        matches_pivot[self._pivots] = False
        left = np.logical_and.accumulate(matches_pivot[:, :flank][:, ::-1], axis=1).sum(
            axis=1
        )
        right = np.logical_and.accumulate(matches_pivot[:, flank:], axis=1).sum(axis=1)
        meets_min_length = left + right >= lengths.window
        self._left = left * meets_min_length
        self._right = right * meets_min_length

    def repeats(self) -> pa.RecordBatch:
        """Return matches meeting the minimum length. A pivot gets the union of its group's matches."""
        left = self._left.copy()
        right = self._right.copy()
        left[self._pivots] = np.maximum.reduceat(left, self._pivots)
        right[self._pivots] = np.maximum.reduceat(right, self._pivots)
        rows = np.flatnonzero(right)
        null_hashes = pa.nulls(len(rows), pa.int64())
        starts = (self._n_before - left)[rows]
        sizes = (left + right)[rows]
        return self._ranges(rows, starts, sizes, anchor=null_hashes, window=null_hashes)

    def doubts(self, seeds_per_pivot: int) -> pa.RecordBatch:
        """Return candidate windows that didn't match their pivot but could match a third seed.

        If an anchor has several pivots, each pivot's windows are included to represent its matches.
        """
        words = self._words
        width = self._lengths.window
        n_seeds = self._seeds["n_seeds"].to_numpy()
        has_other_seeds = n_seeds > min(2, seeds_per_pivot)
        has_other_seeds[self._pivots] = n_seeds[self._pivots] > seeds_per_pivot
        positions = window_starts(words.bounds, width)
        rows = words.owners[positions]
        starts = positions - words.bounds[rows]
        anchor_offsets = self._n_before[rows] - starts
        is_candidate = has_other_seeds[rows] & (
            (anchor_offsets > self._left[rows])
            | (width - anchor_offsets > self._right[rows])
        )
        hashes = window_hashes(words.hashes, width).view(np.int64)[
            positions[is_candidate]
        ]
        anchors = self._seeds["anchor"].take(rows[is_candidate])
        return self._ranges(
            rows[is_candidate],
            starts[is_candidate],
            width,
            anchor=anchors,
            window=hashes,
        )

    def _ranges(
        self, rows: np.ndarray, starts: np.ndarray, sizes, **extra_columns
    ) -> pa.RecordBatch:
        """Convert spans relative to seed contexts into spans relative to the full texts."""
        starts = self._seeds["start"].to_numpy()[rows] + starts
        ends = starts + sizes
        text_nos = self._seeds["text_no"].take(rows)
        return pa.record_batch(
            {"text_no": text_nos, "start": starts, "end": ends, **extra_columns}
        )


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Return confirmed matches plus candidates whose pair of 64-bit hashes occurs more than once."""
    candidates = matches.filter("window IS NOT NULL")
    join_keys = ["anchor", "window"]
    duplicate_keys = candidates.groupBy(*join_keys).count().filter("count > 1")
    return matches.filter("window IS NULL").unionByName(
        semi_join(candidates, duplicate_keys, *join_keys)
    )


def _remove_repeated_spans(part: pa.RecordBatch) -> dict:
    words = Words(part["text"])
    rows, starts, ends = ragged.from_structs(part["spans"])
    is_removed = ragged.coverage_mask(
        words.bounds[rows] + starts, words.bounds[rows] + ends, len(words)
    )
    is_removed |= (
        part["is_copied"].fill_null(False).to_numpy(zero_copy_only=False)[words.owners]
    )
    n_removed = ragged.row_sums(is_removed, words.bounds)
    return {
        "doc_id": part["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "repeats": _find_maximal_runs(is_removed, words),
        "kept_text": words.joined(
            np.flatnonzero(~is_removed), words.counts - n_removed
        ),
    }


def _find_maximal_runs(is_removed: np.ndarray, words: Words) -> pa.ListArray:
    run_offsets = ragged.run_bounds(np.where(is_removed, words.owners, -1))
    is_duplicate = is_removed[run_offsets[:-1]]
    starts = run_offsets[:-1][is_duplicate]
    ends = run_offsets[1:][is_duplicate]
    text_starts = words.bounds[words.owners[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return ragged.to_lists(spans, np.searchsorted(starts, words.bounds))
