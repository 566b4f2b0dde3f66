"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Documents and items are converted to templates (see `templates`), and their token windows are joined
by hash. Windows that match at the same offset form an alignment, which counts only if its slots are
bound consistently: wherever the item repeats a value the document must repeat one too, and distinct
names must stay distinct. This separates a reparameterized question from a merely similar one.

A size-bounded Bloom filter of the benchmark's windows prunes nearly all corpus windows before the
join. It has no false negatives, so the benchmark can be any size. Texts with identical benchmark
overlap are deduplicated before alignment, which avoids a join explosion on phrases shared by many
items and many documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, unhex

from eventloom.llm import ragged
from eventloom.llm.bloom import BloomFilter
from eventloom.llm.corpus import document_id, drop_documents, text_digest, text_or_empty
from eventloom.llm.tasks import IntermediateTables, materialize, map_slices
from eventloom.llm.templates import NAME, WORD, Templates
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup, semi_join

_WINDOWS_SCHEMA = (
    "digest binary, window long, start long, values array<long>, kinds array<tinyint>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` tokens must cover `min_tokens` tokens of the item, or the fraction
    `min_coverage` of a short one. Items shorter than a window must match in full. Items with fewer
    than `shortest_item` tokens are indistinguishable from ordinary text and never match. Up to the
    fraction `max_conflicts` of an alignment's slots may conflict, since an item can contain the
    same number twice by chance.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    shortest_item: int = 5
    max_conflicts: float = 0.15


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag and matched item count (`n_items`).

    `benchmark` must have `item_id` and `text` columns. The result also has `item_id`, `coverage`
    and `reparameterised` for the item with the highest coverage, breaking ties by lowest ID.

    Null and empty texts never match, on either side. Items are deduplicated by text, keeping the
    lowest ID. Duplicate documents each get a row. An empty benchmark flags no documents.
    """
    contaminated = _find_contaminated_texts(docs, benchmark, config)
    return lookup(
        docs.select(document_id(), text_digest()), contaminated, "digest"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    return drop_documents(
        docs,
        text_digest(),
        _find_contaminated_texts(docs, benchmark, config).select("digest"),
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the `digest`, matched item count (`n_items`) and `best` match per contaminated text."""
    items = benchmark.select(text_digest(), text_or_empty(), "item_id")
    items = aggregate(
        items, ["digest"], "first(text) AS text", "min(item_id) AS item_id"
    )
    with IntermediateTables(docs.sparkSession) as intermediates:
        item_windows = intermediates.keep(
            _build_item_windows(items.drop("item_id"), config)
        )
        excerpts = intermediates.keep(
            _build_excerpts(_find_candidate_windows(docs, item_windows), item_windows)
        )
        tokens = _aligned_tokens(excerpts.dropDuplicates(["excerpt"]), item_windows)
        matches = _find_matched_items(
            _filter_consistent_alignments(tokens, config.max_conflicts), config
        )
        matches_with_ids = lookup(
            matches, items.selectExpr("digest AS item", "item_id"), "item"
        )
        best_match_expr = "min_by(struct(item_id, coverage, reparameterised), (-coverage, item_id, item))"
        match_summary = aggregate(
            matches_with_ids,
            ["excerpt"],
            "count(*) AS n_items",
            f"{best_match_expr} AS best",
        )
        contaminated = lookup(excerpts, match_summary, "excerpt").filter("n_items > 0")
        return materialize(contaminated.select("digest", "n_items", "best"))


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> dict:
        templates = Templates(batch["text"])
        n_tokens = np.diff(templates.bounds)[templates.owners]
        window_groups = []
        for width in range(min(config.shortest_item, config.window), config.window + 1):
            starts, hashes = templates.windows(width)
            is_eligible = np.minimum(n_tokens[starts], config.window) == width
            is_eligible &= n_tokens[starts] >= config.shortest_item
            window_groups.append(
                (
                    starts[is_eligible],
                    hashes[is_eligible],
                    np.full(is_eligible.sum(), width),
                )
            )
        item_lengths = np.concatenate(
            [n_tokens[starts] for starts, _, _ in window_groups]
        )
        return _build_window_rows(batch, templates, window_groups) | {
            "n_tokens": item_lengths
        }

    return map_slices(items, extract_windows, f"{_WINDOWS_SCHEMA}, n_tokens long")


def _find_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the Bloom filter, for each width in `item_windows`."""
    [widths] = item_windows.selectExpr("collect_set(size(values))").first()
    bloom_filter = BloomFilter(item_windows.select("window"))

    def extract_windows(batch: pa.RecordBatch) -> dict:
        templates = Templates(batch["text"])
        window_groups = []
        for width in widths:
            starts, hashes = templates.windows(width)
            is_candidate = bloom_filter.passes(hashes)
            window_groups.append(
                (
                    starts[is_candidate],
                    hashes[is_candidate],
                    np.full(is_candidate.sum(), width),
                )
            )
        return _build_window_rows(batch, templates, window_groups)

    texts = docs.select(text_digest(), text_or_empty())
    return map_slices(
        texts if widths else texts.limit(0), extract_windows, _WINDOWS_SCHEMA
    )


def _build_window_rows(
    batch: pa.RecordBatch, templates: Templates, window_groups: Sequence[tuple]
) -> dict:
    starts, hashes, widths = map(np.concatenate, zip(*window_groups))
    row_indices = templates.owners[starts]
    token_indices = ragged.concat_ranges(starts, widths)
    offsets = ragged.bounds(widths)
    return {
        "digest": batch["digest"].take(row_indices),
        "window": hashes,
        "start": starts - templates.bounds[row_indices],
        "values": ragged.to_lists(
            templates.values[token_indices].view(np.int64), offsets
        ),
        "kinds": ragged.to_lists(templates.kinds[token_indices], offsets),
    }


def _build_excerpts(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the `windows` each text shares with the benchmark, and hash them as `excerpt`.

    Start offsets are relative to the first window, so the hash doesn't depend on where the excerpt
    occurs in the text.
    """
    windows_expr = "sort_array(collect_set(struct(start, window, values))) AS found"
    windows_by_text = aggregate(
        semi_join(candidates, item_windows, "window"), ["digest"], windows_expr
    )
    relative_window_expr = (
        "struct(one.start - found[0].start AS start, one.window, one.values)"
    )
    excerpts = windows_by_text.selectExpr(
        "digest", f"transform(found, one -> {relative_window_expr}) AS windows"
    )
    return excerpts.withColumn(
        "excerpt", unhex(sha2(col("windows").cast("string"), 256))
    )


def _aligned_tokens(excerpts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the matched item tokens for each alignment.

    `place` is the token's position in the item, `asked` its value in the item, and `given` its
    value in the document.
    """
    doc_windows = excerpts.selectExpr("excerpt", "inline(windows)")
    matched = doc_windows.alias("doc").join(item_windows.alias("item"), "window")
    tokens = matched.selectExpr(
        "doc.excerpt",
        "item.digest AS item",
        "item.n_tokens",
        "doc.start - item.start AS shift",
        "inline(arrays_zip(sequence(item.start, item.start + size(item.values) - 1), "
        "item.kinds, item.values, doc.values)) AS (place, kind, asked, given)",
    )
    return tokens.distinct()


def _filter_consistent_alignments(tokens: DataFrame, max_conflicts: float) -> DataFrame:
    """Return alignments with consistent slot bindings. Each is bounded by its item's token count."""
    alignments = aggregate(
        tokens,
        ["excerpt", "item", "n_tokens", "shift"],
        "collect_list(place) AS places",
        "bool_or(asked != given) AS is_changed",
        f"count_if(kind != {WORD}) AS n_slots",
        f"collect_set(struct(asked, given)) FILTER (WHERE kind != {WORD}) AS bindings",
        f"collect_set(struct(asked, given)) FILTER (WHERE kind = {NAME}) AS names",
    )
    value_conflicts_expr = "size(bindings) - size(array_distinct(bindings.asked))"
    name_conflicts_expr = "size(names) - size(array_distinct(names.given))"
    return alignments.filter(
        f"{value_conflicts_expr} + {name_conflicts_expr} <= {max_conflicts} * n_slots"
    )


def _find_matched_items(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the (excerpt, item) pairs that meet the token count or coverage threshold.

    Coverage is combined across alignments, so an inserted or deleted word doesn't prevent a match.
    """
    item_coverage = aggregate(
        alignments.selectExpr("*", "explode(places) AS place"),
        ["excerpt", "item", "n_tokens"],
        "size(collect_set(place)) AS n_covered",
        "bool_or(is_changed) AS reparameterised",
    ).withColumn("coverage", expr("n_covered / n_tokens"))
    return item_coverage.filter(
        f"n_covered >= {config.min_tokens} OR coverage >= {config.min_coverage}"
    )
