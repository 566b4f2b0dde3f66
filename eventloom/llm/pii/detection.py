"""Train the PII span classifier on labeler votes and apply it to a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from eventloom.llm.corpus import select_texts, text_or_empty
from eventloom.llm.linear import fit_logistic, log_odds, sigmoid
from eventloom.llm.pii.certain import RULE_BASED_KINDS, Span, find_rule_based_spans
from eventloom.llm.pii.kinds import KINDS
from eventloom.llm.pii.label_model import estimate_accuracies, compute_posteriors
from eventloom.llm.pii.labelers import (
    LABELERS,
    Candidate,
    find_candidates,
    uncorroborated,
)
from eventloom.llm.tasks import (
    IntermediateTables,
    map_slices,
    prepare_executors,
    slice_batches,
)
from eventloom.operators.frames import aggregate

SPAN_KINDS = (*RULE_BASED_KINDS, *(kind.name for kind in KINDS))

# Slightly below 0.5, so that nothing is flagged when the labelers always disagree.
_BASE_RATE = 0.4

# Each minimum accuracy outweighs the base rate, so two agreeing labelers never lower each other's
# estimates. `uncorroborated` needs a higher minimum: in a corpus with many real keys, it would
# otherwise be outvoted on every hash or serial number.
_MIN_ACCURACIES = [0.9 if labeler is uncorroborated else 0.65 for labeler in LABELERS]

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_VOTES_SCHEMA = "kind string, votes array<long>, features array<string>"


@dataclass(frozen=True)
class SpanModel:
    """A PII span classifier, with labeler `accuracies` by kind and `weights` by feature."""

    accuracies: dict[str, np.ndarray]
    weights: dict[str, float]
    threshold: float

    def probability(self, candidate: Candidate) -> float:
        """Return the probability that a candidate is PII."""
        score = sum(self.weights.get(feature, 0.0) for feature in candidate.features)
        return sigmoid(log_odds(_BASE_RATE) + score)

    def spans(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield the PII spans of each text.

        Rule-based spans are always included. Candidates that meet the threshold are added in
        descending order of probability, skipping any that overlap an accepted span.
        """
        for text, candidates in zip(texts.to_pylist(), find_candidates(texts)):
            spans = find_rule_based_spans(text)
            covered = np.zeros(len(text), bool)
            for _, start, end in spans:
                covered[start:end] = True
            scored = (
                (self.probability(candidate), candidate.span)
                for candidate in candidates
            )
            for probability, span in sorted(scored, reverse=True):
                if (
                    probability >= self.threshold
                    and not covered[span.start : span.end].any()
                ):
                    covered[span.start : span.end] = True
                    spans.append(span)
            yield sorted(
                spans, key=lambda span: (SPAN_KINDS.index(span.kind), span.start)
            )


def fit_span_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    threshold: float = 0.7,
    penalty: float = 0.02,
) -> SpanModel:
    """Fit a PII span classifier on a corpus, using only labeler votes as supervision.

    Labeler accuracies are estimated from all candidates, collecting only the counts per vote
    pattern to the driver. A logistic regression is then trained on the resulting soft labels. It
    also uses spelling and context features, so it can score candidates on which every labeler
    abstains. The training sample has at most `max_examples` distinct candidates, stratified evenly
    by vote pattern. More frequent candidates are more likely to be sampled.
    """
    with IntermediateTables(docs.sparkSession) as intermediates:
        candidates = map_slices(
            docs.select(text_or_empty()), _apply_labelers, _VOTES_SCHEMA
        )
        candidate_counts = intermediates.keep(
            aggregate(candidates, candidates.columns, "count(*) AS n")
        )
        pattern_counts = aggregate(
            candidate_counts, ["kind", "votes"], "sum(n) AS n", "count(*) AS n_distinct"
        )
        pattern_counts = intermediates.keep(pattern_counts)
        patterns = pattern_counts.collect()
        # The sample key approximates a candidate's rank within its vote pattern, so rare patterns
        # are sampled in full.
        sample_key = (
            (xxhash64("features") / 2.0**64 + 0.5) * col("n_distinct") / col("n")
        )
        with_pattern_counts = candidate_counts.join(
            broadcast(pattern_counts.drop("n")), ["kind", "votes"]
        )
        sampled = with_pattern_counts.filter(sample_key * len(patterns) <= max_examples)
        examples = sampled.orderBy(sample_key, "features").limit(max_examples).collect()

    accuracies = {}
    for kind in {row.kind for row in patterns}:
        kind_patterns = sorted(
            (row.votes, row.n) for row in patterns if row.kind == kind
        )
        accuracies[kind] = estimate_accuracies(
            *map(np.array, zip(*kind_patterns)), _BASE_RATE, _MIN_ACCURACIES
        )
    return SpanModel(
        accuracies, _train_classifier(examples, accuracies, penalty), threshold
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return each document's `doc_id` and `spans` (kind, start, end).

    Spans are ordered by `SPAN_KINDS` and then by start, with offsets in code points. Rule-based
    spans are included regardless of the model. A null or empty text has no spans, and duplicate
    rows are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_spans(part: pa.RecordBatch) -> dict:
        spans = pa.array(
            broadcast_model.value.spans(part["text"]), pa.list_(_SPAN_TYPE)
        )
        return {"doc_id": part["doc_id"], "spans": spans}

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_slices(select_texts(docs), detect_spans, schema)


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a tag such as [EMAIL], keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. A null text stays null.
    """
    prepare_executors(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        masked = []
        for part in slice_batches(
            [pa.record_batch({"text": texts.fill_null("")})], "text"
        ):
            masked += map(
                _mask_spans,
                part["text"].to_pylist(),
                broadcast_model.value.spans(part["text"]),
            )
        return pa.array(masked, pa.string(), mask=np.asarray(texts.is_null()))

    return docs.withColumn("text", mask(col("text").cast("string")))


def _apply_labelers(part: pa.RecordBatch) -> dict:
    labeled = [
        candidate
        for candidates in find_candidates(part["text"])
        for candidate in candidates
        if any(candidate.votes)
    ]
    return {
        "kind": pa.array([candidate.kind.name for candidate in labeled], pa.string()),
        "votes": pa.array(
            [candidate.votes for candidate in labeled], pa.list_(pa.int64())
        ),
        "features": pa.array(
            [candidate.features for candidate in labeled], pa.list_(pa.string())
        ),
    }


def _train_classifier(
    examples: list, accuracies: dict[str, np.ndarray], penalty: float
) -> dict[str, float]:
    if not examples:
        return {}
    feature_index = {"": 0}
    features = np.array(
        [
            [
                feature_index.setdefault(name, len(feature_index))
                for name in row.features
            ]
            for row in examples
        ]
    )
    soft_labels = [
        compute_posteriors(row.votes, accuracies[row.kind], _BASE_RATE)
        for row in examples
    ]
    values = (features > 0).astype(float)
    offsets = np.full(len(examples), log_odds(_BASE_RATE))
    weights = fit_logistic(features, values, np.array(soft_labels), offsets, penalty)
    return dict(zip(feature_index, weights.tolist()))


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
