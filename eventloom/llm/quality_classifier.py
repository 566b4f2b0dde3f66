"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: word unigrams and bigrams, plus word-shape
n-grams of up to three words, which generalize to unseen words. Each binary feature is scaled by its
log-count ratio between high- and low-quality texts, and each vector is L2-normalized. A linear
model is fitted with hinge loss, and Platt scaling converts its margin to a probability.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from eventloom.llm import ragged
from eventloom.llm.corpus import document_id, select_texts
from eventloom.llm.linear import fit_hinge, fit_logistic, sigmoid
from eventloom.llm.tasks import IntermediateTables, map_slices
from eventloom.llm.words import Words, window_hashes, window_starts
from eventloom.operators.frames import aggregate

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)

# Every text has this feature, with the value 1. Its weight is the model's intercept.
_INTERCEPT_INDEX = 0

# One of this many folds is held out from an initial fit and used to calibrate the margins.
_CALIBRATION_FOLDS = 5

# Before calibration, a text on the margin of its class has a 95% probability of belonging to it.
_PRIOR_SLOPE = 3.0


class _NgramFeatures(NamedTuple):
    """Each text's distinct feature indices in one flat array, with row offsets in `bounds`."""

    features: np.ndarray
    bounds: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return [
            self.features[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        ]


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and weight per hashed feature, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = _PRIOR_SLOPE
    shift: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """Return the signed margin for each row of feature indices."""
        return np.array(
            [self.weights[row] @ _scale_features(row, self.ratios) for row in rows],
            float,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_example_features: int = 8_000_000,
    n_features: int = 1 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a quality model on `docs`, joined by `doc_id` to `labels` with a `quality` of 0 or 1.

    Training uses a hash-based sample of at most `max_examples` whole texts, with at most
    `max_example_features` n-grams in total. Labels with a null id or quality and ids with
    conflicting labels are ignored, and duplicate rows count once. With no examples every text
    scores 0.5, and with examples of only one class every score is biased toward that class.
    """
    valid_labels = labels.select(
        document_id(), col("quality").cast("int").alias("quality")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    consistent_labels = aggregate(
        valid_labels, ["doc_id"], "min(quality) AS quality", "max(quality) AS greatest"
    )
    consistent_labels = consistent_labels.filter("quality = greatest").drop("greatest")
    matched_labels = consistent_labels.join(
        docs.select(document_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with IntermediateTables(docs.sparkSession) as intermediates:
        labeled_docs = select_texts(docs).join(
            broadcast(intermediates.keep(sampled_labels)), "doc_id"
        )
        examples = intermediates.keep(_build_examples(labeled_docs, n_features))
        sample = _sample_examples(examples, max_examples, max_example_features)

    rows = [row.values.to_numpy() for row in sample["features"]]
    targets = 2.0 * sample["quality"].to_numpy() - 1
    # Split by text hash so duplicate texts can't leak between the training and holdout sets.
    is_holdout = sample["text_hash"].to_numpy() % _CALIBRATION_FOLDS == 0
    holdout_idx = np.flatnonzero(is_holdout)
    train_idx = np.flatnonzero(~is_holdout)
    initial_model = _fit_nbsvm(
        [rows[i] for i in train_idx], targets[train_idx], n_features, cost
    )
    slope, shift = _calibrate(
        initial_model.margins([rows[i] for i in holdout_idx]), targets[holdout_idx]
    )
    return replace(
        _fit_nbsvm(rows, targets, n_features, cost), slope=slope, shift=shift
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's `doc_id` and `score`, the probability that its quality is 1.

    The score depends only on the text. A null or empty text is scored as a text with no words.
    Duplicate rows are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_slice(part: pa.RecordBatch) -> dict:
        local_model = broadcast_model.value
        margins = local_model.margins(
            _extract_ngram_features(part["text"], len(local_model.weights)).rows()
        )
        return {
            "doc_id": part["doc_id"],
            "score": sigmoid(local_model.slope * margins + local_model.shift),
        }

    return map_slices(select_texts(docs), score_slice, "doc_id long, score double")


def log_count_ratios(
    rows: list[np.ndarray], targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive vs. negative examples.

    Features that appear in no example are excluded from the vocabulary and get zero.
    """
    pos_counts, neg_counts = np.zeros((2, n_features), np.float32)
    for row, target in zip(rows, targets):
        (pos_counts if target > 0 else neg_counts)[row] += 1
    seen = pos_counts + neg_counts > 0
    ratios = np.zeros(n_features, np.float32)
    pos_counts = pos_counts[seen] + 1
    neg_counts = neg_counts[seen] + 1
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _fit_nbsvm(
    rows: list[np.ndarray], targets: np.ndarray, n_features: int, cost: float
) -> QualityModel:
    ratios = log_count_ratios(rows, targets, n_features)
    weights = fit_hinge(
        [(row, _scale_features(row, ratios)) for row in rows], targets, n_features, cost
    )
    return QualityModel(ratios, weights.astype(np.float32))


def _scale_features(feature_indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return one text's L2-normalized log-count ratios, with the intercept feature set to 1.

    `feature_indices` must be in ascending order so that the intercept comes first.
    """
    values = ratios[feature_indices]
    values /= np.linalg.norm(values[1:]) or 1
    values[0] = 1
    return values


def _calibrate(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to holdout margins and return its slope and shift (Platt, 1999)."""
    if not len(margins):
        return _PRIOR_SLOPE, 0.0
    values = np.column_stack([margins, np.ones_like(margins)])
    features = np.broadcast_to([0, 1], values.shape)
    slope_delta, shift = fit_logistic(
        features, values, targets > 0, _PRIOR_SLOPE * margins, penalty=1.0
    )
    return _PRIOR_SLOPE + slope_delta, shift


def _build_examples(labeled_docs: DataFrame, n_features: int) -> DataFrame:
    hashed_docs = labeled_docs.selectExpr(
        "xxhash64(text, doc_id) AS draw",
        "xxhash64(text) AS text_hash",
        "quality",
        "text",
    )
    schema = "draw long, text_hash long, quality int, features array<int>"
    return map_slices(
        hashed_docs, partial(_featurize_slice, n_features=n_features), schema
    )


def _featurize_slice(part: pa.RecordBatch, n_features: int) -> dict:
    passthrough = {name: part[name] for name in ("draw", "text_hash", "quality")}
    return passthrough | {
        "features": ragged.to_lists(*_extract_ngram_features(part["text"], n_features))
    }


def _sample_examples(
    examples: DataFrame, max_examples: int, max_total_features: int
) -> pa.Table:
    """Collect the examples with the lowest `draw` hashes, up to the example and feature limits."""
    sizes = examples.selectExpr("draw", "size(features) AS size").distinct()
    candidates = sizes.orderBy("draw").limit(max_examples).toArrow()
    sample_keys = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_total_features
    ]
    is_sampled = col("draw") <= int(sample_keys[-1]) if len(sample_keys) else lit(False)
    sample = examples.filter(is_sampled).dropDuplicates(["draw"]).orderBy("draw")
    return sample.toArrow()


def _extract_ngram_features(texts: pa.Array, n_features: int) -> _NgramFeatures:
    words = Words(texts)
    text_indices = np.arange(len(texts))
    length_buckets = np.ceil(np.log2(words.counts + 1)).astype(np.uint64)
    feature_groups = [(text_indices, window_hashes(~length_buckets, 1))]
    for tokens, ngram_sizes in (
        (words.hashes, _WORD_NGRAM_SIZES),
        (_word_shapes(words), _SHAPE_NGRAM_SIZES),
    ):
        for n in ngram_sizes:
            starts = window_starts(words.bounds, n)
            feature_groups.append(
                (words.owners[starts], window_hashes(tokens, n)[starts])
            )
    keys = [
        row_indices << 32 | (1 + hashes % (n_features - 1)).view(np.int64)
        for row_indices, hashes in feature_groups
    ]
    keys = np.sort(np.concatenate([text_indices << 32 | _INTERCEPT_INDEX, *keys]))
    keys = keys[ragged.run_bounds(keys)[:-1]]
    return _NgramFeatures(
        keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's shape as an integer.

    The shape combines trailing punctuation, length bucket, case, and whether the word repeats the
    previous one.
    """
    vocab_bytes, offsets = ragged.from_binary(words.vocabulary, np.uint8)
    punctuation_codes = np.array(
        [code if code < 128 and not chr(code).isalnum() else 0 for code in range(256)]
    )
    length_buckets = np.minimum(pc.utf8_length(words.vocabulary).to_numpy() // 3, 3)
    is_upper = np.asarray(pc.utf8_is_upper(words.vocabulary))
    is_lower = np.asarray(pc.utf8_is_lower(words.vocabulary))
    shapes = (
        (punctuation_codes[vocab_bytes[offsets[1:] - 1]] * 4 + length_buckets) * 4
        + is_upper * 2
        + is_lower
    )
    shapes = 2 * shapes[words.codes]
    shapes[1:] += (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    return shapes.astype(np.uint64)
