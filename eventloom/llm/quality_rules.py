"""Rule-based quality filtering for documents and their hosts.

A host whose documents mostly fail the rules is rejected entirely, since its remaining documents are
usually low quality too, just harder to detect. A raw failure rate could reject a host based on one
document, so each rate is shrunk towards a beta prior fitted across all hosts (empirical Bayes).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    struct,
    try_parse_url,
    when,
)

from eventloom.llm import ragged
from eventloom.llm.corpus import drop_documents, text_digest, select_texts
from eventloom.llm.tasks import IntermediateTables, materialize, map_slices
from eventloom.llm.words import Words, window_starts
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 8
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capital_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Prior strength in pseudo-counts. The lower bound matches a uniform prior. The upper bound lets a
# large host's own data outweigh the prior even when all other hosts have similar rates.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document and host thresholds. All except `min_words` are maximum percentages."""

    min_words: int = 20
    repeated_words: int = 30
    repeated_lines: int = 50
    symbols_per_word: int = 25
    capital_words: int = 60
    host_failures: int = 50

    def broken(self) -> Column:
        """Return an array column with the names of the rules that a row's metrics violate."""
        conditions = {
            "too_short": f"n_words < {self.min_words}",
            "repeated_words": f"100 * n_repeat_words > {self.repeated_words} * n_words",
            "repeated_lines": f"100 * n_dup_lines > {self.repeated_lines} * n_lines",
            "symbols": f"100 * n_symbols > {self.symbols_per_word} * n_words",
            "capitals": f"100 * n_capital_words > {self.capital_words} * n_words",
        }
        return array_compact(
            array(*(when(expr(sql), name) for name, sql in conditions.items()))
        )


class BetaPrior(NamedTuple):
    """Pseudo-counts of failures (`alpha`) and passes (`beta`) added to each host's counts."""

    alpha: float
    beta: float


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's `doc_id`, `host`, metrics, `broken_rules`, host verdict and `kept`.

    A document is kept if it passes every rule and its host isn't rejected. The metrics are:

    - `n_words`, `word_chars` (code points in words) and `n_capital_words` (all-uppercase words);
    - `n_symbols`, occurrences of the characters `#*$%&|<>`;
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line);
    - `n_repeat_words`, words covered by an 8-gram that occurs more than once in the text.

    Null or empty text has all-zero metrics and fails as too short. Documents with a null host are
    evaluated on their text only. Duplicate rows each count towards their host's failure rate.
    """
    metrics = materialize(_compute_metrics(docs, host, rules))
    return _join_host_verdicts(
        metrics, materialize(evaluate_hosts(metrics, rules))
    ).drop("digest")


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that `evaluate_documents` marks as kept, preserving all columns."""
    with IntermediateTables(docs.sparkSession) as tables:
        metrics = tables.keep(_compute_metrics(docs, host, rules))
        evaluated = _join_host_verdicts(
            metrics, tables.keep(evaluate_hosts(metrics, rules))
        )
        rejected = materialize(
            evaluated.filter("NOT kept").selectExpr("struct(digest, host) AS key")
        )
    return drop_documents(docs, struct(text_digest(), _host_column(host)), rejected)


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without the `www.` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed failure rate and verdict from `host` and `broken_rules`."""
    host_counts = aggregate(
        metrics.filter("host IS NOT NULL"),
        ["host"],
        "count(*) AS n_docs",
        "count_if(size(broken_rules) > 0) AS n_failed",
    )
    prior = fit_prior(host_counts)
    rate = (col("n_failed") + prior.alpha) / (col("n_docs") + prior.alpha + prior.beta)
    is_rejected = 100 * rate > rules.host_failures
    return host_counts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior for the hosts' true failure rates from `n_failed` and `n_docs`.

    Uses the method of moments, corrected for sampling variance. Hosts are weighted equally so
    that a very large host doesn't dominate the prior.
    """
    n_hosts, mean, variance, noise = host_counts.selectExpr(
        "count(*)",
        "avg(n_failed / n_docs)",
        "var_samp(n_failed / n_docs)",
        "avg(1 / n_docs)",
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if n_hosts < 2 or mean in (0, 1):
        return BetaPrior(min_strength / 2, min_strength / 2)
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise) if noise < 1 else 0
    )
    strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _join_host_verdicts(metrics: DataFrame, verdicts: DataFrame) -> DataFrame:
    joined = lookup(metrics, verdicts, "host").fillna({"host_rejected": False})
    kept_expr = "size(broken_rules) = 0 AND NOT host_rejected AS kept"
    return joined.selectExpr(
        *metrics.columns, "host_failure_rate", "host_rejected", kept_expr
    )


def _compute_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    schema = (
        "doc_id long, digest binary, host string, "
        + " long, ".join(_METRIC_COLUMNS)
        + " long"
    )
    metrics = map_slices(
        select_texts(docs, text_digest(), _host_column(host)),
        _compute_slice_metrics,
        schema,
    )
    return metrics.withColumn("broken_rules", rules.broken())


def _compute_slice_metrics(part: pa.RecordBatch) -> dict:
    words = Words(part["text"])
    text_bytes, offsets = ragged.from_binary(part["text"], np.uint8)
    n_lines, n_distinct_lines = _count_lines(part["text"])

    def sum_per_document(vocab_values: pa.Array) -> np.ndarray:
        return ragged.row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    return {name: part[name] for name in ("doc_id", "digest", "host")} | {
        "n_words": words.counts,
        "word_chars": sum_per_document(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[text_bytes]), offsets)
        ),
        "n_capital_words": sum_per_document(pc.utf8_is_upper(words.vocabulary)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    rows = ragged.owners(line_lists.value_lengths().to_numpy())[has_word]
    distinct_keys = np.unique(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_texts = len(texts)
    return np.bincount(rows, minlength=n_texts), np.bincount(
        distinct_keys >> 32, minlength=n_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams. Prefix doubling avoids hash collisions."""
    ngram_ids = _dictionary_encode_pairs(words.owners, words.codes)
    width = 1
    while width < _REPEAT_WINDOW:
        step = min(width, _REPEAT_WINDOW - width)
        ngram_ids = _dictionary_encode_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    starts = window_starts(words.bounds, width)
    repeat_starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    return ragged.row_sums(
        ragged.coverage_mask(repeat_starts, repeat_starts + width, len(words)),
        words.bounds,
    )


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
