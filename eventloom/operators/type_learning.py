"""Infer logical types for attributes with a nearest-centroid classifier.

An attribute's features are based on the fraction of its values that match each of a few formats.
It is assigned the type with the nearest centroid, computed from the attributes already mapped.
"""

from pyspark.sql import DataFrame

from eventloom.functions import coerce, sql
from eventloom.operators.frames import aggregate, from_records
from eventloom.operators.skew import lookup
from eventloom.plans.mapping import Mapping
from eventloom.sources.scratch import ScratchSpace

_ATTRIBUTE_KEY = ("domain_nm", "node_path", "attribute_name")

# A value counts toward the first format it matches. Long digit strings are ids, not amounts.
_FORMAT_PATTERNS = {
    "long_digits": r"\d{10,18}",
    "number": r" *[+-]?[\d.]+([eE][+-]?\d+)? *",
    "midnight": r"\d{4}-\d\d-\d\d(T00:00:00(\.0+)?Z)?",
    "time_of_day": r"\d{4}-\d\d-\d\d[T ][\d:.+]+Z?",
    "flag": r"(?i:true|false|yes|no|[tfyn])",
}


def compute_attribute_features(values: DataFrame) -> DataFrame:
    """Compute each attribute's `features`: the square root of each format's relative frequency."""
    patterns = [
        sql.literal(rf"^(?:{pattern})\z") for pattern in _FORMAT_PATTERNS.values()
    ]
    cases = " ".join(
        f"WHEN text RLIKE {pattern} THEN {i}" for i, pattern in enumerate(patterns)
    )
    classified = values.selectExpr(
        *_ATTRIBUTE_KEY, "CAST(value AS STRING) AS text"
    ).selectExpr(
        *_ATTRIBUTE_KEY,
        f"CASE WHEN {coerce.is_null_token('text')} THEN NULL {cases} ELSE -1 END AS spelling",
    )
    feature_exprs = (
        f"sqrt(count_if(spelling = {i}) / greatest(count(spelling), 1))"
        for i in range(-1, len(patterns))
    )
    return aggregate(
        classified, _ATTRIBUTE_KEY, f"{sql.array(feature_exprs)} AS features"
    )


def predict_types(values: DataFrame, mapping: Mapping) -> DataFrame:
    """Return each attribute's `mapped_type` and its leave-one-out `predicted_type`."""
    spark = values.sparkSession
    schema = ", ".join(f"{name}: string" for name in (*_ATTRIBUTE_KEY, "mapped_type"))
    labels = from_records(spark, _labels(mapping), schema)
    attributes = ScratchSpace(spark).keep(
        lookup(compute_attribute_features(values), labels, *_ATTRIBUTE_KEY)
    )

    sums = sql.array(f"sum(features[{i}])" for i in range(len(_FORMAT_PATTERNS) + 1))
    model = aggregate(
        attributes.dropna(subset="mapped_type"), ["mapped_type"], "count(*)", sums
    )
    candidates = [_centroid_distance(*type_stats) for type_stats in model.collect()]
    fallback = sql.struct(
        distance="double('Infinity')", type=sql.literal(coerce.VARCHAR2)
    )
    nearest = f"array_min({sql.array([*candidates, fallback])}).type"
    return attributes.selectExpr(
        *_ATTRIBUTE_KEY, "mapped_type", f"{nearest} AS predicted_type"
    )


def _centroid_distance(logical_type: str, n: int, feature_sums: list[float]) -> str:
    """Build a SQL struct of an attribute's squared distance to a type's centroid, and the type.

    The centroid is the mean of the type's `n` attributes, leaving out the one being scored. The
    result is null if the type has no other attributes.
    """
    is_member = f"CAST(mapped_type <=> '{logical_type}' AS INT)"
    distance = " + ".join(
        f"pow(features[{i}] - ({total!r}D - {is_member} * features[{i}]) / ({n} - {is_member}), 2)"
        for i, total in enumerate(feature_sums)
    )
    candidate = sql.struct(distance=distance, type=sql.literal(logical_type))
    return f"IF({n} > {is_member}, {candidate}, NULL)"


def _labels(mapping: Mapping) -> list[dict]:
    mapped_columns = sorted(
        (
            (column, spec)
            for spec in mapping.specs
            if spec.path
            for column in spec.columns
        ),
        key=lambda pair: pair[0].field_id,
    )
    declared_types = {}
    for column, spec in mapped_columns:
        label = (
            coerce.VARCHAR2
            if column.declared_type == coerce.CLOB
            else column.declared_type
        )
        declared_types.setdefault(
            (spec.domain, "|".join(spec.path), column.attribute), label
        )
    return [
        dict(zip(_ATTRIBUTE_KEY, attribute), mapped_type=label)
        for attribute, label in declared_types.items()
        if label in coerce.SPARK_TYPES
    ]
