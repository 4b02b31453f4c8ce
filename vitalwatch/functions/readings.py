"""Reading schema, JSON parsing and the grading rule as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.functions.payloads import END, as_written, parsed_with
from vitalwatch.vocabulary import CRITICAL, GRADING_RULES, NORMAL, WARNING, GradingRule

# A reading as sent on the metric topics, in wire order. Every field is nullable.
READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("patientId", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.FloatType()),
        T.StructField("unit", T.StringType()),
        T.StructField("alertLevel", T.StringType()),
    ]
)
READING_FIELDS = tuple(f.name for f in READING_SCHEMA.fields)

# An alert message as republished on the alert topics, in wire order.
ALERT_FIELDS = ("patientId", "deviceId", "metric", "value", "unit", "alertLevel", "timestamp")
ALERT_SCHEMA = T.StructType([READING_SCHEMA[name] for name in ALERT_FIELDS])


def parse_json_struct(text: Column, schema: T.StructType = READING_SCHEMA) -> Column:
    """Permissive parse of a JSON object against a fixed schema of texts and floats.

    Keys match case-sensitively, extra keys are ignored and missing keys are null. A text field takes a
    string's text, or a number as written. A float field takes integers, decimals and bare NaN; a string there
    gives null while the other fields are kept. Text that is not exactly one JSON object gives a struct of
    nulls (or a null struct).
    """
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in schema.fields])
    if END not in texts.names:
        texts = texts.add(END, T.StringType())

    def row(values: Column, mark: Column) -> Column:
        first = F.get(values, F.lit(0))
        fields = [
            as_written(first[f.name], mark) if f.dataType == T.StringType()
            else F.when(F.startswith(first[f.name], mark), as_written(first[f.name], mark).try_cast(f.dataType))
            for f in schema.fields
        ]
        whole = (F.size(values) == 2) & (F.get(values, F.lit(1))[END] == mark)
        return F.when(whole, F.struct(*[value.alias(f.name) for value, f in zip(fields, schema.fields)]))

    return parsed_with(text, T.ArrayType(texts), row)


def _below(value: Column, bound: float | None) -> Column | None:
    return None if bound is None else value < F.lit(bound).cast("float")


def _above(value: Column, bound: float | None) -> Column | None:
    return None if bound is None else value > F.lit(bound).cast("float")


def _any(conditions: Sequence[Column | None]) -> Column | None:
    present = [c for c in conditions if c is not None]
    if not present:
        return None
    out = present[0]
    for c in present[1:]:
        out = out | c
    return out


def rule_level(rule: GradingRule, value: Column) -> Column:
    """Level of a value under one metric's rule: critical first, then warning, else normal.

    Bounds are compared as 32-bit floats so that a float value equal to a bound is never above it.
    NaN compares above every number, so it is critical wherever an upper bound exists.
    """
    critical = _any([_below(value, rule.critical_below), _above(value, rule.critical_above)])
    warning = _any([_below(value, rule.warning_below), _above(value, rule.warning_above)])
    level = F.lit(NORMAL)
    if warning is not None:
        level = F.when(warning, F.lit(WARNING)).otherwise(level)
    if critical is not None:
        level = F.when(critical, F.lit(CRITICAL)).otherwise(level)
    # A null value makes the comparisons null, which falls through to normal.
    return F.coalesce(level, F.lit(NORMAL))


def grade(
    metric: Column,
    value: Column,
    rules: Sequence[GradingRule] = GRADING_RULES,
    fallback: str = NORMAL,
) -> Column:
    """The grading rule as one CASE expression: pick the rule by exact metric name.

    Unknown, null, lower-case or padded metric names and null values get ``fallback``.
    """
    out = F.lit(fallback)
    for rule in reversed(list(rules)):
        out = F.when(metric == F.lit(rule.metric), rule_level(rule, value)).otherwise(out)
    return F.coalesce(out, F.lit(fallback))


def is_known_metric(metric: Column, rules: Sequence[GradingRule] = GRADING_RULES) -> Column:
    """True when the metric text is exactly one of the graded metric names."""
    return F.coalesce(metric.isin([r.metric for r in rules]), F.lit(False))
