"""Helpers for normalizing, formatting and escaping metric labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SET_TYPE = "array<struct<key: string, value: string>>"


def to_label_set(labels: Column | str = "labels") -> Column:
    """Convert a label map to entries sorted by name, usable as a grouping, join or sort key."""
    return F.sort_array(F.map_entries(labels))


def get_label_value(label_set: Column | str, name: str) -> Column:
    return F.try_element_at(F.map_from_entries(label_set), F.lit(name))


def series_name(label_set: Column | str = "label_set") -> Column:
    """Format a label set as comma-separated ``name=value`` pairs."""
    return F.array_join(
        F.transform(label_set, lambda e: F.concat_ws("=", e.key, e.value)), ","
    )


def escape_label_value(value: Column) -> Column:
    """Escape backslashes, double quotes and newlines for the metrics exposition format."""
    return _replace_literal(
        _replace_literal(_replace_literal(value, "\\", "\\\\"), '"', '\\"'), "\n", "\\n"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape_label_value``.

    Splitting on escaped backslashes first prevents them from being parsed as part of other escapes.
    """
    parts = F.split(text, r"\\\\")
    unescaped = F.transform(
        parts,
        lambda part: _replace_literal(_replace_literal(part, '\\"', '"'), "\\n", "\n"),
    )
    return F.when(text.contains("\\"), F.array_join(unescaped, "\\")).otherwise(text)


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
