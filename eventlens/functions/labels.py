"""Helpers for metric labels. Labels form a set, so their order in a sample's map is not significant."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    transform,
    try_element_at,
)


def matches_series(metric_name: str, labels: Mapping[str, str] | None = None) -> Column:
    """Return true for samples of the metric that have all the given labels with exactly these values."""
    condition = col("metric_name") == metric_name
    for name, value in (labels or {}).items():
        condition &= try_element_at("label_map", lit(name)) == value
    return condition


def label_set(label_map: Column | str) -> Column:
    """Return the labels as an array of entries sorted by name. Unlike a map, this can be a grouping key."""
    return sort_array(map_entries(label_map))


def label_value(labels: Column | str, name: str) -> Column:
    return try_element_at(map_from_entries(labels), lit(name))


def label_text(labels: Column | str) -> Column:
    """Format a label set as ``name=value,name=value``."""
    pairs = transform(
        labels,
        lambda label: concat(label.key, lit("="), coalesce(label.value, lit(""))),
    )
    return array_join(pairs, ",")
