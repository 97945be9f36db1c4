"""Overlaying entries on ``map<string,variant>`` records.

``map_concat`` rejects duplicate keys, so an overlay first drops the keys it is about to write and
then concatenates.  A SQL NULL value written into the map is encoded as JSON null.

Map arguments should be columns computed in an earlier projection (``withColumn``): each helper
references its map arguments more than once, which keeps Catalyst from inlining an expensive
expression (such as a JSON parse) into a lambda, where it would run once per map entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def overlay(base: Column, patch: Column) -> Column:
    """``base`` with every entry of ``patch`` set, replacing same-named entries; ``base`` when
    ``patch`` is null."""
    kept = F.map_filter(base, lambda k, v: ~F.map_contains_key(patch, k))
    return F.when(patch.isNull(), base).otherwise(F.map_concat(kept, patch))


def set_entry(base: Column, key: Column, value: Column) -> Column:
    """``base`` with ``key`` set to ``value``."""
    kept = F.map_filter(base, lambda k, v: k != key)
    return F.map_concat(kept, F.create_map(key, value))


def pick(source: Column, keys: Column) -> Column:
    """Map of each name in the array ``keys`` to its ``source`` value (SQL NULL when absent)."""
    present = F.map_filter(source, lambda k, v: F.array_contains(keys, k))
    missing = F.array_except(keys, F.map_keys(present))
    nulls = F.map_from_arrays(missing, F.transform(missing, lambda k: F.lit(None).cast("variant")))
    return F.when(source.isNull(), nulls).otherwise(F.map_concat(present, nulls))


def text_values(m: Column) -> Column:
    """Every non-null value of a VARIANT map turned into a VARIANT string of its text form."""
    return F.transform_values(m, lambda k, v: v.cast("string").cast("variant"))
