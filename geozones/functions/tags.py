"""Tag access for the two tag shapes: a list of key/value structs and a string map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_value(tags: str | Column, key: str) -> Column:
    """Value of the entry whose key equals `key` exactly, else null."""
    hits = F.filter(_col(tags), lambda t: t["key"] == F.lit(key))
    return F.get(hits, 0)["value"]


def has_tag(tags: str | Column, key: str, value: str | None = None) -> Column:
    """True when a key/value-list has `key` (and `value`, when given), compared exactly."""
    if value is None:
        cond = F.exists(_col(tags), lambda t: t["key"] == F.lit(key))
    else:
        cond = F.exists(_col(tags), lambda t: (t["key"] == F.lit(key)) & (t["value"] == F.lit(value)))
    return F.coalesce(cond, F.lit(False))


def map_tag_value(tags: str | Column, key: str) -> Column:
    """Value of `key` in a string map, null when the map or the key is missing."""
    return F.try_element_at(_col(tags), F.lit(key))


def colliding_keys(tags: str | Column) -> Column:
    """The tags, without their values, if two different keys are equal when case is ignored; else null."""
    keys = _col(tags)["key"]
    collide = F.size(F.array_distinct(F.transform(keys, F.lower))) < F.size(F.array_distinct(keys))
    return F.when(collide, F.transform(keys, lambda key: F.struct(key.alias("key"))))


def tags_to_map(tags: str | Column) -> Column:
    """Key/value list to map.  Keys are distinct within a row, so no entry is lost."""
    return F.map_from_entries(_col(tags))
