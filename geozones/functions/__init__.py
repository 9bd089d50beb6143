"""Column expressions shared by the operators (geometry, tags, statistics)."""

from geozones.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    in_box,
    tile_x,
    tile_y,
    to_units,
    valid_position,
)
from geozones.functions.tags import colliding_keys, has_tag, map_tag_value, tag_value, tags_to_map

__all__ = [
    "EARTH_RADIUS_M",
    "haversine_m",
    "in_box",
    "tile_x",
    "tile_y",
    "to_units",
    "valid_position",
    "colliding_keys",
    "has_tag",
    "map_tag_value",
    "tag_value",
    "tags_to_map",
]
