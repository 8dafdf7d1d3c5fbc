"""Image paths: one relative form '<id>/<rest>' shared by records, scores and files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_image_path(raw: Column, sid: Column) -> Column:
    """Relative image path for speech ``sid``.

    '\\' becomes '/', leading '/' go; when the path holds the segment
    '<sid>/' at a segment boundary the part from there is kept; a bare file
    name gets '<sid>/' in front; otherwise '<sid>/' plus the last segment.
    Matching on the boundary keeps id 12 from matching inside '112/'.
    """
    p = F.regexp_replace(F.regexp_replace(raw, r"\\", "/"), r"^/+", "")
    seg = F.concat(sid, F.lit("/"))
    inner_pos = F.position(F.concat(F.lit("/"), seg), p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(F.startswith(p, seg), p)
        .when(inner_pos > 0, F.substring(p, inner_pos + 1, 1 << 30))
        .when(~p.contains("/"), F.concat(seg, p))
        .otherwise(F.concat(seg, F.substring_index(p, "/", -1)))
    )


def store_relative(image_path: Column) -> Column:
    """Image store path without its leading 'images/<corpus>/'."""
    return F.regexp_replace(image_path, r"^images/[^/]+/", "")


def path_corpus(image_path: Column) -> Column:
    """Second segment of a store path 'images/<corpus>/<id>/<file>'."""
    return F.split_part(image_path, F.lit("/"), F.lit(2))
