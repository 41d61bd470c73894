"""Deterministic surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(*parts) -> Column:
    """A 36-character id (8-4-4-4-12 hex) from the md5 of a natural key, so reruns agree."""
    h = F.md5(F.concat_ws("|", *[F.coalesce(F.col(p).cast("string") if isinstance(p, str)
                                            else p.cast("string"), F.lit("")) for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
