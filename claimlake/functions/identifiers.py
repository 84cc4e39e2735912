"""Hashed identifiers for synthetic claims, policies and vehicles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_identifier(prefix: str, value: Column, width: int = 12) -> Column:
    """``<prefix>_`` plus the first ``width`` hex digits of SHA-256 of ``<prefix>:<value>``."""
    digest = F.sha2(F.concat(F.lit(prefix + ":"), value.cast("string")), 256)
    return F.concat(F.lit(prefix + "_"), F.substring(digest, 1, width))
