"""Joins towards the "one" side of a star: lookups that never fan out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_lookup(dim: DataFrame, key: str, attrs: Sequence[str],
                     key_alias: str | None = None) -> DataFrame:
    """One row per non-NULL key with the smallest non-NULL value of each attribute.

    A dimension whose key repeats still yields one value per key, so joining
    this lookup keeps each fact row exactly once.  The aggregation combines
    map-side, so a key held by many rows shuffles one row per task.
    """
    out = key_alias or key
    return (dim.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias(out))
               .agg(*[F.min(a).alias(a) for a in attrs]))


def star_join(fact: DataFrame, attributes: dict[str, tuple[DataFrame, str, list[str]]] | None = None,
              filters: list[tuple[DataFrame, str]] | None = None) -> DataFrame:
    """Join a fact towards the "one" side of its dimensions.

    ``attributes`` maps a fact key column to (dimension, dimension key,
    attribute columns): each attribute is taken by ``attribute_lookup``, so
    a repeated dimension key never multiplies fact rows and unknown keys keep
    their fact row with NULLs.  ``filters`` are (already filtered dimension,
    fact key column) pairs applied as left semi joins: a fact row stays when
    its key occurs in the filtered dimension, again without duplication.
    """
    out = fact
    for fact_key, (dim, dim_key, cols) in (attributes or {}).items():
        lookup = attribute_lookup(dim, dim_key, cols, key_alias=fact_key)
        out = out.join(lookup, fact_key, "left")
    for dim, fact_key in (filters or []):
        keys = dim.select(F.col(dim.columns[0]).alias(fact_key)) if fact_key not in dim.columns \
            else dim.select(fact_key)
        out = out.join(keys, fact_key, "left_semi")
    return out
