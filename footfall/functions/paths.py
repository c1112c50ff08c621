"""Column expressions over visit paths (arrays of zone codes).

All of them are higher-order functions that run inside the JVM; none needs a
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig

# Surrounding white space as Python's str.strip() sees it (Spark's trim only
# removes spaces).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def split_path(zone_flow: Column) -> Column:
    """Zone codes of a path text written with '→' or '->' arrows.

    Null gives an empty array and an empty text gives one empty code.
    """
    unified = strip_space(F.replace(zone_flow, F.lit("→"), F.lit("->")))
    parts = F.transform(F.split(unified, "->"), strip_space)
    return F.coalesce(parts, F.array().cast("array<string>"))


def join_path(zones: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    return F.array_join(zones, site.arrow)


def collapse_runs(values: Column) -> Column:
    """Drop nulls and consecutive repeats, keeping order.

    Each value is paired with the one before it. Looking that one up inside the function would build the whole array again
    for every value, which long visits can't afford.
    """
    compact = F.array_compact(values)
    before = F.concat(F.array(F.lit(None)), compact)
    return F.array_compact(F.zip_with(compact, before, lambda v, b: F.when(~v.eqNullSafe(b), v)))


def path_first(zones: Column) -> Column:
    return F.try_element_at(zones, F.lit(1))


def path_last(zones: Column) -> Column:
    return F.try_element_at(zones, F.lit(-1))


def path_interior(zones: Column) -> Column:
    """Elements except the first and last; empty below three elements."""
    return F.when(F.size(zones) >= 3, F.slice(zones, F.lit(2), F.size(zones) - 2)) \
        .otherwise(F.array().cast("array<string>"))


def path_ngrams(zones: Column, n: int) -> Column:
    """Contiguous sub-paths of length n, in order; empty if the path is shorter."""
    return F.when(
        F.size(zones) >= n,
        F.transform(F.sequence(F.lit(0), F.size(zones) - n), lambda i: F.array(*[F.get(zones, i + k) for k in range(n)])),
    ).otherwise(F.array().cast("array<array<string>>"))


def label_path(zones: Column, labels: Column) -> Column:
    """Replace each code by its label from a code→label map; unknown codes stay."""
    return F.transform(zones, lambda z: F.coalesce(F.try_element_at(labels, z), z))
