"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig


def bounded_broadcast(small: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Broadcast a side table only after checking its row count.

    Used for site tables (thresholds, the zone catalog) that are fixed in
    size. Above the limit the table is joined with a shuffle instead.
    """
    if small.limit(site.broadcast_rows + 1).count() <= site.broadcast_rows:
        return F.broadcast(small)
    return small

