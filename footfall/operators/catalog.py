"""The zone catalog as lookups usable inside column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig


@dataclass(frozen=True)
class CatalogMaps:
    """Code→label, code→entrance group and code→side of the site's zones.

    The catalog is site configuration of a dozen rows. It is read once, after
    a size check, and inlined as literal maps, so labelling a path is a
    constant-folded expression with no join.
    """

    label_of: dict
    group_of: dict
    side_of: dict
    other_group: str = DEFAULT_SITE.other_group

    @staticmethod
    def load(catalog: DataFrame, site: SiteConfig = DEFAULT_SITE) -> "CatalogMaps":
        rows = catalog.select("zone", "label", "entrance_group", "side").limit(site.broadcast_rows + 1).collect()
        if len(rows) > site.broadcast_rows:
            raise ValueError("zone catalog is too large to inline")
        return CatalogMaps({r.zone: r.label for r in rows}, {r.zone: r.entrance_group for r in rows},
                           {r.zone: r.side for r in rows}, site.other_group)

    @staticmethod
    def _literal(mapping: dict) -> Column:
        if not mapping:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])

    def labels(self) -> Column:
        return self._literal(self.label_of)

    def codes(self) -> Column:
        return F.array(*[F.lit(z) for z in sorted(self.label_of)]).cast("array<string>")

    def label(self, zone: Column) -> Column:
        """The zone's label, or the code itself when it is not in the catalog."""
        return F.coalesce(F.try_element_at(self.labels(), zone), zone)

    def group(self, zone: Column) -> Column:
        """The zone's entrance group, or the 'other' group for unknown codes."""
        return F.coalesce(F.try_element_at(self._literal(self.group_of), zone), F.lit(self.other_group))

    def side(self, zone: Column) -> Column:
        return F.try_element_at(self._literal(self.side_of), zone)

    def zones_of_side(self, side: str) -> list[str]:
        return sorted(z for z, s in self.side_of.items() if s == side)
