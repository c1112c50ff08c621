"""Site configuration: every threshold and label the jobs use, as one frozen value.

The defaults describe the one building these jobs were written for. A different
site passes its own ``SiteConfig``; nothing else in the package hard-codes them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    # Device names of this site's APs look like <prefix><word chars>_ap<digits>.
    device_prefix: str = "A_WLC_commons_"
    # Event times in log lines are UTC; every derived time is local.
    local_offset_hours: int = 9
    # Events weaker than this never take part in flows.
    signal_floor: float = 10.0
    # An association within this many seconds of the last kept one is an echo.
    debounce_seconds: float = 7.5
    # A gap longer than this between kept associations starts a new visit.
    flow_gap_seconds: float = 600.0
    # Event type that opens and extends visits.
    association_type: str = "association"
    # vap value of the open (visitor) network.
    visitor_vap: str = "0"
    # Identities that carry no user (a bare placeholder login).
    placeholder_identities: tuple[str, ...] = ("anonymous",)
    # Report span in local days.
    report_days: int = 7
    # Visit-length bucket edges in seconds; the last bucket is open-ended.
    duration_edges: tuple[int, ...] = (0, 300, 900, 1800)
    # Group name for zones outside every entrance group.
    other_group: str = "other"
    # Longest time chunk. Chunks split one user's timeline across tasks, so
    # that a very busy device never lands in one task.
    chunk_seconds: int = 900
    # Most rows in a time chunk; busier ones are split where their rows lie.
    chunk_rows: int = 1_000_000
    # Names used for user types and sides in output columns.
    member: str = "member"
    visitor: str = "visitor"
    inside: str = "inside"
    outside: str = "outside"
    # Text joining path elements.
    arrow: str = " → "
    # Largest row count of a table we are willing to broadcast.
    broadcast_rows: int = 100_000

    @property
    def debounce_us(self) -> int:
        return int(round(self.debounce_seconds * 1_000_000))

    @property
    def flow_gap_us(self) -> int:
        return int(round(self.flow_gap_seconds * 1_000_000))

    @property
    def chunk_us(self) -> int:
        return int(self.chunk_seconds) * 1_000_000


DEFAULT_SITE = SiteConfig()
