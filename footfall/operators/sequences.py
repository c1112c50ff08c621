"""Ordered per-user work: debounce, sessionize, attach events to visits, flag spikes.

Every step needs a user's events in time order. A plain window partitioned by
user would put one busy device (a lobby sign sends a tenth of all lines) into
one task, so each user's timeline is cut into time chunks and the windows run
per ``(user_id, chunk)``. Chunks are fixed slices of time, and slices with too
many rows are split where their rows lie, so no chunk grows with the data.
What a chunk needs from earlier chunks (the last association, the number of
visits so far) follows from the times of associations alone and comes from a
small table with one row per chunk. All windows share the ``(user_id, chunk)``
partitioning, so the events are shuffled once. The rows at the edges of chunks
then look for their neighbours in the adjacent ones.

Order within a user is ``timestamp``, then ``received_ns``, then ``line``. It
is settled once: from then on ``seq``, a row's place in its chunk, stands for
the last two.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.formatting import flow_id, micros_since_epoch
from footfall.operators.bursts import kept_times
from footfall.operators.common import bounded_broadcast
from footfall.operators.identity import RESOLVED_EVENTS_SQL
from footfall.session import cut_lineage

ORDER = ["us", "seq"]
KEYS = ["user_id", "chunk"]
UNBOUNDED = Window.unboundedPreceding


def strong_events(resolved: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Events at or above the signal floor, with ``us``, the microseconds of their local time."""
    return resolved.filter(F.col("rssi") >= F.lit(site.signal_floor)).withColumn("us", micros_since_epoch(F.col("timestamp")))


def chunk_cutter(times: DataFrame, site: SiteConfig = DEFAULT_SITE) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``chunk``, which grows with time for each user and has at most ``site.chunk_rows`` rows.

    ``times`` has the ``user_id`` and ``us`` of all events. A chunk is a slice of ``site.chunk_seconds``. Of slices with more
    rows, a quantile sketch of the times gives the edges at which they are split further. Only rows at one instant always
    share a chunk.
    """
    def sliced(events: DataFrame) -> DataFrame:
        return events.withColumn("chunk", F.floor(F.col("us") / F.lit(site.chunk_us)))

    sizes = sliced(times).groupBy(*KEYS).count()
    most = sizes.agg(F.max("count")).first()[0]
    if most is None or most <= site.chunk_rows:
        return sliced
    busy = cut_lineage(sizes.filter(F.col("count") > site.chunk_rows).select(*KEYS), "busy_slices")
    parts = -(-2 * most // site.chunk_rows)
    shares = [i / parts for i in range(1, parts)]
    edges = bounded_broadcast(cut_lineage(
        sliced(times).join(bounded_broadcast(busy, site), KEYS, "left_semi").groupBy(*KEYS)
        .agg(F.percentile_approx("us", shares, max(10_000, 16 * parts)).alias("_edges")), "chunk_edges"), site)
    within = F.size(F.filter("_edges", lambda edge: edge <= F.col("us")))

    def split(events: DataFrame) -> DataFrame:
        return (sliced(events).join(edges, KEYS, "left")
                .withColumn("chunk", F.col("chunk") * F.lit(parts) + F.when(F.col("_edges").isNull(), 0).otherwise(within))
                .drop("_edges"))

    return split


def in_order(strong: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Strong events with ``chunk``, if they have none yet, and ``seq``."""
    placed = strong if "chunk" in strong.columns else chunk_cutter(strong, site)(strong)
    return placed.withColumn("seq", F.row_number().over(_by_line()))


def _by_line() -> Window:
    return Window.partitionBy(*KEYS).orderBy("us", "received_ns", "line")


def _in_chunk() -> Window:
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


def _across_chunks() -> Window:
    return Window.partitionBy("user_id").orderBy("chunk")


def is_association(site: SiteConfig = DEFAULT_SITE) -> Column:
    return F.col("type").eqNullSafe(F.lit(site.association_type))


def chunk_visits(times: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per chunk with events: ``kept_us``, its kept association times, and the visits that they open.

    ``times`` are the ``user_id, chunk, us`` of strong events and whether each is an association, ``assoc``. Debounce and
    visits follow from them alone (``operators.bursts``). A kept association more than the flow gap after the user's previous
    kept one starts the next visit. ``starts`` are the times at which visits start in the chunk, and ``visits_before`` is the
    number of the user's visits that started in earlier chunks.
    """
    kept = kept_times(times.filter("assoc").select(*KEYS, "us"), site)
    without = times.select(*KEYS).distinct().withColumn("us", F.lit(None).cast("bigint"))
    earlier = _across_chunks().rowsBetween(UNBOUNDED, -1)
    previous = F.concat(F.array("_last"), "kept_us")
    opens = F.zip_with("kept_us", previous, lambda us, last: F.when(last.isNull() | (us - last > F.lit(site.flow_gap_us)), us))
    return (kept.unionByName(without).repartition("user_id")
            .groupBy(*KEYS).agg(F.sort_array(F.collect_list("us")).alias("kept_us"))
            .withColumn("_last", F.max(F.array_max("kept_us")).over(earlier))
            .withColumn("starts", F.array_compact(opens))
            .withColumn("visits_before", F.coalesce(F.sum(F.size("starts")).over(earlier), F.lit(0)))
            .drop("_last"))


def debounce(ordered: DataFrame, visits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Mark each strong event ``kept`` or not, and number it into a visit; only associations can be kept.

    An association is kept when it is more than the debounce interval after
    the last kept one of its user; of several at one instant, the first is.
    ``visits`` has one row per chunk (``chunk_visits``), so the events are
    shuffled once, for the order within chunks and all that follows.

    Each row takes the visit of the latest kept association at or before its
    timestamp, so a row at the same instant as a visit-opening association
    joins the new visit. Rows before a user's first kept association get
    ``flow_no`` 0.
    """
    us, assoc = F.col("us"), is_association(site)
    before = F.max(F.when(assoc, us)).over(_by_line().rowsBetween(UNBOUNDED, -1))
    started = F.size(F.filter("starts", lambda start: start <= us))
    return (ordered.withColumn("_first", assoc & (before.isNull() | (before < us)))
            .join(visits, KEYS, "left")
            .withColumn("kept", F.col("_first") & F.array_contains("kept_us", us))
            .withColumn("flow_no", (F.col("visits_before") + started).cast("int"))
            .drop("_first", "kept_us", "starts", "visits_before"))


def flag_spikes(attached: DataFrame, compression: str = "snappy") -> DataFrame:
    """Add ``spike``, a one-row AP or band jump inside a visit, and store the events.

    A row with a previous and a next row of its visit is a spike when its AP
    differs from both neighbours while they share one, or likewise for the
    band, unless the neighbours share a MAC that the row lacks (null MACs are
    equal). Flags are computed once on the whole sequence.

    Only a chunk's first and last rows have neighbours in other chunks. Most
    can't be spikes by the neighbour that they have in their own. The others
    are stored without a flag, and get it from the edges of all chunks.
    """
    fields = ["flow_no", "ap_name", "band", "client_mac"]
    here = F.struct(*fields)
    p, n = F.col("_p"), F.col("_n")

    def may_jump(other: Column) -> Column:
        return other.isNull() | F.coalesce((other["flow_no"] == F.col("flow_no")) & (
            (F.col("ap_name") != other["ap_name"]) | (F.col("band") != other["band"])), F.lit(False))

    inside = (p["flow_no"] == F.col("flow_no")) & (n["flow_no"] == F.col("flow_no"))
    exempt = p["client_mac"].eqNullSafe(n["client_mac"]) & ~F.col("client_mac").eqNullSafe(p["client_mac"])
    ap_jump = (F.col("ap_name") != p["ap_name"]) & (F.col("ap_name") != n["ap_name"]) & (p["ap_name"] == n["ap_name"])
    band_jump = (F.col("band") != p["band"]) & (F.col("band") != n["band"]) & (p["band"] == n["band"])
    spike = F.coalesce(inside & ~exempt & (ap_jump | band_jump), F.lit(False))

    at_edge = p.isNull() | n.isNull()
    is_open = at_edge & may_jump(p) & may_jump(n)
    seen = cut_lineage(
        attached.withColumn("_p", F.lag(here).over(_in_chunk())).withColumn("_n", F.lead(here).over(_in_chunk()))
        .withColumns({"spike": F.when(~is_open, spike), "_edge": at_edge, "_p": F.when(is_open, p), "_n": F.when(is_open, n)}),
        "spiked_events", compression)

    w = Window.partitionBy("user_id").orderBy("chunk", "seq")
    jumps = (seen.filter("_edge").select(*KEYS, "seq", *fields, "_p", "_n", "spike")
             .withColumns({"_p": F.coalesce(p, F.lag(here).over(w)), "_n": F.coalesce(n, F.lead(here).over(w))})
             .filter(F.col("spike").isNull() & spike).select(*KEYS, "seq", F.lit(True).alias("_jump")))
    settled = cut_lineage(seen.filter("spike is null").join(jumps, [*KEYS, "seq"], "left")
                          .withColumn("spike", F.coalesce("_jump", F.lit(False))).select(*seen.columns), "edge_events", compression)
    return seen.filter("spike is not null").unionByName(settled).drop("_edge", "_p", "_n")


def next_in_visit(events: DataFrame, value: str) -> DataFrame:
    """Add ``next_<value>``: the value of the next row of the same visit, or null for its last row.

    Rows are ordered by ``seq`` per user and chunk; the first row of the
    following chunk supplies the neighbour of a chunk's last row.
    """
    edge = F.struct("seq", "flow_no", F.col(value).alias("v"))
    heads = (events.groupBy(*KEYS).agg(F.min(edge).alias("_head"))
             .withColumn("_after", F.lead("_head").over(_across_chunks()))
             .select(*KEYS, "_after"))
    here = F.struct(F.col("flow_no"), F.col(value).alias("v"))
    nxt = F.coalesce(F.lead(here).over(Window.partitionBy(*KEYS).orderBy("seq")),
                     F.struct(F.col("_after.flow_no").alias("flow_no"), F.col("_after.v").alias("v")))
    return (events.join(heads, KEYS)
            .withColumn("_n", nxt)
            .withColumn(f"next_{value}", F.when(F.col("_n.flow_no") == F.col("flow_no"), F.col("_n.v")))
            .drop("_n", "_after"))


@dataclass(frozen=True)
class FlowEvents:
    debounced: DataFrame  # every strong association with ``kept``
    attached: DataFrame   # kept associations, marked ``is_kept``, and other strong events, numbered into visits
    compression: str = "snappy"

    @cached_property
    def events(self) -> DataFrame:
        """Events belonging to a visit, with ``flow`` and ``spike``, stored when first asked for."""
        return flag_spikes(self.attached.filter(F.col("flow_no") > 0), self.compression)


def flow_events(resolved: DataFrame, site: SiteConfig = DEFAULT_SITE, lines: bool = True,
                compression: str = "snappy") -> FlowEvents:
    """Run debounce, sessionize, attach and spike flags over resolved events.

    Their users and times are stored first, since chunks and visits follow from them alone. Log lines settle the order, and
    are left out after that unless ``lines`` are wanted.
    """
    strong = strong_events(resolved, site)
    times = cut_lineage(strong.select("user_id", "us", is_association(site).alias("assoc")), "event_times")
    cut = chunk_cutter(times, site)
    marked = debounce(in_order(cut(strong), site), chunk_visits(cut(times), site), site)
    marked = marked if lines else marked.drop("received_ns", "line")
    attached = (marked.filter(F.col("kept") | ~is_association(site)).withColumnRenamed("kept", "is_kept")
                .withColumn("flow", F.when(F.col("flow_no") > 0, flow_id(F.col("user_id"), F.col("flow_no")))))
    return FlowEvents(marked.filter(is_association(site)), attached, compression)


# DuckDB statements over the stored tables, stating what the jobs above return.
# The debounce is a recursive walk over each user's associations and the
# attach is an as-of join, independent of the chunked plan above.
_DEBOUNCE_WALK_SQL = f"""
WITH RECURSIVE a AS (
  SELECT *, epoch_us("timestamp") AS us,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", received_ns, line) AS rn
  FROM ({RESOLVED_EVENTS_SQL}) WHERE type = 'association' AND rssi >= 10),
walk AS (
  SELECT user_id, rn, us AS last_kept, true AS kept FROM a WHERE rn = 1
  UNION ALL
  SELECT a.user_id, a.rn,
         CASE WHEN a.us - w.last_kept > 7500000 THEN a.us ELSE w.last_kept END,
         a.us - w.last_kept > 7500000
  FROM walk w JOIN a ON a.user_id = w.user_id AND a.rn = w.rn + 1)
SELECT a.*, w.kept FROM a JOIN walk w USING (user_id, rn)
"""

DEBOUNCE_ASSOCIATIONS_SQL = f"""
SELECT received_ns, line, user_id, "timestamp", kept FROM ({_DEBOUNCE_WALK_SQL})
"""

SESSIONIZE_FLOWS_SQL = f"""
WITH k AS (SELECT * FROM ({DEBOUNCE_ASSOCIATIONS_SQL}) WHERE kept),
g AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                       OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 600000000 THEN 1 ELSE 0 END AS s
      FROM k WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", received_ns, line)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY "timestamp", received_ns, line
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS flow_no FROM g)
SELECT received_ns, line, user_id, "timestamp", CAST(flow_no AS INTEGER) AS flow_no,
       printf('%s_flow%02d', user_id, flow_no) AS flow
FROM n
"""

ATTACH_FLOWS_SQL = f"""
WITH r AS (SELECT * FROM ({RESOLVED_EVENTS_SQL}) WHERE rssi >= 10),
e AS (SELECT received_ns, line, user_id, user_type, "timestamp", type, client_mac, ap_name, band, rssi
      FROM r WHERE type IS DISTINCT FROM 'association'
      UNION ALL
      SELECT received_ns, line, user_id, user_type, "timestamp", type, client_mac, ap_name, band, rssi
      FROM ({_DEBOUNCE_WALK_SQL}) WHERE kept),
s AS (SELECT user_id, "timestamp" AS ts, flow FROM ({SESSIONIZE_FLOWS_SQL}))
SELECT e.*, s.flow FROM e ASOF JOIN s ON e.user_id = s.user_id AND e."timestamp" >= s.ts
"""

SPIKED_EVENTS_SQL = f"""
WITH f AS (SELECT *,
  lag(ap_name) OVER w AS pa, lead(ap_name) OVER w AS na, lag(band) OVER w AS pb, lead(band) OVER w AS nb,
  lag(client_mac) OVER w AS pm, lead(client_mac) OVER w AS nm,
  row_number() OVER w AS i, count(*) OVER (PARTITION BY flow) AS n
  FROM ({ATTACH_FLOWS_SQL}) WINDOW w AS (PARTITION BY flow ORDER BY "timestamp", received_ns, line))
SELECT received_ns, line, user_id, user_type, "timestamp", type, client_mac, ap_name, band, rssi, flow,
  coalesce(i > 1 AND i < n
    AND NOT (pm IS NOT DISTINCT FROM nm AND client_mac IS DISTINCT FROM pm)
    AND ((ap_name <> pa AND ap_name <> na AND pa = na) OR (band <> pb AND band <> nb AND pb = nb)), false) AS spike
FROM f
"""

FLAG_SPIKES_SQL = f"SELECT received_ns, line, flow, spike FROM ({SPIKED_EVENTS_SQL})"
