"""Who is behind each device: the MAC→user map, its conflicts, and user ids on events.

All per-MAC work is an aggregation, not a window, so partial aggregation runs
before the shuffle and a MAC that sends a large share of all lines never lands
in a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.formatting import micros_since_epoch
from footfall.functions.parsing import strip_realm
from footfall.operators.events import PARSED_EVENTS_SQL
from footfall.session import cut_lineage


def _identified(events: DataFrame) -> DataFrame:
    return events.filter(F.col("client_mac").isNotNull() & F.col("identity").isNotNull())


# More than any received_ns, so that time and ingest time fit into one decimal side by side.
_NS_RANGE = Decimal(2**64)


def identity_map(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``client_mac, mapped_user``: the user of each MAC's newest identified line.

    Reads every parsed line, before any validity or signal filter. Newest means
    latest timestamp (null times rank below all others), then the smallest
    ``received_ns`` (null first), then the smallest line. With ``by``, each
    value of those columns has a map of its own.

    The largest time of each MAC and user is a hash aggregate of one number. So
    lines are read, shuffled and compared only where two users of a MAC tie.
    """
    key = [*by, "client_mac"]
    no_time = -(2**62)
    time = F.coalesce(micros_since_epoch(F.col("timestamp")), F.lit(no_time)).cast("decimal(38,0)")
    earlier = F.coalesce(F.col("received_ns"), F.lit(-(2**63))).cast("decimal(38,0)")
    seen = _identified(events).withColumn("mapped_user", strip_realm(F.col("identity"))).withColumn(
        "_newest", (time * F.lit(_NS_RANGE) - earlier).cast("decimal(38,0)"))
    newest = seen.groupBy(*key, "mapped_user").agg(F.max("_newest").alias("_newest"))
    first = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_newest")))
    leading = cut_lineage(newest.withColumn("_rank", first).filter("_rank = 1").groupBy(*key, "_newest").agg(
        F.count(F.lit(1)).alias("_users"), F.min("mapped_user").alias("mapped_user")), "newest_identities")
    alone, ties = leading.filter("_users = 1").select(*key, "mapped_user"), leading.filter("_users > 1")
    if ties.isEmpty():
        return alone
    lines = (seen.select(*key, "_newest", "line", "mapped_user").join(ties.select(*key, "_newest"), [*key, "_newest"])
             .groupBy(*key).agg(F.min(F.struct("line", "mapped_user")).alias("_first")))
    return alone.unionByName(lines.select(*key, F.col("_first.mapped_user").alias("mapped_user")))


def identity_conflicts(events: DataFrame, id_map: DataFrame | None = None) -> DataFrame:
    """MACs seen with two or more distinct users, for review of shared devices."""
    id_map = identity_map(events) if id_map is None else id_map
    per_mac = (_identified(events)
               .groupBy("client_mac")
               .agg(F.array_sort(F.collect_set(strip_realm(F.col("identity")))).alias("users"),
                    F.count(F.lit(1)).alias("lines"))
               .withColumn("n_users", F.size("users").cast("bigint"))
               .filter(F.col("n_users") >= 2))
    return (per_mac.join(id_map, "client_mac", "left")
            .select("client_mac", "n_users", "users", "lines", "mapped_user"))


def user_type(vap: F.Column, site: SiteConfig = DEFAULT_SITE) -> F.Column:
    """Visitor when the network is the open one, otherwise member (null included)."""
    return F.when(vap.eqNullSafe(F.lit(site.visitor_vap)), F.lit(site.visitor)).otherwise(F.lit(site.member))


def resolve_users(valid: DataFrame, id_map: DataFrame, site: SiteConfig = DEFAULT_SITE,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Give each valid event a ``user_id`` and ``user_type``.

    The user is the event's own identity without realm, else the MAC's mapped
    user, else the MAC itself. Placeholder identities count as missing. Rows
    with no user at all are dropped. The map is joined without a broadcast
    hint: it grows with the number of devices, so AQE picks the join from its
    runtime size and splits a hot MAC's partition when it is skewed. ``by`` are
    the columns that the map was made by.
    """
    own = F.when(~F.col("identity").isin(*site.placeholder_identities), strip_realm(F.col("identity")))
    return (valid.join(id_map, [*by, "client_mac"], "left")
            .withColumn("user_id", F.coalesce(own, F.col("mapped_user"), F.col("client_mac")))
            .filter(F.col("user_id").isNotNull())
            .withColumn("user_type", user_type(F.col("vap"), site))
            .drop("mapped_user"))


def devices_per_user(resolved: DataFrame) -> DataFrame:
    """Per user: distinct devices, event count, first and last seen."""
    return (resolved.groupBy("user_id")
            .agg(F.count_distinct("client_mac").alias("devices"),
                 F.count(F.lit(1)).alias("events"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


# DuckDB statements over the stored tables, stating what the jobs above return.
IDENTITY_MAP_SQL = f"""
SELECT client_mac, split_part(arg_min(identity, (("timestamp" IS NULL), coalesce(-epoch_us("timestamp"), 0), received_ns, line)), '@', 1)
         AS mapped_user
FROM ({PARSED_EVENTS_SQL}) WHERE client_mac IS NOT NULL AND identity IS NOT NULL
GROUP BY client_mac
"""

IDENTITY_CONFLICTS_SQL = f"""
WITH u AS (SELECT client_mac, split_part(identity, '@', 1) AS usr
           FROM ({PARSED_EVENTS_SQL}) WHERE client_mac IS NOT NULL AND identity IS NOT NULL)
SELECT u.client_mac, count(DISTINCT usr) AS n_users, list_sort(list(DISTINCT usr)) AS users, count(*) AS lines,
       any_value(m.mapped_user) AS mapped_user
FROM u LEFT JOIN ({IDENTITY_MAP_SQL}) m USING (client_mac)
GROUP BY u.client_mac HAVING count(DISTINCT usr) >= 2
"""

RESOLVED_EVENTS_SQL = f"""
SELECT p.received_ns, p.line, p."timestamp", p.ap_name, p.type, p.client_mac, p.band, p.rssi, p.identity, p.vap,
  coalesce(CASE WHEN p.identity <> 'anonymous' THEN split_part(p.identity, '@', 1) END, m.mapped_user, p.client_mac)
    AS user_id,
  CASE WHEN p.vap = '0' THEN 'visitor' ELSE 'member' END AS user_type
FROM ({PARSED_EVENTS_SQL}) p LEFT JOIN ({IDENTITY_MAP_SQL}) m ON p.client_mac = m.client_mac
WHERE p."timestamp" IS NOT NULL AND p.ap_name IS NOT NULL AND p.rssi IS NOT NULL AND p.band IS NOT NULL
  AND coalesce(CASE WHEN p.identity <> 'anonymous' THEN split_part(p.identity, '@', 1) END, m.mapped_user,
               p.client_mac) IS NOT NULL
"""

RESOLVE_USERS_SQL = f"""
SELECT received_ns, line, "timestamp", ap_name, type, client_mac, band, rssi, user_id, user_type
FROM ({RESOLVED_EVENTS_SQL})
"""

DEVICES_PER_USER_SQL = f"""
SELECT user_id, count(DISTINCT client_mac) AS devices, count(*) AS events,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({RESOLVED_EVENTS_SQL}) GROUP BY user_id
"""
