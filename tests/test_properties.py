"""Properties of the visit rules on random made-up association times."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.config import SiteConfig
from footfall.operators import events as ev
from footfall.operators import identity as ident
from footfall.operators import sequences as seq
from tests.support import lines_frame, log_line

times = st.lists(st.integers(min_value=0, max_value=4000).map(lambda t: t / 2), min_size=1, max_size=40)


def greedy(values, gap=7.5):
    kept, last = [], None
    for t in sorted(values):
        if last is None or t - last > gap:
            kept.append(t)
            last = t
    return kept


def visits(values, gap=600):
    kept = greedy(values)
    out, n, last = [], 0, None
    for t in kept:
        if last is None or t - last > gap:
            n += 1
        out.append((t, n))
        last = t
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(times, st.sampled_from([1, 7, 900]), st.sampled_from([3, 1_000_000]))
def test_debounce_and_numbering_match_sequential_rules(spark, values, chunk, rows):
    lines = [log_line(t, mac="02:00:00:00:00:0a") for t in values]
    events = ev.parse_events(lines_frame(spark, lines).repartition(3))
    resolved = ident.resolve_users(events, ident.identity_map(events))
    site = SiteConfig(chunk_seconds=chunk, chunk_rows=rows)
    fe = seq.flow_events(resolved, site)
    first = min(values)
    kept = fe.attached.filter("is_kept").select("timestamp", "flow_no").orderBy("timestamp").collect()
    base = kept[0].timestamp - dt.timedelta(seconds=first) if kept else None
    got = [((r.timestamp - base).total_seconds(), r.flow_no) for r in kept]
    assert got == visits(values)
    gaps = [b - a for (a, _), (b, _) in zip(got, got[1:])]
    assert all(g > 7.5 for g in gaps)


@pytest.mark.parametrize(("pattern", "rows"), [("periodic", 1_000_000), ("jittered", 20), ("dense", 1_000_000), ("dense", 100)])
def test_long_burst_across_many_chunks(spark, pattern, rows):
    # A made-up device associating every few seconds for over an hour: one burst over many chunks.
    rng = random.Random(11)
    if pattern == "periodic":
        values = [i * 5.0 for i in range(900)]
    elif pattern == "dense":  # many events in every second, some at one instant
        values = [round(rng.random() * 200, 2) for _ in range(6000)]
    else:
        t, values = 0.0, []
        while t < 4000:
            values.append(round(t, 3))
            t += rng.choice([0.0, 1.5, 2.0, 3.25, 4.0, 6.5, 7.5])
    lines = [log_line(t, mac="02:00:00:00:00:0b") for t in values]
    events = ev.parse_events(lines_frame(spark, lines).repartition(4))
    resolved = ident.resolve_users(events, ident.identity_map(events))
    fe = seq.flow_events(resolved, SiteConfig(chunk_seconds=60, chunk_rows=rows))
    kept = sorted(r.us for r in fe.debounced.filter("kept").select("us").collect())
    base = min(r.us for r in fe.debounced.select("us").collect())
    got = [u - base for u in kept]
    assert got == [round((t - min(values)) * 1e6) for t in greedy(values)]
    assert fe.debounced.count() == len(values)


def test_chunks_follow_a_busy_device(spark):
    # A made-up device sends most rows, nearly all of them within one minute.
    rng = random.Random(3)
    busy = [round(rng.gauss(300, 10), 3) for _ in range(5000)]
    lines = [log_line(t, mac="02:00:00:00:00:0b") for t in busy] + [log_line(t) for t in range(0, 900, 90)]
    events = ev.parse_events(lines_frame(spark, lines))
    strong = seq.strong_events(ident.resolve_users(events, ident.identity_map(events)))
    placed = seq.in_order(strong, site=SiteConfig(chunk_rows=400)).cache()
    sizes = [r["count"] for r in placed.groupBy("user_id", "chunk").count().collect()]
    assert max(sizes) <= 400 and len(sizes) >= 5000 / 400 and sum(sizes) == len(lines)
    rows = placed.orderBy("user_id", "chunk", "seq").select("user_id", "us").collect()
    assert rows == sorted(rows)
