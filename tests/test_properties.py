"""Jobs without an exact SQL statement: approximations against exact answers, geometry against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import clickstream, orders


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_distinct_users_within_bounds(spark, sf, odd, which):
    base = sf if which == "sf" else odd
    e = pd.read_parquet(f"{base}/user_events.parquet")
    e = e[e.user_id.notna()]
    e["day"] = pd.to_datetime(e.ts, utc=True).dt.date
    exact = e.groupby(["day", "event_type"]).user_id.nunique().to_dict()
    got = {(r["day"], r["event_type"]): r["users"] for r in clickstream.approx_distinct_users(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_order_percentiles_within_rank_error(spark, sf, odd, which):
    base = sf if which == "sf" else odd
    created = orders.created_orders_frame(spark, base).toPandas()
    created = created[created.total_amount.notna()]
    for r in orders.order_amount_percentiles(spark, base).collect():
        vals = np.sort(created[created.channel.isna()].total_amount.values if r["channel"] is None
                       else created[created.channel == r["channel"]].total_amount.values)
        n = len(vals)
        assert r["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r["channel"], name)


def _geohash(lat, lon, precision):
    """Textbook interval-halving geohash."""
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even, ch, count = 0, [], True, 0, 0
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                ch, lon_lo = ch * 2 + 1, mid
            else:
                ch, lon_hi = ch * 2, mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                ch, lat_lo = ch * 2 + 1, mid
            else:
                ch, lat_hi = ch * 2, mid
        even = not even
        count += 1
        if count == 5:
            out.append(alphabet[ch])
            ch, count = 0, 0
    return "".join(out)


def _inside(lat, lon, ring):
    inside, on_edge = False, False
    for a, b in zip(ring[:-1], ring[1:]):
        ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
        cross = (bx - ax) * (lat - ay) - (by - ay) * (lon - ax)
        if cross == 0 and min(ax, bx) <= lon <= max(ax, bx) and min(ay, by) <= lat <= max(ay, by):
            on_edge = True
        if (ay > lat) != (by > lat) and lon < (bx - ax) * (lat - ay) / (by - ay) + ax:
            inside = not inside
    return inside or on_edge


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))
