"""Batch message jobs against plain-Python versions of their rules."""

from collections import Counter, defaultdict

import pytest

from driftline.plans import messages as M
from tests import brute as B
from tests.compare import assert_same, spark_rows

W5 = 300_000_000


@pytest.fixture(scope="module")
def keyed(tables):
    return B.keyed(tables)


@pytest.fixture(scope="module")
def all_messages(tables):
    return B.rows(tables, "messages")


def test_windowed_counts_batch(spark, tables, keyed):
    c = Counter((B.floor_to(r["t"], W5), r["key"]) for r in keyed)
    exp = [
        (ws, ws + W5, k, n, B.fmt(ws + W5 - 1000), B.fmt(ws), B.fmt(ws + W5), k + str(n))
        for (ws, k), n in c.items()
    ]
    assert_same(M.windowed_counts_batch(spark, tables), exp)


@pytest.mark.parametrize("size,slide", [(60, 30), (120, 30)])
def test_sliding_windows(spark, tables, keyed, size, slide):
    c = Counter()
    for r in keyed:
        last = B.floor_to(r["t"], slide * 10**6)
        for k in range(size // slide):
            ws = last - k * slide * 10**6
            c[(ws, r["key"])] += 1
    exp = [(ws, ws + size * 10**6, k, n) for (ws, k), n in c.items()]
    df = M.sliding_window_counts(spark, tables, f"{size} seconds", f"{slide} seconds")
    assert_same(df, exp)
    assert sum(n for (_, _, _, n) in exp) == len(keyed) * size // slide


def test_count_per_element_and_keys(spark, tables, keyed):
    assert_same(M.count_per_element(spark, tables), Counter(r["key"] for r in keyed).items())
    assert_same(M.first_field_keys(spark, tables), [(r["message_id"], r["received_at"], r["key"]) for r in keyed])


def test_int_field(spark, tables, keyed):
    exp = []
    for r in keyed:
        t = r["text"]
        field = t.split(",")[1].strip(B.EDGE) if "," in t else None
        n = B.int32_lenient(field)
        exp.append((r["message_id"], r["received_at"], n, None if n is None else str(n)))
    assert_same(M.int_field(spark, tables), exp)


def test_payload_size_profile(spark, tables, all_messages):
    per = defaultdict(list)
    for r in all_messages:
        per[r["topic"]].append(r["payload"])
    exp = []
    for t, ps in per.items():
        sizes = [len(p) for p in ps if p is not None]
        exp.append((t, len(ps), sum(p is None for p in ps), sum(s == 0 for s in sizes), min(sizes), max(sizes), sum(sizes) / len(sizes)))
    assert_same(M.payload_size_profile(spark, tables), exp)


def test_windowed_counts_by_ts_attribute(spark, tables, keyed):
    c = Counter()
    for r in keyed:
        t = B.parse_ts_attr(r["attributes"])
        c[(B.floor_to(t if t is not None else r["t"], W5), r["key"])] += 1
    assert_same(M.windowed_counts_by_ts_attribute(spark, tables), [(w, k, n) for (w, k), n in c.items()])


def test_key_first_last_seen(spark, tables, keyed):
    acc = {}
    for r in keyed:
        a = acc.setdefault(r["key"], [r["t"], r["t"], 0, set()])
        a[0], a[1] = min(a[0], r["t"]), max(a[1], r["t"])
        a[2] += 1
        a[3].add(r["message_id"])
    exp = [(k, a[0], a[1], a[2], len(a[3])) for k, a in acc.items()]
    assert_same(M.key_first_last_seen(spark, tables), exp)


def test_key_rate_anomalies(spark, tables, keyed):
    lo, hi = B.us(M.WEEK_START), B.us(M.WEEK_END)
    nw = (hi - lo) // W5
    per = defaultdict(Counter)
    for r in keyed:
        if lo <= r["t"] < hi:
            per[r["key"]][B.floor_to(r["t"], W5)] += 1
    exp = []
    for k, c in per.items():
        mean = sum(c.values()) / nw
        var = sum(v * v for v in c.values()) / nw - mean * mean
        sd = max(var, 0) ** 0.5
        for w, n in c.items():
            if sd > 0 and (n - mean) / sd > 4:
                exp.append((k, w, n, round(mean, 6), round(sd, 6), round((n - mean) / sd, 6)))
    assert_same(M.key_rate_anomalies(spark, tables), exp)


def test_bulk_feed_rows(spark, tables, all_messages):
    exp = []
    for r in all_messages:
        if r["topic"] != "bulk-feed":
            continue
        f = B.text_of(r["payload"]).split(",")
        sales = B.ascii_long(f[1]) if len(f) == 3 else None
        if len(f) == 3 and sales is not None:
            exp.append((r["message_id"], r["received_at"], f[0], sales, f[2], None))
        else:
            exp.append((r["message_id"], r["received_at"], None, None, None, "not_three_fields" if len(f) != 3 else "bad_sales"))
    assert_same(M.bulk_feed_rows(spark, tables), exp)


def test_mark_every_nth(spark, tables, all_messages):
    ordered = sorted(all_messages, key=lambda r: (B.us(r["received_at"]), r["message_id"]))
    exp = [(i + 1, B.text_of(r["payload"]), "mark" if (i + 1) % 1000 == 0 else "testing") for i, r in enumerate(ordered)]
    assert_same(M.mark_every_nth(spark, tables, every=1000), exp)


def test_bounded_sequence(spark, tables, all_messages):
    b = sum(r["topic"] == "bulk-feed" for r in all_messages)
    assert_same(M.bounded_sequence(spark, tables), [(v,) for v in range(b)])


def test_redelivery_report(spark, tables, all_messages):
    per = defaultdict(lambda: defaultdict(list))
    for r in all_messages:
        hour = B.floor_to(B.us(r["publish_time"]), 3_600_000_000)
        per[(hour, r["topic"])][r["message_id"]].append(
            (B.us(r["received_at"]), B.us(r["publish_time"]), r["payload"], tuple(sorted((B.attr_map(r["attributes"]) or {}).items())) if r["attributes"] is not None else None)
        )
    exp = []
    for (h, t), ids in per.items():
        deliveries = sum(len(v) for v in ids.values())
        copies = sum(len(v) - len(set(v)) for v in ids.values())
        exp.append((h, t, len(ids), deliveries, sum(len(v) >= 2 for v in ids.values()), copies))
    assert_same(M.redelivery_report(spark, tables), exp)


def test_delivery_latency_quantiles(spark, tables, all_messages):
    first = {}
    for r in all_messages:
        f = first.get(r["message_id"])
        if f is None or B.us(r["received_at"]) < f[2]:
            first[r["message_id"]] = (r["topic"], B.us(r["publish_time"]), B.us(r["received_at"]))
    per = defaultdict(list)
    for t, p, rc in first.values():
        per[(B.floor_to(p, 3_600_000_000), t)].append((rc - p) / 1000.0)
    got = {(B.us(r["hour"]), r["topic"]): r for r in M.delivery_latency_quantiles(spark, tables).collect()}
    assert set(got) == set(per)
    for k, lat in per.items():
        r = got[k]
        assert r["n"] == len(lat)
        srt = sorted(lat)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = B.quantile_exact(lat, q)
            est = r[col]
            rank_exact = srt.index(exact)
            rank_est = sum(x <= est for x in srt) - 1
            assert abs(rank_est - rank_exact) <= 0.01 * len(lat) + 1 or abs(est - exact) <= 0.1 * abs(exact)


def test_approx_distinct_keys(spark, tables, keyed):
    per = defaultdict(list)
    for r in keyed:
        per[B.floor_to(r["t"], W5)].append(r["key"])
    got = {B.us(r["window_start"]): (r["n_rows"], r["n_keys"]) for r in M.approx_distinct_keys_per_window(spark, tables).collect()}
    assert set(got) == set(per)
    within5 = 0
    for w, ks in per.items():
        exact = len(set(ks))
        assert got[w][0] == len(ks)
        assert abs(got[w][1] - exact) <= 0.1 * exact
        within5 += abs(got[w][1] - exact) <= 0.05 * exact
    assert within5 >= 0.99 * len(per)


def test_top_keys_and_hot_key(spark, tables, keyed):
    per = defaultdict(Counter)
    hours = defaultdict(Counter)
    for r in keyed:
        per[B.floor_to(r["t"], W5)][r["key"]] += 1
        hours[B.floor_to(r["t"], 3_600_000_000)][r["key"]] += 1
    exp = []
    for w, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]
        exp += [(w, i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert_same(M.top_keys_per_window(spark, tables), exp)
    exp_h = []
    for h, c in hours.items():
        k, n = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
        total = sum(c.values())
        exp_h.append((h, k, n, total, n / total))
    assert_same(M.hot_key_share(spark, tables), exp_h)


def test_heavy_hitters(spark, tables, keyed):
    c = Counter(r["key"] for r in keyed)
    n = len(keyed)
    got = {r["key"]: r["n_est"] for r in M.heavy_hitters_approx(spark, tables).collect()}
    for k, v in c.items():
        if v >= 0.01 * n:
            assert k in got
        if v < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - c[k]) <= 0.001 * n


def test_key_sessions(spark, tables, keyed):
    per = defaultdict(list)
    for r in keyed:
        per[r["key"]].append(r["t"])
    exp = []
    gap = 600_000_000
    for k, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                exp.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        exp.append((k, start, last + gap, n))
    assert_same(M.key_sessions(spark, tables), exp)


def test_payload_quarantine(spark, tables, all_messages):
    def reason(p):
        if p is None:
            return "null_payload"
        if len(p) == 0:
            return "empty_payload"
        try:
            bytes(p).decode("utf-8")
        except UnicodeDecodeError:
            return "invalid_utf8"
        return None

    exp = [(r["message_id"], r["received_at"], r["topic"], reason(r["payload"])) for r in all_messages]
    assert_same(M.payload_quarantine(spark, tables), exp)


def test_attribute_census(spark, tables, all_messages):
    acc = defaultdict(lambda: [0, set()])
    for r in all_messages:
        for k, v in (B.attr_map(r["attributes"]) or {}).items():
            a = acc[(r["topic"], k)]
            a[0] += 1
            if v is not None:
                a[1].add(v)
    assert_same(M.attribute_census(spark, tables), [(t, k, a[0], len(a[1])) for (t, k), a in acc.items()])


def test_event_ts_skew(spark, tables, all_messages):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for r in all_messages:
        p = B.us(r["publish_time"])
        a = acc[(B.floor_to(p, 3_600_000_000), r["topic"])]
        a[0] += 1
        m = B.attr_map(r["attributes"]) or {}
        if "ts" in m:
            a[1] += 1
            t = B.parse_ts_attr(m)
            if t is None:
                a[2] += 1
            elif abs(p - t) > 60_000_000:
                a[3] += 1
    assert_same(M.event_ts_skew(spark, tables), [(h, t, *a) for (h, t), a in acc.items()])


def test_key_case_variants(spark, tables, keyed):
    per = defaultdict(lambda: [set(), 0])
    for r in keyed:
        a = per[B.fold(r["key"])]
        a[0].add(r["key"])
        a[1] += 1
    exp = [(f, sorted(a[0], key=lambda s: s.encode("utf-8")), a[1]) for f, a in per.items() if len(a[0]) >= 2]
    assert_same(M.key_case_variants(spark, tables), exp)


def test_play_event_kind_counts(spark, tables, all_messages):
    import json

    seen = set()
    acc = defaultdict(lambda: [0, None])
    for r in all_messages:
        if r["topic"] != "play-events" or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        try:
            j = json.loads(B.text_of(r["payload"]))
        except ValueError:
            j = None
        if not isinstance(j, dict):
            j = {}
        kind = j.get("kind") if isinstance(j.get("kind"), str) else None
        pts = j.get("points") if isinstance(j.get("points"), int) and not isinstance(j.get("points"), bool) else None
        a = acc[(B.floor_to(B.us(r["publish_time"]), 3_600_000_000), kind)]
        a[0] += 1
        if pts is not None:
            a[1] = pts if a[1] is None else a[1] + pts
    assert_same(M.play_event_kind_counts(spark, tables), [(h, k, a[0], a[1]) for (h, k), a in acc.items()])


def test_arrival_delay_histogram(spark, tables, all_messages):
    edges = [e for e, _ in M.DELAY_BUCKETS]
    labels = [lab for _, lab in M.DELAY_BUCKETS] + [M.LAST_DELAY_BUCKET]
    c = Counter()
    for r in all_messages:
        d = B.us(r["received_at"]) - B.us(r["publish_time"])
        i = next((k for k, e in enumerate(edges) if d < e * 1_000_000), len(edges))
        c[(r["topic"], i)] += 1
    per_topic = Counter()
    for (t, _), n in c.items():
        per_topic[t] += n
    exp = [(t, i, labels[i], n, n / per_topic[t]) for (t, i), n in c.items()]
    assert_same(M.arrival_delay_histogram(spark, tables), exp)
