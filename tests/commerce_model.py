"""A plain-Python model of the commerce consumers, used as a brute-force check.

It decodes every message with the standard library and recomputes reports row by row,
independently of Spark.
"""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

BEHAVIOR_REQ = ("action", "product_id", "category", "device", "country")
INVENTORY_REQ = ("status", "quantity", "product_id", "category", "warehouse_id")
CHECKED_REQ = ("amount", "account_age_days", "user_id", "payment_id", "order_id")
EPOCH = dt.datetime(1970, 1, 1)


def parse_ts(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def window_start(t, seconds=10):
    us = (t - EPOCH) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=(us // step) * step)


def load_messages(root):
    rows = pq.read_table(f"{root}/commerce_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for r in seen.values():
        v = r["value"]
        state, doc = "object", None
        if v is None:
            state = "null"
        elif len(v) == 0:
            state = "empty"
        else:
            try:
                s = v.decode("utf-8")
                try:
                    doc = json.loads(s, parse_float=Decimal)
                    if not isinstance(doc, dict):
                        state, doc = "not_object", None
                except ValueError:
                    state = "bad_json"
            except UnicodeDecodeError:
                state = "bad_utf8"
        ts = r["timestamp"].replace(tzinfo=None) if r["timestamp"] is not None else None
        et = parse_ts(doc.get("timestamp")) if doc else None
        out.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], arrival=ts,
                        state=state, doc=doc or {}, event_time=et, value=v))
    return out


def present(doc, names):
    return all(doc.get(n) is not None for n in names)


def valid_behavior(m):
    return m["topic"] == "shop.behavior" and m["state"] == "object" and m["event_time"] and present(m["doc"], BEHAVIOR_REQ)


def valid_analytics_order(m):
    return m["topic"] == "shop.orders" and m["state"] == "object" and m["event_time"] and present(
        m["doc"], ("status", "order_total"))


def valid_inventory_order(m):
    return m["topic"] == "shop.orders" and m["state"] == "object" and m["event_time"] and present(m["doc"], INVENTORY_REQ)


def money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def analytics_job(msgs):
    acc = defaultdict(lambda: Counter())
    rev = defaultdict(Decimal)
    for m in msgs:
        if valid_behavior(m):
            acc[window_start(m["event_time"])]["b"] += 1
        elif valid_analytics_order(m):
            w = window_start(m["event_time"])
            acc[w]["o"] += 1
            acc[w]["s:" + m["doc"]["status"]] += 1
            rev[w] += money(m["doc"]["order_total"])
    out = []
    for w, c in acc.items():
        r = rev[w]
        out.append((w, w + dt.timedelta(seconds=10), c["b"], c["o"],
                    *[c["s:" + s] for s in ("placed", "confirmed", "packed", "shipped", "delivered", "cancelled")],
                    r, float(r) / c["o"] if c["o"] else None))
    return out


def inventory_job(msgs):
    acc = defaultdict(Counter)
    for m in msgs:
        if valid_inventory_order(m):
            w = window_start(m["event_time"])
            d = m["doc"]
            acc[w]["n"] += 1
            acc[w][d["status"]] += int(d["quantity"])
    out = []
    for w, c in acc.items():
        o, dl = c["placed"], c["delivered"]
        rate = round(Decimal(dl) * 100 / Decimal(o), 1) if o else None
        out.append((w, w + dt.timedelta(seconds=10), c["n"], o, dl, c["cancelled"],
                    float(rate) if rate is not None else None))
    return out


def words(amount):
    return "{:,}".format(int(Decimal(amount).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)))


def alert_events(msgs, include_failed=False):
    out = []
    for m in msgs:
        d = m["doc"]
        if m["topic"] != "shop.payments" or m["state"] != "object" or not m["event_time"] or d.get("status") is None:
            continue
        st = d["status"]
        rule = None
        if st in ("initiated", "success") and present(d, CHECKED_REQ):
            amt = money(d["amount"])
            if amt > 50000 and d["account_age_days"] < 7:
                rule, sev, det = ("new_account_large_payment", "HIGH",
                                  f"account age={d['account_age_days']} days, amount=Rs.{words(amt)}")
            elif amt > 200000:
                rule, sev, det = "very_large_payment", "MEDIUM", f"amount=Rs.{words(amt)} exceeds threshold"
        elif include_failed and st == "failed" and d.get("payment_id") is not None:
            rule, sev, det = "failed_payment", "LOW", f"payment failed via {d.get('payment_method')}"
        if rule:
            amount = money(d["amount"]) if d.get("amount") is not None else None
            out.append(dict(alert_id="alert-" + d["payment_id"], raised_at=m["event_time"], rule=rule, severity=sev,
                            user_id=d.get("user_id"), payment_id=d["payment_id"], order_id=d.get("order_id"),
                            amount=amount, detail=det, pos=(m["event_time"], m["partition"], m["offset"])))
    return out


def fraud_alerts(msgs, include_failed=False):
    best = {}
    for a in alert_events(msgs, include_failed):
        if a["alert_id"] not in best or a["pos"] < best[a["alert_id"]]["pos"]:
            best[a["alert_id"]] = a
    cols = ["alert_id", "raised_at", "rule", "severity", "user_id", "payment_id", "order_id", "amount", "detail"]
    return [tuple(a[c] for c in cols) for a in best.values()]


def dead_letter_keys(msgs):
    out = []
    for m in msgs:
        t = m["topic"]
        groups = {"shop.behavior": ["analytics"], "shop.orders": ["analytics", "fraud", "inventory"],
                  "shop.payments": ["fraud"]}.get(t, [])
        for g in groups:
            if m["state"] in ("empty", "bad_utf8", "bad_json"):
                err = "Deserialization error"
            else:
                d = m["doc"]
                ok = m["state"] == "object" and m["event_time"] is not None
                if g == "analytics" and t == "shop.behavior":
                    ok = ok and present(d, BEHAVIOR_REQ)
                elif g == "analytics":
                    ok = ok and present(d, ("status", "order_total"))
                elif g == "fraud" and t == "shop.payments":
                    ok = ok and present(d, ("status",)) and (
                        d.get("status") not in ("initiated", "success") or present(d, CHECKED_REQ))
                elif g == "fraud":
                    ok = ok and present(d, ("status",))
                else:
                    ok = ok and present(d, INVENTORY_REQ)
                if ok:
                    continue
                err = "Processing error"
            v = m["value"]
            text = "empty" if not v else v.decode("utf-8", errors="replace")
            out.append((g, t, m["partition"], m["offset"], err, text, m["arrival"]))
    return out


def top_behavior(msgs):
    counts = defaultdict(Counter)
    for m in msgs:
        if valid_behavior(m):
            w = window_start(m["event_time"])
            d = m["doc"]
            counts[(w, "product")][d["product_id"]] += 1
            counts[(w, "category")][d["category"]] += 1
            counts[(w, "country")][d["country"]] += 1
    limits = {"product": 5, "category": 3, "country": 3}
    out = []
    for (w, dim), c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[: limits[dim]]
        for i, (k, n) in enumerate(ranked, 1):
            out.append((w, w + dt.timedelta(seconds=10), dim, i, k, n))
    return out


def analytics_summary(msgs):
    beh = defaultdict(lambda: defaultdict(Counter))
    orders = defaultdict(Counter)
    rev = defaultdict(Decimal)
    for m in msgs:
        if valid_behavior(m):
            w = window_start(m["event_time"])
            for dim, f in (("action", "action"), ("product", "product_id"), ("category", "category")):
                beh[w][dim][m["doc"][f]] += 1
        elif valid_analytics_order(m):
            w = window_start(m["event_time"])
            orders[w]["n"] += 1
            orders[w][m["doc"]["status"]] += 1
            rev[w] += money(m["doc"]["order_total"])

    def lead(c):
        return sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if c else "none"

    out = []
    for w in set(beh) | set(orders):
        b = beh.get(w, {})
        o = orders.get(w, Counter())
        n_b = sum(b["action"].values()) if b else 0
        out.append((w + dt.timedelta(seconds=10), n_b, lead(b.get("action", {})), lead(b.get("product", {})),
                    lead(b.get("category", {})), o["n"], float(rev[w]) / o["n"] if o["n"] else 0.0, rev[w],
                    o["placed"], o["delivered"], o["cancelled"]))
    return out


def deduplicated_events(msgs):
    best, copies = {}, Counter()
    for m in msgs:
        e = m["doc"].get("event_id") if m["state"] == "object" else None
        if e is None:
            continue
        e = e if isinstance(e, str) else json.dumps(e)
        k = (m["topic"], e)
        copies[k] += 1
        pos = (m["arrival"], m["partition"], m["offset"])
        if k not in best or pos < best[k]:
            best[k] = pos
    return [(k[0], k[1], p[1], p[2], p[0], copies[k]) for k, p in best.items()]


def valid_inventory(m):
    return valid_inventory_order(m)


def lead(counter):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[0] if counter else (None, None)


def inventory_summary(msgs):
    acc = defaultdict(lambda: defaultdict(Counter))
    for m in msgs:
        if valid_inventory(m):
            w = window_start(m["event_time"])
            d = m["doc"]
            q = int(d["quantity"])
            acc[w]["status_n"][d["status"]] += 1
            acc[w]["status_u"][d["status"]] += q
            acc[w]["wh"][d["warehouse_id"]] += 1
            acc[w]["prod"][d["product_id"]] += q
            acc[w]["cat"][d["category"]] += q
    out = []
    for w, a in acc.items():
        o, dl = a["status_u"]["placed"], a["status_u"]["delivered"]
        rate = float(round(Decimal(dl) * 100 / Decimal(o), 1)) if o else 0.0
        out.append((w + dt.timedelta(seconds=10), sum(a["status_n"].values()), o, dl, a["status_u"]["cancelled"],
                    rate, lead(a["wh"])[0], lead(a["prod"])[0], lead(a["cat"])[0], a["status_n"]["placed"],
                    a["status_n"]["delivered"], a["status_n"]["cancelled"]))
    return out


def window_leaders(msgs):
    acc = defaultdict(lambda: defaultdict(Counter))
    for m in msgs:
        d = m["doc"]
        if valid_behavior(m):
            w = window_start(m["event_time"])
            acc[w]["action"][d["action"]] += 1
            acc[w]["product"][d["product_id"]] += 1
            acc[w]["category"][d["category"]] += 1
        elif valid_inventory(m):
            w = window_start(m["event_time"])
            acc[w]["warehouse"][d["warehouse_id"]] += 1
            acc[w]["units"][d["product_id"]] += int(d["quantity"])
    out = []
    for w, a in acc.items():
        row = [w]
        for k in ("action", "product", "category", "warehouse", "units"):
            row += list(lead(a[k]))
        out.append(tuple(row))
    return out


def fraud_report(msgs):
    acc = defaultdict(Counter)
    ids = defaultdict(set)
    alert_pos = {(a["pos"][1], a["pos"][2]): a["alert_id"] for a in alert_events(msgs)}
    for m in msgs:
        d = m["doc"]
        if m["state"] != "object" or not m["event_time"] or d.get("status") is None:
            continue
        if m["topic"] == "shop.payments":
            w = window_start(m["event_time"])
            acc[w]["payments"] += 1
            acc[w][d["status"]] += 1
            a = alert_pos.get((m["partition"], m["offset"]))
            if a:
                acc[w]["alerts"] += 1
                ids[w].add(a)
        elif m["topic"] == "shop.orders":
            w = window_start(m["event_time"])
            acc[w]["orders"] += 1
            acc[w]["cancelled_o"] += d["status"] == "cancelled"
    return [(w, w + dt.timedelta(seconds=10), c["payments"], c["initiated"], c["success"], c["failed"], c["refunded"],
             c["alerts"], tuple(sorted(ids[w])), c["orders"], c["cancelled_o"]) for w, c in acc.items()]


def parseable(m):
    return m["state"] == "object" and m["event_time"] is not None


def late_event_audit(msgs):
    acc = defaultdict(lambda: [0, 0, None])
    for m in msgs:
        if not parseable(m):
            continue
        lag = (m["arrival"] - m["event_time"]) / dt.timedelta(seconds=1)
        k = (m["topic"], m["arrival"].replace(minute=0, second=0, microsecond=0))
        a = acc[k]
        a[0] += 1
        a[1] += lag > 30
        a[2] = lag if a[2] is None else max(a[2], lag)
    return [(t, h, a[0], a[1], a[2]) for (t, h), a in acc.items()]


def product_funnel(msgs):
    acc = defaultdict(Counter)
    for m in msgs:
        d = m["doc"]
        if valid_behavior(m):
            acc[d["product_id"]]["views"] += d["action"] == "view"
            acc[d["product_id"]]["carts"] += d["action"] == "add_to_cart"
        elif m["topic"] == "shop.orders" and parseable(m) and present(d, ("status", "product_id")):
            acc[d["product_id"]]["placed"] += d["status"] == "placed"
    out = []
    for p, c in acc.items():
        out.append((p, c["views"], c["carts"], c["placed"], c["carts"] / c["views"] if c["views"] else None,
                    c["placed"] / c["carts"] if c["carts"] else None))
    return out


def user_activity_profile(msgs):
    acc = defaultdict(Counter)
    total = 0
    for m in msgs:
        d = m["doc"]
        if parseable(m) and d.get("user_id") is not None:
            acc[d["user_id"]][m["topic"]] += 1
            total += 1
    alerts = Counter(a[4] for a in fraud_alerts(msgs))
    return [(u, c["shop.behavior"], c["shop.orders"], c["shop.payments"], alerts.get(u, 0),
             (c["shop.behavior"] + c["shop.orders"] + c["shop.payments"]) / total) for u, c in acc.items()]


def lenient_days(msgs):
    days = defaultdict(lambda: [0, Decimal(0), 0])
    for m in msgs:
        if m["topic"] not in ("shop.behavior", "shop.orders") or not parseable(m):
            continue
        day = (window_start(m["event_time"]) + dt.timedelta(seconds=10)).date()
        if m["topic"] == "shop.behavior":
            days[day][0] += 1
        else:
            d = m["doc"]
            days[day][1] += money(d["order_total"]) if d.get("order_total") is not None else Decimal(0)
            days[day][2] += int(d["quantity"]) if d.get("quantity") is not None else 1
    return days


def daily_summary(msgs):
    loss = defaultdict(lambda: [Decimal(0), 0])
    for a in fraud_alerts(msgs):
        loss[a[1].date()][0] += a[7]
        loss[a[1].date()][1] += 1
    return [(day, b, rev, loss[day][0], loss[day][1], stock) for day, (b, rev, stock) in lenient_days(msgs).items()]


def business_health(msgs):
    out = []
    for day, b, rev, lossv, n, stock in daily_summary(msgs):
        ratio = float(round(Decimal(stock) / Decimal(b), 2)) if b else None
        out.append((day, rev, lossv, rev - lossv, n, stock, ratio))
    return out


def exports(msgs):
    """Per-window analytics and inventory exports with lenient decoding."""
    a = defaultdict(lambda: [0, 0, Decimal(0)])
    inv = defaultdict(lambda: [0, 0])
    for m in msgs:
        if m["topic"] not in ("shop.behavior", "shop.orders") or not parseable(m):
            continue
        end = window_start(m["event_time"]) + dt.timedelta(seconds=10)
        d = m["doc"]
        if m["topic"] == "shop.behavior":
            a[end][0] += 1
        else:
            a[end][1] += 1
            a[end][2] += money(d["order_total"]) if d.get("order_total") is not None else Decimal(0)
            inv[end][0] += 1
            inv[end][1] += int(d["quantity"]) if d.get("quantity") is not None else 1
    return ([(t, b, o, r) for t, (b, o, r) in a.items()], [(t, o, u) for t, (o, u) in inv.items()])
