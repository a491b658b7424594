"""A plain-Python model of the sports feed cleaning, used as a brute-force check."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ABSENT = object()


def polls(root, table):
    rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    seen = {}
    for r in rows:
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        seen.setdefault(r["poll_id"], (r, doc))
    return list(seen.values())


def as_score(v):
    if v is None:
        return 0
    try:
        return int(v)
    except (ValueError, TypeError):
        return 0


def match_records(root):
    out = []
    for r, doc in polls(root, "match_feed"):
        if not isinstance(doc, dict):
            continue
        filters = doc.get("filters") or {}
        season = filters.get("season")
        season = int(season) if season is not None else None
        for m in doc.get("matches") or []:
            if not isinstance(m, dict):
                continue
            mid, status = m.get("id"), m.get("status")
            home, away = m.get("homeTeam", ABSENT), m.get("awayTeam", ABSENT)
            score = m.get("score", ABSENT)
            if mid in (None, 0) or status is None or home is None or away is None or score is None:
                continue
            names = []
            bad = False
            for t in (home, away):
                name = "Unknown" if t is ABSENT else t.get("name", "Unknown")
                bad = bad or name is None
                names.append(name)
            ft = {} if score is ABSENT else score.get("fullTime", {})
            if bad or ft is None:
                continue
            out.append((r["poll_id"], mid, r["competition_code"], season, m.get("utcDate"),
                        status.upper() if status else "UNKNOWN", m.get("matchday"), names[0], names[1],
                        as_score(ft.get("home")), as_score(ft.get("away")),
                        r["requested_at"].replace(tzinfo=None)))
    return out


def changes(records, key_idx, cmp_idx, order):
    by = defaultdict(list)
    for rec in records:
        by[rec[key_idx]].append(rec)
    out = []
    for recs in by.values():
        recs.sort(key=order)
        last = ABSENT
        for rec in recs:
            fp = tuple(rec[i] for i in cmp_idx)
            if fp != last:
                out.append(rec)
                last = fp
    return out


def match_changes(records):
    return changes(records, 1, (5, 9, 10), lambda x: (x[11], x[0]))


def latest_match_state(records):
    best = {}
    for rec in records:
        if rec[1] not in best or (rec[11], rec[0]) > (best[rec[1]][11], best[rec[1]][0]):
            best[rec[1]] = rec
    return list(best.values())


FIELDS = ("position", "playedGames", "won", "draw", "lost", "points", "goalsFor", "goalsAgainst", "goalDifference")


def standing_snapshots(root):
    out = []
    for r, doc in polls(root, "standings_feed"):
        if not isinstance(doc, dict):
            continue
        st = doc.get("standings")
        if not isinstance(st, list) or not st or not isinstance(st[0], dict):
            continue
        first = st[0]
        rows = first.get("table")
        if not isinstance(rows, list):
            continue
        filters = doc.get("filters")
        if filters is None:
            continue
        season = filters.get("season", 2024)
        season = int(season) if season is not None else 2024
        typ = (first.get("type") or "").upper()
        typ = typ if typ in ("TOTAL", "HOME", "AWAY") else "TOTAL"
        table, ok = [], True
        for row in rows:
            team = row.get("team") or {}
            if team.get("id") is None or any(row.get(f) is None for f in FIELDS):
                ok = False
                break
            name = team.get("name")
            name = "Unknown Team" if name in (None, "") else name.strip()
            table.append((row["position"], team["id"], name, *[row[f] for f in FIELDS[1:]]))
        if ok:
            out.append((r["poll_id"], r["competition_code"], season, typ, tuple(table),
                        r["requested_at"].replace(tzinfo=None)))
    return out


def standings_changes(snaps):
    return changes(snaps, 1, (4,), lambda x: (x[5], x[0]))


def league_table(snaps):
    best = {}
    for s in snaps:
        k = (s[1], s[2])
        if k not in best or (s[5], s[0]) > (best[k][5], best[k][0]):
            best[k] = s
    out = []
    for s in best.values():
        for row in s[4]:
            pos = row[0]
            status = ("League Leader" if pos == 1 else "Champions League Spot" if pos <= 4
                      else "Relegation Zone" if pos >= 18 else "Mid-Table")
            out.append((row[2], s[1], s[2], row[7], pos, row[3], row[10], status))
    return out


def parse_utc(text):
    if text is None:
        return None
    t = dt.datetime.fromisoformat(text)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def nested_score(v):
    if v is None or isinstance(v, bool):
        return None if v is None else int(v)
    if isinstance(v, (int, float)):
        f = float(v)
        return int(math.floor(abs(f) + 0.5)) * (1 if f >= 0 else -1)
    if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
        return int(v.strip())
    return None


def nested_matches(root):
    out = []
    for r, doc in polls(root, "match_feed"):
        if not isinstance(doc, dict):
            continue
        season = (doc.get("filters") or {}).get("season")
        season = int(season) if season is not None else None
        for m in doc.get("matches") or []:
            if m is None:
                continue
            ht, at = m.get("homeTeam") or {}, m.get("awayTeam") or {}
            ft = (m.get("score") or {}).get("fullTime") or {}
            h, a = nested_score(ft.get("home")), nested_score(ft.get("away"))
            result = "HOME_WIN" if h is not None and a is not None and h > a else (
                "AWAY_WIN" if h is not None and a is not None and h < a else "DRAW")
            out.append(dict(poll_id=r["poll_id"], match_id=m.get("id"), league_code=r["competition_code"],
                            season_year=season, match_date=parse_utc(m.get("utcDate")), match_status=m.get("status"),
                            home_team_id=ht.get("id"), home_team=ht.get("name"), away_team_id=at.get("id"),
                            away_team=at.get("name"), home_score=h, away_score=a,
                            score_diff=h - a if h is not None and a is not None else None, match_result=result,
                            loaded_at=r["requested_at"].replace(tzinfo=None)))
    return out


def weekly_team_form(nested):
    best = {}
    for n in nested:
        if n["match_id"] is None:
            continue
        k = n["match_id"]
        if k not in best or (n["loaded_at"], n["poll_id"]) > (best[k]["loaded_at"], best[k]["poll_id"]):
            best[k] = n
    acc = defaultdict(lambda: defaultdict(list))
    for n in best.values():
        if (n["match_status"] or "").upper() != "FINISHED":
            continue
        d = n["match_date"]
        week = (d - dt.timedelta(days=d.weekday())).replace(hour=0, minute=0, second=0, microsecond=0)
        a = acc[(week, n["home_team"])]
        a["pts"].append(3 if n["match_result"] == "HOME_WIN" else 1 if n["match_result"] == "DRAW" else 0)
        a["gf"].append(n["home_score"])
        a["ga"].append(n["away_score"])
    out = []
    for (week, team), a in acc.items():
        gf = [x for x in a["gf"] if x is not None]
        ga = [x for x in a["ga"] if x is not None]
        mp, pts = len(a["pts"]), sum(a["pts"])
        sgf, sga = (sum(gf) if gf else None), (sum(ga) if ga else None)
        out.append((week, team, mp, pts, sgf, sga, None if sgf is None or sga is None else sgf - sga,
                    sum(gf) / len(gf) if gf else None, sum(ga) / len(ga) if ga else None,
                    round(pts / (mp * 3) * 100, 2)))
    return out


def elo(latest):
    by_comp = defaultdict(list)
    for r in latest:
        if r[5] == "FINISHED":
            by_comp[r[2]].append(r)
    out = []
    for comp, ms in by_comp.items():
        ms.sort(key=lambda r: (r[4], r[1]))
        rating, played = {}, Counter()
        for r in ms:
            h, a = r[7], r[8]
            rh, ra = rating.setdefault(h, 1500.0), rating.setdefault(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = 1.0 if r[9] > r[10] else 0.5 if r[9] == r[10] else 0.0
            rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
            played[h] += 1
            played[a] += 1
        out += [(comp, t, v, played[t]) for t, v in rating.items()]
    return out
