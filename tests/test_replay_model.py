"""The Spark replay against a plain-Python model of the admission rules on the smallest tables.

The model parses bodies with ``json``, resolves targets with dictionaries and applies the
rules request by request in ``seq`` order. It shares no code with the library.
"""

import json
import math
import os

import pandas as pd

from sprintbook.jobs import requests

#: Every way in which the request log writes a flag, as JSON, and every booking type in the tables: what each must mean.
FLAGS = {"true": True, "1": True, '"True"': True, '" YES "': True, '"yes"': True, '"y"': True, '"t"': True,
         "false": False, "0": False, "null": False, '""': False, '"no"': False, '"n"': False, '"false"': False, '"0"': False}
TYPES = {"Dedicated": "Dedicated", "Shared": "Shared", "": "Shared", None: "Shared"}


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _item(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str):
        text = v.strip()
        body = text[1:] if text[:1] in "+-" else text
        if body.isdigit() and body.isascii():
            return int(text)
    raise ValueError(v)


def _mask(sprints):
    m = 0
    for s in sprints:
        m |= 1 << (s - 1)
    return m


def _bits(m):
    return [i for i in range(1, 7) if m >> (i - 1) & 1] if m is not None else None


def model(root):
    def read(name):
        return pd.read_parquet(os.path.join(root, f"{name}.parquet"))

    log = read("booking_requests").drop_duplicates("seq").sort_values("seq")
    rsv = read("reservations")
    res = read("resources").set_index("id")
    tribes = read("tribes").set_index("id")["name"].to_dict()
    books = read("bookings")

    rows = {}
    for b in books.itertuples(index=False):
        m = sum(1 << (i - 1) for i in range(1, 7) if _none(getattr(b, f"s{i}")) is True)
        rows[b.id] = dict(q=b.quarter_id, tribe=b.tribe_name, res=b.resource_name, role=b.role,
                          type=_none(b.assignment_type), mask=m)
    base = int(books["id"].max()) + 1
    rsv_by_id = {r.id: r for r in rsv.itertuples(index=False)}
    latest = {}
    for r in rsv.sort_values("id").itertuples(index=False):
        if _none(r.tribe_name) is not None:
            latest[(r.quarter_id, r.resource_id, r.tribe_name)] = _none(r.reserved_sprints) or 0
    n_tribes = rsv.groupby(["quarter_id", "resource_id"])["tribe_id"].nunique().to_dict()
    edit_cap = {}
    for r in rsv.sort_values("id").itertuples(index=False):
        if r.resource_id in res.index:
            for name in {tribes.get(r.tribe_id), _none(r.tribe_name)} - {None}:
                edit_cap[(r.quarter_id, res.loc[r.resource_id, "name"], name)] = _none(r.reserved_sprints) or 0

    out = {}
    for req in log.itertuples(index=False):
        seq, q, kind = req.seq, req.quarter_id, req.kind
        try:
            body = json.loads(req.body)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            out[seq] = ("invalid",)
            continue
        if kind == "add":
            try:
                items = body.get("sprints", [])
                if not isinstance(items, list):
                    raise ValueError(items)
                want = _mask({s for s in (_item(x) for x in items) if 1 <= s <= 6})
            except ValueError:
                out[seq] = ("invalid",)
                continue
            r = rsv_by_id.get(req.target_id)
            if r is None or r.quarter_id != q or r.resource_id not in res.index:
                out[seq] = ("not_found",)
                continue
            name, role = res.loc[r.resource_id, "name"], _none(res.loc[r.resource_id, "role"])
            tribe = _none(r.tribe_name)
            typ = TYPES[_none(r.assign_type)]
            cap = latest.get((q, r.resource_id, tribe), 0)
            cap = max(cap, 6) if typ == "Dedicated" else cap
            scope = [i for i, x in rows.items() if x["q"] == q and x["res"] == name and role is not None
                     and x["role"] == role]
            mine = sorted(i for i in scope if tribe is not None and rows[i]["tribe"] == tribe)
            target = mine[0] if mine else None
            has = 0
            for i in mine:
                has |= rows[i]["mask"]
            new = want & ~has
            limit = 1 if typ == "Dedicated" else 3
            clash = _mask([s for s in range(1, 7) if new >> (s - 1) & 1
                           and sum(1 for i in scope if rows[i]["mask"] >> (s - 1) & 1) >= limit])
            if clash:
                out[seq] = ("conflict", target, None, _bits(clash))
            elif sum(bin(rows[i]["mask"]).count("1") for i in mine) + bin(new).count("1") > cap:
                out[seq] = ("over_cap", target, cap, [])
            elif target is not None:
                rows[target]["mask"] |= want
                rows[target]["type"] = typ
                out[seq] = ("updated", target, cap, [], _bits(rows[target]["mask"]))
            else:
                rows[base + seq] = dict(q=q, tribe=tribe, res=name, role=role, type=typ, mask=want)
                out[seq] = ("created", base + seq, cap, [], _bits(want))
        elif kind == "replace":
            tribe = body.get("tribe")
            tribe = tribe.strip() if isinstance(tribe, str) else ""
            rid = body.get("resource_id")
            if not tribe or not isinstance(rid, int) or isinstance(rid, bool):
                out[seq] = ("invalid",)
                continue
            cands = rsv[(rsv.quarter_id == q) & (rsv.resource_id == rid)
                        & (rsv.tribe_id.map(tribes) == tribe)].sort_values("id")
            if cands.empty or rid not in res.index:
                out[seq] = ("not_found",)
                continue
            r = cands.iloc[0]
            name = res.loc[rid, "name"]
            want = _mask([i for i in range(1, 7) if FLAGS[json.dumps(body.get(f"s{i}", False))]])
            scope = [i for i, x in rows.items() if x["q"] == q and x["res"] == name]
            mine = sorted(i for i in scope if rows[i]["tribe"] == tribe)
            target = mine[0] if mine else None
            others = 0
            for i in scope:
                if rows[i]["tribe"] is not None and rows[i]["tribe"] != tribe:
                    others |= rows[i]["mask"]
            cap = 6 if r.assign_type == "Dedicated" else max(1, 6 // max(1, n_tribes.get((q, rid), 1)))
            if want & others:
                out[seq] = ("conflict", target, None, _bits(want & others))
            elif sum(bin(rows[i]["mask"]).count("1") for i in mine) + bin(want).count("1") > cap:
                out[seq] = ("over_cap", target, cap, [])
            elif target is not None:
                rows[target]["mask"] = want
                out[seq] = ("updated", target, cap, [], _bits(want))
            else:
                rows[base + seq] = dict(q=q, tribe=tribe, res=name, role=_none(res.loc[rid, "role"]),
                                        type=_none(r.assign_type), mask=want)
                out[seq] = ("created", base + seq, cap, [], _bits(want))
        elif kind == "edit":
            row = rows.get(req.target_id)
            if row is None or row["q"] != q:
                out[seq] = ("not_found",)
                continue
            want = row["mask"]
            for i in range(1, 7):
                if f"s{i}" in body:
                    bit = 1 << (i - 1)
                    want = (want | bit) if FLAGS[json.dumps(body[f"s{i}"])] else (want & ~bit)
            if want == row["mask"]:
                out[seq] = ("unchanged", req.target_id, None, None, _bits(want))
                continue
            others = 0
            for x in rows.values():
                if x["q"] == q and x["res"] == row["res"] and x["tribe"] is not None and x["tribe"] != row["tribe"]:
                    others |= x["mask"]
            typ = TYPES[_none(row["type"])]
            cap = edit_cap.get((q, row["res"], row["tribe"]), 0)
            cap = max(cap, 6) if typ == "Dedicated" else cap
            if want & others:
                out[seq] = ("conflict", req.target_id, None, _bits(want & others))
            elif bin(want).count("1") > cap:
                out[seq] = ("over_cap", req.target_id, cap, [])
            else:
                row["mask"] = want
                out[seq] = ("updated", req.target_id, cap, [], _bits(want))
        else:
            out[seq] = ("invalid",)
    return out


def test_replay_matches_model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    expected = model(root)
    got = {r.seq: r for r in requests.replay_request_log(spark, root).collect()}
    assert set(got) == set(expected)
    mismatched = []
    for seq, e in expected.items():
        g = got[seq]
        fields = (g.status, g.booking_id, g.cap, g.conflict_sprints, g.sprints)
        if e[0] in ("invalid", "not_found"):
            ok = g.status == e[0]
        else:
            ok = fields[:len(e)] == tuple(e)
        if not ok:
            mismatched.append((seq, e, fields))
    assert not mismatched, mismatched[:5]
