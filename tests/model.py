"""A one-call-at-a-time model of the club's write services and turnstile.

Plain Python, written from the services' rules, used as the brute-force
reference for the bulk Spark jobs: each call is applied in ``seq`` order
against tables held in dictionaries.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import duckdb

PAYMENT_TYPES = ("Cash", "Cashless", "Card", "Online")
CONTRACT_STATUSES = ("Active", "Completed", "Terminated", "Suspended")
EQUIPMENT_STATUSES = ("InUse", "UnderRepair", "WrittenOff", "InStock")

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$")


def load(base: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{base}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def canon(s, allowed):
    for a in allowed:
        if key(s) == a.lower():
            return a
    return None


def _text(v):
    """A JSON value rendered as text the way the parser hands it over."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def payload(raw):
    try:
        obj = json.loads(raw)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def calls(requests: list[dict], method: str) -> list[dict]:
    seen = {}
    for r in requests:
        if r["method"] is not None and r["method"].strip().lower() == method:
            seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def as_int(v):
    if v is None:
        return None, False
    t = v.strip()
    if INT_RE.match(t):
        n = int(t)
        if -(2**63) <= n < 2**63:
            return n, False
    return None, True


def as_amount(v):
    if v is None:
        return None, False
    t = v.strip()
    try:
        d = decimal.Decimal(t)
    except decimal.InvalidOperation:
        return None, True
    if not d.is_finite():
        return None, True
    r = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if abs(r) > decimal.Decimal("99999999.99"):
        return None, True
    return r, False


def as_date(v):
    if v is None:
        return None, False
    t = v.strip()
    if not DATE_RE.match(t):
        return None, True
    try:
        return dt.date.fromisoformat(t), False
    except ValueError:
        return None, True


def as_ts(v):
    if v is None:
        return None, False
    t = v.strip()
    if not TS_RE.match(t):
        return None, True
    try:
        return dt.datetime.fromisoformat(t), False
    except ValueError:
        return None, True


def minus_years(t: dt.datetime, years: int) -> dt.datetime:
    y = t.year - years
    day = t.day
    while True:
        try:
            return t.replace(year=y, day=day)
        except ValueError:
            day -= 1


# --------------------------------------------------------------------------


def register_members(base):
    members = load(base, "members")
    employees = {e["employee_id"] for e in load(base, "employees")}
    live_phone = {key(m["phone"]) for m in members if m["deleted_at"] is None}
    live_pass = {key(m["passport_data"]) for m in members if m["deleted_at"] is None}
    dead_keys = {key(m["phone"]) for m in members if m["deleted_at"] is not None} | {
        ("P", key(m["passport_data"])) for m in members if m["deleted_at"] is not None
    }
    next_id = max([m["member_id"] for m in members] or [0])
    out = {}
    for r in calls(load(base, "service_requests"), "register_member"):
        now = r["received_at"]
        p = payload(r["payload"])
        reason = None
        if p is None:
            reason = "bad_value"
        else:
            f = {k: _text(p.get(k)) for k in ("last_name", "first_name", "middle_name", "birth_date", "phone", "email", "passport_data", "employee_id")}
            birth, bad_b = as_date(f["birth_date"])
            emp, bad_e = as_int(f["employee_id"])
            lens = [(f["last_name"], 100), (f["first_name"], 100), (f["middle_name"], 100), (f["email"], 100), (f["phone"], 20), (f["passport_data"], 50)]
            if bad_b or bad_e or any(v is not None and len(v) > n for v, n in lens):
                reason = "bad_value"
            elif f["phone"] is not None and key(f["phone"]) in live_phone:
                reason = "duplicate_phone"
            elif f["passport_data"] is not None and key(f["passport_data"]) in live_pass:
                reason = "duplicate_passport"
            elif birth is not None and (
                dt.datetime.combine(birth, dt.time()) >= now
                or dt.datetime.combine(birth, dt.time()) < minus_years(now, 120)
            ):
                reason = "invalid_birth_date"
            elif any(f[k] is None for k in ("last_name", "first_name", "phone", "passport_data")) or birth is None or emp is None:
                reason = "missing_value"
            elif key(f["phone"]) in dead_keys or ("P", key(f["passport_data"])) in dead_keys:
                reason = "key_held_by_deleted_client"
            elif emp not in employees:
                reason = "unknown_employee"
        if reason is None:
            next_id += 1
            live_phone.add(key(f["phone"]))
            live_pass.add(key(f["passport_data"]))
            out[r["seq"]] = (r["seq"], True, next_id, None)
        else:
            out[r["seq"]] = (r["seq"], False, None, reason)
    return list(out.values())


def create_contracts(base):
    live = {m["member_id"] for m in load(base, "members") if m["deleted_at"] is None}
    plans = {s["subscription_type_id"]: s["duration_days"] for s in load(base, "subscription_types")}
    employees = {e["employee_id"] for e in load(base, "employees")}
    next_c = max([c["contract_id"] for c in load(base, "contracts")] or [0])
    next_p = max([c["payment_id"] for c in load(base, "payments")] or [0])
    out = []
    for r in calls(load(base, "service_requests"), "create_contract"):
        now = r["received_at"]
        p = payload(r["payload"])
        reason = None
        if p is None:
            reason = "bad_value"
        else:
            f = {k: _text(p.get(k)) for k in ("member_id", "subscription_type_id", "employee_id", "amount", "payment_type", "start_date")}
            mid, b1 = as_int(f["member_id"])
            pid, b2 = as_int(f["subscription_type_id"])
            eid, b3 = as_int(f["employee_id"])
            amount, b4 = as_amount(f["amount"])
            start, b5 = as_date(f["start_date"])
            ptype = f["payment_type"] if f["payment_type"] is not None else "Cash"
            start = start or now.date()
            too_far = False
            if pid in plans:
                try:
                    start + dt.timedelta(days=plans[pid])
                except OverflowError:
                    too_far = True
            if b1 or b2 or b3 or b4 or b5 or len(ptype) > 50 or too_far:
                reason = "bad_value"
            elif mid not in live:
                reason = "member_not_found"
            elif amount is not None and amount < 0:
                reason = "negative_amount"
            elif pid not in plans:
                reason = "subscription_type_not_found"
            elif eid is None or amount is None:
                reason = "missing_value"
            elif canon(ptype, PAYMENT_TYPES) is None:
                reason = "invalid_payment_type"
            elif eid not in employees:
                reason = "unknown_employee"
        if reason is None:
            next_c += 1
            next_p += 1
            out.append((r["seq"], True, next_c, next_p, None))
        else:
            out.append((r["seq"], False, None, None, reason))
    return out


def book_trainings(base):
    live = {m["member_id"] for m in load(base, "members") if m["deleted_at"] is None}
    halls = {h["hall_id"] for h in load(base, "halls")}
    employees = {e["employee_id"] for e in load(base, "employees")}
    next_t = max([c["training_id"] for c in load(base, "training_schedule")] or [0])
    next_p = max([c["payment_id"] for c in load(base, "payments")] or [0])
    out = []
    for r in calls(load(base, "service_requests"), "book_training"):
        now = r["received_at"]
        p = payload(r["payload"])
        reason = None
        if p is None:
            reason = "bad_value"
        else:
            f = {k: _text(p.get(k)) for k in ("member_id", "trainer_id", "hall_id", "training_name", "training_date_time", "amount", "log_employee_id")}
            mid, b1 = as_int(f["member_id"])
            tid, b2 = as_int(f["trainer_id"])
            hid, b3 = as_int(f["hall_id"])
            lid, b4 = as_int(f["log_employee_id"])
            amount, b5 = as_amount(f["amount"])
            when, b6 = as_ts(f["training_date_time"])
            amount = amount if amount is not None else decimal.Decimal("0.00")
            lid = lid if lid is not None else 1
            name = f["training_name"]
            if b1 or b2 or b3 or b4 or b5 or b6 or (name is not None and len(name) > 100):
                reason = "bad_value"
            elif mid not in live:
                reason = "member_not_found"
            elif hid not in halls:
                reason = "hall_not_found"
            elif amount < 0:
                reason = "negative_amount"
            elif tid is None or name is None or when is None:
                reason = "missing_value"
            elif when <= now:
                reason = "not_in_future"
            elif tid not in employees:
                reason = "unknown_trainer"
            elif lid not in employees:
                reason = "unknown_employee"
        if reason is None:
            next_t += 1
            next_p += 1
            out.append((r["seq"], True, next_t, next_p, None))
        else:
            out.append((r["seq"], False, None, None, reason))
    return out


def update_equipment_status(base):
    items = {e["equipment_id"]: dict(e) for e in load(base, "equipment")}
    out = []
    for r in calls(load(base, "service_requests"), "set_equipment_status"):
        p = payload(r["payload"])
        reason = None
        if p is None:
            reason = "bad_value"
        else:
            eid, bad = as_int(_text(p.get("equipment_id")))
            status = _text(p.get("new_status"))
            if bad or (status is not None and len(status) > 20):
                reason = "bad_value"
            elif eid not in items:
                reason = "equipment_not_found"
            elif status is None:
                reason = "missing_value"
            elif canon(status, EQUIPMENT_STATUSES) is None:
                reason = "invalid_status"
            else:
                items[eid]["status"] = canon(status, EQUIPMENT_STATUSES)
        out.append((r["seq"], reason is None, reason))
    return out, items


def soft_delete(base, table, method, key_col):
    rows = {e[key_col]: dict(e) for e in load(base, table)}
    logged = []
    for r in calls(load(base, "service_requests"), method):
        p = payload(r["payload"])
        if p is None:
            continue
        k, _ = as_int(_text(p.get(key_col)))
        if k is None or k not in rows:
            continue
        if rows[k]["deleted_at"] is None:
            rows[k]["deleted_at"] = r["received_at"]
        logged.append((r["seq"], k))
    return [(k, v["deleted_at"]) for k, v in rows.items()], logged


def contract_changes(base):
    contracts = {c["contract_id"]: dict(c) for c in load(base, "contracts")}
    referenced = {v["contract_id"] for v in load(base, "visits")}
    reqs = {}
    for m in ("set_contract_status", "delete_contract"):
        for r in calls(load(base, "service_requests"), m):
            reqs.setdefault(r["seq"], (m, r))
    audit = []
    for seq in sorted(reqs):
        m, r = reqs[seq]
        p = payload(r["payload"])
        if p is None:
            continue
        cid, _ = as_int(_text(p.get("contract_id")))
        if cid is None or cid not in contracts:
            continue
        if m == "set_contract_status":
            s = canon(_text(p.get("status")), CONTRACT_STATUSES)
            if s is None:
                continue
            contracts[cid]["status"] = s
            audit.append((seq, 1, r["received_at"], "UPDATE", "Contracts", cid, "Contract updated"))
        else:
            if cid in referenced:
                continue
            del contracts[cid]
            audit.append((seq, 1, r["received_at"], "DELETE", "Contracts", cid, "Contract deleted"))
    return contracts, audit


def member_updates(base):
    members = {m["member_id"]: dict(m) for m in load(base, "members")}
    limits = {"last_name": 100, "first_name": 100, "middle_name": 100, "phone": 20, "email": 100, "passport_data": 50}
    audit = []
    for r in calls(load(base, "service_requests"), "update_member"):
        now = r["received_at"]
        p = payload(r["payload"])
        if p is None:
            continue
        mid, _ = as_int(_text(p.get("member_id")))
        s = p.get("set")
        if mid is None or mid not in members or not isinstance(s, dict):
            continue
        new = {}
        ok = True
        for c in ("last_name", "first_name", "middle_name", "phone", "email", "passport_data", "birth_date"):
            if c not in s:
                continue
            v = _text(s[c])
            if c == "birth_date":
                d, bad = as_date(v)
                if d is None or dt.datetime.combine(d, dt.time()) >= now:
                    ok = False
                new[c] = d
            else:
                if v is not None and len(v) > limits[c]:
                    ok = False
                if v is None and c in ("last_name", "first_name", "phone", "passport_data"):
                    ok = False
                new[c] = v
        if not ok:
            continue
        for c, col in (("phone", "phone"), ("passport_data", "passport_data")):
            if c in new:
                k = key(new[c])
                if any(x != mid and key(m[col]) == k for x, m in members.items()):
                    ok = False
        if not ok:
            continue
        members[mid].update(new)
        if any(c in new for c in ("last_name", "first_name", "middle_name", "phone", "email")):
            audit.append((r["seq"], 1, now, "UPDATE", "Clients", mid, "Client data updated"))
    return members, audit


# --------------------------------------------------------------------------
# Turnstile


def valid_events(base):
    seen = {}
    for e in load(base, "gate_events"):
        k = (e["kind"] or "").strip().lower() if e["kind"] is not None else None
        if e["member_id"] is None or e["ts"] is None or k not in ("in", "out"):
            continue
        seen.setdefault(e["seq"], dict(e, kind=k))
    return [seen[s] for s in sorted(seen)]


def eligible(contracts, member, day):
    ids = [c["contract_id"] for c in contracts.get(member, [])
           if key(c["status"]) == "active" and c["end_date"] >= day]
    return min(ids) if ids else None


def turnstile(base):
    by_member = {}
    for c in load(base, "contracts"):
        by_member.setdefault(c["member_id"], []).append(c)
    events = sorted(valid_events(base), key=lambda e: (e["ts"], e["seq"]))
    decisions = []
    open_visits = {}
    visits = {}
    for e in events:
        m = e["member_id"]
        if e["kind"] == "in":
            cid = eligible(by_member, m, e["ts"].date())
            decisions.append((e["seq"], m, e["ts"], cid is not None, cid,
                              None if cid is not None else "no_eligible_contract"))
            if cid is not None:
                visits[e["seq"]] = [e["seq"], m, cid, e["ts"], None]
                open_visits.setdefault(m, []).append(e["seq"])
        else:
            for s in open_visits.pop(m, []):
                visits[s][4] = e["ts"]
    return decisions, [tuple(v) for v in visits.values()]


def check_out(base):
    visits = load(base, "visits")
    open_by = {}
    for v in visits:
        if v["check_out_time"] is None:
            open_by[v["member_id"]] = open_by.get(v["member_id"], 0) + 1
    out = []
    events = sorted((e for e in valid_events(base) if e["kind"] == "out"), key=lambda e: (e["ts"], e["seq"]))
    for e in events:
        n = open_by.pop(e["member_id"], 0)
        out.append((e["seq"], e["member_id"], n > 0, n, None if n > 0 else "no_open_visit"))
    return out


# --------------------------------------------------------------------------
# Registrations, updates and deletions of members in one call order

MEMBER_TEXT = ("last_name", "first_name", "middle_name", "phone", "email", "passport_data")
LIMITS = {"last_name": 100, "first_name": 100, "middle_name": 100, "phone": 20, "email": 100, "passport_data": 50}


def _holders(members, column, wanted, but=None):
    return [m for i, m in members.items() if i != but and wanted is not None and key(m[column]) == key(wanted)]


def _register(members, employees, p, now):
    f = {k: _text(p.get(k)) for k in (*MEMBER_TEXT, "birth_date", "employee_id")}
    birth, bad_birth = as_date(f["birth_date"])
    emp, bad_emp = as_int(f.pop("employee_id"))
    midnight = birth and dt.datetime.combine(birth, dt.time())
    phones = _holders(members, "phone", f["phone"])
    passports = _holders(members, "passport_data", f["passport_data"])
    if bad_birth or bad_emp or any(f[c] is not None and len(f[c]) > n for c, n in LIMITS.items()):
        return "bad_value", None
    if any(m["deleted_at"] is None for m in phones):
        return "duplicate_phone", None
    if any(m["deleted_at"] is None for m in passports):
        return "duplicate_passport", None
    if birth and (midnight >= now or midnight < minus_years(now, 120)):
        return "invalid_birth_date", None
    if None in (f["last_name"], f["first_name"], f["phone"], f["passport_data"], birth, emp):
        return "missing_value", None
    if phones or passports:
        return "key_held_by_deleted_client", None
    if emp not in employees:
        return "unknown_employee", None
    return None, {**f, "birth_date": birth, "deleted_at": None}


def _update(members, p, now):
    mid, _ = as_int(_text(p.get("member_id")))
    assigned = p.get("set")
    if mid not in members or not isinstance(assigned, dict):
        return mid, None
    new = {c: _text(assigned[c]) for c in (*MEMBER_TEXT, "birth_date") if c in assigned}
    for c, v in new.items():
        if c == "birth_date":
            new[c], _ = as_date(v)
            if new[c] is None or dt.datetime.combine(new[c], dt.time()) >= now:
                return mid, None
        elif (v is None and c not in ("middle_name", "email")) or (v is not None and len(v) > LIMITS[c]):
            return mid, None
    if any(_holders(members, c, new.get(c), mid) for c in ("phone", "passport_data")):
        return mid, None
    return mid, new


def member_calls(members: list[dict], employees: set, requests: list[dict]):
    """Outcomes by seq, every version of every member, and the audited calls."""
    members = {m["member_id"]: {k: v for k, v in m.items() if k != "member_id"} for m in members}
    versions = {i: [(None, dict(m))] for i, m in members.items()}
    next_id = max([0, *members])
    outcomes, audit = {}, []
    queue = {r["seq"]: r for m in ("register_member", "update_member", "delete_member") for r in calls(requests, m)}
    for seq in sorted(queue):
        r, now = queue[seq], queue[seq]["received_at"]
        method, p = r["method"].strip().lower(), payload(r["payload"]) or {}
        if method == "register_member":
            reason, row = _register(members, employees, p, now)
            if reason is None:
                next_id += 1
                members[next_id] = row
                versions[next_id] = [(now, dict(row))]
                audit.append((seq, next_id))
            outcomes[seq] = (reason is None, None if reason else next_id, reason)
            continue
        if method == "update_member":
            mid, new = _update(members, p, now)
            outcomes[seq] = (new is not None, mid, None if new is not None else "update_refused")
            if new and set(new) - {"passport_data", "birth_date"}:
                audit.append((seq, mid))
        else:
            mid, _ = as_int(_text(p.get("member_id")))
            new = {"deleted_at": members[mid]["deleted_at"] or now} if mid in members else None
            outcomes[seq] = (new is not None, mid, None if new is not None else "not_found")
        if new:
            before = dict(members[mid])
            members[mid].update(new)
            if members[mid] != before:
                versions[mid].append((now, dict(members[mid])))
    return outcomes, versions, audit
