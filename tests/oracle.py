"""Brute-force replays: the feed, rule and desk semantics replayed one change or request at a time.

They read the extracts with pyarrow and walk the rows in seq order in plain Python, exactly as the
operations are specified, so the Spark operators can be compared with them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

AS_OF = dt.date(2025, 10, 1)
CENT = Decimal("0.01")


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def feed(root: str, table: str, op: str | None = None) -> list[dict]:
    """The table's changes, each seq once, in seq order. ``root`` may be the list of changes itself."""
    if isinstance(root, list):
        return [r for r in root if r["table_name"] == table and op in (None, r["op"])]
    seen, out = set(), []
    for r in sorted(rows(root, "row_changes"), key=lambda r: r["seq"]):
        if r["table_name"] != table or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if op is None or r["op"] == op:
            out.append(r)
    return out


def image(text):
    """Parsed JSON object or None when absent or not an object."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def day(v):
    return None if v is None else dt.date.fromisoformat(v)


def money(v):
    return None if v is None else Decimal(str(v)).quantize(CENT)


def loan_from_image(key, img) -> tuple:
    return (
        key, img.get("book_id"), img.get("member_id"), day(img.get("loan_date")), day(img.get("due_date")),
        day(img.get("return_date")), money(img.get("fine")),
    )


def loan_tuple(r) -> tuple:
    return (r["loan_id"], r["book_id"], r["member_id"], r["loan_date"], r["due_date"], r["return_date"],
            None if r["fine"] is None else Decimal(r["fine"]).quantize(CENT))


# ---------------------------------------------------------------------------------------------
# Merges


def merge_loans(root: str) -> dict:
    table = {r["loan_id"]: loan_tuple(r) for r in rows(root, "book_loans")}
    for c in feed(root, "book_loans"):
        if c["op"] == "DELETE":
            table.pop(c["row_key"], None)
            continue
        img = image(c["new_row"])
        if img is None:
            continue
        table[c["row_key"]] = loan_from_image(c["row_key"], img)
    return table


def merge_members(root: str) -> dict:
    def name(r):
        if r["first_name"] is None or r["last_name"] is None:
            return None
        return f"{r['first_name']} {r['last_name']}"

    table = {r["member_id"]: (r["member_id"], name(r), r["join_date"]) for r in rows(root, "members")}
    for c in feed(root, "members"):
        k = c["row_key"]
        if c["op"] == "DELETE":
            table.pop(k, None)
            continue
        img = image(c["new_row"])
        if img is None:
            continue
        value = (k, img.get("member_name"), day(img.get("join_date")))
        if c["op"] == "INSERT" and k not in table:
            table[k] = value
        elif c["op"] == "UPDATE" and k in table:
            table[k] = value
    return table


# ---------------------------------------------------------------------------------------------
# Rules, each change alone


def _weekend(d):
    return d is not None and d.weekday() >= 5


def loan_insert_rules(root: str, corrected: bool = False) -> dict:
    out = {}
    for c in feed(root, "book_loans", "INSERT"):
        img = image(c["new_row"])
        if img is None:
            out[c["seq"]] = (c["seq"], c["row_key"], None, None, False, "bad_image", [])
            continue
        as_of = c["changed_at"].date()
        loan, due = day(img.get("loan_date")), day(img.get("due_date"))
        f_loan = loan if loan is not None else as_of
        f_due = due if due is not None else f_loan + dt.timedelta(days=14)
        cl, cd = (f_loan, f_due) if corrected else (loan, due)
        reason = None
        if cl is not None and cd is not None and cd < cl:
            reason = "due_before_loan"
        elif _weekend(cl):
            reason = "weekend_loan"
        if reason is None or corrected:
            loan, due = f_loan, f_due
        ok = reason is None
        out[c["seq"]] = (c["seq"], c["row_key"], loan, due, ok, reason, ["New Loan"] if ok else [])
    return out


def _msg(old, new):
    if old is None or new is None:
        return None
    return f"Due Date changed from {old.isoformat()} to {new.isoformat()}"


def _update_logs(c, old, new, as_of):
    logs = []
    if "due_date" in c["set_cols"]:
        logs.append(_msg(day(old.get("due_date")), day(new.get("due_date"))))
    od = day(old.get("due_date"))
    if od is not None and od < as_of and old.get("return_date") is None:
        logs.append("Overdue Loan")
    return logs


def _price(ret, due, rate=Decimal("10.00")):
    if ret is not None and due is not None and ret > due:
        return (rate * (ret - due).days).quantize(CENT)
    return Decimal("0.00")


def loan_update_rules(root: str, corrected: bool = False, only_returns: bool = False) -> dict:
    out = {}
    for c in feed(root, "book_loans", "UPDATE"):
        r_set = "return_date" in c["set_cols"]
        if only_returns and not r_set:
            continue
        old, new = image(c["old_row"]), image(c["new_row"])
        if old is None or new is None:
            out[c["seq"]] = (c["seq"], c["row_key"], None, None, False, "bad_image", [])
            continue
        as_of = c["changed_at"].date()
        ret, due, fine = day(new.get("return_date")), day(new.get("due_date")), money(new.get("fine"))
        old_due = day(old.get("due_date"))

        def surcharge(f, r):
            if f is not None and r is not None and old_due is not None and r > old_due + dt.timedelta(days=30):
                return f + Decimal("200.00")
            return f

        if corrected:
            if r_set and old.get("return_date") is None:
                ret = as_of
            if r_set:
                fine = _price(ret, due)
            fine = surcharge(fine, ret)
            reason = "fine_limit" if fine is not None and fine > Decimal("500.00") else None
        else:
            fine = surcharge(fine, ret)
            reason = "fine_limit" if fine is not None and fine > Decimal("500.00") else None
            if r_set:
                fine = _price(ret, due)
            if r_set and old.get("return_date") is None:
                ret = as_of
        ok = reason is None
        logs = _update_logs(c, old, new, as_of) if ok else []
        out[c["seq"]] = (c["seq"], c["row_key"], ret, fine, ok, reason, logs)
    return out


def loan_delete_rules(root: str) -> dict:
    out = {}
    for c in feed(root, "book_loans", "DELETE"):
        old = image(c["old_row"])
        if old is None:
            out[c["seq"]] = (c["seq"], c["row_key"], False, "bad_image", [])
            continue
        as_of = c["changed_at"].date()
        due = day(old.get("due_date"))
        reason = None
        if due is not None and due > as_of:
            reason = "not_due"
        elif old.get("return_date") is None:
            reason = "open_loan"
        out[c["seq"]] = (c["seq"], c["row_key"], reason is None, reason, ["Loan Delete"] if reason is None else [])
    return out


def member_update_rules(root: str) -> dict:
    out = {}
    for c in feed(root, "members", "UPDATE"):
        old, new = image(c["old_row"]), image(c["new_row"])
        if old is None or new is None:
            out[c["seq"]] = (c["seq"], c["row_key"], None if new is None else new.get("member_name"),
                             None if new is None else day(new.get("join_date")), False, "bad_image", [])
            continue
        as_of = c["changed_at"].date()
        on, nn = old.get("member_name"), new.get("member_name")
        join = day(new.get("join_date"))
        reason, logs = None, []
        if on is not None and nn is not None and on == nn:
            reason = "same_name"
        else:
            logs.append("Valid Name Update")
            if nn == "":
                reason = "blank_name"
            else:
                logs.append("Update")
        if reason is None:
            if "member_name" in c["set_cols"] and on != nn:
                join = as_of
            if on is not None and nn is not None and on != nn:
                logs.append("Name Changed")
            logs.append("Update")
        else:
            logs = []
        out[c["seq"]] = (c["seq"], c["row_key"], nn, join, reason is None, reason, logs)
    return out


def member_insert_rules(root: str) -> dict:
    out = {}
    for c in feed(root, "members", "INSERT"):
        new = image(c["new_row"])
        if new is None:
            out[c["seq"]] = (c["seq"], c["row_key"], None, False, "bad_image", [])
            continue
        as_of = c["changed_at"].date()
        join = day(new.get("join_date"))
        if join is not None and join > as_of:
            out[c["seq"]] = (c["seq"], c["row_key"], join, False, "future_join", [])
        else:
            out[c["seq"]] = (c["seq"], c["row_key"], join or as_of, True, None, ["Insert", "Insert"])
    return out


# ---------------------------------------------------------------------------------------------
# Counter requests, one at a time


def requests(root: str, kind: str) -> list[dict]:
    return sorted((r for r in rows(root, "desk_requests") if r["kind"] == kind), key=lambda r: r["seq"])


def borrow_books(root: str, max_open: int | None = None) -> dict:
    """Outcomes by seq; ``max_open`` is the number of open loans at which a member may take no more."""
    members = {r["member_id"] for r in rows(root, "members")}
    books = {r["book_id"]: r["stock"] for r in rows(root, "books")}
    stock = {b: (s or 0) for b, s in books.items()}
    open_pairs = {(r["member_id"], r["book_id"]) for r in rows(root, "book_loans") if r["return_date"] is None}
    held = {}
    for r in rows(root, "book_loans"):
        held[r["member_id"]] = held.get(r["member_id"], 0) + (r["return_date"] is None)
    pending = {(r["member_id"], r["book_id"]) for r in rows(root, "reservations") if r["status"] == "Pending"}
    out = {}
    for q in requests(root, "borrow"):
        m, b = q["member_id"], q["book_id"]
        if m is None or b is None or m not in members or b not in books:
            o = "unknown"
        elif (m, b) in open_pairs:
            o = "already_on_loan"
        elif stock[b] > 0 and max_open is not None and held.get(m, 0) >= max_open:
            o = "limit_reached"
        elif stock[b] > 0:
            o = "loaned"
            stock[b] -= 1
            open_pairs.add((m, b))
            held[m] = held.get(m, 0) + 1
        elif (m, b) in pending:
            o = "already_pending"
        else:
            o = "reserved"
            pending.add((m, b))
        out[q["seq"]] = o
    return out


def return_and_promote(root: str, tables: dict | None = None) -> dict:
    """Outcomes by seq; ``tables`` receives the loans, the reservations and the stock left behind."""
    loans = [dict(r) for r in rows(root, "book_loans")]
    res = [dict(r) for r in rows(root, "reservations")]
    stock = {r["book_id"]: r["stock"] for r in rows(root, "books")}
    top = max((ln["loan_id"] for ln in loans), default=0)
    out = {}
    for q in requests(root, "return"):
        m, b = q["member_id"], q["book_id"]
        closed = 0
        for ln in loans:
            if m is not None and b is not None and ln["member_id"] == m and ln["book_id"] == b and ln["return_date"] is None:
                ln["return_date"] = AS_OF
                if ln["due_date"] is None:
                    ln["fine"] = None
                elif ln["due_date"] <= AS_OF:
                    ln["fine"] = Decimal(5 * (AS_OF - ln["due_date"]).days)
                closed += 1
        promoted = None
        if b is not None:
            queue = sorted(
                (r for r in res if r["book_id"] == b and r["status"] == "Pending"),
                key=lambda r: (r["reservation_date"] is None, r["reservation_date"] or AS_OF, r["reservation_id"]),
            )
            if queue and queue[0]["member_id"] is not None:
                promoted = queue[0]["member_id"]
                loans.append({"loan_id": top + q["seq"], "book_id": b, "member_id": promoted, "loan_date": AS_OF,
                              "due_date": AS_OF + dt.timedelta(days=14), "return_date": None, "fine": Decimal(0)})
                for r in res:
                    if r["member_id"] == promoted and r["book_id"] == b:
                        r["status"] = "Completed"
            elif stock.get(b) is not None:
                stock[b] += 1
        out[q["seq"]] = (closed, promoted)
    if tables is not None:
        tables.update(book_loans=loans, reservations=res, stock=stock)
    return out


def issue_loans(root: str) -> dict:
    members = {r["member_id"] for r in rows(root, "members")}
    books = {r["book_id"] for r in rows(root, "books")}
    keys = {r["loan_id"] for r in rows(root, "book_loans")}
    busy = {r["book_id"] for r in rows(root, "book_loans") if r["return_date"] is None}
    out = {}
    for q in requests(root, "issue"):
        if q["loan_id"] is None or q["loan_id"] in keys:
            o = "rejected_key"
        elif q["book_id"] is None or q["member_id"] is None or q["book_id"] not in books or q["member_id"] not in members:
            o = "rejected_unknown"
        elif q["book_id"] in busy:
            o = "book_on_loan"
        else:
            o = "issued"
            keys.add(q["loan_id"])
            busy.add(q["book_id"])
        out[q["seq"]] = o
    return out


def close_loans(root: str, loans: dict | None = None) -> dict:
    """Outcomes by seq; ``loans`` (by loan_id) is changed in place."""
    loans = {r["loan_id"]: dict(r) for r in rows(root, "book_loans")} if loans is None else loans
    out = {}
    for q in requests(root, "close"):
        ln = loans.get(q["loan_id"])
        if q["loan_id"] is None or q["return_date"] is None or ln is None or ln["return_date"] is not None:
            out[q["seq"]] = ("unchanged", None)
            continue
        ln["return_date"] = q["return_date"]
        ln["fine"] = _price(q["return_date"], ln["due_date"], Decimal("5.00"))
        out[q["seq"]] = ("closed", ln["fine"])
    return out


def return_and_restock(root: str) -> tuple[dict, dict]:
    loans = {r["loan_id"]: dict(r) for r in rows(root, "book_loans")}
    stock = {r["book_id"]: r["stock"] for r in rows(root, "books")}
    out = {}
    for q in requests(root, "restock"):
        ln = loans.get(q["loan_id"])
        if ln is None:
            out[q["seq"]] = ("unknown", None)
            continue
        out[q["seq"]] = ("returned", _price(AS_OF, ln["due_date"], Decimal("10.00")))
        if ln["book_id"] in stock and stock[ln["book_id"]] is not None:
            stock[ln["book_id"]] += 1
    return out, stock


def _plus_year(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year + 1)
    except ValueError:
        return d.replace(year=d.year + 1, day=28)


def record_payments(root: str) -> dict:
    expiry = {r["member_id"]: r["expiry_date"] for r in rows(root, "members")}
    counts, moved = {}, {}
    for q in requests(root, "pay"):
        m = q["member_id"]
        if m is None or m not in expiry:
            continue
        e = moved.get(m, expiry[m])
        base = max(e if e is not None else AS_OF, AS_OF)
        moved[m] = _plus_year(base)
        counts[m] = counts.get(m, 0) + 1
    return {m: (counts[m], moved[m]) for m in counts}


def limit_open_loans(root: str, max_open: int = 4) -> dict:
    open_n = {}
    for r in rows(root, "book_loans"):
        if r["return_date"] is None and r["member_id"] is not None:
            open_n[r["member_id"]] = open_n.get(r["member_id"], 0) + 1
    out = {}
    for c in feed(root, "book_loans", "INSERT"):
        img = image(c["new_row"])
        m = None if img is None else img.get("member_id")
        if m is None:
            out[c["seq"]] = (None, True, None)
            continue
        n = open_n.get(m, 0)
        ok = n < max_open
        if ok and img.get("return_date") is None:
            open_n[m] = n + 1
        out[c["seq"]] = (m, ok, n)
    return out


def reject_duplicate_reservation(root: str) -> dict:
    pending = {(r["member_id"], r["book_id"]) for r in rows(root, "reservations") if r["status"] == "Pending"}
    out = {}
    for c in feed(root, "reservations", "INSERT"):
        img = image(c["new_row"]) or {}
        m, b = img.get("member_id"), img.get("book_id")
        ok = m is None or b is None or (m, b) not in pending
        if ok and img.get("status") == "Pending" and m is not None and b is not None:
            pending.add((m, b))
        out[c["seq"]] = ok
    return out


def return_and_promote_corrected(root: str) -> dict:
    open_pairs = {}
    for r in rows(root, "book_loans"):
        if r["return_date"] is None and r["member_id"] is not None and r["book_id"] is not None:
            key = (r["member_id"], r["book_id"])
            open_pairs[key] = open_pairs.get(key, 0) + 1
    res = [dict(r) for r in rows(root, "reservations")]
    served, out = set(), {}
    for q in requests(root, "return"):
        key = (q["member_id"], q["book_id"])
        if key in served or key not in open_pairs:
            out[q["seq"]] = (0, None)
            continue
        served.add(key)
        closed = open_pairs[key]
        queue = sorted(
            (r for r in res if r["book_id"] == q["book_id"] and r["status"] == "Pending"),
            key=lambda r: (r["reservation_date"] is None, r["reservation_date"] or AS_OF, r["reservation_id"]),
        )
        promoted = None
        if queue and queue[0]["member_id"] is not None:
            promoted = queue[0]["member_id"]
            for r in res:
                if r["member_id"] == promoted and r["book_id"] == q["book_id"] and r["status"] == "Pending":
                    r["status"] = "Completed"
        out[q["seq"]] = (closed, promoted)
    return out


def return_and_restock_corrected(root: str) -> dict:
    loans = {r["loan_id"]: dict(r) for r in rows(root, "book_loans")}
    out = {}
    for q in requests(root, "restock"):
        ln = loans.get(q["loan_id"])
        if ln is None:
            out[q["seq"]] = ("unknown", None)
        elif ln["return_date"] is None:
            ln["return_date"] = AS_OF
            out[q["seq"]] = ("returned", _price(AS_OF, ln["due_date"], Decimal("10.00")))
        else:
            out[q["seq"]] = ("already_returned", None)
    return out


def desk_day(root: str) -> tuple[dict, dict]:
    """Outcomes by seq after applying all counter requests in order, and the loans, stock and reservations left."""
    members = {r["member_id"] for r in rows(root, "members")}
    stock = {r["book_id"]: r["stock"] for r in rows(root, "books")}
    loans = {r["loan_id"]: dict(r) for r in rows(root, "book_loans")}
    res = [dict(r) for r in rows(root, "reservations")]
    asked = sorted(rows(root, "desk_requests"), key=lambda r: r["seq"])
    top = max([0, *loans, *(q["loan_id"] or 0 for q in asked)])
    top_res = max([0, *(r["reservation_id"] for r in res)])
    out = {}

    def lend(loan_id, q, member, due, fine):
        loans[loan_id] = {"loan_id": loan_id, "book_id": q["book_id"], "member_id": member, "loan_date": AS_OF, "due_date": due,
                          "return_date": None, "fine": fine}
        return loan_id

    for q in asked:
        m, b, ln = q["member_id"], q["book_id"], loans.get(q["loan_id"])
        held = [x for x in loans.values() if x["return_date"] is None and x["book_id"] == b and b is not None]
        own = [x for x in held if x["member_id"] == m and m is not None]
        queue = sorted((r for r in res if b is not None and r["book_id"] == b and r["status"] == "Pending"),
                       key=lambda r: (r["reservation_date"] is None, r["reservation_date"] or AS_OF, r["reservation_id"]))
        outcome, loan_id = "unknown_kind", None
        if q["kind"] == "pay":
            outcome = "paid" if m in members else "rejected"
        elif q["kind"] == "borrow":
            if m not in members or b not in stock:
                outcome = "unknown"
            elif own:
                outcome = "already_on_loan"
            elif stock[b]:
                stock[b] -= 1
                outcome, loan_id = "loaned", lend(top + q["seq"], q, m, AS_OF + dt.timedelta(days=14), Decimal(0))
            elif any(r["member_id"] == m for r in queue):
                outcome = "already_pending"
            else:
                outcome = "reserved"
                res.append({"reservation_id": top_res + q["seq"], "book_id": b, "member_id": m, "reservation_date": AS_OF, "status": "Pending"})
        elif q["kind"] == "return":
            outcome = "unknown" if b is None else "restocked"
            for x in own:
                x["return_date"] = AS_OF
                if x["due_date"] is None or x["due_date"] <= AS_OF:
                    x["fine"] = None if x["due_date"] is None else Decimal(5 * (AS_OF - x["due_date"]).days)
            if queue and queue[0]["member_id"] is not None:
                first = queue[0]["member_id"]
                outcome, loan_id = "promoted", lend(top + q["seq"], q, first, AS_OF + dt.timedelta(days=14), Decimal(0))
                for r in res:
                    if r["member_id"] == first and r["book_id"] == b:
                        r["status"] = "Completed"
            elif stock.get(b) is not None:
                stock[b] += 1
        elif q["kind"] == "issue":
            if q["loan_id"] is None or ln:
                outcome = "rejected_key"
            elif m not in members or b not in stock:
                outcome = "rejected_unknown"
            elif held:
                outcome = "book_on_loan"
            else:
                outcome, loan_id = "issued", lend(q["loan_id"], q, m, q["due_date"], None)
        elif q["kind"] == "close":
            outcome, loan_id = "unchanged", q["loan_id"]
            if ln and q["return_date"] and ln["return_date"] is None:
                outcome = "closed"
                ln.update(return_date=q["return_date"], fine=_price(q["return_date"], ln["due_date"], Decimal("5.00")))
        elif q["kind"] == "restock":
            outcome, loan_id = "unknown", q["loan_id"]
            if ln:
                outcome = "returned"
                ln.update(return_date=AS_OF, fine=_price(AS_OF, ln["due_date"], Decimal("10.00")))
                if stock.get(ln["book_id"]) is not None:
                    stock[ln["book_id"]] += 1
        out[q["seq"]] = (q["kind"], outcome, loan_id)
    return out, {"book_loans": list(loans.values()), "stock": stock, "reservations": res}


def replay_loan_rules(root: str) -> tuple[dict, dict]:
    """Verdicts by seq and the loans left, each change judged by the replays of single changes above.

    Every change gets the images it would carry if refused changes had never been made.
    """
    columns = ("book_id", "member_id", "loan_date", "due_date", "return_date", "fine")
    text = lambda r: json.dumps({c: v if v is None or isinstance(v, int) else str(v) if isinstance(v, dt.date) else float(v) for c, v in r.items()})
    loans = {r["loan_id"]: {c: r[c] for c in columns} for r in rows(root, "book_loans")}
    out = {}
    for c in feed(root, "book_loans"):
        key, new = c["row_key"], image(c["new_row"])
        loan = loans.get(key)
        reason = None
        if c["op"] != "DELETE" and new is None:
            reason = "bad_image"
        elif c["op"] == "INSERT" and loan:
            reason = "loan_exists"
        elif c["op"] != "INSERT" and not loan:
            reason = "no_loan"
        else:
            given = {x: day(new.get(x)) if x.endswith("date") else money(new.get(x)) if x == "fine" else new.get(x) for x in columns} if new else None
            if c["op"] == "UPDATE":
                given = loan | {x: given[x] for x in columns if x in c["set_cols"]}
            alone = c | {"old_row": loan and text(loan), "new_row": given and text(given)}
            if c["op"] == "INSERT":
                _, _, loaned, due, _, reason, _ = judge_alone(alone, loan_insert_rules)
                given |= {"loan_date": loaned, "due_date": due}
            elif c["op"] == "UPDATE":
                _, _, returned, fine, _, reason, _ = judge_alone(alone, loan_update_rules)
                given |= {"return_date": returned, "fine": fine}
            else:
                reason = judge_alone(alone, loan_delete_rules)[3]
            if reason is None and c["op"] == "DELETE":
                del loans[key]
            elif reason is None:
                loans[key] = given
        after = loans.get(key) or {}
        out[c["seq"]] = (c["seq"], key, reason is None, reason, after.get("return_date"), after.get("fine"))
    return out, loans


def judge_alone(change: dict, rules) -> tuple:
    """What ``rules`` say of one change."""
    return rules([change])[change["seq"]]
