"""Bulk circulation operators: a day's counter requests applied as if one at a time in ``seq`` order.

A naive replay walks the requests in order on one machine. Here each operator is reduced to
what the order actually decides, so the work stays in joins, aggregations and distributed
numbering:

* ``borrow_books``: within one batch stock only falls, so a (member, book) pair is lent a copy
  exactly when its first request comes among the first ``stock`` eligible pairs of that book.
* ``return_and_promote``: the i-th return of a book serves the i-th member of the book's queue
  of pending reservations; closing and promoting then follow from per-pair first requests.
* ``close_loans``: the first valid request per open loan closes it.
* ``return_and_restock``: every known request returns and restocks, as written.
* ``record_payments``: n payments move the expiry by 12 months and then 12 (n - 1) more.
* ``issue_loans``: loan ids and books are claimed greedily in seq order; conflicts are resolved
  in rounds (each round settles every request whose earlier rivals are settled), which ends
  after one or two rounds unless requests chain through shared ids.
* ``limit_open_loans`` and ``reject_duplicate_reservation``: prefix counts per member or pair.

Ranking within a book uses ``ordering.ordered_index``, which splits a hot book (the lead titles
are lent everywhere) over many tasks. New ids are ``max(existing id) + seq``: unique, new to the
table, and the same on every run. Each operator returns a ``DeskResult`` with one outcome row
per request and the new tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import date_lit, fine_for_days, late_fine
from ..functions.schemas import BOOK_LOANS, BOOKS, MEMBERS, PAYMENTS, RESERVATIONS
from ..functions.sqltext import feed_changes, json_field, json_ok
from ..session import cut_lineage
from ..sources.changes import table_changes
from ..sources.tables import Library
from .ordering import ordered_index, running_sum

LOAN_PERIOD_DAYS = 14
ZERO = Decimal("0.00")


@dataclass
class DeskResult:
    """Outcome rows (one per request) and the tables as they are after the requests."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    #: Rounds that it took to settle requests that depend on each other, where that happens in rounds.
    rounds: int = 0


def _requests(lib: Library, kind: str) -> DataFrame:
    return lib.desk_requests.where(F.col("kind") == kind)


def _max_id(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("_max_id"))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _new_loans(rows: DataFrame, as_of) -> DataFrame:
    """Loan rows for (loan_id, book_id, member_id) lent on ``as_of``: due in 14 days, fine 0."""
    return _conform(
        rows.select(
            "loan_id",
            "book_id",
            "member_id",
            date_lit(as_of).alias("loan_date"),
            F.date_add(date_lit(as_of), LOAN_PERIOD_DAYS).alias("due_date"),
            F.lit(None).cast("date").alias("return_date"),
            F.lit(ZERO).alias("fine"),
        ),
        BOOK_LOANS,
    )


def _with_stock_delta(books: DataFrame, delta: DataFrame) -> DataFrame:
    """``books`` with ``stock + delta`` per book_id (``delta``: book_id, d); NULL stock stays NULL."""
    j = books.join(delta, "book_id", "left")
    return _conform(j.withColumn("stock", F.col("stock") + F.coalesce(F.col("d"), F.lit(0))), BOOKS)


def _known(df: DataFrame, lib: Library) -> DataFrame:
    """Adds ``known``: member_id and book_id are non-NULL and present in their tables."""
    m = lib.members.select(F.col("member_id").alias("_m")).distinct()
    b = lib.books.select(F.col("book_id").alias("_b")).distinct()
    j = df.join(m, df["member_id"] == m["_m"], "left").join(b, df["book_id"] == b["_b"], "left")
    return j.withColumn("known", F.col("_m").isNotNull() & F.col("_b").isNotNull()).drop("_m", "_b")


# ---------------------------------------------------------------------------------------------
# Borrow


def borrow_books(lib: Library, as_of) -> DeskResult:
    """Serve borrow requests: unknown, already_on_loan, loaned, already_pending or reserved."""
    req = _known(_requests(lib, "borrow").select("seq", "member_id", "book_id"), lib)
    open_pairs = (
        lib.book_loans.where(F.col("return_date").isNull())
        .select("member_id", "book_id")
        .distinct()
        .withColumn("_on_loan", F.lit(True))
    )
    pending_pairs = (
        lib.reservations.where(F.col("status") == "Pending")
        .select("member_id", "book_id")
        .distinct()
        .withColumn("_pending", F.lit(True))
    )
    known = req.where("known").join(open_pairs, ["member_id", "book_id"], "left")
    eligible = known.where(F.col("_on_loan").isNull())
    pairs = eligible.groupBy("book_id", "member_id").agg(F.min("seq").alias("first_seq"))
    ranked = ordered_index(pairs, [F.col("first_seq").asc()], keys=["book_id"], name="k")
    stock = lib.books.select("book_id", F.coalesce(F.col("stock"), F.lit(0)).alias("_stock"))
    ranked = ranked.join(stock, "book_id").withColumn("lent", F.col("k") <= F.col("_stock"))
    ranked = ranked.join(pending_pairs, ["member_id", "book_id"], "left")
    judged = known.join(ranked.select("book_id", "member_id", "first_seq", "lent", "_pending"), ["book_id", "member_id"], "left")
    first = F.col("seq") == F.col("first_seq")
    outcome = (
        F.when(F.col("_on_loan").isNotNull(), "already_on_loan")
        .when(F.col("lent") & first, "loaned")
        .when(F.col("lent"), "already_on_loan")
        .when(first & F.col("_pending").isNull(), "reserved")
        .otherwise("already_pending")
    )
    return _borrowed(lib, judged.withColumn("outcome", outcome), req, as_of)


def _borrowed(lib: Library, judged: DataFrame, req: DataFrame, as_of) -> DeskResult:
    """The result of borrow requests with their outcomes; requests of ``req`` that are not known are 'unknown'."""
    judged = judged.crossJoin(_max_id(lib.book_loans, "loan_id"))
    judged = judged.withColumn(
        "loan_id", F.when(F.col("outcome") == "loaned", F.col("_max_id") + F.col("seq"))
    ).drop("_max_id")
    judged = cut_lineage(judged.select("seq", "member_id", "book_id", "outcome", "loan_id"))
    unknown = req.where(~F.col("known")).select(
        "seq", "member_id", "book_id", F.lit("unknown").alias("outcome"), F.lit(None).cast("long").alias("loan_id")
    )
    outcomes = judged.unionByName(unknown)

    loaned = judged.where(F.col("outcome") == "loaned")
    loans = lib.book_loans.unionByName(_new_loans(loaned, as_of))
    books = _with_stock_delta(lib.books, loaned.groupBy("book_id").agg((-F.count(F.lit(1))).alias("d")))
    reserved = judged.where(F.col("outcome") == "reserved").crossJoin(_max_id(lib.reservations, "reservation_id"))
    new_res = _conform(
        reserved.select(
            (F.col("_max_id") + F.col("seq")).alias("reservation_id"), "book_id", "member_id",
            date_lit(as_of).alias("reservation_date"), F.lit("Pending").alias("status"),
        ),
        RESERVATIONS,
    )
    return DeskResult(
        outcomes.select("seq", "outcome", "loan_id"),
        {"book_loans": loans, "books": books, "reservations": lib.reservations.unionByName(new_res)},
    )


#: Requests are counted in slices of so many, in ``seq`` order, so that no task holds all requests of a popular book.
SLICE_REQUESTS = 100_000
_LIMIT = ["limit", "of_book", "of_member"]


def _limits(requests: DataFrame) -> DataFrame:
    """Three rows per request, one per limit on it: its book's ``copies``, its member's ``room``, one loan per ``pair``."""
    book, member, any_id = F.col("book_id").cast("long"), F.col("member_id").cast("long"), F.lit(0).cast("long")
    limits = [("copies", book, any_id, F.col("copies")), ("room", any_id, member, F.col("room")), ("pair", book, member, F.lit(1))]
    rows = [F.struct(F.lit(name).alias("limit"), b.alias("of_book"), m.alias("of_member"), n.cast("long").alias("capacity")) for name, b, m, n in limits]
    sliced = ordered_index(requests, [F.col("seq").asc()], name="nth").withColumn("slice", F.floor(F.col("nth") / SLICE_REQUESTS))
    return sliced.select("seq", "slice", "able", F.inline(F.array(*rows)))


def _count_down(limits: DataFrame, loaned: str, name: str) -> DataFrame:
    """Adds what is ``left`` of each limit when its request comes if exactly those marked ``loaned`` were lent, and
    ``name``: whether something is left of all limits of the request."""
    taken = F.sum(F.col(loaned).cast("long"))
    before = lambda *group, by: Window.partitionBy(*group).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    slices = limits.groupBy(*_LIMIT, "slice").agg(taken.alias("_slice"))
    slices = slices.withColumn("_earlier", F.sum("_slice").over(before(*_LIMIT, by="slice"))).where("_earlier > 0").drop("_slice")
    counted = limits.withColumn("_same", taken.over(before(*_LIMIT, "slice", by="seq"))).join(slices, [*_LIMIT, "slice"], "left")
    left = F.col("capacity") - F.coalesce("_same", F.lit(0)) - F.coalesce("_earlier", F.lit(0))
    counted = counted.withColumn("left", left).drop("_same", "_earlier")
    return counted.withColumn(name, F.min("left").over(Window.partitionBy("seq")) > 0)


def borrow_within_limit(lib: Library, as_of, max_open: int = 4) -> DeskResult:
    """Serve borrow requests while no member may hold more than ``max_open`` open loans.

    Outcomes are those of ``borrow_books`` and limit_reached: a copy is there, but the member may take no
    more, so it stays for later requests. One refusal can thus free a copy for someone else, whose loan
    then uses up room of their own, and so on. The requests are settled from both sides: if too many
    loans are assumed, the ones still possible are certain, and if only the certain ones are assumed, the
    ones still possible are all that can be. Each round settles at least the earliest open request, and only
    the open ones enter the next; ``rounds`` tells how many it took. Only counts per book and member are taken,
    in ``seq`` order.
    """
    req = _known(_requests(lib, "borrow").select("seq", "member_id", "book_id"), lib)
    open_loans = lib.book_loans.where(F.col("return_date").isNull())
    on_loan = open_loans.select("member_id", "book_id").distinct().withColumn("_on_loan", F.lit(True))
    held = open_loans.groupBy("member_id").agg(F.count(F.lit(1)).alias("_held"))
    known = req.where("known").join(on_loan, ["member_id", "book_id"], "left").join(held, "member_id", "left")
    known = known.join(lib.books.select("book_id", F.coalesce("stock", F.lit(0)).cast("long").alias("copies")), "book_id")
    known = known.withColumn("room", F.lit(max_open) - F.coalesce("_held", F.lit(0)))
    known = known.withColumn("able", F.col("_on_loan").isNull() & (F.col("copies") > 0) & (F.col("room") > 0))
    known = cut_lineage(known.select("seq", "member_id", "book_id", "copies", "room", "able", F.col("_on_loan").isNotNull().alias("on_loan")))

    limits = _limits(known)
    still_open, loaned = limits.where("able").drop("able"), []
    while not loaned or not still_open.isEmpty():
        certain = _count_down(still_open.withColumn("open", F.lit(True)), "open", "certain").drop("open", "left")
        settled = cut_lineage(_count_down(certain, "certain", "possible"))
        loaned.append(settled.where("certain and limit = 'pair'").select("seq"))
        still_open = settled.where("possible and not certain").select("seq", "slice", *_LIMIT, F.col("left").alias("capacity"))

    lent = reduce(DataFrame.unionByName, loaned).withColumn("loaned", F.lit(True))
    counted = _count_down(limits.join(lent, "seq", "left").withColumn("loaned", F.coalesce("loaned", F.lit(False))), "loaned", "fits")
    fits = lambda limit: F.bool_or(F.when(F.col("limit") == limit, F.col("left") > 0))
    judged = counted.groupBy("seq").agg(F.bool_or("loaned").alias("loaned"), fits("copies").alias("has_copy"), fits("pair").alias("is_first"))
    outcome = (
        F.when(F.col("on_loan") | ~F.col("is_first"), "already_on_loan")
        .when(F.col("loaned"), "loaned")
        .when(F.col("has_copy"), "limit_reached")
    )
    judged = known.join(judged, "seq").withColumn("outcome", outcome)
    judged = cut_lineage(judged.select("seq", "member_id", "book_id", "outcome"))
    pending = lib.reservations.where(F.col("status") == "Pending").select("member_id", "book_id").distinct()
    queued = judged.where(F.col("outcome").isNull()).groupBy("member_id", "book_id").agg(F.min("seq").alias("seq"))
    queued = queued.join(pending, ["member_id", "book_id"], "left_anti").select("seq", F.lit("reserved").alias("_queued"))
    judged = judged.join(queued, "seq", "left").withColumn("outcome", F.coalesce("outcome", "_queued", F.lit("already_pending")))
    result = _borrowed(lib, judged, req, as_of)
    result.rounds = len(loaned)
    return result


# ---------------------------------------------------------------------------------------------
# Return with promotion


def _return_fine(fine: Column, due: Column, as_of, rate) -> Column:
    """Fine of a loan closed on ``as_of``: kept when not yet due, else ``rate`` per day late."""
    d = date_lit(as_of)
    return F.when(due > d, fine).otherwise(fine_for_days(F.datediff(d, due), rate)).cast("decimal(7,2)")


def return_and_promote(lib: Library, as_of, rate: int = 5, corrected: bool = False) -> DeskResult:
    """Serve (member, book) returns: close the pair's open loans, promote the next reserver or restock.

    As written, every request promotes or restocks, even when its pair holds no open loan, and
    the promoted member's reservations of the book all become 'Completed'. ``corrected=True``
    serves only a pair's first return and only when the pair held an open loan before the batch
    (a promoted member returns in a later batch), and completes only pending reservations.
    A reservation with no member cannot be served: once it is first in the queue, copies go back
    on the shelf and nobody behind it is promoted.
    """
    req = _requests(lib, "return").select("seq", "member_id", "book_id")
    first_of_pair = req.groupBy("member_id", "book_id").agg(F.min("seq").alias("seq"))
    base_open = lib.book_loans.where(F.col("return_date").isNull())
    base_counts = base_open.groupBy("member_id", "book_id").agg(F.count(F.lit(1)).alias("n_base"))
    serving = req
    if corrected:
        effective = first_of_pair.join(base_counts, ["member_id", "book_id"], "left_semi")
        serving = req.join(effective.select("seq"), "seq", "left_semi")
    by_book = serving.where(F.col("book_id").isNotNull())
    nth = ordered_index(by_book, [F.col("seq").asc()], keys=["book_id"], name="i")
    place = F.struct(
        F.col("reservation_date").isNull().alias("n"), F.col("reservation_date").alias("d"), F.col("reservation_id").alias("r")
    )
    queue = lib.reservations.where(F.col("status") == "Pending").groupBy("book_id", "member_id").agg(F.min(place).alias("key"))
    blocked = queue.where(F.col("member_id").isNull()).select("book_id", F.col("key").alias("_stop"))
    queue = queue.where(F.col("member_id").isNotNull()).join(blocked, "book_id", "left")
    queue = queue.where(F.col("_stop").isNull() | (F.col("key") < F.col("_stop"))).drop("_stop")
    queue = ordered_index(
        queue, [F.col("key.n").asc(), F.col("key.d").asc(), F.col("key.r").asc()], keys=["book_id"], name="i"
    )
    promos = nth.join(
        queue.select("book_id", "i", F.col("member_id").alias("promoted_member_id")), ["book_id", "i"], "left"
    ).crossJoin(_max_id(lib.book_loans, "loan_id"))
    promos = promos.withColumn(
        "new_loan_id", F.when(F.col("promoted_member_id").isNotNull(), F.col("_max_id") + F.col("seq"))
    ).drop("_max_id", "i")
    promos = cut_lineage(promos)

    # Closing: the first request of a pair closes the pair's open loans from before the batch;
    # a promoted member's new loan is closed by that pair's first request after the promotion.
    given = promos.where(F.col("new_loan_id").isNotNull()).select(
        F.col("promoted_member_id").alias("member_id"), "book_id", F.col("seq").alias("promo_seq"), "new_loan_id"
    )
    later = req.alias("r").join(given.alias("g"), ["member_id", "book_id"]).where(F.col("r.seq") > F.col("g.promo_seq"))
    if corrected:
        later = later.where(F.lit(False))
    closes_new = later.groupBy("new_loan_id").agg(F.min("seq").alias("seq"))
    per_req_new = closes_new.groupBy("seq").agg(F.count(F.lit(1)).alias("n_new"))
    closed = (
        req.join(first_of_pair.withColumn("_first", F.lit(True)), ["member_id", "book_id", "seq"], "left")
        .join(base_counts, ["member_id", "book_id"], "left")
        .join(per_req_new, "seq", "left")
    )
    n_closed = F.when(F.col("_first"), F.coalesce(F.col("n_base"), F.lit(0))).otherwise(0) + F.coalesce(
        F.col("n_new"), F.lit(0)
    )
    outcomes = closed.select("seq", n_closed.cast("long").alias("closed_loans")).join(
        promos.select("seq", "promoted_member_id", "new_loan_id"), "seq", "left"
    )

    returned_pairs = first_of_pair.select("member_id", "book_id").withColumn("_ret", F.lit(True))
    loans = lib.book_loans.join(returned_pairs, ["member_id", "book_id"], "left")
    closing = F.col("_ret").isNotNull() & F.col("return_date").isNull()
    loans = _conform(
        loans.withColumn("fine", F.when(closing, _return_fine(F.col("fine"), F.col("due_date"), as_of, rate)).otherwise(F.col("fine")))
        .withColumn("return_date", F.when(closing, date_lit(as_of)).otherwise(F.col("return_date"))),
        BOOK_LOANS,
    )
    new = _new_loans(
        promos.where(F.col("new_loan_id").isNotNull()).select(
            F.col("new_loan_id").alias("loan_id"), "book_id", F.col("promoted_member_id").alias("member_id")
        ),
        as_of,
    ).join(closes_new.select(F.col("new_loan_id").alias("loan_id"), F.lit(True).alias("_closed")), "loan_id", "left")
    new = _conform(new.withColumn("return_date", F.when(F.col("_closed"), date_lit(as_of))), BOOK_LOANS)

    completed = given.select("member_id", "book_id").distinct().withColumn("_done", F.lit(True))
    res = lib.reservations.join(completed, ["member_id", "book_id"], "left")
    done = F.col("_done") & (F.col("status") == "Pending") if corrected else F.col("_done")
    res = _conform(res.withColumn("status", F.when(done, F.lit("Completed")).otherwise(F.col("status"))), RESERVATIONS)
    restock = promos.where(F.col("promoted_member_id").isNull()).groupBy("book_id").agg(F.count(F.lit(1)).alias("d"))
    return DeskResult(
        outcomes.select("seq", "closed_loans", "promoted_member_id", "new_loan_id"),
        {"book_loans": loans.unionByName(new), "reservations": res, "books": _with_stock_delta(lib.books, restock)},
    )


# ---------------------------------------------------------------------------------------------
# Close and restock by loan id


def close_loans(lib: Library, rate: int = 5) -> DeskResult:
    """Record returns by loan id; the first valid request per open loan closes it."""
    req = _requests(lib, "close").select("seq", "loan_id", "return_date")
    open_loans = lib.book_loans.where(F.col("return_date").isNull()).select(
        "loan_id", F.col("due_date").alias("_due")
    )
    valid = req.where(F.col("loan_id").isNotNull() & F.col("return_date").isNotNull()).join(open_loans, "loan_id")
    winners = valid.groupBy("loan_id").agg(F.min("seq").alias("seq"))
    closing = valid.join(winners, ["loan_id", "seq"]).select(
        "seq", "loan_id", F.col("return_date").alias("_ret"),
        late_fine(F.col("return_date"), F.col("_due"), rate).cast("decimal(7,2)").alias("_fine"),
    )
    outcomes = req.join(closing.drop("loan_id"), "seq", "left").select(
        "seq", "loan_id",
        F.when(F.col("_fine").isNotNull(), "closed").otherwise("unchanged").alias("outcome"),
        F.col("_fine").alias("fine"),
    )
    loans = lib.book_loans.join(closing.drop("seq"), "loan_id", "left")
    loans = _conform(
        loans.withColumn("fine", F.coalesce(F.col("_fine"), F.col("fine"))).withColumn(
            "return_date", F.coalesce(F.col("_ret"), F.col("return_date"))
        ),
        BOOK_LOANS,
    )
    return DeskResult(outcomes, {"book_loans": loans})


def return_and_restock(lib: Library, as_of, rate: int = 10, corrected: bool = False) -> DeskResult:
    """Return loans by id on ``as_of`` and restock their book.

    As written, every request for a known loan returns it and adds a copy, so a loan returned
    twice adds stock twice. ``corrected=True`` serves only the first request for a loan that was
    open before the batch; the others are 'already_returned' and change nothing.
    """
    req = _requests(lib, "restock").select("seq", "loan_id")
    loans = lib.book_loans.select(
        "loan_id", "book_id", "due_date", F.lit(True).alias("_hit"), F.col("return_date").isNull().alias("_open")
    )
    d = date_lit(as_of)
    fine = F.when(d > F.col("due_date"), fine_for_days(F.datediff(d, F.col("due_date")), rate)).otherwise(
        F.lit(ZERO)
    ).cast("decimal(7,2)")
    judged = req.join(loans, "loan_id", "left").withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    if corrected:
        first = judged.where(F.col("_hit") & F.col("_open")).groupBy("loan_id").agg(F.min("seq").alias("seq"))
        judged = judged.join(first.select("seq", F.lit(True).alias("_served")), "seq", "left")
        served = F.coalesce(F.col("_served"), F.lit(False))
    else:
        served = F.col("_hit")
    judged = judged.withColumn("_served", served)
    outcomes = judged.select(
        "seq", "loan_id",
        F.when(F.col("_served"), "returned").when(F.col("_hit"), "already_returned").otherwise("unknown")
        .alias("outcome"),
        F.when(F.col("_served"), fine).alias("fine"),
    )
    returned = judged.where(F.col("_served"))
    touched = returned.select("loan_id").distinct().withColumn("_ret", F.lit(True))
    new_loans = lib.book_loans.join(touched, "loan_id", "left")
    new_loans = _conform(
        new_loans.withColumn("fine", F.when(F.col("_ret"), fine).otherwise(F.col("fine"))).withColumn(
            "return_date", F.when(F.col("_ret"), d).otherwise(F.col("return_date"))
        ),
        BOOK_LOANS,
    )
    delta = returned.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(F.count(F.lit(1)).alias("d"))
    return DeskResult(outcomes, {"book_loans": new_loans, "books": _with_stock_delta(lib.books, delta)})


# ---------------------------------------------------------------------------------------------
# Payments


def record_payments(lib: Library, as_of) -> DeskResult:
    """Append accepted payments as Online payments on ``as_of`` and extend each payer's expiry."""
    req = _requests(lib, "pay").select("seq", "member_id", "amount")
    members = lib.members.select("member_id", "expiry_date")
    judged = req.join(members.select("member_id", F.lit(True).alias("_ok")), "member_id", "left")
    accepted = judged.where(F.col("_ok"))
    rejected = judged.where(F.col("_ok").isNull()).select("seq", "member_id", "amount", F.lit("unknown_member").alias("reason"))
    per_member = accepted.groupBy("member_id").agg(F.count(F.lit(1)).alias("payments"))
    d = date_lit(as_of)
    start = F.greatest(F.coalesce(F.col("expiry_date"), d), d)
    moved = F.add_months(F.add_months(start, 12), (F.col("payments") - 1) * 12)
    summary = per_member.join(members, "member_id").select("member_id", "payments", moved.alias("new_expiry_date"))
    new_pay = accepted.crossJoin(_max_id(lib.payments, "payment_id")).select(
        (F.col("_max_id") + F.col("seq")).alias("payment_id"), "member_id", "amount",
        d.alias("payment_date"), F.lit("Online").alias("payment_type"),
    )
    new_members = lib.members.join(summary.select("member_id", "new_expiry_date"), "member_id", "left")
    new_members = _conform(
        new_members.withColumn("expiry_date", F.coalesce(F.col("new_expiry_date"), F.col("expiry_date"))), MEMBERS
    )
    return DeskResult(
        summary,
        {
            "payments": lib.payments.unionByName(_conform(new_pay, PAYMENTS)),
            "members": new_members,
            "rejected_payments": rejected,
        },
    )


# ---------------------------------------------------------------------------------------------
# Issue by loan id


def issue_loans(lib: Library, as_of) -> DeskResult:
    """Insert requested loans for books with no open loan; outcomes rejected_key,
    rejected_unknown, book_on_loan or issued.

    Requests that pass the fixed checks compete for their loan id and their book; the earliest
    unsettled request of both is issued, and later rivals of an issued request are rejected.
    Each round settles at least the earliest open request, so the rounds come to an end.
    """
    req = _known(_requests(lib, "issue").select("seq", "loan_id", "book_id", "member_id", "due_date"), lib)
    taken = lib.book_loans.select("loan_id").distinct().withColumn("_taken", F.lit(True))
    busy = lib.book_loans.where(F.col("return_date").isNull()).select("book_id").distinct().withColumn("_busy", F.lit(True))
    req = req.join(taken, "loan_id", "left").join(busy, "book_id", "left")
    key_ok = F.col("loan_id").isNotNull() & F.col("_taken").isNull()
    cand = req.where(key_ok & F.col("known") & F.col("_busy").isNull()).select("seq", "loan_id", "book_id")
    state = cut_lineage(cand.withColumn("st", F.lit("U")))
    while True:
        active = state.where(F.col("st").isin("U", "I"))
        mk = active.groupBy("loan_id").agg(F.min("seq").alias("_mk"))
        mb = active.groupBy("book_id").agg(F.min("seq").alias("_mb"))
        s = state.join(mk, "loan_id", "left").join(mb, "book_id", "left")
        s = s.withColumn(
            "st", F.when((F.col("st") == "U") & (F.col("seq") == F.col("_mk")) & (F.col("seq") == F.col("_mb")), "I").otherwise(F.col("st"))
        ).drop("_mk", "_mb")
        issued = s.where(F.col("st") == "I")
        fk = issued.groupBy("loan_id").agg(F.min("seq").alias("_fk"))
        fb = issued.groupBy("book_id").agg(F.min("seq").alias("_fb"))
        s = s.join(fk, "loan_id", "left").join(fb, "book_id", "left")
        s = s.withColumn(
            "st",
            F.when((F.col("st") == "U") & (F.col("seq") > F.col("_fk")), "K")
            .when((F.col("st") == "U") & (F.col("seq") > F.col("_fb")), "B")
            .otherwise(F.col("st")),
        ).drop("_fk", "_fb")
        state = cut_lineage(s)
        if state.where(F.col("st") == "U").limit(1).count() == 0:
            break
    issued = state.where(F.col("st") == "I").select("seq", "loan_id", "book_id")
    first_key = issued.groupBy("loan_id").agg(F.min("seq").alias("_key_seq"))
    first_book = issued.groupBy("book_id").agg(F.min("seq").alias("_book_seq"))
    j = (
        req.join(first_key, "loan_id", "left")
        .join(first_book, "book_id", "left")
        .join(issued.select("seq", F.lit(True).alias("_issued")), "seq", "left")
    )
    outcome = (
        F.when(~key_ok | F.coalesce(F.col("seq") > F.col("_key_seq"), F.lit(False)), "rejected_key")
        .when(~F.col("known"), "rejected_unknown")
        .when(F.col("_busy").isNotNull() | F.coalesce(F.col("seq") > F.col("_book_seq"), F.lit(False)), "book_on_loan")
        .when(F.col("_issued"), "issued")
        .otherwise("book_on_loan")
    )
    judged = j.withColumn("outcome", outcome)
    new = _conform(
        judged.where(F.col("outcome") == "issued").select(
            "loan_id", "book_id", "member_id", date_lit(as_of).alias("loan_date"), "due_date",
            F.lit(None).cast("date").alias("return_date"), F.lit(None).cast("decimal(7,2)").alias("fine"),
        ),
        BOOK_LOANS,
    )
    return DeskResult(judged.select("seq", "outcome"), {"book_loans": lib.book_loans.unionByName(new)})


# ---------------------------------------------------------------------------------------------
# Feed-driven admission checks


def limit_open_loans(lib: Library, max_open: int = 4) -> DataFrame:
    """Admit loan inserts (seq order) while the member holds fewer than ``max_open`` open loans.

    With b open loans before the feed and c earlier open inserts of the same member, the count an
    insert is tested against is ``max(b, min(b + c, max_open))``: inserts are admitted until the
    limit is reached and none after. ``c`` is a distributed prefix count per member.
    """
    ch = table_changes(lib, "book_loans").where(F.col("op") == "INSERT")
    ins = ch.select(
        "seq", F.col("new.member_id").alias("member_id"),
        F.when(F.col("new_ok") & F.col("new.return_date").isNull(), 1).otherwise(0).alias("_open"),
    )
    known = ins.where(F.col("member_id").isNotNull())
    prefix = running_sum(known, "_open", [F.col("seq").asc()], keys=["member_id"], name="_upto")
    base = lib.book_loans.where(F.col("return_date").isNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("_b"))
    j = prefix.join(base, "member_id", "left")
    b = F.coalesce(F.col("_b"), F.lit(0))
    c = F.col("_upto") - F.col("_open")
    open_before = F.greatest(b, F.least(b + c, F.lit(max_open))).cast("long")
    judged = j.select("seq", "member_id", (open_before < max_open).alias("accepted"), open_before.alias("open_before"))
    nulls = ins.where(F.col("member_id").isNull()).select(
        "seq", "member_id", F.lit(True).alias("accepted"), F.lit(None).cast("long").alias("open_before")
    )
    return judged.unionByName(nulls)


def reject_duplicate_reservation(lib: Library) -> DataFrame:
    """Reject a reservation insert when its pair already has a pending reservation.

    A pair with a pending reservation before the feed rejects every insert; otherwise inserts are
    accepted up to and including the pair's first insert with status exactly 'Pending'.
    """
    ch = table_changes(lib, "reservations").where(F.col("op") == "INSERT")
    ins = ch.select(
        "seq", F.col("row_key").alias("reservation_id"), F.col("new.member_id").alias("member_id"),
        F.col("new.book_id").alias("book_id"), (F.col("new.status") == "Pending").alias("_pending"),
    )
    base = (
        lib.reservations.where(F.col("status") == "Pending")
        .select("member_id", "book_id")
        .distinct()
        .withColumn("_base", F.lit(True))
    )
    first_pending = ins.where(F.col("_pending")).groupBy("member_id", "book_id").agg(F.min("seq").alias("_first"))
    j = ins.join(base, ["member_id", "book_id"], "left").join(first_pending, ["member_id", "book_id"], "left")
    keyed = F.col("member_id").isNotNull() & F.col("book_id").isNotNull()
    accepted = ~keyed | (F.col("_base").isNull() & F.coalesce(F.col("seq") <= F.col("_first"), F.lit(True)))
    return j.select("seq", "reservation_id", "member_id", "book_id", accepted.alias("accepted"))


# DuckDB statements of the same outcomes at as_of 2025-10-01, over views named after the tables.

CLOSE_LOANS_SQL = """
WITH q AS (SELECT seq, loan_id, return_date FROM desk_requests WHERE kind = 'close'),
v AS (SELECT q.seq, q.loan_id, q.return_date, l.due_date FROM q JOIN book_loans l ON l.loan_id = q.loan_id
      WHERE l.return_date IS NULL AND q.return_date IS NOT NULL),
w AS (SELECT DISTINCT ON (loan_id) * FROM v ORDER BY loan_id, seq)
SELECT q.seq, q.loan_id, CASE WHEN w.seq IS NOT NULL THEN 'closed' ELSE 'unchanged' END AS outcome,
       CAST(CASE WHEN w.seq IS NULL THEN NULL WHEN w.return_date > w.due_date THEN 5 * (w.return_date - w.due_date)
                 ELSE 0 END AS DECIMAL(7,2)) AS fine
FROM q LEFT JOIN w ON w.seq = q.seq
"""

RETURN_AND_RESTOCK_SQL = """
SELECT q.seq, q.loan_id, CASE WHEN l.loan_id IS NOT NULL THEN 'returned' ELSE 'unknown' END AS outcome,
       CAST(CASE WHEN l.loan_id IS NULL THEN NULL WHEN DATE '2025-10-01' > l.due_date
                 THEN 10 * (DATE '2025-10-01' - l.due_date) ELSE 0 END AS DECIMAL(7,2)) AS fine
FROM (SELECT seq, loan_id FROM desk_requests WHERE kind = 'restock') q LEFT JOIN book_loans l ON l.loan_id = q.loan_id
"""

RECORD_PAYMENTS_SQL = """
WITH p AS (SELECT d.member_id, count(*) AS payments FROM desk_requests d JOIN members m ON m.member_id = d.member_id
           WHERE d.kind = 'pay' GROUP BY d.member_id)
SELECT p.member_id, p.payments,
       CAST(CAST(greatest(coalesce(m.expiry_date, DATE '2025-10-01'), DATE '2025-10-01') + INTERVAL 12 MONTH AS DATE)
            + to_months(CAST(12 * (p.payments - 1) AS INTEGER)) AS DATE) AS new_expiry_date
FROM p JOIN members m ON m.member_id = p.member_id
"""

REJECT_DUPLICATE_RESERVATION_SQL = f"""
WITH i AS (SELECT seq, row_key AS reservation_id, {json_field('new_row', 'member_id', 'BIGINT')} AS member_id,
                  {json_field('new_row', 'book_id', 'BIGINT')} AS book_id, {json_field('new_row', 'status', 'VARCHAR')} AS status
           FROM {feed_changes('reservations', 'INSERT')} c),
b AS (SELECT DISTINCT member_id, book_id FROM reservations WHERE status = 'Pending'),
f AS (SELECT member_id, book_id, min(seq) AS first FROM i WHERE status = 'Pending' GROUP BY 1, 2)
SELECT i.seq, i.reservation_id, i.member_id, i.book_id,
       (i.member_id IS NULL OR i.book_id IS NULL
        OR (NOT EXISTS (SELECT 1 FROM b WHERE b.member_id = i.member_id AND b.book_id = i.book_id)
            AND (f.first IS NULL OR i.seq <= f.first))) AS accepted
FROM i LEFT JOIN f ON f.member_id = i.member_id AND f.book_id = i.book_id
"""

LIMIT_OPEN_LOANS_SQL = f"""
WITH i AS (SELECT seq, {json_field('new_row', 'member_id', 'BIGINT')} AS member_id,
                  CASE WHEN {json_ok('new_row')} AND {json_field('new_row', 'return_date', 'DATE')} IS NULL THEN 1 ELSE 0 END AS o
           FROM {feed_changes('book_loans', 'INSERT')} c),
b AS (SELECT member_id, count(*) AS n FROM book_loans WHERE return_date IS NULL GROUP BY member_id),
k AS (SELECT i.*, coalesce(b.n, 0) AS base,
             coalesce(sum(o) OVER (PARTITION BY i.member_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS earlier
      FROM i LEFT JOIN b ON b.member_id = i.member_id)
SELECT seq, member_id,
       CASE WHEN member_id IS NULL THEN true ELSE greatest(base, least(base + earlier, 4)) < 4 END AS accepted,
       CAST(CASE WHEN member_id IS NOT NULL THEN greatest(base, least(base + earlier, 4)) END AS BIGINT) AS open_before
FROM k
"""

RETURN_AND_RESTOCK_CORRECTED_SQL = """
WITH q AS (SELECT seq, loan_id FROM desk_requests WHERE kind = 'restock'),
w AS (SELECT q.loan_id, min(q.seq) AS seq FROM q JOIN book_loans l ON l.loan_id = q.loan_id
      WHERE l.return_date IS NULL GROUP BY q.loan_id)
SELECT q.seq, q.loan_id,
       CASE WHEN w.seq IS NOT NULL THEN 'returned' WHEN l.loan_id IS NOT NULL THEN 'already_returned' ELSE 'unknown' END
         AS outcome,
       CAST(CASE WHEN w.seq IS NULL THEN NULL WHEN DATE '2025-10-01' > l.due_date
                 THEN 10 * (DATE '2025-10-01' - l.due_date) ELSE 0 END AS DECIMAL(7,2)) AS fine
FROM q LEFT JOIN book_loans l ON l.loan_id = q.loan_id LEFT JOIN w ON w.seq = q.seq
"""

BORROW_BOOKS_SQL = """
WITH q AS (SELECT d.seq, d.member_id, d.book_id,
                  (m.member_id IS NOT NULL AND b.book_id IS NOT NULL) AS known, coalesce(b.stock, 0) AS stock
           FROM desk_requests d LEFT JOIN members m ON m.member_id = d.member_id
           LEFT JOIN books b ON b.book_id = d.book_id WHERE d.kind = 'borrow'),
o AS (SELECT DISTINCT member_id, book_id FROM book_loans WHERE return_date IS NULL),
p AS (SELECT DISTINCT member_id, book_id FROM reservations WHERE status = 'Pending'),
e AS (SELECT q.*, o.member_id IS NOT NULL AS on_loan FROM q LEFT JOIN o ON o.member_id = q.member_id AND o.book_id = q.book_id
      WHERE q.known),
f AS (SELECT book_id, member_id, min(seq) AS first_seq, any_value(stock) AS stock FROM e WHERE NOT on_loan GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY first_seq) <= stock AS lent FROM f),
j AS (SELECT e.seq, e.on_loan, r.lent, e.seq = r.first_seq AS first, p.member_id IS NOT NULL AS pending
      FROM e LEFT JOIN r ON r.book_id = e.book_id AND r.member_id = e.member_id
      LEFT JOIN p ON p.member_id = e.member_id AND p.book_id = e.book_id),
x AS (SELECT seq, CASE WHEN on_loan THEN 'already_on_loan' WHEN lent AND first THEN 'loaned' WHEN lent THEN 'already_on_loan'
                       WHEN first AND NOT pending THEN 'reserved' ELSE 'already_pending' END AS outcome FROM j
      UNION ALL SELECT seq, 'unknown' FROM q WHERE NOT known)
SELECT seq, outcome,
       CASE WHEN outcome = 'loaned' THEN (SELECT coalesce(max(loan_id), 0) FROM book_loans) + seq END AS loan_id
FROM x
"""


def _return_and_promote_sql(corrected: bool) -> str:
    served = (
        "SELECT q.* FROM q JOIN first f ON f.seq = q.seq JOIN base b ON b.member_id = q.member_id AND b.book_id = q.book_id"
        if corrected else "SELECT * FROM q"
    )
    closer = "SELECT NULL::BIGINT AS seq, 0 AS n WHERE false" if corrected else """
        SELECT seq, count(*) AS n FROM (
          SELECT g.promo_seq, min(q.seq) AS seq FROM given g
          JOIN q ON q.member_id = g.member_id AND q.book_id = g.book_id AND q.seq > g.promo_seq GROUP BY g.promo_seq) c
        GROUP BY seq"""
    return f"""
WITH q AS (SELECT seq, member_id, book_id FROM desk_requests WHERE kind = 'return'),
first AS (SELECT member_id, book_id, min(seq) AS seq FROM q GROUP BY 1, 2),
base AS (SELECT member_id, book_id, count(*) AS n FROM book_loans WHERE return_date IS NULL GROUP BY 1, 2),
s AS ({served}),
nth AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS i FROM s WHERE book_id IS NOT NULL),
pr AS (SELECT book_id, member_id, reservation_date AS d, reservation_id AS r,
              row_number() OVER (PARTITION BY book_id, member_id ORDER BY reservation_date NULLS LAST, reservation_id) AS rn
       FROM reservations WHERE status = 'Pending'),
line AS (SELECT book_id, member_id, row_number() OVER (PARTITION BY book_id ORDER BY d NULLS LAST, r) AS i FROM pr WHERE rn = 1),
qu AS (SELECT * FROM line a WHERE NOT EXISTS (
         SELECT 1 FROM line z WHERE z.book_id = a.book_id AND z.member_id IS NULL AND z.i <= a.i)),
pro AS (SELECT nth.seq, nth.book_id, qu.member_id AS promoted FROM nth LEFT JOIN qu ON qu.book_id = nth.book_id AND qu.i = nth.i),
given AS (SELECT promoted AS member_id, book_id, seq AS promo_seq FROM pro WHERE promoted IS NOT NULL),
newc AS ({closer})
SELECT q.seq,
       CAST(CASE WHEN f.seq IS NOT NULL {"AND s.seq IS NOT NULL" if corrected else ""} THEN coalesce(b.n, 0) ELSE 0 END
            + coalesce(nc.n, 0) AS BIGINT) AS closed_loans,
       pro.promoted AS promoted_member_id,
       CASE WHEN pro.promoted IS NOT NULL THEN (SELECT coalesce(max(loan_id), 0) FROM book_loans) + q.seq END AS new_loan_id
FROM q LEFT JOIN first f ON f.seq = q.seq
LEFT JOIN base b ON b.member_id = q.member_id AND b.book_id = q.book_id
LEFT JOIN s ON s.seq = q.seq
LEFT JOIN newc nc ON nc.seq = q.seq LEFT JOIN pro ON pro.seq = q.seq
"""


RETURN_AND_PROMOTE_SQL = _return_and_promote_sql(False)
RETURN_AND_PROMOTE_CORRECTED_SQL = _return_and_promote_sql(True)

_ISSUE_OUTCOME = """CASE WHEN q.loan_id IS NULL OR k.taken OR list_contains(w.keys, q.loan_id) THEN 'rejected_key'
            WHEN NOT k.ok THEN 'rejected_unknown'
            WHEN k.busy OR list_contains(w.books, q.book_id) THEN 'book_on_loan' ELSE 'issued' END"""

#: The issue requests walked one at a time in seq order (a recursive statement carrying the
#: loan ids and books claimed so far): a statement of the answer, not a plan for large batches.
ISSUE_LOANS_SQL = f"""
WITH RECURSIVE
q AS (SELECT row_number() OVER (ORDER BY seq) AS n, seq, loan_id, book_id, member_id FROM desk_requests WHERE kind = 'issue'),
k AS (SELECT q.n,
             (q.book_id IS NOT NULL AND q.member_id IS NOT NULL
              AND EXISTS (SELECT 1 FROM books b WHERE b.book_id = q.book_id)
              AND EXISTS (SELECT 1 FROM members m WHERE m.member_id = q.member_id)) AS ok,
             EXISTS (SELECT 1 FROM book_loans l WHERE l.loan_id = q.loan_id) AS taken,
             EXISTS (SELECT 1 FROM book_loans l WHERE l.book_id = q.book_id AND l.return_date IS NULL) AS busy
      FROM q),
walk(n, seq, outcome, keys, books) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::BIGINT[], []::BIGINT[]
  UNION ALL
  SELECT q.n, q.seq, {_ISSUE_OUTCOME},
         CASE WHEN {_ISSUE_OUTCOME} = 'issued' THEN list_append(w.keys, q.loan_id) ELSE w.keys END,
         CASE WHEN {_ISSUE_OUTCOME} = 'issued' THEN list_append(w.books, q.book_id) ELSE w.books END
  FROM walk w JOIN q ON q.n = w.n + 1 JOIN k ON k.n = q.n
)
SELECT seq, outcome FROM walk WHERE n > 0
"""
