"""A whole counter day: borrows, returns, issues, closes, restocks and payments in ``seq`` order.

What a request meets depends on the earlier requests for the same book: whether a copy is on the
shelf, who waits for it, which loans are open. It does not depend on other books, unless a loan id
that is new today is asked for on several of them. So requests are dealt to shelves: a book, or books
joined by such an id. With each shelf go only the rows of the tables that its requests can meet: the loans
of the pairs and ids named, and as many waiting members as copies come back.

Each shelf is served in order by a small state machine, with many shelves at work side by side. A shelf
with very many requests is served in slices of ``SLICE_REQUESTS``, each one starting from the tables that
the slice before it left, so no task ever holds more than a slice.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import date_lit
from ..functions.schemas import BOOK_LOANS, BOOKS, RESERVATIONS
from ..session import cut_lineage
from ..sources.tables import Library
from .desk import LOAN_PERIOD_DAYS, DeskResult, record_payments
from .ordering import ordered_index

#: Requests for one shelf that are served before their effects go back to the tables.
SLICE_REQUESTS = 1_000_000
#: Fines per day late, by the kind of request that brings the loan back.
RATES = {"return": 5, "close": 5, "restock": 10}

SHELF_KINDS = ("borrow", "return", "issue", "close", "restock")

#: Columns of a request, or of a row of a table that the requests of a shelf can meet.
_ENTRY = {
    "shelf": "string", "seq": "long", "what": "string", "book_id": "long", "member_id": "long", "loan_id": "long",
    "due_date": "date", "day": "date", "fine": "decimal(7,2)", "number": "long", "flag": "boolean",
}
#: An outcome, or the new state of a row of a table.
_EVENT = (
    "what string, seq long, kind string, outcome string, book_id long, member_id long, loan_id long, due_date date, "
    "return_date date, fine decimal(7,2), number long"
)
_EVENT_ARROW = pa.schema([
    ("what", pa.string()), ("seq", pa.int64()), ("kind", pa.string()), ("outcome", pa.string()), ("book_id", pa.int64()),
    ("member_id", pa.int64()), ("loan_id", pa.int64()), ("due_date", pa.date32()), ("return_date", pa.date32()),
    ("fine", pa.decimal128(7, 2)), ("number", pa.int64()),
])


class _Shelf:
    """Stock, open loans and waiting members of one shelf, changed by one request at a time."""

    def __init__(self, as_of: dt.date, top_loan: int, top_reservation: int):
        self.as_of, self.top_loan, self.top_reservation = as_of, top_loan, top_reservation
        self.stock: dict[int, int | None] = {}
        self.out: dict[int, int] = defaultdict(int)  # open loans per book
        self.loans: dict[int, dict] = {}
        self.held: dict[tuple, set[int]] = defaultdict(set)  # open loans per member and book
        self.queues: dict[int, list] = defaultdict(list)
        self.waiting: set[tuple] = set()
        self.events: list[dict] = []

    def take_in(self, row: dict) -> None:
        """A row of the tables as they are before the requests."""
        book, member = row["book_id"], row["member_id"]
        if row["what"] == "copies":
            self.stock[book], self.out[book] = row["number"], row["loan_id"]
        elif row["what"] == "loan":
            loan = {k: row[k] for k in ("loan_id", "book_id", "member_id", "due_date", "fine")} | {"return_date": row["day"]}
            self.loans[row["loan_id"]] = loan
            if row["day"] is None:
                self.held[member, book].add(row["loan_id"])
        else:
            self._queue(book, member, row["day"], row["number"])

    def _queue(self, book: int, member: int | None, day: dt.date | None, number: int) -> None:
        heapq.heappush(self.queues[book], (day is None, day or self.as_of, number, member))
        self.waiting.add((member, book))

    def _lend(self, loan_id: int, book: int, member: int, due: dt.date | None, fine: Decimal | None) -> int:
        self.loans[loan_id] = {"loan_id": loan_id, "book_id": book, "member_id": member, "due_date": due, "return_date": None, "fine": fine, "new": True}
        self.held[member, book].add(loan_id)
        self.out[book] += 1
        return loan_id

    def _bring_back(self, loan: dict, day: dt.date, kind: str) -> None:
        if loan["return_date"] is None:
            self.held[loan["member_id"], loan["book_id"]].discard(loan["loan_id"])
            self.out[loan["book_id"]] -= 1
        due = loan["due_date"]
        late = max((day - due).days, 0) if due else 0
        if kind == "return" and due is None:
            loan["fine"] = None
        elif kind != "return" or due <= day:  # a loan returned before it is due keeps its fine
            loan["fine"] = Decimal(RATES[kind] * late)
        loan["return_date"], loan["changed"] = day, True

    def _restock(self, book: int | None) -> None:
        if self.stock.get(book) is not None:
            self.stock[book] += 1

    def serve(self, row: dict) -> None:
        """One request; its outcome is noted."""
        outcome, loan_id = getattr(self, f"_{row['what']}")(row)
        self.events.append({"what": "outcome", "seq": row["seq"], "kind": row["what"].removeprefix("desk_"), "outcome": outcome, "loan_id": loan_id})

    def _desk_borrow(self, row: dict) -> tuple[str, int | None]:
        book, member = row["book_id"], row["member_id"]
        if not row["flag"]:
            return "unknown", None
        if self.held[member, book]:
            return "already_on_loan", None
        if (self.stock.get(book) or 0) > 0:
            self.stock[book] -= 1
            due = self.as_of + dt.timedelta(days=LOAN_PERIOD_DAYS)
            return "loaned", self._lend(self.top_loan + row["seq"], book, member, due, Decimal(0))
        if (member, book) in self.waiting:
            return "already_pending", None
        number = self.top_reservation + row["seq"]
        self._queue(book, member, self.as_of, number)
        self.events.append({"what": "reserved", "seq": row["seq"], "book_id": book, "member_id": member, "number": number})
        return "reserved", None

    def _desk_return(self, row: dict) -> tuple[str, int | None]:
        book, member = row["book_id"], row["member_id"]
        if book is None:
            return "unknown", None
        if member is not None:
            for loan_id in list(self.held[member, book]):
                self._bring_back(self.loans[loan_id], self.as_of, "return")
        queue = self.queues[book]
        if queue and queue[0][3] is not None:
            promoted = heapq.heappop(queue)[3]
            self.waiting.discard((promoted, book))
            due = self.as_of + dt.timedelta(days=LOAN_PERIOD_DAYS)
            self.events.append({"what": "completed", "seq": row["seq"], "book_id": book, "member_id": promoted})
            return "promoted", self._lend(self.top_loan + row["seq"], book, promoted, due, Decimal(0))
        self._restock(book)
        return "restocked", None

    def _desk_issue(self, row: dict) -> tuple[str, int | None]:
        loan_id = row["loan_id"]
        if loan_id is None or row["number"] or loan_id in self.loans:
            return "rejected_key", None
        if not row["flag"]:
            return "rejected_unknown", None
        if self.out[row["book_id"]] > 0:
            return "book_on_loan", None
        return "issued", self._lend(loan_id, row["book_id"], row["member_id"], row["due_date"], None)

    def _desk_close(self, row: dict) -> tuple[str, int | None]:
        loan = self.loans.get(row["loan_id"])
        if loan is None or row["day"] is None or loan["return_date"] is not None:
            return "unchanged", row["loan_id"]
        self._bring_back(loan, row["day"], "close")
        return "closed", row["loan_id"]

    def _desk_restock(self, row: dict) -> tuple[str, int | None]:
        loan = self.loans.get(row["loan_id"])
        if loan is None:
            return "unknown", row["loan_id"]
        self._bring_back(loan, self.as_of, "restock")
        self._restock(loan["book_id"])
        return "returned", row["loan_id"]

    def results(self) -> Iterator[dict]:
        """All outcomes, then the rows that changed."""
        yield from self.events
        for loan in self.loans.values():
            if loan.get("new") or loan.get("changed"):
                what = "new_loan" if loan.get("new") else "loan"
                yield {"what": what, **{k: loan[k] for k in ("loan_id", "book_id", "member_id", "due_date", "return_date", "fine")}}
        for book, number in self.stock.items():
            yield {"what": "stock", "book_id": book, "number": number}


def _serve_shelves(as_of: dt.date, top_loan: int, top_reservation: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        entries = (row for batch in batches for row in batch.to_pylist())
        for _, shelf_rows in groupby(entries, key=lambda row: row["shelf"]):
            shelf = _Shelf(as_of, top_loan, top_reservation)
            for row in shelf_rows:
                shelf.take_in(row) if row["seq"] is None else shelf.serve(row)
            done += shelf.results()
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist(done, schema=_EVENT_ARROW)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=_EVENT_ARROW)

    return rows


def _joined_books(issues: DataFrame) -> DataFrame:
    """Books that share a new loan id, with the smallest book they are joined to: (book_id, first_book).

    Each round takes the smallest book over all ids and books met so far; few ids are shared, so the
    groups are small and the rounds few.
    """
    shared = issues.groupBy("loan_id").agg(F.min("book_id").alias("a"), F.max("book_id").alias("b")).where("a < b")
    links = cut_lineage(issues.join(shared.select("loan_id"), "loan_id", "left_semi").withColumn("first_book", F.col("book_id")))
    while True:
        by_id = links.groupBy("loan_id").agg(F.min("first_book").alias("low"))
        by_book = links.join(by_id, "loan_id").groupBy("book_id").agg(F.min("low").alias("low"))
        moved = cut_lineage(links.join(by_book, "book_id"))
        links = moved.select("loan_id", "book_id", F.col("low").alias("first_book"))
        if moved.where("low < first_book").isEmpty():
            return links.select("book_id", "first_book").distinct()


def _requests(lib: Library) -> DataFrame:
    """Requests that concern a loan or a copy, each with its shelf, and flags for what the tables know."""
    asked = lib.desk_requests.where(F.col("kind").isin(*SHELF_KINDS))
    asked = asked.select("seq", "kind", "member_id", "book_id", "loan_id", "return_date", "due_date")
    named = asked.where("loan_id is not null").select("loan_id").distinct()
    old = lib.book_loans.join(named, "loan_id", "left_semi").select("loan_id", F.col("book_id").alias("_on"), F.lit(True).alias("_old"))
    books = lib.books.select("book_id", F.lit(True).alias("_book"))
    members = lib.members.select("member_id", F.lit(True).alias("_member"))
    asked = asked.join(old, "loan_id", "left").join(books, "book_id", "left").join(members, "member_id", "left")
    asked = asked.withColumn("known", F.col("_book").isNotNull() & F.col("_member").isNotNull())
    asked = cut_lineage(asked.drop("_book", "_member"))

    issues = asked.where("kind = 'issue' and known and loan_id is not null and _old is null").select("loan_id", "book_id").distinct()
    joined = _joined_books(issues)
    places = issues.join(joined, "book_id", "left").groupBy("loan_id").agg(F.min(F.coalesce("first_book", "book_id")).alias("_issued_on"))
    # A request that no book can answer has a shelf of its own.
    by_loan = F.col("kind").isin("close", "restock") | ((F.col("kind") == "issue") & ~F.col("known"))
    book = F.when(by_loan, F.coalesce("_on", "_issued_on")).otherwise(F.col("book_id"))
    asked = asked.join(places, "loan_id", "left").withColumn("home", book)
    alone = F.when(by_loan & F.col("_old"), F.concat(F.lit("loan "), "loan_id")).otherwise(F.concat(F.lit("request "), "seq"))
    asked = asked.join(joined.select(F.col("book_id").alias("home"), "first_book"), "home", "left")
    shelf = F.coalesce(F.coalesce("first_book", "home").cast("string"), alone)
    return asked.select("seq", "kind", "member_id", "book_id", "loan_id", "return_date", "due_date", "known", "_old", "home", shelf.alias("shelf"))


def _entries(lib: Library, asked: DataFrame) -> DataFrame:
    """The requests and all rows of the tables that they can meet, by shelf."""

    def entry(df: DataFrame, **columns: str) -> DataFrame:
        return df.select(*[F.expr(columns.get(c, "null")).cast(kind).alias(c) for c, kind in _ENTRY.items()])

    requests = entry(asked, shelf="shelf", seq="seq", what="concat('desk_', kind)", book_id="book_id", member_id="member_id",
                     loan_id="loan_id", due_date="due_date", day="return_date", number="if(_old, 1, 0)", flag="known")
    # Every book named, with the shelf it stands on.
    books = asked.where("home is not null").select(F.col("home").alias("book_id"), "shelf")
    books = books.unionByName(asked.where("kind in ('borrow', 'return') or kind = 'issue' and known").select("book_id", "shelf"))
    books = books.where("book_id is not null").distinct()
    open_loans = lib.book_loans.where("return_date is null")
    out = open_loans.groupBy("book_id").agg(F.count("*").alias("out"))
    copies = books.join(lib.books.select("book_id", "stock"), "book_id", "left").join(out, "book_id", "left")
    copies = entry(copies, shelf="shelf", what="'copies'", book_id="book_id", number="stock", loan_id="coalesce(out, 0)")

    pairs = asked.where("kind in ('borrow', 'return')").select("member_id", "book_id", "shelf").distinct()
    by_pair = open_loans.join(pairs, ["member_id", "book_id"]).select(*lib.book_loans.columns, "shelf")
    by_id = lib.book_loans.join(asked.where("kind in ('close', 'restock')").select("loan_id", "shelf").distinct(), "loan_id")
    loans = by_pair.unionByName(by_id.select(*by_pair.columns)).dropDuplicates(["loan_id"])
    loans = entry(loans, shelf="shelf", what="'loan'", book_id="book_id", member_id="member_id", loan_id="loan_id", due_date="due_date", day="return_date", fine="fine")

    back = asked.where("kind = 'return'").groupBy("book_id").agg(F.count("*").alias("copies_back"))
    place = F.struct(F.col("reservation_date").isNull().alias("undated"), F.col("reservation_date").alias("day"), F.col("reservation_id").alias("number"))
    queue = lib.reservations.where("status = 'Pending'").join(books, "book_id").groupBy("shelf", "book_id", "member_id").agg(F.min(place).alias("place"))
    queue = ordered_index(queue, [F.col("place").asc()], keys=["book_id"], name="nth").join(back, "book_id", "left")
    asks = pairs.select("member_id", "book_id", F.lit(True).alias("asks"))
    waiting = queue.join(asks, ["member_id", "book_id"], "left").where("nth <= copies_back or asks")
    waiting = entry(waiting, shelf="shelf", what="'waiting'", book_id="book_id", member_id="member_id", day="place.day", number="place.number")
    return requests.unionByName(copies).unionByName(loans).unionByName(waiting)


def _apply(lib: Library, events: DataFrame, as_of) -> dict[str, DataFrame]:
    """The tables after the events of a slice."""
    shaped = lambda df, schema: df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    changed = events.where("what = 'loan'").select("loan_id", F.col("return_date").alias("_day"), F.col("fine").alias("_fine"))
    loans = lib.book_loans.join(changed, "loan_id", "left")
    loans = loans.withColumn("fine", F.when(F.col("_day").isNotNull(), F.col("_fine")).otherwise(F.col("fine")))
    loans = loans.withColumn("return_date", F.coalesce("_day", "return_date"))
    new = events.where("what = 'new_loan'").withColumn("loan_date", date_lit(as_of))
    stock = events.where("what = 'stock'").select("book_id", F.col("number").alias("_stock"), F.lit(True).alias("_told"))
    books = lib.books.join(stock, "book_id", "left").withColumn("stock", F.when(F.col("_told"), F.col("_stock")).otherwise(F.col("stock")))
    # A promotion completes what its member had reserved of the book until then.
    promoted = events.where("what = 'completed'").groupBy("member_id", "book_id").agg(F.max("seq").alias("_seq"))
    reserved = events.where("what = 'reserved'").select(
        F.col("number").alias("reservation_id"), "book_id", "member_id", date_lit(as_of).alias("reservation_date"), F.lit("Pending").alias("status"), "seq"
    )
    held = lib.reservations.withColumn("seq", F.lit(-1).cast("long")).unionByName(reserved, allowMissingColumns=True)
    held = held.join(promoted, ["member_id", "book_id"], "left")
    held = held.withColumn("status", F.when(F.col("seq") < F.col("_seq"), "Completed").otherwise(F.col("status")))
    return {
        "book_loans": shaped(loans, BOOK_LOANS).unionByName(shaped(new, BOOK_LOANS)),
        "books": shaped(books, BOOKS), "reservations": shaped(held, RESERVATIONS),
    }


def process_desk_day(lib: Library, as_of, slice_requests: int = SLICE_REQUESTS) -> DeskResult:
    """Apply a day's requests one after the other by ``seq``; one outcome per request and the new tables.

    Each request does what the operator of its kind does (``desk``), on the tables as all earlier
    requests left them. Outcomes: loaned, reserved, already_on_loan, already_pending or unknown for borrow;
    promoted or restocked for return (unknown without a book); issued, rejected_key, rejected_unknown or
    book_on_loan for issue; closed or unchanged for close; returned or unknown for restock; paid or rejected for
    pay; unknown_kind for others. ``loan_id`` is the loan that a request made or named.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    asked = _requests(lib)
    # New ids lie above all ids that exist or are asked for.
    top = lib.book_loans.agg(F.max("loan_id")).first()[0] or 0
    top = max(top, lib.desk_requests.agg(F.max("loan_id")).first()[0] or 0)
    top_reservation = lib.reservations.agg(F.max("reservation_id")).first()[0] or 0

    most = asked.groupBy("shelf").count().agg(F.max("count")).first()[0] or 0
    slices = max(1, -(-most // slice_requests))
    if slices > 1:
        asked = ordered_index(asked, [F.col("seq").asc()], keys=["shelf"], name="nth")
        asked = cut_lineage(asked.withColumn("slice", F.floor((F.col("nth") - 1) / slice_requests)))
    current, outcomes = lib, None
    for i in range(slices):
        now = asked.where(F.col("slice") == i) if slices > 1 else asked
        if i:  # loans issued in an earlier slice are old ones by now
            old = current.book_loans.select("loan_id", F.lit(True).alias("_is"))
            now = now.join(old, "loan_id", "left").withColumn("_old", F.coalesce("_old", "_is")).drop("_is")
        dealt = _entries(current, now).repartition("shelf").sortWithinPartitions("shelf", F.col("seq").asc_nulls_first())
        events = cut_lineage(dealt.mapInArrow(_serve_shelves(day, top, top_reservation), _EVENT))
        told = events.where("what = 'outcome'").select("seq", "kind", "outcome", "loan_id")
        outcomes = told if outcomes is None else outcomes.unionByName(told)
        tables = _apply(current, events, as_of)
        current = current.replace(**({n: cut_lineage(t) for n, t in tables.items()} if i + 1 < slices else tables))

    known = lib.members.select("member_id", F.lit(True).alias("_ok"))
    rest = lib.desk_requests.where(~F.col("kind").isin(*SHELF_KINDS)).join(known, "member_id", "left")
    told = F.when(F.col("kind") != "pay", "unknown_kind").when(F.col("_ok"), "paid").otherwise("rejected")
    rest = rest.select("seq", "kind", told.alias("outcome"), F.lit(None).cast("long").alias("loan_id"))
    paid = record_payments(lib, as_of).tables
    tables = {n: current.table(n) for n in ("book_loans", "books", "reservations")}
    return DeskResult(outcomes.unionByName(rest), tables | {n: paid[n] for n in ("payments", "members")})
