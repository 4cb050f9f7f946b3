"""Declared table schemas and constraints of the lending-library model.

The first column of every table is its primary key. Keys are BIGINT so that ids beyond 2^31 fit.
Length limits are the VARCHAR widths of the source DDL; Spark does not enforce them on write, so
``sources.quality.check_constraints`` does.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


GENRES = _struct(("genre_id", LongType()), ("genre_name", StringType()))
AUTHORS = _struct(("author_id", LongType()), ("author_name", StringType()), ("nationality", StringType()))
MEMBERS = _struct(
    ("member_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("membership_type", StringType()),
    ("join_date", DateType()),
    ("expiry_date", DateType()),
)
BOOKS = _struct(
    ("book_id", LongType()),
    ("title", StringType()),
    ("author_id", LongType()),
    ("genre_id", LongType()),
    ("published_year", IntegerType()),
    ("price", DoubleType()),
    ("stock", IntegerType()),
)
STAFF = _struct(
    ("staff_id", LongType()),
    ("staff_name", StringType()),
    ("position", StringType()),
    ("hire_date", DateType()),
    ("salary", DecimalType(10, 2)),
)
BOOK_LOANS = _struct(
    ("loan_id", LongType()),
    ("book_id", LongType()),
    ("member_id", LongType()),
    ("loan_date", DateType()),
    ("due_date", DateType()),
    ("return_date", DateType()),
    ("fine", DecimalType(7, 2)),
)
RESERVATIONS = _struct(
    ("reservation_id", LongType()),
    ("book_id", LongType()),
    ("member_id", LongType()),
    ("reservation_date", DateType()),
    ("status", StringType()),
)
PAYMENTS = _struct(
    ("payment_id", LongType()),
    ("member_id", LongType()),
    ("amount", DecimalType(10, 2)),
    ("payment_date", DateType()),
    ("payment_type", StringType()),
)
REVIEWS = _struct(
    ("review_id", LongType()),
    ("member_id", LongType()),
    ("book_id", LongType()),
    ("rating", IntegerType()),
    ("review_date", DateType()),
    ("comments", StringType()),
)
ROW_CHANGES = _struct(
    ("seq", LongType()),
    ("table_name", StringType()),
    ("op", StringType()),
    ("row_key", LongType()),
    ("old_row", StringType()),
    ("new_row", StringType()),
    ("set_cols", ArrayType(StringType())),
    ("changed_at", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
)
DESK_REQUESTS = _struct(
    ("seq", LongType()),
    ("kind", StringType()),
    ("member_id", LongType()),
    ("book_id", LongType()),
    ("loan_id", LongType()),
    ("return_date", DateType()),
    ("due_date", DateType()),
    ("amount", DecimalType(10, 2)),
    ("requested_at", TimestampNTZType()),
)

#: The nine core tables of the library model, in dependency order (parents first).
CORE_TABLES: dict[str, StructType] = {
    "genres": GENRES,
    "authors": AUTHORS,
    "members": MEMBERS,
    "books": BOOKS,
    "staff": STAFF,
    "book_loans": BOOK_LOANS,
    "reservations": RESERVATIONS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}

#: Feeds that the circulation desk and the change-data capture deliver next to the extracts.
FEED_TABLES: dict[str, StructType] = {"row_changes": ROW_CHANGES, "desk_requests": DESK_REQUESTS}

ALL_TABLES: dict[str, StructType] = {**CORE_TABLES, **FEED_TABLES}

PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in CORE_TABLES.items()}

#: (table, column) -> (parent table, parent key)
FOREIGN_KEYS: dict[tuple[str, str], tuple[str, str]] = {
    ("books", "author_id"): ("authors", "author_id"),
    ("books", "genre_id"): ("genres", "genre_id"),
    ("book_loans", "book_id"): ("books", "book_id"),
    ("book_loans", "member_id"): ("members", "member_id"),
    ("reservations", "book_id"): ("books", "book_id"),
    ("reservations", "member_id"): ("members", "member_id"),
    ("payments", "member_id"): ("members", "member_id"),
    ("reviews", "book_id"): ("books", "book_id"),
    ("reviews", "member_id"): ("members", "member_id"),
}

# VARCHAR widths of the source DDL, in characters (Unicode code points).
LENGTH_LIMITS: dict[tuple[str, str], int] = {
    ("genres", "genre_name"): 20,
    ("authors", "author_name"): 30,
    ("authors", "nationality"): 55,
    ("members", "first_name"): 14,
    ("members", "last_name"): 14,
    ("members", "email"): 40,
    ("members", "phone"): 40,
    ("members", "membership_type"): 20,
    ("staff", "staff_name"): 50,
    ("staff", "position"): 10,
    ("reservations", "status"): 9,
    ("payments", "payment_type"): 15,
}

#: Ratings are 1 to 5 stars.
RATING_RANGE = (1, 5)

# Row images carried by the change feed, one shape per captured table.
LOAN_IMAGE = BOOK_LOANS
MEMBER_IMAGE = _struct(("member_id", LongType()), ("member_name", StringType()), ("join_date", DateType()))
RESERVATION_IMAGE = RESERVATIONS
STAFF_IMAGE = _struct(("staff_id", LongType()), ("salary", DecimalType(18, 2)))

IMAGE_SCHEMAS: dict[str, StructType] = {
    "book_loans": LOAN_IMAGE,
    "members": MEMBER_IMAGE,
    "reservations": RESERVATION_IMAGE,
    "staff": STAFF_IMAGE,
}

# Log tables written by the row rules.
PRACTICE_LOG = _struct(
    ("action_type", StringType()),
    ("table_name", StringType()),
    ("member_id", LongType()),
    ("log_date", TimestampNTZType()),
)
