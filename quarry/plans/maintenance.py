"""Table maintenance and data quality for the rental tables.

Stored summaries, logs and snapshots are Parquet folders.  Jobs take the
folder to write as an argument; without one they write under a new folder of
the session's shared folder, so each run is independent.  Appends go to
append-only folders; replacements write a new version (see
``quarry.sources.versioned``), so no path is overwritten while it is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import full_name, money, ratio
from quarry.operators.relational import duplicate_keys as key_counts
from quarry.operators.relational import with_serial_ids
from quarry.operators.sequence import serial_ids
from quarry.plans import rental_reports
from quarry.plans.rental_paths import tables
from quarry.session import fresh_dir
from quarry.sources.tables import read_or_empty
from quarry.sources.versioned import discard, publish, read_current, write_staged, write_version

DEFAULT_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _now(now: dt.datetime | None) -> Column:
    now = now or DEFAULT_NOW
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now).cast("timestamp")


# ---------------------------------------------------------------- stored summaries

REPORTING_VIEWS = {
    "film_revenue": (rental_reports.film_revenue, "title string, rental_count bigint, revenue decimal(38,2)"),
    "monthly_revenue": (rental_reports.monthly_revenue, "year int, month int, revenue decimal(38,2)"),
    "sales_by_film_category": (
        rental_reports.sales_by_film_category,
        "category string, total_sales decimal(38,2), payment_count bigint, avg_payment double",
    ),
}


class DuplicateKeyError(ValueError):
    """A stored summary would break its unique key."""


def stored_view(spark: SparkSession, views_dir: str, name: str) -> DataFrame:
    """The current stored copy of a reporting summary (empty before the first refresh)."""
    return read_current(spark, f"{views_dir}/{name}", REPORTING_VIEWS[name][1])


def refresh_reporting_views(spark: SparkSession, folder: str, views_dir: str | None = None) -> DataFrame:
    """Recompute and store the film revenue, monthly revenue and category sales summaries.

    Each summary is written once under a staging name; the film revenue copy
    is checked for a repeated title on what was written, and only when the
    check passes are the three copies published as new versions.  A failed
    refresh discards its staged copies and the previous versions stay current.
    """
    views_dir = views_dir or fresh_dir(spark, "reporting-views")
    staged = {name: write_staged(fn(spark, folder), f"{views_dir}/{name}") for name, (fn, _) in REPORTING_VIEWS.items()}
    film_rev = spark.read.parquet(staged["film_revenue"])
    if key_counts(film_rev, ["title"]).limit(1).count():
        for path in staged.values():
            discard(spark, path)
        raise DuplicateKeyError("film_revenue has a repeated title")
    counts = []
    for name, path in staged.items():
        published = publish(spark, path)
        counts.append(spark.read.parquet(published).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LOG_SCHEMA = "id bigint, log_timestamp timestamp, total_customers bigint, total_rentals bigint, total_payments bigint"


def log_database_stats(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                       log_path: str | None = None) -> DataFrame:
    """Append one row of renter, rental and payment counts to the analytics log."""
    db = tables(spark, folder)
    log_path = log_path or fresh_dir(spark, "analytics-log")
    previous = read_or_empty(spark, log_path, LOG_SCHEMA).agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    counts = (
        db.renter.agg(F.count(F.lit(1)).alias("total_customers"))
        .crossJoin(db.rental.agg(F.count(F.lit(1)).alias("total_rentals")))
        .crossJoin(db.payment.agg(F.count(F.lit(1)).alias("total_payments")))
        .crossJoin(previous)
    )
    row = counts.select(
        (F.col("_last") + 1).cast("long").alias("id"), _now(now).alias("log_timestamp"),
        "total_customers", "total_rentals", "total_payments",
    )
    new_id = row.select("id").first().id
    row.write.mode("append").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).filter(F.col("id") == new_id)


LOG_DATABASE_STATS_SQL = """
SELECT CAST(1 AS BIGINT) AS id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS log_timestamp,
       (SELECT count(*) FROM renter) AS total_customers, (SELECT count(*) FROM rental) AS total_rentals,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment) p) AS total_payments
"""

SUMMARY_SCHEMA = "id bigint, category_name string, film_count bigint, calculated_at timestamp"


def process_category_summary(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                             table_path: str | None = None) -> DataFrame:
    """Append a film count for every category, in name order, to the summary table.

    Categories are a small fixed dimension, so the serial numbering runs as
    one ordered window over them.
    """
    db = tables(spark, folder)
    table_path = table_path or fresh_dir(spark, "category-summary")
    previous = read_or_empty(spark, table_path, SUMMARY_SCHEMA).agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    films = db.film_category.select("category_id", "film_id").join(db.film.select("film_id"), "film_id", "left_semi")
    counts = films.groupBy("category_id").agg(F.countDistinct("film_id").alias("film_count"))
    cats = db.category.select("category_id", F.col("name").alias("category_name")).join(counts, "category_id", "left")
    cats = cats.crossJoin(F.broadcast(previous))
    rows = with_serial_ids(cats, [F.col("category_name").asc(), F.col("category_id").asc()], F.col("_last") + 1).select(
        "id", "category_name", F.coalesce(F.col("film_count"), F.lit(0)).cast("long").alias("film_count"),
        _now(now).alias("calculated_at"),
    )
    first_new = previous.first()._last + 1
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table_path).filter(F.col("id") >= first_new)


PROCESS_CATEGORY_SUMMARY_SQL = """
WITH fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
counts AS (SELECT fc.category_id, count(DISTINCT fc.film_id) AS film_count FROM fc JOIN film f ON f.film_id = fc.film_id
           GROUP BY fc.category_id)
SELECT CAST(row_number() OVER (ORDER BY c.name, c.category_id) AS BIGINT) AS id, c.name AS category_name,
       coalesce(n.film_count, 0) AS film_count, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS calculated_at
FROM category c LEFT JOIN counts n ON n.category_id = c.category_id
"""

METRICS_SCHEMA = ("id bigint, customer_id bigint, customer_name string, total_rentals bigint, "
                  "total_spent decimal(38,2), calculated_at timestamp")


def process_customer_metrics(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                             table_dir: str | None = None) -> DataFrame:
    """Replace the customer metrics table: rentals and spend per renter, zeros included.

    Spend is the payments joined to the renter's rentals by rental_id,
    whoever paid.  Ids number renters in customer_id order with a
    distributed numbering (range partitions plus per-partition offsets).
    """
    db = tables(spark, folder)
    table_dir = table_dir or fresh_dir(spark, "customer-metrics")
    pay = db.payment.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    per_customer = (
        db.rental.select("rental_id", "customer_id")
        .join(pay, "rental_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("spent"))
    )
    renters = db.renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name")).join(
        per_customer, "customer_id", "left"
    )
    rows = serial_ids(renters, ["customer_id"]).select(
        "id", "customer_id", "customer_name",
        F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("total_rentals"),
        money(F.coalesce(F.col("spent"), F.lit(0))).alias("total_spent"),
        _now(now).alias("calculated_at"),
    )
    path = write_version(rows, table_dir)
    return spark.read.schema(METRICS_SCHEMA).parquet(path)


PROCESS_CUSTOMER_METRICS_SQL = """
WITH pay AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) p GROUP BY rental_id),
per AS (SELECT r.customer_id, count(*) AS rentals, sum(pay.paid) AS spent
        FROM rental r LEFT JOIN pay ON pay.rental_id = r.rental_id GROUP BY r.customer_id)
SELECT CAST(row_number() OVER (ORDER BY c.customer_id) AS BIGINT) AS id, c.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, coalesce(per.rentals, 0) AS total_rentals,
       CAST(coalesce(per.spent, 0) AS DECIMAL(38,2)) AS total_spent, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS calculated_at
FROM renter c LEFT JOIN per ON per.customer_id = c.customer_id
"""

# ---------------------------------------------------------------- constraints

RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]  # the catalog's allowed film ratings, case-sensitive
YEAR_RANGE = (1901, 2155)  # the catalog's release-year domain, inclusive


def film_rule_failures(film: DataFrame) -> DataFrame:
    """film rows with ``failed``: sorted names of the declared rules they break."""
    dup_ids = key_counts(film.select("film_id"), ["film_id"]).select("film_id", F.lit(True).alias("_dup"))
    checked = film.join(dup_ids, "film_id", "left")
    not_null = F.lit(False)
    for c in ["title", "language_id", "rental_duration", "rental_rate", "replacement_cost"]:
        not_null = not_null | F.col(c).isNull()
    fits = (
        F.coalesce(F.expr("try_cast(rental_rate AS decimal(4,2))") == F.col("rental_rate"), F.col("rental_rate").isNull())
        & F.coalesce(F.expr("try_cast(replacement_cost AS decimal(5,2))") == F.col("replacement_cost"),
                     F.col("replacement_cost").isNull())
    )
    rules = [
        ("not_null", not_null),
        ("rate_precision", ~fits),
        ("rating_enum", F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS)),
        ("unique_id", F.col("_dup").isNotNull()),
        ("year_domain", F.col("release_year").isNotNull() & ~F.col("release_year").between(*YEAR_RANGE)),
    ]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    failed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return checked.withColumn("failed", failed).drop("_dup")


def check_film_constraints(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split films into valid and rejected rows, naming each failed rule."""
    db = tables(spark, folder)
    out_dir = out_dir or fresh_dir(spark, "film-constraints")
    checked = film_rule_failures(db.film)
    path = f"{out_dir}/checked"
    checked.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.filter(F.size("failed") == 0).drop("failed").write.mode("overwrite").parquet(f"{out_dir}/valid")
    stored.filter(F.size("failed") > 0).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return stored.select("film_id", "failed")


CHECK_FILM_CONSTRAINTS_SQL = """
WITH d AS (SELECT film_id FROM film GROUP BY film_id HAVING count(*) > 1)
SELECT film_id, list_sort(list_filter([
  CASE WHEN title IS NULL OR language_id IS NULL OR rental_duration IS NULL OR rental_rate IS NULL
            OR replacement_cost IS NULL THEN 'not_null' END,
  CASE WHEN NOT (coalesce(TRY_CAST(rental_rate AS DECIMAL(4,2)) = rental_rate, rental_rate IS NULL)
                 AND coalesce(TRY_CAST(replacement_cost AS DECIMAL(5,2)) = replacement_cost, replacement_cost IS NULL))
       THEN 'rate_precision' END,
  CASE WHEN rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'rating_enum' END,
  CASE WHEN film_id IN (SELECT film_id FROM d) THEN 'unique_id' END,
  CASE WHEN release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155 THEN 'year_domain' END
], lambda x: x IS NOT NULL)) AS failed
FROM film
"""

# child table, child column, parent table, parent column: the rental schema's references
FOREIGN_KEYS = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "staff", "store_id"),
    ("renter", "store_id", "staff", "store_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, per reference.

    Each reference is an anti-join (repeated parent keys do not change it,
    so parents are not deduplicated); repeated child rows collapse at the end.
    """
    db = tables(spark, folder)
    parts = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        child_df = db.raw(child)
        first = child_df.columns[0]
        keys = db.raw(parent).select(F.col(parent_col).alias(column))
        orphans = child_df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.col(first).cast("long").alias("child_key"), F.col(column).cast("long").alias("missing_value"),
        )
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _fk_sql() -> str:
    first = {"film_category": "film_id", "film_actor": "actor_id", "inventory": "inventory_id", "renter": "customer_id",
             "rental": "rental_id", "payment": "payment_id"}
    parts = [
        f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST({first[c]} AS BIGINT) AS child_key, "
        f"CAST({col} AS BIGINT) AS missing_value FROM {c} WHERE {col} IS NOT NULL "
        f"AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
        for c, col, p, pc in FOREIGN_KEYS
    ]
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(parts) + ") t"


CHECK_FOREIGN_KEYS_SQL = _fk_sql()

# table and its primary key
PRIMARY_KEYS = {
    "film": ["film_id"],
    "film_category": ["film_id", "category_id"],
    "actor": ["actor_id"],
    "film_actor": ["actor_id", "film_id"],
    "inventory": ["inventory_id"],
    "renter": ["customer_id"],
    "rental": ["rental_id"],
    "payment": ["payment_id"],
}


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values held by more than one row (exact repeats count)."""
    db = tables(spark, folder)
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        counts = key_counts(db.raw(table).select(*keys), keys)
        parts.append(counts.select(
            F.lit(table).alias("table_name"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            "row_count",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws(',', {', '.join(f'CAST({k} AS VARCHAR)' for k in ks)}) AS key_text, "
    f"count(*) AS row_count FROM {t} GROUP BY {', '.join(ks)} HAVING count(*) > 1"
    for t, ks in PRIMARY_KEYS.items()
)

# ---------------------------------------------------------------- partitioned payments


def monthly_payment_partitions(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Store payments partitioned by UTC calendar month; rows and totals per month.

    Payments are range-partitioned on payment_date before the write, so each
    task holds a contiguous stretch of dates and writes into one or two
    months: a busy month is written by as many tasks as its size needs, and
    the number of files stays close to the number of tasks.
    """
    db = tables(spark, folder)
    out_path = out_path or fresh_dir(spark, "payment-by-month")
    pay = db.payment.withColumn("month", F.trunc(F.to_date("payment_date"), "month"))
    pay.repartitionByRange("payment_date", "payment_id").sortWithinPartitions("payment_date").write.mode(
        "overwrite").partitionBy("month").parquet(out_path)
    stored = spark.read.parquet(out_path)
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), money(F.sum("amount")).alias("total"))


def read_payment_months(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Payments with start <= payment_date < end, reading only the months involved."""
    first = dt.date(start.year, start.month, 1)
    return spark.read.parquet(path).filter(
        (F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(end))
        & (F.col("payment_date") >= F.lit(start).cast("timestamp")) & (F.col("payment_date") < F.lit(end).cast("timestamp"))
    )


MONTHLY_PAYMENT_PARTITIONS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', payment_date)) AS DATE) AS month, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM (SELECT DISTINCT * FROM payment) p GROUP BY 1
"""

# ---------------------------------------------------------------- search terms

STOP_WORDS = ["a", "an", "and", "the", "of", "in", "on", "at", "to", "with", "for", "by", "is"]  # dropped search words
WORD_PATTERN = r"[\p{L}\p{N}]+"  # a word: a maximal run of Unicode letters or digits


def search_terms(film: DataFrame) -> DataFrame:
    """film_id, term, positions: words of title and description, numbered from 1."""
    text = F.concat_ws(" ", F.col("title"), F.coalesce(F.col("description"), F.lit("")))
    words = film.select("film_id", F.posexplode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)).alias("pos", "word"))
    terms = words.select("film_id", F.lower("word").alias("term"), (F.col("pos") + 1).cast("int").alias("position"))
    return (
        terms.filter(~F.col("term").isin(*STOP_WORDS))
        .groupBy("film_id", "term")
        .agg(F.array_sort(F.collect_list("position")).alias("positions"))
    )


def film_search_terms(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Build and store the search terms of every film, clustered by film_id."""
    db = tables(spark, folder)
    out_path = out_path or fresh_dir(spark, "film-terms")
    search_terms(db.film).repartition("film_id").sortWithinPartitions("film_id", "term").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


FILM_SEARCH_TERMS_SQL = """
WITH w AS (SELECT film_id, unnest(regexp_extract_all(title || ' ' || coalesce(description, ''), '[\\p{L}\\p{N}]+')) AS word,
                  unnest(generate_series(1, len(regexp_extract_all(title || ' ' || coalesce(description, ''), '[\\p{L}\\p{N}]+')))) AS pos
           FROM film)
SELECT film_id, lower(word) AS term, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions
FROM w WHERE lower(word) NOT IN ('a', 'an', 'and', 'the', 'of', 'in', 'on', 'at', 'to', 'with', 'for', 'by', 'is')
GROUP BY film_id, lower(word)
"""

# ---------------------------------------------------------------- updates


def update_where(df: DataFrame, cond: Column, values: Mapping[str, object], now: dt.datetime | None) -> DataFrame:
    """Matched rows take ``values`` and last_update = now; others keep theirs.

    All columns change at once, so ``cond`` may test a column that gets a new value."""
    matched = F.coalesce(cond, F.lit(False))
    changes = {c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()} | {"last_update": _now(now)}
    return df.withColumns({c: F.when(matched, v).otherwise(F.col(c)) for c, v in changes.items()})


def update_renter_by_email(spark: SparkSession, folder: str, current_email: str, now: dt.datetime | None = None,
                           out_path: str | None = None, **new_values) -> DataFrame:
    """Set new first_name, last_name, email or active on renters whose email
    equals ``current_email`` exactly, stamping last_update; write the updated table."""
    allowed = {"first_name", "last_name", "email", "active"}
    unknown = set(new_values) - allowed
    if unknown:
        raise ValueError(f"cannot update {sorted(unknown)}")
    db = tables(spark, folder)
    out_path = out_path or fresh_dir(spark, "renter")
    updated = update_where(db.renter, F.col("email") == F.lit(current_email), new_values, now)
    updated.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select("customer_id", "first_name", "last_name", "email", "active", "last_update")


# ---------------------------------------------------------------- key changes

REFERENCING = ["inventory", "film_actor", "film_category"]


def apply_film_key_changes(spark: SparkSession, folder: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply film deletes and re-keys given as rows (film_id, new_film_id).

    new_film_id NULL asks to delete the film; a delete is refused while any
    copy or link references the film.  A re-key changes the film's id and
    every referencing film_id; it is refused when the new id already exists
    or is requested for more than one film.  Outcomes: deleted, refused,
    rekeyed, absent.  The four changed tables are written under ``out_dir``.
    """
    db = tables(spark, folder)
    out_dir = out_dir or fresh_dir(spark, "film-keys")
    film = db.raw("film")
    film_ids = film.select("film_id").distinct().withColumn("_exists", F.lit(True))
    refs = None
    for t in REFERENCING:
        ids = db.raw(t).select("film_id")
        refs = ids if refs is None else refs.unionByName(ids)
    referenced = refs.distinct().withColumn("_ref", F.lit(True))
    taken = film_ids.select(F.col("film_id").alias("new_film_id"), F.lit(True).alias("_taken"))
    wanted = requests.filter(F.col("new_film_id").isNotNull()).groupBy("new_film_id").agg(
        F.count(F.lit(1)).alias("_asks"))
    r = (
        requests.select("film_id", "new_film_id")
        .join(film_ids, "film_id", "left")
        .join(referenced, "film_id", "left")
        .join(taken, "new_film_id", "left")
        .join(wanted, "new_film_id", "left")
    )
    outcome = (
        F.when(F.col("_exists").isNull(), "absent")
        .when(F.col("new_film_id").isNull(), F.when(F.col("_ref").isNotNull(), "refused").otherwise("deleted"))
        .when(F.col("_taken").isNotNull() | (F.col("_asks") > 1), "refused")
        .otherwise("rekeyed")
    )
    decided = r.select("film_id", "new_film_id", outcome.alias("outcome"))
    decided.write.mode("overwrite").parquet(f"{out_dir}/requests")
    decided = spark.read.parquet(f"{out_dir}/requests")
    deleted = decided.filter(F.col("outcome") == "deleted").select("film_id")
    rekeys = decided.filter(F.col("outcome") == "rekeyed").select("film_id", F.col("new_film_id").alias("_new"))

    def remap(df: DataFrame) -> DataFrame:
        cols = df.columns
        moved = df.join(rekeys, "film_id", "left").withColumn("film_id", F.coalesce(F.col("_new"), F.col("film_id")))
        return moved.select(*cols)

    remap(film.join(deleted, "film_id", "left_anti")).write.mode("overwrite").parquet(f"{out_dir}/film")
    for t in REFERENCING:
        remap(db.raw(t)).write.mode("overwrite").parquet(f"{out_dir}/{t}")
    return decided


# ---------------------------------------------------------------- column profiling

DEFAULT_COERCIONS = {
    "length": "int",
    "release_year": "int",
    "rental_rate": "double",
    "replacement_cost": "double",
    "original_language_id": "bigint",
    "no_such_column": "int",
}


def coerce_columns(df: DataFrame, types: Mapping[str, str], fill=0) -> DataFrame:
    """Cast listed columns; NULL or uncastable values become ``fill``; unknown columns are skipped."""
    out = df
    for c, t in types.items():
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.expr(f"try_cast(`{c}` AS {t})"), F.lit(fill).cast(t)))
    return out


def coerce_film_columns(spark: SparkSession, folder: str, types: Mapping[str, str] | None = None, fill=0) -> DataFrame:
    """film_id and the coerced film columns."""
    db = tables(spark, folder)
    types = dict(DEFAULT_COERCIONS if types is None else types)
    present = [c for c in types if c in db.film.columns]
    return coerce_columns(db.film, types, fill).select("film_id", *present)


COERCE_FILM_COLUMNS_SQL = """
SELECT film_id, coalesce(TRY_CAST(length AS INTEGER), 0) AS length, coalesce(TRY_CAST(release_year AS INTEGER), 0) AS release_year,
       coalesce(TRY_CAST(rental_rate AS DOUBLE), 0) AS rental_rate, coalesce(TRY_CAST(replacement_cost AS DOUBLE), 0) AS replacement_cost,
       coalesce(TRY_CAST(original_language_id AS BIGINT), 0) AS original_language_id
FROM film
"""

DESCRIBED_COLUMNS = ["length", "rental_rate", "replacement_cost", "rental_duration"]


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, as doubles."""
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            ratio(F.sum(x), F.count(x)).alias(f"{c}__mean"),
            F.stddev_samp(x.cast("double")).alias(f"{c}__stddev"),
            F.min(x).cast("double").alias(f"{c}__min"),
            F.max(x).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    packed = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(F.inline(packed))


def describe_film_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric film columns."""
    return describe_columns(tables(spark, folder).film, DESCRIBED_COLUMNS)


DESCRIBE_FILM_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(sum({c}) AS DOUBLE) / count({c}) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM film"
    for c in DESCRIBED_COLUMNS
)
