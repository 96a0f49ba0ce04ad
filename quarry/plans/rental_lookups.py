"""Per-renter and per-copy lookups, computed for all keys at once.

Each lookup answers for every renter or every copy in one set-based plan
(aggregate, then join to the dimension) and takes an optional key filter that
gives the single-key answer.  The filter is applied to the dimension and to
the fact tables, so it reaches the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import full_name, money
from quarry.operators.relational import last_per_key, top_k
from quarry.plans.rental_paths import spend_per_customer, tables
from quarry.sources.tables import Tables


def _only(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == F.lit(value))


def get_customer_spending(spark: SparkSession, folder: str, customer_id: int | None = None) -> DataFrame:
    """Total paid per renter (payment.customer_id); NULL when none."""
    db = tables(spark, folder)
    renters = _only(db.renter.select("customer_id"), "customer_id", customer_id)
    pay = db.payment if customer_id is None else db.where("payment", F.col("customer_id") == F.lit(customer_id))
    spend = pay.groupBy("customer_id").agg(money(F.sum("amount")).alias("total_spent"))
    return renters.join(spend, "customer_id", "left")


GET_CUSTOMER_SPENDING_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT r.customer_id, CAST(sum(p.amount) AS DECIMAL(38,2)) AS total_spent
FROM renter r LEFT JOIN pay p ON p.customer_id = r.customer_id GROUP BY r.customer_id
"""


def get_total_rentals(spark: SparkSession, folder: str, customer_id: int | None = None) -> DataFrame:
    """Rentals per renter; 0 when none."""
    db = tables(spark, folder)
    renters = _only(db.renter.select("customer_id"), "customer_id", customer_id)
    counts = _only(db.rental, "customer_id", customer_id).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return renters.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_rentals")
    )


GET_TOTAL_RENTALS_SQL = """
SELECT c.customer_id, count(r.rental_id) AS total_rentals
FROM renter c LEFT JOIN rental r ON r.customer_id = c.customer_id GROUP BY c.customer_id
"""


def get_customer_tier(spark: SparkSession, folder: str, customer_id: int | None = None) -> DataFrame:
    """Bronze under 50, Silver 50 to 100 inclusive, Gold above; no payments is 0."""
    spend = get_customer_spending(spark, folder, customer_id)
    s = F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(38,2)"))
    tier = F.when(s < 50, "Bronze").when(s <= 100, "Silver").otherwise("Gold")
    return spend.select("customer_id", money(s).alias("spend"), tier.alias("tier"))


GET_CUSTOMER_TIER_SQL = f"""
SELECT customer_id, CAST(coalesce(total_spent, 0) AS DECIMAL(38,2)) AS spend,
       CASE WHEN coalesce(total_spent, 0) < 50 THEN 'Bronze' WHEN coalesce(total_spent, 0) <= 100 THEN 'Silver'
            ELSE 'Gold' END AS tier
FROM ({GET_CUSTOMER_SPENDING_SQL}) s
"""


def top_customers(spark: SparkSession, folder: str, limit_value: int = 10) -> DataFrame:
    """The limit_value renters with the highest total paid (none counts 0)."""
    db = tables(spark, folder)
    spend = spend_per_customer(db)
    rows = db.renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name")).join(
        spend, "customer_id", "left"
    )
    out = rows.select("customer_id", "customer_name", money(F.coalesce(F.col("total"), F.lit(0))).alias("total_spent"))
    return top_k(out, [F.col("total_spent").desc(), F.col("customer_id").asc()], limit_value)


TOP_CUSTOMERS_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
spend AS (SELECT customer_id, sum(amount) AS total FROM pay GROUP BY customer_id)
SELECT r.customer_id, r.first_name || ' ' || r.last_name AS customer_name,
       CAST(coalesce(s.total, 0) AS DECIMAL(38,2)) AS total_spent
FROM renter r LEFT JOIN spend s ON s.customer_id = r.customer_id
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def films_by_category(spark: SparkSession, folder: str, category_name: str = "Crime") -> DataFrame:
    """Films linked to the category whose name equals category_name exactly."""
    db = tables(spark, folder)
    cat = db.category.filter(F.col("name") == F.lit(category_name)).select("category_id", F.col("name").alias("category_name"))
    links = db.film_category.select("film_id", "category_id").join(F.broadcast(cat), "category_id")
    films = links.join(db.film.select("film_id", "title", "description"), "film_id")
    return films.select("category_name", "title", "description", "film_id").dropDuplicates(["film_id"]).orderBy("title", "film_id")


FILMS_BY_CATEGORY_SQL = """
WITH fc AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT DISTINCT c.name AS category_name, f.title, f.description, f.film_id
FROM category c JOIN fc ON fc.category_id = c.category_id JOIN film f ON f.film_id = fc.film_id
WHERE c.name = 'Crime' ORDER BY f.title, f.film_id
"""


def customer_rental_history(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    """One renter's rentals with title and each payment, newest first.

    Only payments of the renter's rentals are deduplicated: the renter's
    rentals are a small side that Spark can broadcast into the payment scan.
    """
    db = tables(spark, folder)
    rentals = db.rental.filter(F.col("customer_id") == F.lit(customer_id)).select("rental_id", "rental_date", "inventory_id")
    films = db.inventory.select("inventory_id", "film_id").join(db.film.select("film_id", "title"), "film_id")
    pay = (
        db.raw("payment").join(rentals.select("rental_id"), "rental_id", "left_semi")
        .dropDuplicates(["payment_id"]).select("rental_id", "amount")
    )
    return (
        rentals.join(films, "inventory_id", "left")
        .join(pay, "rental_id", "left")
        .select("rental_id", "rental_date", "title", "amount")
        .orderBy(F.col("rental_date").desc(), F.col("rental_id").desc())
    )


CUSTOMER_RENTAL_HISTORY_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT r.rental_id, r.rental_date, f.title, p.amount
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN pay p ON p.rental_id = r.rental_id
WHERE r.customer_id = 1 ORDER BY r.rental_date DESC, r.rental_id DESC
"""


def _open_rentals(db) -> DataFrame:
    return db.rental.filter(F.col("return_date").isNull())


def inventory_in_stock(spark: SparkSession, folder: str, inventory_id: int | None = None) -> DataFrame:
    """in_stock per copy: no rental of it is open (never rented counts)."""
    db = tables(spark, folder)
    out_copies = _only(_open_rentals(db), "inventory_id", inventory_id).select("inventory_id").distinct().withColumn(
        "_out", F.lit(True)
    )
    copies = _only(db.inventory.select("inventory_id"), "inventory_id", inventory_id)
    return copies.join(out_copies, "inventory_id", "left").select("inventory_id", F.col("_out").isNull().alias("in_stock"))


INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""


def _copies(db, film_id, store_id) -> DataFrame:
    copies = db.inventory.select("film_id", "store_id", "inventory_id")
    return _only(_only(copies, "film_id", film_id), "store_id", store_id)


def film_in_stock(spark: SparkSession, folder: str, film_id: int | None = None, store_id: int | None = None) -> DataFrame:
    """Copies of each (film, store) with no open rental."""
    db = tables(spark, folder)
    return _copies(db, film_id, store_id).join(_open_rentals(db).select("inventory_id"), "inventory_id", "left_anti").select(
        "film_id", "store_id", "inventory_id"
    )


FILM_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""


def film_not_in_stock(spark: SparkSession, folder: str, film_id: int | None = None, store_id: int | None = None) -> DataFrame:
    """Copies of each (film, store) out on at least one open rental."""
    db = tables(spark, folder)
    return _copies(db, film_id, store_id).join(_open_rentals(db).select("inventory_id"), "inventory_id", "left_semi").select(
        "film_id", "store_id", "inventory_id"
    )


FILM_NOT_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""


def inventory_held_by_customer(spark: SparkSession, folder: str, inventory_id: int | None = None) -> DataFrame:
    """Renter on each copy's open rental (latest rental_date, then rental_id)."""
    db = tables(spark, folder)
    holders = last_per_key(
        _only(_open_rentals(db), "inventory_id", inventory_id),
        ["inventory_id"], [F.col("rental_date"), F.col("rental_id")], ["customer_id"],
    )
    copies = _only(db.inventory.select("inventory_id"), "inventory_id", inventory_id)
    return copies.join(holders, "inventory_id", "left")


INVENTORY_HELD_BY_CUSTOMER_SQL = """
WITH open AS (SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id
              FROM rental WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, o.customer_id FROM inventory i LEFT JOIN open o ON o.inventory_id = i.inventory_id
"""

DEFAULT_EFFECTIVE_DATE = dt.datetime(2025, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def _ts_literal(value: dt.datetime) -> Column:
    """An instant as a timestamp literal; a naive value is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def charged_rentals(db: Tables, rentals: DataFrame) -> DataFrame:
    """Rentals of known copies with their film's ``rental_rate`` and the ``late_fee``."""
    films = db.inventory.select("inventory_id", "film_id").join(
        db.film.select("film_id", "rental_rate", "rental_duration"), "film_id")
    days = F.datediff(F.to_date("return_date"), F.to_date("rental_date"))
    late = F.when(F.col("return_date").isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), days - F.col("rental_duration")))
    return rentals.join(films, "inventory_id").withColumn("late_fee", late)


def get_customer_balance(spark: SparkSession, folder: str, effective_date: dt.datetime = DEFAULT_EFFECTIVE_DATE,
                         customer_id: int | None = None) -> DataFrame:
    """Rental fees plus late fees minus payments, up to and including a time.

    Late fee: one unit per calendar day (UTC) beyond the film's rental
    duration; open rentals add none.  Fees and payments are summed per renter
    before they meet the renter table.
    """
    db = tables(spark, folder)
    cutoff = _ts_literal(effective_date)
    rentals = _only(db.rental, "customer_id", customer_id).filter(F.col("rental_date") <= cutoff).select(
        "customer_id", "inventory_id", "rental_date", "return_date"
    )
    fees = charged_rentals(db, rentals).groupBy("customer_id").agg(
        F.sum("rental_rate").alias("fees"), F.sum("late_fee").alias("late"))
    pay_cond = F.col("payment_date") <= cutoff
    if customer_id is not None:
        pay_cond = pay_cond & (F.col("customer_id") == F.lit(customer_id))
    paid = (
        db.where("payment", pay_cond)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("paid"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    balance = F.coalesce(F.col("fees"), zero) + F.coalesce(F.col("late"), F.lit(0)).cast("decimal(38,2)") - F.coalesce(
        F.col("paid"), zero
    )
    renters = _only(db.renter.select("customer_id"), "customer_id", customer_id)
    return renters.join(fees, "customer_id", "left").join(paid, "customer_id", "left").select(
        "customer_id", money(balance).alias("balance")
    )


GET_CUSTOMER_BALANCE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
cutoff AS (SELECT TIMESTAMPTZ '2025-12-31 23:59:59+00' AS t),
fees AS (SELECT r.customer_id, sum(f.rental_rate) AS fees,
                sum(CASE WHEN r.return_date IS NULL THEN 0
                         ELSE greatest(0, (CAST(timezone('UTC', r.return_date) AS DATE)
                                           - CAST(timezone('UTC', r.rental_date) AS DATE)) - f.rental_duration) END) AS late
         FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
         WHERE r.rental_date <= (SELECT t FROM cutoff) GROUP BY r.customer_id),
paid AS (SELECT customer_id, sum(amount) AS paid FROM pay WHERE payment_date <= (SELECT t FROM cutoff) GROUP BY customer_id)
SELECT c.customer_id,
       CAST(coalesce(fe.fees, 0) + coalesce(fe.late, 0) - coalesce(pa.paid, 0) AS DECIMAL(38,2)) AS balance
FROM renter c LEFT JOIN fees fe ON fe.customer_id = c.customer_id LEFT JOIN paid pa ON pa.customer_id = c.customer_id
"""

DEFAULT_AS_OF = dt.date(2025, 9, 15)
RENTER_COLUMNS = ["customer_id", "store_id", "first_name", "last_name", "email", "address_id", "activebool",
                  "create_date", "active", "last_update"]


def rewards_report(spark: SparkSession, folder: str, min_monthly_purchases: int = 1,
                   min_dollar_amount_purchased: float = 10.00, as_of: dt.date = DEFAULT_AS_OF,
                   months_back: int = 3) -> DataFrame:
    """Renters whose payment count and total in one past month both exceed thresholds.

    The month is the calendar month ``months_back`` before ``as_of``'s month;
    the payment_date range filter reaches the Parquet scan.
    """
    if min_monthly_purchases <= 0:
        raise ValueError("min_monthly_purchases must be greater than 0")
    if min_dollar_amount_purchased <= 0:
        raise ValueError("min_dollar_amount_purchased must be greater than 0")
    db = tables(spark, folder)
    first = dt.date(as_of.year, as_of.month, 1)
    month_index = first.year * 12 + first.month - 1 - months_back
    start = dt.date(month_index // 12, month_index % 12 + 1, 1)
    end = dt.date((month_index + 1) // 12, (month_index + 1) % 12 + 1, 1)
    lo = F.expr(f"to_timestamp('{start.isoformat()} 00:00:00')")
    hi = F.expr(f"to_timestamp('{end.isoformat()} 00:00:00')")
    winners = (
        db.where("payment", (F.col("payment_date") >= lo) & (F.col("payment_date") < hi))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .filter((F.col("n") > min_monthly_purchases) & (F.col("total") > F.lit(min_dollar_amount_purchased)))
    )
    return db.renter.join(winners.select("customer_id"), "customer_id", "left_semi").select(*RENTER_COLUMNS)


REWARDS_REPORT_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
winners AS (SELECT customer_id FROM pay
            WHERE CAST(timezone('UTC', payment_date) AS DATE) >= DATE '2025-06-01'
              AND CAST(timezone('UTC', payment_date) AS DATE) < DATE '2025-07-01'
            GROUP BY customer_id HAVING count(*) > 1 AND sum(amount) > 10.00)
SELECT customer_id, store_id, first_name, last_name, email, address_id, activebool, create_date, active, last_update
FROM renter WHERE customer_id IN (SELECT customer_id FROM winners)
"""
