"""Rental reports over the film-rental store tables.

Each report is ``name(spark, folder, **params) -> DataFrame``.  Verbatim
copies in film_category, film_actor and payment count once.  Money stays
decimal; averages of money are the exact decimal sum divided once, as a
double.  Top-k reports order by their measure and then by key, so the cut is
deterministic.

Each ``*_SQL`` constant states the same result in SQL over the raw tables; the
tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import bucketize, capitalize, full_name, money, ratio, sorted_join
from quarry.operators.relational import partition_profile, rank_by_value, top_k
from quarry.plans.rental_paths import (
    category_links,
    rentals_per_film,
    revenue_per_copy,
    revenue_per_film,
    spend_per_customer,
    spend_through_rentals,
    tables,
)

# ---------------------------------------------------------------- catalog


def film_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every film with each linked category name; NULL when a film has no link
    or a link names no category row."""
    db = tables(spark, folder)
    cat = F.broadcast(db.category.select("category_id", F.col("name").alias("category")))
    links = (
        db.film_category.select("film_id", "category_id")
        .join(cat, "category_id", "left")
        .select("film_id", "category")
        .distinct()
    )
    return db.film.select("film_id", "title").join(links, "film_id", "left").select("film_id", "title", "category")


FILM_CATEGORIES_SQL = """
WITH fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
links AS (SELECT DISTINCT fc.film_id, c.name AS category FROM fc LEFT JOIN category c ON c.category_id = fc.category_id)
SELECT f.film_id, f.title, l.category FROM film f LEFT JOIN links l ON l.film_id = f.film_id
"""


def films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of film_categories counted per category value in name order, NULL first."""
    counts = film_categories(spark, folder).groupBy("category").agg(F.count(F.lit(1)).alias("film_count"))
    return counts.orderBy("category")


FILMS_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS film_count FROM ({FILM_CATEGORIES_SQL}) t GROUP BY category
"""


def category_film_stats(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per category: film count, rental-rate average/max/min, average length."""
    db = tables(spark, folder)
    films = db.film.select("film_id", "rental_rate", "length").join(category_links(db), "film_id")
    stats = films.groupBy("category").agg(
        F.count(F.lit(1)).alias("film_count"),
        ratio(F.sum("rental_rate"), F.count("rental_rate")).alias("avg_rate"),
        F.max("rental_rate").alias("max_rate"),
        F.min("rental_rate").alias("min_rate"),
        F.avg("length").cast("double").alias("avg_length"),
    )
    return top_k(stats, [F.col("film_count").desc(), F.col("category").asc()], k)


CATEGORY_FILM_STATS_SQL = """
WITH fc AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT c.name AS category, count(*) AS film_count,
       CAST(sum(f.rental_rate) AS DOUBLE) / count(f.rental_rate) AS avg_rate,
       max(f.rental_rate) AS max_rate, min(f.rental_rate) AS min_rate,
       CAST(avg(f.length) AS DOUBLE) AS avg_length
FROM film f JOIN fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name ORDER BY film_count DESC, category LIMIT 5
"""


def length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per length band: total minutes, film count, average length and rate."""
    db = tables(spark, folder)
    band = bucketize(F.col("length"), [(60, "Short"), (120, "Medium")], "Long", null_label="Unknown")
    return (
        db.film.select(band.alias("band"), "length", "rental_rate")
        .groupBy("band")
        .agg(
            F.sum("length").cast("long").alias("total_minutes"),
            F.count(F.lit(1)).alias("film_count"),
            F.avg("length").cast("double").alias("avg_length"),
            ratio(F.sum("rental_rate"), F.count("rental_rate")).alias("avg_rental_rate"),
        )
    )


LENGTH_DISTRIBUTION_SQL = """
SELECT band, CAST(sum(length) AS BIGINT) AS total_minutes, count(*) AS film_count,
       CAST(avg(length) AS DOUBLE) AS avg_length,
       CAST(sum(rental_rate) AS DOUBLE) / count(rental_rate) AS avg_rental_rate
FROM (SELECT *, CASE WHEN length IS NULL THEN 'Unknown' WHEN length < 60 THEN 'Short'
                     WHEN length < 120 THEN 'Medium' ELSE 'Long' END AS band FROM film) t
GROUP BY band
"""


def actor_info(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor, 'Category: title, title' entries of their categorized films."""
    db = tables(spark, folder)
    films = (
        db.film_actor.select("actor_id", "film_id")
        .join(db.film.select("film_id", "title"), "film_id")
        .join(category_links(db), "film_id")
        .select("actor_id", "category", "film_id", "title")
        .distinct()
    )
    entries = films.groupBy("actor_id", "category").agg(
        F.concat(F.col("category"), F.lit(": "), sorted_join(F.collect_list("title"))).alias("entry")
    )
    info = entries.groupBy("actor_id").agg(sorted_join(F.collect_set("entry")).alias("film_info"))
    return db.actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


ACTOR_INFO_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
films AS (SELECT DISTINCT fa.actor_id, c.name AS category, f.film_id, f.title
          FROM fa JOIN film f ON f.film_id = fa.film_id JOIN fc ON fc.film_id = f.film_id
          JOIN category c ON c.category_id = fc.category_id),
entries AS (SELECT actor_id, category || ': ' || string_agg(title, ', ' ORDER BY title) AS entry
            FROM films GROUP BY actor_id, category),
info AS (SELECT actor_id, string_agg(entry, ', ' ORDER BY entry) AS film_info
         FROM (SELECT DISTINCT actor_id, entry FROM entries) e GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN info i ON i.actor_id = a.actor_id
"""


def _film_list(spark: SparkSession, folder: str, name_expr) -> DataFrame:
    db = tables(spark, folder)
    actors = (
        db.film_actor.select("actor_id", "film_id")
        .join(db.actor.select("actor_id", name_expr.alias("actor_name")), "actor_id")
        .groupBy("film_id")
        .agg(sorted_join(F.collect_list("actor_name")).alias("actors"))
    )
    cats = category_links(db).distinct()
    return (
        db.film.select(
            F.col("film_id").alias("fid"), "title", "description",
            F.col("rental_rate").alias("price"), "length", "rating", "film_id",
        )
        .join(cats, "film_id")
        .join(actors, "film_id")
        .select("fid", "title", "description", "category", "price", "length", "rating", "actors")
    )


def film_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per film and category: description, price, length, rating, actors."""
    return _film_list(spark, folder, full_name("first_name", "last_name"))


def film_list_capitalized(spark: SparkSession, folder: str) -> DataFrame:
    """film_list with each actor written Firstlast, capitalized, unspaced."""
    return _film_list(spark, folder, F.concat(capitalize(F.col("first_name")), capitalize(F.col("last_name"))))


_FILM_LIST_TEMPLATE = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
cats AS (SELECT DISTINCT fc.film_id, c.name AS category FROM fc JOIN category c ON c.category_id = fc.category_id),
acts AS (SELECT fa.film_id, string_agg(NAME_EXPR, ', ' ORDER BY NAME_EXPR) AS actors
         FROM fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id)
SELECT f.film_id AS fid, f.title, f.description, cats.category, f.rental_rate AS price, f.length, f.rating, acts.actors
FROM film f JOIN cats ON cats.film_id = f.film_id JOIN acts ON acts.film_id = f.film_id
"""
FILM_LIST_SQL = _FILM_LIST_TEMPLATE.replace("NAME_EXPR", "(a.first_name || ' ' || a.last_name)")
FILM_LIST_CAPITALIZED_SQL = _FILM_LIST_TEMPLATE.replace(
    "NAME_EXPR",
    "(upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) || "
    "upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2)))",
)

# ---------------------------------------------------------------- directories


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Renter directory: name, address, zip, phone, city, country, note, store."""
    db = tables(spark, folder)
    return db.renter.select(
        F.col("customer_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""


def staff_list(spark: SparkSession, folder: str) -> DataFrame:
    """Staff directory from each member's own address."""
    db = tables(spark, folder)
    return db.staff.select(
        F.col("staff_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.col("store_id").alias("sid"),
    )


STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, store_id AS sid FROM staff
"""

# ---------------------------------------------------------------- spending


def customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid by every renter (payment.customer_id); NULL when none."""
    db = tables(spark, folder)
    spend = spend_per_customer(db).select("customer_id", money(F.col("total")).alias("total_spent"))
    return db.renter.select("customer_id", "first_name", "last_name").join(spend, "customer_id", "left")


CUSTOMER_SPENDING_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
spend AS (SELECT customer_id, sum(amount) AS total_spent FROM pay GROUP BY customer_id)
SELECT r.customer_id, r.first_name, r.last_name, CAST(s.total_spent AS DECIMAL(38,2)) AS total_spent
FROM renter r LEFT JOIN spend s ON s.customer_id = r.customer_id
"""


def customer_spend_rank(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Renters ranked by total paid (NULL last); the first k rows.

    The first k rows by (total desc, id) contain every row that outranks any
    of them, so ranking the k survivors gives their global rank.
    """
    from pyspark.sql import Window

    spending = customer_spending(spark, folder)
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    head = top_k(spending, order, k)
    w = Window.orderBy(F.col("total_spent").desc_nulls_last())
    return head.withColumn("spend_rank", F.rank().over(w).cast("int"))


CUSTOMER_SPEND_RANK_SQL = f"""
SELECT customer_id, first_name, last_name, total_spent,
       CAST(rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM ({CUSTOMER_SPENDING_SQL}) s
ORDER BY spend_rank, customer_id LIMIT 10
"""


def top_spenders(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Renters with the highest payment total over their own rentals."""
    db = tables(spark, folder)
    spend = spend_through_rentals(db)
    rows = db.renter.select("customer_id", full_name("first_name", "last_name").alias("name"), "email").join(
        spend, "customer_id"
    )
    out = rows.select(
        "customer_id", "name", "email",
        money(F.col("total")).alias("total"),
        F.col("payments").alias("payment_count"),
        ratio(F.col("total"), F.col("payments")).alias("avg_payment"),
    )
    return top_k(out, [F.col("total").desc(), F.col("customer_id").asc()], k)


_THROUGH_RENTALS = """
WITH pay AS (SELECT DISTINCT * FROM payment),
agg AS (SELECT r.customer_id, sum(p.amount) AS total, count(*) AS payments
        FROM pay p JOIN rental r ON r.rental_id = p.rental_id GROUP BY r.customer_id)
"""

TOP_SPENDERS_SQL = _THROUGH_RENTALS + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, c.email,
       CAST(a.total AS DECIMAL(38,2)) AS total, a.payments AS payment_count,
       CAST(a.total AS DOUBLE) / a.payments AS avg_payment
FROM renter c JOIN agg a ON a.customer_id = c.customer_id
ORDER BY total DESC, customer_id LIMIT 5
"""


def customer_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Paying renters classed Bronze (<50), Silver (<100), Gold (<200), VIP."""
    db = tables(spark, folder)
    spend = spend_through_rentals(db)
    rows = db.renter.select("customer_id", full_name("first_name", "last_name").alias("name")).join(spend, "customer_id")
    total = money(F.col("total"))
    level = bucketize(F.col("total"), [(50, "Bronze"), (100, "Silver"), (200, "Gold")], "VIP")
    return rows.select("customer_id", "name", total.alias("total"), level.alias("level"))


CUSTOMER_LEVELS_SQL = _THROUGH_RENTALS + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, CAST(a.total AS DECIMAL(38,2)) AS total,
       CASE WHEN a.total < 50 THEN 'Bronze' WHEN a.total < 100 THEN 'Silver' WHEN a.total < 200 THEN 'Gold' ELSE 'VIP' END AS level
FROM renter c JOIN agg a ON a.customer_id = c.customer_id
"""


def vip_customers(spark: SparkSession, folder: str, min_rentals: int = 30, min_spent: float = 100, k: int = 10) -> DataFrame:
    """Renters strictly above both a paid-rental count and a total; the k biggest."""
    db = tables(spark, folder)
    spend = spend_through_rentals(db).filter((F.col("payments") > min_rentals) & (F.col("total") > F.lit(min_spent)))
    rows = db.renter.select("customer_id", full_name("first_name", "last_name").alias("name")).join(spend, "customer_id")
    out = rows.select("customer_id", "name", F.col("payments").alias("rental_count"), money(F.col("total")).alias("total_spent"))
    return top_k(out, [F.col("total_spent").desc(), F.col("customer_id").asc()], k)


VIP_CUSTOMERS_SQL = _THROUGH_RENTALS + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, a.payments AS rental_count,
       CAST(a.total AS DECIMAL(38,2)) AS total_spent
FROM renter c JOIN agg a ON a.customer_id = c.customer_id
WHERE a.payments > 30 AND a.total > 100
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def city_spending(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Spend, payments and paying renters per city name; the k top cities."""
    db = tables(spark, folder)
    per_customer = spend_per_customer(db).join(db.renter.select("customer_id", "city"), "customer_id")
    per_city = per_customer.groupBy("city").agg(
        money(F.sum("total")).alias("total_spent"),
        F.sum("payments").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("paying_customers"),
    )
    return top_k(per_city, [F.col("total_spent").desc(), F.col("city").asc()], k)


CITY_SPENDING_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT r.city, CAST(sum(p.amount) AS DECIMAL(38,2)) AS total_spent, count(*) AS transactions,
       count(DISTINCT r.customer_id) AS paying_customers
FROM pay p JOIN renter r ON r.customer_id = p.customer_id
GROUP BY r.city ORDER BY total_spent DESC, city LIMIT 5
"""

# ---------------------------------------------------------------- films and revenue


def film_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals of every film through its copies; 0 for films never rented."""
    db = tables(spark, folder)
    counts = rentals_per_film(db)
    return db.film.select("film_id", "title").join(counts, "film_id", "left").select(
        "film_id", "title", F.coalesce(F.col("rental_count"), F.lit(0)).cast("long").alias("rental_count")
    )


FILM_POPULARITY_SQL = """
SELECT f.film_id, f.title, count(r.rental_id) AS rental_count
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id LEFT JOIN rental r ON r.inventory_id = i.inventory_id
GROUP BY f.film_id, f.title
"""


def film_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and revenue per title (namesakes merge); NULL revenue when unpaid."""
    db = tables(spark, folder)
    pay = db.payment.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    per_copy = (
        db.rental.select("rental_id", "inventory_id")
        .join(pay, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("revenue"))
    )
    per_film = (
        db.inventory.select("inventory_id", "film_id")
        .join(per_copy, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    )
    return (
        db.film.select("film_id", "title")
        .join(per_film, "film_id", "left")
        .groupBy("title")
        .agg(
            F.coalesce(F.sum("rentals"), F.lit(0)).cast("long").alias("rental_count"),
            money(F.sum("revenue")).alias("revenue"),
        )
    )


FILM_REVENUE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT f.title, count(DISTINCT r.rental_id) AS rental_count, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id LEFT JOIN rental r ON r.inventory_id = i.inventory_id
LEFT JOIN pay p ON p.rental_id = r.rental_id
GROUP BY f.title
"""


def sales_by_film_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, payment count and average payment per category name.

    Revenue is summed per film first; a film in two categories adds its
    payments to both.
    """
    db = tables(spark, folder)
    per_cat = (
        revenue_per_film(db)
        .join(category_links(db), "film_id")
        .groupBy("category")
        .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments"))
    )
    return per_cat.select(
        "category",
        money(F.col("total")).alias("total_sales"),
        F.col("payments").cast("long").alias("payment_count"),
        ratio(F.col("total"), F.col("payments")).alias("avg_payment"),
    )


_REVENUE_PATH = """
WITH pay AS (SELECT DISTINCT * FROM payment),
path AS (SELECT p.payment_id, p.amount, r.rental_id, r.customer_id AS rental_customer, i.inventory_id,
                i.store_id, f.film_id, f.title, f.rating
         FROM pay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
         JOIN film f ON f.film_id = i.film_id),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category)
"""

SALES_BY_FILM_CATEGORY_SQL = _REVENUE_PATH + """
SELECT c.name AS category, CAST(sum(path.amount) AS DECIMAL(38,2)) AS total_sales, count(*) AS payment_count,
       CAST(sum(path.amount) AS DOUBLE) / count(*) AS avg_payment
FROM path JOIN fc ON fc.film_id = path.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
"""


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store owning the rented copy, with its location and manager.

    Staff is a small fixed table (three members per store), so the store
    labels are broadcast to the per-store totals.
    """
    db = tables(spark, folder)
    per_store = (
        revenue_per_copy(db)
        .join(db.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(money(F.sum("total")).alias("total_sales"))
    )
    staff = db.staff
    stores = staff.select(
        "store_id", "store_manager_id", F.concat(F.col("store_city"), F.lit(","), F.col("store_country")).alias("store")
    ).distinct()
    managers = staff.select(F.col("staff_id").alias("store_manager_id"), full_name("first_name", "last_name").alias("manager"))
    labels = stores.join(managers, "store_manager_id", "left").select("store_id", "store", "manager")
    return per_store.join(F.broadcast(labels), "store_id", "left").select("store_id", "store", "manager", "total_sales")


SALES_BY_STORE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
per_store AS (SELECT i.store_id, CAST(sum(p.amount) AS DECIMAL(38,2)) AS total_sales
              FROM pay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
              GROUP BY i.store_id),
stores AS (SELECT DISTINCT store_id, store_manager_id, store_city || ',' || store_country AS store FROM staff),
labels AS (SELECT s.store_id, s.store, m.first_name || ' ' || m.last_name AS manager
           FROM stores s LEFT JOIN staff m ON m.staff_id = s.store_manager_id)
SELECT p.store_id, l.store, l.manager, p.total_sales FROM per_store p LEFT JOIN labels l ON l.store_id = p.store_id
"""


def revenue_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Payment total, average and count per stored rating value."""
    db = tables(spark, folder)
    per_rating = (
        revenue_per_film(db)
        .join(db.film.select("film_id", "rating"), "film_id")
        .groupBy("rating")
        .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments"))
    )
    return per_rating.select(
        "rating", money(F.col("total")).alias("total"),
        ratio(F.col("total"), F.col("payments")).alias("avg_payment"),
        F.col("payments").cast("long").alias("payment_count"),
    )


REVENUE_BY_RATING_SQL = _REVENUE_PATH + """
SELECT rating, CAST(sum(amount) AS DECIMAL(38,2)) AS total, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_payment,
       count(*) AS payment_count
FROM path GROUP BY rating
"""


def top_films_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n highest-revenue titles in each category, numbered 1..n.

    row_number <= n over a category window plans with a partial group limit
    before the shuffle, so each task forwards at most n titles per category.
    """
    from pyspark.sql import Window

    db = tables(spark, folder)
    per_title = (
        revenue_per_film(db)
        .join(db.film.select("film_id", "title"), "film_id")
        .join(category_links(db), "film_id")
        .groupBy("category", "title")
        .agg(F.sum("total").alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("title").asc())
    return (
        per_title.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= n)
        .select("category", "position", "title", money(F.col("revenue")).alias("revenue"))
    )


TOP_FILMS_PER_CATEGORY_SQL = _REVENUE_PATH + """
, per_title AS (SELECT c.name AS category, path.title, sum(path.amount) AS revenue
               FROM path JOIN fc ON fc.film_id = path.film_id JOIN category c ON c.category_id = fc.category_id
               GROUP BY c.name, path.title)
SELECT category, position, title, revenue FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, title) AS INTEGER) AS position,
         title, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM per_title) t
WHERE position <= 3
"""


def actor_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per actor: linked films and the full revenue of each; the k highest."""
    db = tables(spark, folder)
    links = db.film_actor.select("actor_id", "film_id")
    film_rev = revenue_per_film(db).select("film_id", "total")
    per_actor = (
        links.join(film_rev, "film_id", "left")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("film_count"), F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"))
    )
    out = db.actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id", "left").select(
        "actor_id", "first_name", "last_name",
        F.coalesce(F.col("film_count"), F.lit(0)).cast("long").alias("film_count"),
        money(F.round(F.coalesce(F.col("revenue"), F.lit(0)), 2)).alias("revenue"),
    )
    return top_k(out, [F.col("revenue").desc(), F.col("actor_id").asc()], k)


ACTOR_REVENUE_SQL = _REVENUE_PATH + """
, film_rev AS (SELECT film_id, sum(amount) AS total FROM path GROUP BY film_id),
fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
per_actor AS (SELECT fa.actor_id, count(*) AS film_count, coalesce(sum(fr.total), 0) AS revenue
              FROM fa LEFT JOIN film_rev fr ON fr.film_id = fa.film_id GROUP BY fa.actor_id)
SELECT a.actor_id, a.first_name, a.last_name, coalesce(p.film_count, 0) AS film_count,
       CAST(round(coalesce(p.revenue, 0), 2) AS DECIMAL(38,2)) AS revenue
FROM actor a LEFT JOIN per_actor p ON p.actor_id = a.actor_id
ORDER BY revenue DESC, actor_id LIMIT 10
"""


def top_actors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k actors linked to the most distinct films."""
    db = tables(spark, folder)
    counts = db.film_actor.groupBy("actor_id").agg(F.count(F.lit(1)).alias("film_count"))
    out = db.actor.select("actor_id", "first_name", "last_name").join(counts, "actor_id", "left").select(
        "actor_id", "first_name", "last_name", F.coalesce(F.col("film_count"), F.lit(0)).cast("long").alias("film_count")
    )
    return top_k(out, [F.col("film_count").desc(), F.col("actor_id").asc()], k)


TOP_ACTORS_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id, a.first_name, a.last_name, count(fa.film_id) AS film_count
FROM actor a LEFT JOIN fa ON fa.actor_id = a.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name ORDER BY film_count DESC, actor_id LIMIT 5
"""


def most_rented_films(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Films with rental rank <= k (ties at the cut kept), with dense rank."""
    db = tables(spark, folder)
    ranked = rank_by_value(rentals_per_film(db), "rental_count", rank_col="rental_rank", dense_col="dense_rank",
                           value_is_count=True)
    return (
        ranked.filter(F.col("rental_rank") <= k)
        .join(db.film.select("film_id", "title"), "film_id")
        .select("film_id", "title", F.col("rental_count").cast("long").alias("rental_count"), "rental_rank", "dense_rank")
    )


_RENTED_FILMS = """
WITH per_film AS (SELECT f.film_id, f.title, count(*) AS rental_count
                  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
                  GROUP BY f.film_id, f.title)
"""

MOST_RENTED_FILMS_SQL = _RENTED_FILMS + """
SELECT * FROM (
  SELECT film_id, title, rental_count,
         CAST(rank() OVER (ORDER BY rental_count DESC) AS INTEGER) AS rental_rank,
         CAST(dense_rank() OVER (ORDER BY rental_count DESC) AS INTEGER) AS dense_rank
  FROM per_film) t WHERE rental_rank <= 10
"""


def rank_films_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Every rented film with rank, dense rank and percent rank by rentals."""
    db = tables(spark, folder)
    ranked = rank_by_value(rentals_per_film(db), "rental_count", rank_col="rental_rank", dense_col="dense_rank",
                           percent_col="pct_rank", value_is_count=True)
    return ranked.select("film_id", F.col("rental_count").cast("long").alias("rental_count"), "rental_rank", "dense_rank", "pct_rank")


RANK_FILMS_BY_RENTALS_SQL = _RENTED_FILMS + """
SELECT film_id, rental_count,
       CAST(rank() OVER (ORDER BY rental_count DESC) AS INTEGER) AS rental_rank,
       CAST(dense_rank() OVER (ORDER BY rental_count DESC) AS INTEGER) AS dense_rank,
       CAST(percent_rank() OVER (ORDER BY rental_count DESC) AS DOUBLE) AS pct_rank
FROM per_film
"""


def rental_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every rental with renter name, title and dates; dangling rentals drop out."""
    db = tables(spark, folder)
    films = db.inventory.select("inventory_id", "film_id").join(db.film.select("film_id", "title"), "film_id")
    return (
        db.rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
        .join(db.renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name")), "customer_id")
        .join(films, "inventory_id")
        .select("rental_id", "customer_name", "title", "rental_date", "return_date")
    )


RENTAL_DETAILS_SQL = """
SELECT r.rental_id, c.first_name || ' ' || c.last_name AS customer_name, f.title, r.rental_date, r.return_date
FROM rental r JOIN renter c ON c.customer_id = r.customer_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
"""

# ---------------------------------------------------------------- time series


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Payment total per UTC calendar year and month."""
    db = tables(spark, folder)
    return (
        db.payment.select(F.year("payment_date").alias("year"), F.month("payment_date").alias("month"), "amount")
        .groupBy("year", "month")
        .agg(money(F.sum("amount")).alias("revenue"))
    )


MONTHLY_REVENUE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT CAST(year(timezone('UTC', payment_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', payment_date)) AS INTEGER) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM pay GROUP BY 1, 2
"""


def rentals_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rental count per UTC calendar year and month."""
    db = tables(spark, folder)
    return (
        db.rental.select(F.year("rental_date").alias("year"), F.month("rental_date").alias("month"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy("year", "month")
    )


RENTALS_PER_MONTH_SQL = """
SELECT CAST(year(timezone('UTC', rental_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', rental_date)) AS INTEGER) AS month, count(*) AS rental_count
FROM rental GROUP BY 1, 2
"""


def rentals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per UTC hour of day, busiest first."""
    db = tables(spark, folder)
    counts = db.rental.groupBy(F.hour("rental_date").alias("hour")).agg(F.count(F.lit(1)).alias("rental_count"))
    return counts.orderBy(F.col("rental_count").desc(), F.col("hour").asc())


RENTALS_BY_HOUR_SQL = """
SELECT CAST(hour(timezone('UTC', rental_date)) AS INTEGER) AS hour, count(*) AS rental_count
FROM rental GROUP BY 1 ORDER BY rental_count DESC, hour
"""


def rental_duration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Average calendar days out: overall, and the k titles with the longest."""
    db = tables(spark, folder)
    returned = db.rental.filter(F.col("return_date").isNotNull()).select(
        "inventory_id", F.datediff(F.to_date("return_date"), F.to_date("rental_date")).alias("days")
    )
    overall = returned.agg(F.avg("days").cast("double").alias("avg_days")).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("title"), "avg_days"
    )
    per_copy = returned.groupBy("inventory_id").agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("n"))
    films = db.inventory.select("inventory_id", "film_id").join(db.film.select("film_id", "title"), "film_id")
    per_title = (
        per_copy.join(films, "inventory_id")
        .groupBy("title")
        .agg((F.sum("days").cast("double") / F.sum("n")).alias("avg_days"))
    )
    titles = top_k(per_title, [F.col("avg_days").desc(), F.col("title").asc()], k).select(
        F.lit("title").alias("scope"), "title", "avg_days"
    )
    return overall.unionByName(titles)


RENTAL_DURATION_SQL = """
WITH returned AS (SELECT inventory_id,
                         CAST(timezone('UTC', return_date) AS DATE) - CAST(timezone('UTC', rental_date) AS DATE) AS days
                  FROM rental WHERE return_date IS NOT NULL)
SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS title, CAST(avg(days) AS DOUBLE) AS avg_days FROM returned
UNION ALL
SELECT * FROM (
  SELECT 'title' AS scope, f.title, CAST(sum(days) AS DOUBLE) / count(*) AS avg_days
  FROM returned r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  GROUP BY f.title ORDER BY avg_days DESC, f.title LIMIT 10) t
"""


def rental_partition_profile(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """Rows per partition when the rental table is spread over ``partitions``,
    to check balance before a large join."""
    return partition_profile(tables(spark, folder).rental, partitions)

# ---------------------------------------------------------------- special features


def feature_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Films and revenue per special feature; a film counts in each of its features."""
    db = tables(spark, folder)
    listed = F.array_distinct(F.array_compact("special_features"))
    features = db.film.select("film_id", F.explode(listed).alias("feature"))
    counted = features.join(revenue_per_film(db), "film_id", "left").groupBy("feature").agg(
        F.count(F.lit(1)).alias("film_count"),
        F.coalesce(F.sum("payments"), F.lit(0)).cast("long").alias("payment_count"),
        money(F.coalesce(F.sum("total"), F.lit(0))).alias("revenue"))
    return counted.withColumn("revenue_per_film", ratio(F.col("revenue"), F.col("film_count")))


FEATURE_REVENUE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
per_film AS (SELECT i.film_id, count(*) AS n, sum(p.amount) AS total FROM pay p
             JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id),
features AS (SELECT DISTINCT film_id, feature FROM (SELECT film_id, unnest(special_features) AS feature FROM film) t
             WHERE feature IS NOT NULL)
SELECT feature, count(*) AS film_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS payment_count,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(total), 0) AS DOUBLE) / count(*) AS revenue_per_film
FROM features f LEFT JOIN per_film p ON p.film_id = f.film_id GROUP BY feature
"""

# ---------------------------------------------------------------- questions in SQL

REPORT_VIEWS = {"customer_list": customer_list, "customer_spending": customer_spending}

OUTSPENDING_RENTERS = """
WITH payers AS (
  SELECT l.id AS customer_id, l.name, l.city, l.country, s.total_spent,
         sum(s.total_spent) OVER city AS city_total, count(*) OVER city AS city_payers
  FROM customer_list l JOIN customer_spending s ON s.customer_id = l.id
  WHERE s.total_spent IS NOT NULL
  WINDOW city AS (PARTITION BY l.city, l.country))
SELECT customer_id, name, city, country, total_spent, CAST(city_total AS DOUBLE) / city_payers AS city_average
FROM payers WHERE total_spent * city_payers > city_total
"""


def query_report_views(spark: SparkSession, folder: str, question: str = OUTSPENDING_RENTERS) -> DataFrame:
    """Answer a SELECT over the reports in REPORT_VIEWS, which it reads as views;
    by default, which renters spent more than their city's average payer."""
    for name, report in REPORT_VIEWS.items():
        report(spark, folder).createOrReplaceTempView(name)
    return spark.sql(question)
