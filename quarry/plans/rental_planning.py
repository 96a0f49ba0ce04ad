"""Reports that steer the rental shops: which titles run out, what each store is
owed at month ends, and what to suggest to a renter next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import money
from quarry.operators.sequence import running_sum
from quarry.plans.rental_lookups import DEFAULT_EFFECTIVE_DATE, charged_rentals
from quarry.plans.rental_paths import tables
from quarry.session import fresh_dir

# ---------------------------------------------------------------- stockouts


def changes_of_use(periods: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Per key and moment at which it changes: ``change`` and ``out``, the number of
    ``periods`` (start, end; the end is free again) that are running from then on."""
    edges = F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("step")),
                              F.struct(F.col("end").alias("time"), F.lit(-1).alias("step"))))
    steps = periods.select(*keys, edges.alias("_e")).groupBy(*keys, "_e.time").agg(F.sum("_e.step").alias("change"))
    return running_sum(steps.filter("change != 0"), keys, "time", "change", out)


def film_stockouts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_EFFECTIVE_DATE) -> DataFrame:
    """How often and how long each store had every copy of a film out, up to ``as_of``.

    Each rental is a step up when the copy leaves and a step down when it is back;
    running sums of the steps tell how many are out.  They run first per copy,
    where overlapping rentals count once, then per film and store.
    """
    db = tables(spark, folder)
    until = F.lit(as_of)
    end = F.least(F.coalesce("return_date", until), until)
    rentals = db.rental.select("inventory_id", F.col("rental_date").alias("start"), end.alias("end")).filter(
        F.col("start") < F.col("end"))
    use = changes_of_use(rentals, ["inventory_id"], "rentals")
    leaves, returns = F.col("rentals") == F.col("change"), F.col("rentals") == 0
    moves = use.filter(leaves | returns).select("inventory_id", "time", F.when(returns, -1).otherwise(1).alias("step"))

    title = ["film_id", "store_id"]
    copies = db.inventory.groupBy(*title).agg(F.count(F.lit(1)).alias("copies"))
    steps = moves.join(db.inventory.select("inventory_id", *title), "inventory_id").groupBy(*title, "time").agg(
        F.sum("step").alias("change")).filter("change != 0")
    levels = running_sum(steps, title, "time", "change", "out").join(copies, title)
    starts = F.col("out") == F.col("copies")
    ends = F.col("out") - F.col("change") == F.col("copies")
    micros = F.unix_micros("time")
    found = levels.groupBy(*title).agg(
        F.max("out").alias("most_out"), F.count_if(starts).alias("stockouts"),
        F.sum(F.when(ends, micros).when(starts, -micros)).alias("micros_out"))
    return copies.join(found, title, "left").select(
        *title, "copies", F.coalesce("most_out", F.lit(0)).cast("long").alias("most_out"),
        F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
        (F.coalesce("micros_out", F.lit(0)) / F.lit(3.6e9)).alias("hours_out"))


FILM_STOCKOUTS_SQL = """
WITH spans AS (SELECT inventory_id, rental_date AS s,
                      least(coalesce(return_date, TIMESTAMPTZ '2025-12-31 23:59:59+00'), TIMESTAMPTZ '2025-12-31 23:59:59+00') AS e
               FROM rental),
moments AS (SELECT i.film_id, i.store_id, t, lead(t) OVER (PARTITION BY i.film_id, i.store_id ORDER BY t) AS next
            FROM (SELECT DISTINCT i.film_id, i.store_id, unnest([s, e]) AS t
                  FROM spans JOIN inventory i USING (inventory_id) WHERE s < e) i),
levels AS (SELECT m.film_id, m.store_id, m.t, m.next, count(DISTINCT i.inventory_id) AS n
           FROM moments m JOIN inventory i ON i.film_id = m.film_id AND i.store_id = m.store_id
           JOIN spans p ON p.inventory_id = i.inventory_id AND p.s <= m.t AND p.e > m.t
           GROUP BY ALL),
copies AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
full_spans AS (SELECT l.*, lag(next) OVER (PARTITION BY film_id, store_id ORDER BY t) AS previous_end
               FROM levels l JOIN copies c USING (film_id, store_id) WHERE n = copies),
summed AS (SELECT film_id, store_id, count(*) FILTER (previous_end IS DISTINCT FROM t) AS stockouts,
                  sum(epoch_us(next) - epoch_us(t)) / 3.6e9 AS hours_out FROM full_spans GROUP BY ALL)
SELECT c.film_id, c.store_id, c.copies,
       coalesce((SELECT max(n) FROM levels l WHERE l.film_id = c.film_id AND l.store_id = c.store_id), 0) AS most_out,
       coalesce(s.stockouts, 0) AS stockouts, CAST(coalesce(s.hours_out, 0) AS DOUBLE) AS hours_out
FROM copies c LEFT JOIN summed s USING (film_id, store_id)
"""

# ---------------------------------------------------------------- month ends


def month_end_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: fees charged, payments received, and what the store's
    renters owe on the month's last day.

    A renter belongs to the store of the renter table.  Sums are taken per renter
    and month before they meet it; balances run over each store's months.
    """
    db = tables(spark, folder)
    rentals = db.rental.select("customer_id", "inventory_id", "rental_date", "return_date")
    fees = charged_rentals(db, rentals).groupBy("customer_id", F.last_day("rental_date").alias("month_end")).agg(
        F.sum("rental_rate").alias("rental_fees"), F.sum("late_fee").alias("late_fees"))
    paid = db.payment.groupBy("customer_id", F.last_day("payment_date").alias("month_end")).agg(
        F.sum("amount").alias("payments"))
    sums = ["rental_fees", "late_fees", "payments"]
    months = fees.unionByName(paid, allowMissingColumns=True).join(db.renter.select("customer_id", "store_id"), "customer_id").groupBy(
        "store_id", "month_end").agg(*[money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in sums])
    so_far = Window.partitionBy("store_id").orderBy("month_end")
    change = F.col("rental_fees") + F.col("late_fees") - F.col("payments")
    return months.withColumn("balance", money(F.sum(change).over(so_far))).select("store_id", "month_end", *sums, "balance")


MONTH_END_RECEIVABLES_SQL = """
WITH entries AS (
  SELECT r.customer_id, last_day(CAST(timezone('UTC', r.rental_date) AS DATE)) AS month_end, f.rental_rate AS rental_fees,
         CASE WHEN r.return_date IS NULL THEN 0
              ELSE greatest(0, (CAST(timezone('UTC', r.return_date) AS DATE)
                                - CAST(timezone('UTC', r.rental_date) AS DATE)) - f.rental_duration) END AS late_fees,
         0 AS payments
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  UNION ALL
  SELECT customer_id, last_day(CAST(timezone('UTC', payment_date) AS DATE)), 0, 0, amount FROM (SELECT DISTINCT * FROM payment)),
months AS (SELECT c.store_id, month_end, sum(rental_fees) AS rental_fees, sum(late_fees) AS late_fees, sum(payments) AS payments
           FROM entries JOIN renter c USING (customer_id) GROUP BY ALL)
SELECT store_id, month_end, CAST(rental_fees AS DECIMAL(38,2)) AS rental_fees, CAST(late_fees AS DECIMAL(38,2)) AS late_fees,
       CAST(payments AS DECIMAL(38,2)) AS payments,
       CAST(sum(rental_fees + late_fees - payments) OVER (PARTITION BY store_id ORDER BY month_end) AS DECIMAL(38,2)) AS balance
FROM months
"""

# ---------------------------------------------------------------- suggestions

DEFAULT_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
HALF_LIFE_DAYS = 90  # a rental counts half as much as one this many days later
CHAIN_WEIGHT = 50.0  # rentals that the whole chain's taste adds to those of one store


def unseen_best(renters: DataFrame, ranking: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Each renter's ``k`` best films of the group's ranking that the renter has not seen.

    ``ranking`` numbers the films of each group from 1.  A renter who has seen n
    films finds the k best others among the first k + n, so the rows looked at
    grow with the renters and their rentals, not with their product."""
    counts = seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    places = F.explode(F.sequence(F.lit(1), (F.coalesce("_n", F.lit(0)) + k).cast("int")))
    looked_at = renters.join(counts, "customer_id", "left").select("customer_id", "group", places.alias("place"))
    new = looked_at.join(ranking, ["group", "place"]).join(seen, ["customer_id", "film_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy("place")
    return new.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "customer_id", "rank", "film_id", "score")


def rank_films(scores: DataFrame) -> DataFrame:
    """Number the films of each group, best score first, ties by film_id."""
    order = Window.partitionBy("group").orderBy(F.desc("score"), "film_id")
    return scores.select("group", "film_id", "score", F.row_number().over(order).alias("place"))


def store_tastes(past: DataFrame, renters: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per store and film, the share of the store's next rentals that it is likely to get.

    Recent rentals weigh more, and a store with few rentals leans on the whole chain."""
    age = F.datediff(F.lit(cutoff), "rental_date")
    weighed = past.join(renters, "customer_id").groupBy("group", "film_id").agg(
        F.sum(F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).alias("w"))
    chain = weighed.groupBy("film_id").agg(F.sum("w").alias("film_w"))
    total = chain.agg(F.sum("film_w").alias("all_w"))
    stores = weighed.groupBy("group").agg(F.sum("w").alias("store_w"))
    prior = F.lit(CHAIN_WEIGHT) * F.col("film_w") / F.col("all_w")
    # Every store gets every film, as a renter may need any; both lists are catalog-sized.
    every = renters.select("group").distinct().join(stores, "group", "left").crossJoin(chain.crossJoin(total))
    score = (F.coalesce("w", F.lit(0.0)) + prior) / (F.coalesce("store_w", F.lit(0.0)) + CHAIN_WEIGHT)
    return every.join(weighed, ["group", "film_id"], "left").select("group", "film_id", F.round(score, 12).alias("score"))


def share_reached(suggested: DataFrame, later: DataFrame) -> DataFrame:
    """The share of renters with later rentals that were new to them who rent a suggested film."""
    hits = later.join(suggested, ["customer_id", "film_id"], "left_semi").select("customer_id").distinct()
    renters = later.select("customer_id").distinct().join(hits.withColumn("hit", F.lit(1)), "customer_id", "left")
    return renters.agg((F.count("hit") / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("share"))


def recommend_films(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF, k: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Suggest to every renter ``k`` films they have not rented before ``cutoff``.

    Learned from the rentals before it and judged on those after it: the share of
    renters who then rent a suggested film, beside that of suggesting the most
    rented films, is stored under ``out_dir``/quality, the suggestions beside it.
    """
    db = tables(spark, folder)
    out_dir = out_dir or fresh_dir(spark, "suggestions")
    rentals = db.rental.select("customer_id", "inventory_id", "rental_date").join(
        db.inventory.select("inventory_id", "film_id"), "inventory_id")
    past, later = rentals.filter(F.col("rental_date") < F.lit(cutoff)), rentals.filter(F.col("rental_date") >= F.lit(cutoff))
    seen = past.select("customer_id", "film_id").distinct()
    renters = db.renter.select("customer_id", F.col("store_id").alias("group"))
    unseen_best(renters, rank_films(store_tastes(past, renters, cutoff)), seen, k).write.mode("overwrite").parquet(
        f"{out_dir}/suggestions")
    suggested = spark.read.parquet(f"{out_dir}/suggestions")

    most_rented = past.groupBy(F.lit(0).alias("group"), "film_id").agg(F.count(F.lit(1)).alias("score"))
    usual = unseen_best(renters.withColumn("group", F.lit(0)), rank_films(most_rented), seen, k)
    new_later = later.select("customer_id", "film_id").distinct().join(seen, ["customer_id", "film_id"], "left_anti").join(
        renters, "customer_id", "left_semi")
    share_reached(suggested, new_later).withColumn("suggestions", F.lit("store taste")).union(
        share_reached(usual, new_later).withColumn("suggestions", F.lit("most rented"))).write.mode("overwrite").parquet(
        f"{out_dir}/quality")
    return suggested
