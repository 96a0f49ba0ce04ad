"""Shared building blocks of the rental reports.

The *revenue path* is payment -> rental (rental_id) -> inventory
(inventory_id) -> film (film_id), all inner joins.  Reports that need revenue
per film, per copy or per store aggregate along the path as early as
possible: after the payment/rental join the rows are summed per copy
(combined map-side), then per film, so the later joins see one row per copy or
film instead of one row per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import pin_utc
from quarry.sources.tables import Tables


def tables(spark: SparkSession, folder: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, folder)


def payments_by_rental(db: Tables) -> DataFrame:
    """Payments without verbatim copies, keyed for the join to rental.

    Copies are removed by a hash aggregate on (rental_id, payment_id) that
    combines map-side, so even a group of copies holding a large share of
    the rows leaves each task as one row before the exchange.
    """
    return db.raw("payment").dropDuplicates(["rental_id", "payment_id"])


def paid_rentals(db: Tables) -> DataFrame:
    """(inventory_id, customer_id of the rental, amount) per payment."""
    pay = payments_by_rental(db).select("rental_id", "amount")
    return pay.join(db.rental.select("rental_id", "inventory_id", "customer_id"), "rental_id")


def revenue_per_copy(db: Tables) -> DataFrame:
    """inventory_id, total, payments: summed along payment -> rental."""
    return paid_rentals(db).groupBy("inventory_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")
    )


def revenue_per_film(db: Tables) -> DataFrame:
    """film_id, total, payments for films on the revenue path (film exists)."""
    per_film = (
        revenue_per_copy(db)
        .join(db.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments"))
    )
    return per_film.join(db.film.select("film_id"), "film_id", "left_semi")


def rentals_per_film(db: Tables) -> DataFrame:
    """film_id, rental_count over rentals whose copy and film exist."""
    per_copy = db.rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (
        per_copy.join(db.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("n").alias("rental_count"))
    )
    return per_film.join(db.film.select("film_id"), "film_id", "left_semi")


def spend_per_customer(db: Tables) -> DataFrame:
    """customer_id (payment.customer_id), total, payments."""
    return db.payment.groupBy("customer_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")
    )


def spend_through_rentals(db: Tables) -> DataFrame:
    """customer_id of the rental, total and payment count of its payments."""
    return paid_rentals(db).groupBy("customer_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")
    )


def category_links(db: Tables) -> DataFrame:
    """film_id, category name for links whose category exists.

    The category table is a small fixed dimension (it does not grow with the
    data), so it is broadcast.
    """
    cat = F.broadcast(db.category.select("category_id", F.col("name").alias("category")))
    return db.film_category.select("film_id", "category_id").join(cat, "category_id").select("film_id", "category")
