"""Rental reports and lookups against their SQL statements, run in DuckDB.

Run on the sf0.01 tables and on the small "odd" copy, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from quarry.plans import rental_lookups as L
from quarry.plans import rental_reports as R
from tests.oracle import assert_same_rows

CASES = [
    (R.film_categories, R.FILM_CATEGORIES_SQL),
    (R.films_per_category, R.FILMS_PER_CATEGORY_SQL),
    (R.category_film_stats, R.CATEGORY_FILM_STATS_SQL),
    (R.length_distribution, R.LENGTH_DISTRIBUTION_SQL),
    (R.feature_revenue, R.FEATURE_REVENUE_SQL),
    (R.actor_info, R.ACTOR_INFO_SQL),
    (R.film_list, R.FILM_LIST_SQL),
    (R.film_list_capitalized, R.FILM_LIST_CAPITALIZED_SQL),
    (R.customer_list, R.CUSTOMER_LIST_SQL),
    (R.staff_list, R.STAFF_LIST_SQL),
    (R.customer_spending, R.CUSTOMER_SPENDING_SQL),
    (R.customer_spend_rank, R.CUSTOMER_SPEND_RANK_SQL),
    (R.top_spenders, R.TOP_SPENDERS_SQL),
    (R.customer_levels, R.CUSTOMER_LEVELS_SQL),
    (R.vip_customers, R.VIP_CUSTOMERS_SQL),
    (R.city_spending, R.CITY_SPENDING_SQL),
    (R.film_popularity, R.FILM_POPULARITY_SQL),
    (R.film_revenue, R.FILM_REVENUE_SQL),
    (R.sales_by_film_category, R.SALES_BY_FILM_CATEGORY_SQL),
    (R.sales_by_store, R.SALES_BY_STORE_SQL),
    (R.revenue_by_rating, R.REVENUE_BY_RATING_SQL),
    (R.top_films_per_category, R.TOP_FILMS_PER_CATEGORY_SQL),
    (R.actor_revenue, R.ACTOR_REVENUE_SQL),
    (R.top_actors, R.TOP_ACTORS_SQL),
    (R.most_rented_films, R.MOST_RENTED_FILMS_SQL),
    (R.rank_films_by_rentals, R.RANK_FILMS_BY_RENTALS_SQL),
    (R.rental_details, R.RENTAL_DETAILS_SQL),
    (R.monthly_revenue, R.MONTHLY_REVENUE_SQL),
    (R.rentals_per_month, R.RENTALS_PER_MONTH_SQL),
    (R.rentals_by_hour, R.RENTALS_BY_HOUR_SQL),
    (R.rental_duration, R.RENTAL_DURATION_SQL),
    (L.get_customer_spending, L.GET_CUSTOMER_SPENDING_SQL),
    (L.get_total_rentals, L.GET_TOTAL_RENTALS_SQL),
    (L.get_customer_tier, L.GET_CUSTOMER_TIER_SQL),
    (L.top_customers, L.TOP_CUSTOMERS_SQL),
    (L.films_by_category, L.FILMS_BY_CATEGORY_SQL),
    (L.customer_rental_history, L.CUSTOMER_RENTAL_HISTORY_SQL),
    (L.inventory_in_stock, L.INVENTORY_IN_STOCK_SQL),
    (L.film_in_stock, L.FILM_IN_STOCK_SQL),
    (L.film_not_in_stock, L.FILM_NOT_IN_STOCK_SQL),
    (L.inventory_held_by_customer, L.INVENTORY_HELD_BY_CUSTOMER_SQL),
    (L.get_customer_balance, L.GET_CUSTOMER_BALANCE_SQL),
    (L.rewards_report, L.REWARDS_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(fn(spark, folder), sql, folder)
