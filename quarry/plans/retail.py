"""Retail, people and staff reports over the order tables.

Sales are line items joined to their order (o_orderkey) and part
(p_partkey); total = quantity * price with price = p_retailprice.  Repeated
line rows count each time.  People are one per customer row, in the city of
the customer's nation, aged 18 + c_custkey % 50; employees are one per
customer row, in the department c_mktsegment, paid c_acctbal.

Plans aggregate line items on the narrowest key they need (part, order,
customer) before joining the dimensions: the order join only tests that the
order exists (orders are unique on o_orderkey), and the price multiplies the
summed quantity once per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import bucketize, ratio, round_half_up_div
from quarry.operators.relational import top_k
from quarry.session import fresh_dir, pin_utc
from quarry.sources.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, folder)


def _sold_lines(db: Tables, *extra: str) -> DataFrame:
    """Line items whose order exists (l_partkey, l_quantity and ``extra``)."""
    orders = db.orders.select(F.col("o_orderkey").alias("l_orderkey"))
    return db.lineitem.select("l_orderkey", "l_partkey", "l_quantity", *extra).join(orders, "l_orderkey", "left_semi")


def _priced(per_part: DataFrame, db: Tables, *part_cols: str) -> DataFrame:
    """Attach the part's price (and columns) to per-part sums.

    revenue = price * units; ``tlines`` counts the lines whose total is known
    (quantity and price present), the denominator of average totals.
    """
    part = db.part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice", *part_cols)
    return (
        per_part.join(part, "l_partkey")
        .withColumn("revenue", F.col("p_retailprice") * F.col("units"))
        .withColumn("tlines", F.when(F.col("p_retailprice").isNotNull(), F.col("qlines")).otherwise(F.lit(0)))
    )


def _per_part(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy("l_partkey", *keys).agg(
        F.sum("l_quantity").alias("units"), F.count(F.lit(1)).alias("lines"), F.count("l_quantity").alias("qlines")
    )


def _people(db: Tables) -> DataFrame:
    nation = F.broadcast(db.nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("city")))
    return db.customer.join(nation, "c_nationkey").withColumn("age", (F.lit(18) + F.col("c_custkey") % 50).cast("int"))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sale lines, average ticket and units per product category."""
    db = _tables(spark, folder)
    priced = _priced(_per_part(_sold_lines(db)), db, "p_type")
    per_cat = priced.groupBy(F.col("p_type").alias("category")).agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("sale_count"), F.sum("units").alias("units"),
        F.sum("tlines").alias("tlines"),
    )
    return per_cat.select(
        "category", "revenue", F.col("sale_count").cast("long").alias("sale_count"),
        ratio(F.col("revenue"), F.col("tlines")).alias("avg_ticket"), "units",
    )


_SALES = """
WITH sales AS (SELECT l.l_orderkey, l.l_quantity AS quantity, p.p_retailprice AS price,
                      l.l_quantity * p.p_retailprice AS total, l.l_shipdate AS date, p.p_type AS category,
                      p.p_partkey, p.p_name AS product, o.o_custkey
               FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey)
"""

SALES_BY_CATEGORY_SQL = _SALES + """
SELECT category, sum(total) AS revenue, count(*) AS sale_count, avg(total) AS avg_ticket, sum(quantity) AS units
FROM sales GROUP BY category
"""


def top_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k parts with the highest revenue, with units and sale lines."""
    db = _tables(spark, folder)
    priced = _priced(_per_part(_sold_lines(db)), db, "p_name")
    out = priced.select(
        F.col("l_partkey").alias("p_partkey"), F.col("p_name").alias("product"), "units", "revenue",
        F.col("lines").cast("long").alias("transactions"),
    )
    return top_k(out, [F.col("revenue").desc(), F.col("p_partkey").asc()], k)


TOP_PRODUCTS_SQL = _SALES + """
SELECT p_partkey, product, sum(quantity) AS units, sum(total) AS revenue, count(*) AS transactions
FROM sales GROUP BY p_partkey, product ORDER BY revenue DESC, p_partkey LIMIT 5
"""


def _per_customer(db: Tables) -> DataFrame:
    """o_custkey with revenue, lines, units and priced lines, summed per order.

    Line items rarely repeat a part within an order, so the price is joined
    per line and the first aggregate is per order (several lines each),
    before the order join.
    """
    part = db.part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice")
    lines = db.lineitem.select("l_orderkey", "l_partkey", "l_quantity").join(part, "l_partkey")
    total = F.col("l_quantity") * F.col("p_retailprice")
    per_order = lines.groupBy("l_orderkey").agg(
        F.sum(total).alias("revenue"), F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("units"),
        F.count(total).alias("tlines"),
    )
    orders = db.orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    return per_order.join(orders, "l_orderkey")


def top_buyers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k customers with the highest spend, with city, lines and average."""
    db = _tables(spark, folder)
    per_cust = _per_customer(db).groupBy("o_custkey").agg(
        F.sum("revenue").alias("spend"), F.sum("lines").alias("purchases"), F.sum("tlines").alias("tlines")
    )
    people = _people(db).select(F.col("c_custkey").alias("o_custkey"), "c_name", "city")
    out = per_cust.join(people, "o_custkey").select(
        F.col("o_custkey").alias("c_custkey"), "c_name", "city", "spend",
        F.col("purchases").cast("long").alias("purchases"),
        ratio(F.col("spend"), F.col("tlines")).alias("avg_spend"),
    )
    return top_k(out, [F.col("spend").desc(), F.col("c_custkey").asc()], k)


TOP_BUYERS_SQL = _SALES + """
SELECT c.c_custkey, c.c_name, n.n_name AS city, sum(s.total) AS spend, count(*) AS purchases, avg(s.total) AS avg_spend
FROM sales s JOIN customer c ON c.c_custkey = s.o_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY c.c_custkey, c.c_name, n.n_name ORDER BY spend DESC, c_custkey LIMIT 5
"""


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sale lines per calendar year and month of the ship date."""
    db = _tables(spark, folder)
    lines = _sold_lines(db, "l_shipdate").select(
        "l_partkey", "l_quantity", F.year("l_shipdate").alias("year"), F.month("l_shipdate").alias("month")
    )
    priced = _priced(_per_part(lines, "year", "month"), db)
    return priced.groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").cast("long").alias("sale_count")
    )


MONTHLY_SALES_SQL = _SALES + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(total) AS revenue,
       count(*) AS sale_count
FROM sales GROUP BY 1, 2
"""


def _season(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def seasonal_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sale lines and average total per season of the ship date."""
    db = _tables(spark, folder)
    lines = _sold_lines(db, "l_shipdate").select("l_partkey", "l_quantity", _season(F.month("l_shipdate")).alias("season"))
    priced = _priced(_per_part(lines, "season"), db)
    per_season = priced.groupBy("season").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("sale_count"), F.sum("tlines").alias("tlines")
    )
    return per_season.select(
        "season", "revenue", F.col("sale_count").cast("long").alias("sale_count"),
        ratio(F.col("revenue"), F.col("tlines")).alias("avg_total"),
    )


SEASONAL_SALES_SQL = _SALES + """
SELECT season, sum(total) AS revenue, count(*) AS sale_count, avg(total) AS avg_total FROM (
  SELECT *, CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
                 WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season FROM sales) t
GROUP BY season
"""


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row: revenue, distinct orders, distinct customers, average ticket, units."""
    db = _tables(spark, folder)
    per_order = _per_customer(db)
    return per_order.agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("distinct_sales"),
        F.countDistinct("o_custkey").alias("distinct_customers"),
        ratio(F.sum("revenue"), F.sum("tlines")).alias("avg_ticket"),
        F.sum("units").alias("units"),
    )


SALES_KPIS_SQL = _SALES + """
SELECT sum(total) AS revenue, count(DISTINCT l_orderkey) AS distinct_sales, count(DISTINCT o_custkey) AS distinct_customers,
       avg(total) AS avg_ticket, sum(quantity) AS units
FROM sales
"""


def city_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: sale-weighted buyer age, distinct customers, revenue, average spend."""
    db = _tables(spark, folder)
    per_cust = _per_customer(db).groupBy("o_custkey").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.sum("tlines").alias("tlines")
    )
    people = _people(db).select(F.col("c_custkey").alias("o_custkey"), "city", "age")
    per_city = per_cust.join(people, "o_custkey").groupBy("city").agg(
        F.sum(F.col("age") * F.col("lines")).alias("age_lines"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("distinct_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("tlines").alias("tlines"),
    )
    return per_city.select(
        "city", ratio(F.col("age_lines"), F.col("lines")).alias("avg_age"),
        "distinct_customers", "revenue", ratio(F.col("revenue"), F.col("tlines")).alias("avg_spend"),
    )


CITY_PROFILE_SQL = _SALES + """
SELECT n.n_name AS city, avg(18 + c.c_custkey % 50) AS avg_age, count(DISTINCT c.c_custkey) AS distinct_customers,
       sum(s.total) AS revenue, avg(s.total) AS avg_spend
FROM sales s JOIN customer c ON c.c_custkey = s.o_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY n.n_name
"""


def people_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and average, oldest and youngest age per city."""
    db = _tables(spark, folder)
    return _people(db).groupBy("city").agg(
        F.count(F.lit(1)).alias("people_count"),
        F.avg("age").cast("double").alias("avg_age"),
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
    )


PEOPLE_BY_CITY_SQL = """
SELECT n.n_name AS city, count(*) AS people_count, avg(18 + c.c_custkey % 50) AS avg_age,
       CAST(max(18 + c.c_custkey % 50) AS INTEGER) AS max_age, CAST(min(18 + c.c_custkey % 50) AS INTEGER) AS min_age
FROM customer c JOIN nation n ON n.n_nationkey = c.c_nationkey GROUP BY n.n_name
"""


def age_bands_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per city and age band (Young < 25, Adult < 35, Senior)."""
    db = _tables(spark, folder)
    band = bucketize(F.col("age"), [(25, "Young"), (35, "Adult")], "Senior")
    return _people(db).groupBy("city", band.alias("band")).agg(F.count(F.lit(1)).alias("people_count"))


AGE_BANDS_BY_CITY_SQL = """
SELECT city, band, count(*) AS people_count FROM (
  SELECT n.n_name AS city, CASE WHEN 18 + c.c_custkey % 50 < 25 THEN 'Young'
                                WHEN 18 + c.c_custkey % 50 < 35 THEN 'Adult' ELSE 'Senior' END AS band
  FROM customer c JOIN nation n ON n.n_nationkey = c.c_nationkey) t
GROUP BY city, band
"""


def employee_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: head count and average, lowest and highest salary (2 decimals)."""
    db = _tables(spark, folder)
    staff = db.customer.select(
        F.col("c_mktsegment").alias("department"), F.col("c_acctbal").cast("decimal(10,2)").alias("salary")
    )
    per_dept = staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("salary").alias("total"),
        F.count("salary").alias("paid"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    avg = round_half_up_div(F.col("total"), F.col("paid"), 2)
    return per_dept.select(
        "department", "employee_count", avg.cast("decimal(14,2)").alias("avg_salary"),
        "min_salary", "max_salary",
    ).orderBy(F.col("avg_salary").desc(), F.col("department").asc())


EMPLOYEE_STATS_SQL = """
WITH staff AS (SELECT c_mktsegment AS department, CAST(c_acctbal AS DECIMAL(10,2)) AS salary FROM customer),
agg AS (SELECT department, count(*) AS employee_count, sum(CAST(salary * 100 AS BIGINT)) AS cents,
               count(salary) AS paid, min(salary) AS min_salary, max(salary) AS max_salary
        FROM staff GROUP BY department)
SELECT department, employee_count,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + paid) // (2 * paid)) AS BIGINT) / 100.0 AS DECIMAL(14,2)) AS avg_salary,
       min_salary, max_salary
FROM agg ORDER BY avg_salary DESC, department
"""


def random_value_summary(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded pseudo-random values, one per line item, summarized per label.

    Each line item row gets value in [0, 100), int_value = floor(value) and a
    label A or B, all drawn from a seeded 64-bit hash of the row, so the
    values do not depend on partitioning or task order.  Per label: count,
    mean, sample deviation, max and min of value, and the mean square and
    mean cube of int_value.
    """
    db = _tables(spark, folder)
    cols = [F.col(c) for c in db.lineitem.columns]
    h = F.xxhash64(F.lit(seed), *cols)
    value = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)) * 100.0
    label = F.when(F.pmod(F.xxhash64(F.lit(seed + 1), *cols), F.lit(2)) == 0, "A").otherwise("B")
    values = db.lineitem.select(value.alias("value"), label.alias("category")).withColumn(
        "int_value", F.floor("value").cast("int")
    )
    return values.groupBy("category").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
        F.avg(F.col("int_value") * F.col("int_value")).alias("mean_square"),
        F.avg(F.pow(F.col("int_value"), 3)).alias("mean_cube"),
    )


# Outer spaces belong to the text.
KEPT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_retail_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the category report and the top-10 buyers as headed CSV folders.

    Each folder is replaced on every export.  Both are read back with their
    header and inferred types; the output counts the rows read back.
    """
    base = out_dir or fresh_dir(spark, "retail-export")
    reports = {
        "sales_by_category": sales_by_category(spark, folder),
        "top_buyers": top_buyers(spark, folder, k=10),
    }
    counts = []
    for name, df in reports.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").options(header=True, **KEPT_TEXT).csv(path)
        back = spark.read.options(header=True, inferSchema=True, multiLine=True, **KEPT_TEXT).csv(path)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "report string, rows_written long")
