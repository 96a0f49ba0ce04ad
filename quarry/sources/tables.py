"""Loading the stored tables.

Each table is one Parquet dataset ``{folder}/{name}.parquet``.  Link tables
and payments may hold verbatim copies of a row; reports count such copies
once, so ``load`` removes them by the table's key (copies agree on every
column, so any one of them represents the group).  The dedupe is a hash
aggregate on a unique-ish key: it shuffles evenly and combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import hadoop_path

# Keys on which rows of these tables are verbatim copies of each other.
COPY_KEYS = {
    "film_category": ["film_id", "category_id"],
    "film_actor": ["actor_id", "film_id"],
    "payment": ["payment_id"],
    "order_log": ["lsn"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A written table, or no rows if nothing was written yet.

    Only a missing path counts as empty; any other error is raised."""
    files, found = hadoop_path(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(found) else spark.createDataFrame([], schema)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with verbatim copies counted once."""
    df = read_raw(spark, folder, name)
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).film``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.folder, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def where(self, name: str, cond) -> DataFrame:
        """Rows matching ``cond``, copies counted once.

        Copies agree on every column, so a filter keeps all or none of a
        key's copies; filtering before the copy removal lets the predicate
        reach the Parquet scan.
        """
        df = self.raw(name).filter(cond)
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(keys) if keys else df


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register tables as temporary views (copies counted once) for SQL users."""
    for name in names:
        load(spark, folder, name).createOrReplaceTempView(name)
