"""A training corpus from raw documents, stage by stage.

Each stage takes the session, the documents so far and the folder with the
tables, and returns the documents that stay.  ``run`` writes every stage's
result to the cluster's shared folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, quality, repeats, simhash
from quarry.llm.reports import tokenizer_file
from quarry.llm.storage import stored
from quarry.sources.tables import read_raw


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go."""
    trees = quality.fit(docs, read_raw(spark, sf_dir, "labels"))
    return quality.judge(docs, trees).filter("kept").select(docs.columns)


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own, also where ids are null or repeated;
    only rows with the same id and the same text share one."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("digest")))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the lowest id
    (a null id comes first)."""
    keyed = by_row(docs)
    groups = simhash.near_duplicate_groups(keyed, key="_row")
    rows = groups.groupBy("_row").agg(F.count("*").alias("times"), F.first(F.col("_row") == F.col("component_id")).alias("first"))
    special = stored(rows.filter("times > 1 or not first"), "near-duplicates")
    single = keyed.join(special, "_row", "left_anti")
    repeated = keyed.join(special.filter("first"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.union(repeated).select(docs.columns)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that another place holds too;
    those of which nothing but white space is left go."""
    cleaned = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, repeats.whole_characters(F.col("kept"))).otherwise(F.col("text"))
    cleaned = cleaned.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_overlapping(docs, read_raw(spark, sf_dir, "benchmark"))


def byte_level_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, which decode to the text (null and empty
    texts have none)."""
    encoded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("suffix-array dedup", suffix_array_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("byte-level BPE", byte_level_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
