"""The corpus operators applied to the stored tables.

Each function takes the session and the folder with the tables, works on every
row, and returns one compact row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe,
    cross_tokenizer,
    decontamination,
    language_model,
    lexical_search,
    mixing,
    quality,
    repeats,
    reply_trees,
    simhash,
    token_counts,
    url_filter,
    warc,
)
from quarry.llm.storage import stored
from quarry.operators.sequence import serial_ids
from quarry.session import fresh_dir
from quarry.sources.tables import read_raw


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, context: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context window."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > context).alias("over_limit"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    both = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return both.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics and the verdict of every document."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    trees = quality.fit(docs, read_raw(spark, folder, "labels"))
    return quality.judge(docs, trees).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per pair."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_overlaps(docs, read_raw(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC archives written for it."""
    archives = fresh_dir(spark, "warc")
    warc.write_archives(read_raw(spark, folder, "pages"), archives)
    read = warc.read_pages(spark, archives).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    read = read.withColumn("payload_digest", F.coalesce(F.sha1("payload"), "payload_digest")).drop("payload", "url")
    responses = read.filter("record_type = 'response'")
    # a page_id may name several payloads, and a payload may be there more than once
    lengths = responses.groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("full_bytes"))
    revisits = read.filter("record_type = 'revisit'").join(lengths, ["refers_to", "payload_digest"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).union(revisits.withColumn("payload_bytes", F.col("full_bytes")).select(columns))


URL_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL judged by the longest rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_raw(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted text and loss mask of each conversation hold, read back."""
    formatted = reply_trees.format_conversations(reply_trees.from_turns(conversations))
    turns = reply_trees.read_turns(F.col("formatted"))
    read = formatted.withColumn("turns", turns).withColumn(
        "loss", reply_trees.masked_text(F.col("formatted"), F.col("loss_mask")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that the
    corpus holds elsewhere."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    cleaned = repeats.remove_repeats(docs)
    return cleaned.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs)
    return groups.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a trigram model of six sevenths of them."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.train(docs.filter(~held_out), order=3)
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common its links are."""
    pair = cross_tokenizer.TokenizerPair(tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    docs = pair.align(read_raw(spark, folder, "documents").select("doc_id", "text"))
    digest = F.when(F.col("aligned.n_a") > 0, F.sha2("aligned.groups", 256)).otherwise("")
    aligned = stored(docs.select("doc_id", "aligned.*", digest.alias("groups_sha256")).drop("groups"), "token-groups")
    return pair.score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_mix(spark: SparkSession, folder: str, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources get the weights in turn, in the order of their names (null last);
    texts that are mostly letters are drawn first."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    letters = F.try_divide(F.length(F.regexp_replace("text", r"[^\p{L}\s]+", "")), F.length("text"))
    docs = read_raw(spark, folder, "documents")
    names = docs.select(F.col("source").isNull().alias("unnamed"), "source").distinct()
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % len(weights) + 1).cast("int"))
    weighted = serial_ids(names, ["unnamed", "source"], start=0).select("source", turn.alias("weight"))
    sized = docs.select("doc_id", "source", words.alias("size"), letters.alias("quality"))
    return mixing.mix(sized, weighted).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    return lexical_search.search(docs, read_raw(spark, folder, "benchmark"), k=10)
