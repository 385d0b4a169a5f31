"""Jobs that apply the corpus operators to the tables of a data folder.

Each function takes (spark, folder) and returns one summary row per document
or per match, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm import (
    collocations,
    contamination,
    licenses,
    line_dedup,
    metric_search,
    mixing,
    near_copies,
    passages,
    quality,
    secrets,
    sharding,
    spelling,
    token_store,
)
from clusterlens.storage import materialize, scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words do."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document in a 24-shard layout sorted for file skipping.

    ``law`` says what the layout keeps: here equal row counts.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    facts = _table(spark, folder, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    placed = sharding.assign_shards(materialize(facts, "document_facts"), 24, ["lang", "source", "size"], ties=["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes, and where the short license phrases stand."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    names = F.array(*[F.lit(t.label) for t in licenses.PHRASES + licenses.NOTICES])
    phrases = F.filter("spans", lambda s: s["template"] < len(licenses.PHRASES))
    starts = F.transform(phrases, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.element_at(names, s["template"] + 1)))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def token_file(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokenise all documents into one addressable token store, then read it back and sum up each document.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``; by default the one
    that TOKENIZER_DIR names. The store is written below the checkpoint folder.
    """
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer, end_id=2, by_word=True)
    return token_store.read_documents(spark, path)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document: ``group_id`` is the least doc_id in it."""
    groups = materialize(near_copies.group_near_copies(_table(spark, folder, "documents")), "near_copy_groups")
    names = groups.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    classes = groups.groupBy("text_class").agg(F.min("doc_id").alias("class_id"))
    return groups.join(names, "group").join(classes, "text_class").select("doc_id", "class_id", "group_id", "group_size", "n_words")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, with a third of them held out from learning."""
    docs = _table(spark, folder, "documents")
    forest = quality.train(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score_column(forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten greatest inner products of every hundredth embedding with all others.

    Components are scaled to whole numbers, so scores are exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return metric_search.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 50 words from earlier ones, and what is left."""
    kept = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document are like an earlier line of the corpus."""
    docs = _table(spark, folder, "documents")
    found = line_dedup.find_repeated_lines(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    every = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(lines, F.lit(0)).cast("long").alias("n_lines"))
    joined = every.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), "removed_lines")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The word that every corpus word is most likely a variant or misspelling of.

    Every 97th run of letters of a document, by checksum, first loses one letter,
    so that the corpus holds misspellings whose right form is known.
    """
    words = materialize(spelling.count_words(_table(spark, folder, "documents"), drop_every=97), "word_counts")
    return spelling.group_variants(words)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.find_collocations(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which credentials each document holds and where.

    A document's source is taken as the owner, and the source's texts in one
    language as a repository. ``n_live`` counts the secrets that few owners have.
    """
    found = secrets.find_secrets(_table(spark, folder, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    names = F.array(*[F.lit(k.name) for k in secrets.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")
    named = F.filter("spans", lambda s: s["kind"] < len(secrets.NAMED))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{secrets.NAMED[i].name}")
    live = F.size(F.filter("spans", lambda s: ~s["copied"])).cast("long").alias("n_live")
    return found.select("doc_id", *[count(i) for i in range(len(secrets.NAMED))], F.sha2(listed(named), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), live)
