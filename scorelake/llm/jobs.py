"""Jobs over a folder of tables: each is a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import collocations, decontaminate, exact_dedup, packing, quality_rules, shard_tree, simhash, substring_dedup, token_archive, token_count, toxicity, warc, whitening
from scorelake.llm.common import read_table, stored
from scorelake.session import new_run_dir

#: Shards that hold the documents.
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays (the largest id)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs, keep="largest").select("doc_id", "copies.*")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = decontaminate.mark_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place in it, and its shard if one more shard were added."""
    tree = shard_tree.regular_tree(SHARDS)
    placed = shard_tree.place_documents(read_table(spark, folder, "documents"), tree, shard_tree.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archived_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum in a new archive of all token ids, as read back from its files."""
    target = new_run_dir(spark, "token-archive")
    docs = read_table(spark, folder, "documents")
    files = token_archive.write_archive(docs, target, tokenizer_file("byte_bpe_50k.json"))
    rows = token_archive.read_files(spark, target).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_archive.with_starts(rows, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is longer than a training sequence."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = token_count.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among the documents linked to it by near fingerprints."""
    prints = simhash.with_fingerprints(read_table(spark, folder, "documents").select("doc_id", "text"), "own")
    return simhash.with_components(stored(prints.select("doc_id", "own")), "own", "near").select("doc_id", "near.fingerprint", "near.component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of documents with smaller ids, and the rest's digest."""
    cut = substring_dedup.cut_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score by rules learned without the held-out third of the labels."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    scored = quality_rules.with_scores(docs, quality_rules.fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the eight leading components, each scaled to variance one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    rows = whitening.whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
    shares = [] if model is None or not model.total else (model.variances / model.total).tolist()
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two and three words."""
    found, words = collocations.count_phrases(read_table(spark, folder, "documents"))
    return collocations.rank_collocations(found, words)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score by a network trained without the held-out fifth of the labels."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = toxicity.with_scores(docs, toxicity.fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record as read back from web archives that were rewritten with a member for each record."""
    root = new_run_dir(spark, "web-archive")
    warc.write_streams(read_table(spark, folder, "pages"), f"{root}/crawled", "2030-07-01T00:00:00Z")
    warc.normalise(spark, f"{root}/crawled", f"{root}/normalised")
    return warc.read_records(spark, f"{root}/normalised").drop("payload")
