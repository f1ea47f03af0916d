"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole table.

Large outputs, such as token lists, are reported as digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, katz, language, search, toxicity, urls, warc
from tillhouse.llm.decontamination import Benchmark
from tillhouse.llm.duplicates import JaccardJoin
from tillhouse.storage.scratch import new_scratch_path

URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
# Terms that indicate gambling, pharmacy or adult spam in a URL or title.
SPAM_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold of ``n_folds`` excluded from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def load_standard_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``directory`` or ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        f"{directory or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, then read back and index them."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write(read(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read(spark, archive_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, quantized to 1/256 steps."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on a 4/5 split."""
    docs = read(spark, data_dir, "documents")
    model = katz.fit(docs.filter(~held_out(5)), new_scratch_path(spark, "katz"))
    return model.evaluate(docs).select(
        "doc_id",
        held_out(5),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it links to."""
    return JaccardJoin.of(read(spark, data_dir, "documents")).classes()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    benchmark = Benchmark.index(read(spark, data_dir, "benchmark"))
    return benchmark.overlap(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fit on two thirds of the documents."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.filter(~held_out(3)))
    return model.identify(docs).select("doc_id", held_out(3), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model fit on two thirds of the labels."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels").filter(~held_out(3)))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out(3), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to templates learned from spam terms."""
    pages = read(spark, data_dir, "pages")
    return urls.fit(urls.label_by_terms(pages, SPAM_TERMS)).judge(pages, URL_RULES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of both outputs."""
    docs = read(spark, data_dir, "documents")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode(docs, load_standard_vocabulary(), with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
