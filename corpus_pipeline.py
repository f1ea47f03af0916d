"""Turn raw documents into training tokens: three filters, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the corpus directory, with the tables ``documents``, ``labels`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, language, toxicity
from tillhouse.llm.decontamination import Benchmark
from tillhouse.llm.duplicates import JaccardJoin
from tillhouse.llm.queries import read, load_standard_vocabulary
from tillhouse.session import build_session
from tillhouse.storage.scratch import materialize, scratch_scope

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    With Spark's default, text batches use hundreds of megabytes of off-heap executor memory.
    Stages are evaluated lazily, after they return, so the setting is left on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "5m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language above chance."""
    _limit_arrow_batch_size(spark)
    model = language.fit(docs)
    return model.accepted(docs, min_score=model.profiler.dimensions**-0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    model = toxicity.fit(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return model.accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return JaccardJoin.of(docs).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the benchmark."""
    return Benchmark.index(read(spark, sf_dir, "benchmark")).remove_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text."""
    return bpe.encode(docs, load_standard_vocabulary(), with_decoded=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its scratch tables afterwards."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument("--source", required=True, help="the corpus folder")
    parser.add_argument("--output", required=True, help="a new folder for the tokens")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
