"""Train and score texts with a distributed Katz backoff language model (Katz, 1987).

The probability of a word seen after a context is its Good-Turing discounted count divided by the
context's count. For any other word, it is the context's backoff weight times the word's probability
given the next shorter context. The weights make every context's probabilities sum to exactly 1. The
mass discounted from unigrams is assigned to the unknown word. No n-grams are pruned.

The model does not need to fit on one machine. Each order is a table of shards, partitioned by
context and bucketed so that it is never shuffled. Scoring follows the backoff recursion: each token
is routed to the shard of its longest context, which either finds the n-gram or applies the backoff
weight and forwards the lookup to the next lower order.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import arrays, katz_shards, packets, sieve, texts
from tillhouse.llm.katz_shards import ShardPartitioner, Shard, OrderSummary, hash_ngrams
from tillhouse.llm.lexicon import (
    BATCH_BYTES,
    BOUNDARY_ID,
    Lexicon,
    count_tokens,
    text_bytes,
)
from tillhouse.llm.packets import Exchange
from tillhouse.operators.joins import union_all
from tillhouse.session import default_settings
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize, scratch_scope

_SPARK_CONF = {
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Packets are already compressed, and large enough that a batch should hold only a few.
    "spark.sql.parquet.compression.codec": "none",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES * 7 // 8),
}

_MAX_BUCKETS = 100_000
_MAX_FREQUENT_NGRAMS = 1 << 20
# Skewed contexts are split into parts no larger than this fraction of a shard.
_PART_SHARE = 1 / 16
_MIN_SHARD_SIZE = 1 << 15
# Sentinel for a null doc_id inside packets.
_NULL_ID = -(2**63)
_WORDS_PER_CHUNK = 1 << 20

_PACKET_FIELDS = {"shard": pa.int64(), "packet": pa.binary()}
_COUNTS_SCHEMA = pa.schema(_PACKET_FIELDS | {"spectrum": pa.list_(pa.int64())})
_LOOKUP_RESULT_SCHEMA = pa.schema(_PACKET_FIELDS | {"settled": pa.bool_()})
_SHARD_SCHEMA = from_arrow_schema(katz_shards.SCHEMA)


@dataclass(frozen=True)
class Level:
    """The shard table and summary for one n-gram ``order``."""

    order: int
    table: DataFrame
    summary: OrderSummary

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, order: int) -> "Level":
        row = (
            spark.read.parquet(f"{model_dir}/summary-{order}")
            .toArrow()
            .to_pandas()
            .iloc[0]
        )
        partitioner = ShardPartitioner(int(row["shards"]), row["split"], row["parts"])
        summary = OrderSummary(partitioner, **row.drop(["shards", "split", "parts"]))
        table = _read_bucketed(
            spark, f"{model_dir}/order-{order}", _num_buckets(partitioner.shards)
        )
        return cls(order, table, summary)


@dataclass(frozen=True)
class KatzModel:
    """A persisted model: its lexicon and one level per n-gram order, starting with unigrams."""

    lexicon: Lexicon
    levels: list[Level]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a model that :func:`fit` saved to ``model_dir``."""
        model_dir = files.qualify_path(spark, model_dir)
        order = sum(
            name.startswith("summary-") for name in files.list_names(spark, model_dir)
        )
        levels = [Level.load(spark, model_dir, n) for n in range(1, order + 1)]
        return cls(Lexicon.of(spark.read.parquet(f"{model_dir}/tokens")), levels)

    def evaluate(self, docs: DataFrame, copies: int = 1) -> DataFrame:
        """Return each row's ``score`` alongside the :meth:`Lexicon.additive_scores` baseline.

        Null text is treated as empty. Duplicate rows and null ids are kept, and other columns are
        ignored. Rows that share an id are materialized with surrogate keys and scored separately.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        scores_by_id = self._beside_yardstick(docs, copies)
        duplicate_ids = materialize(
            docs.groupBy("doc_id").count().where("count > 1").drop("count")
        )
        if duplicate_ids.isEmpty():
            return scores_by_id
        candidates, _ = sieve.split(docs, duplicate_ids)
        duplicate_ids = duplicate_ids.toDF("shared_id")
        ids_match = F.expr("doc_id <=> shared_id")
        rekeyed = materialize(
            candidates.join(duplicate_ids, ids_match, "left_semi").selectExpr(
                "doc_id AS given_id", "monotonically_increasing_id() AS doc_id", "text"
            )
        )
        scores_by_row = self._beside_yardstick(rekeyed, copies).join(
            rekeyed.drop("text"), "doc_id"
        )
        restored = scores_by_row.drop("doc_id").withColumnRenamed("given_id", "doc_id")
        return scores_by_id.join(duplicate_ids, ids_match, "left_anti").unionByName(
            restored
        )

    def score(self, docs: DataFrame, copies: int = 1) -> DataFrame:
        """Return the ``score`` per ``doc_id``: its text's log10 probability, end token included.

        Null text is treated as empty. Scores are summed over rows that share an id, including a
        null id. Other columns are ignored.

        Args:
            copies: The number of tasks that share each shard's lookups. For a corpus many times
                larger than the training corpus, set this to roughly the ratio of their sizes.
        """
        numbering = self.lexicon.numbering
        order = len(self.levels)
        summary = self.levels[-1].summary

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in texts.limit_batch_bytes(batches, BATCH_BYTES):
                ngrams, ngrams_per_text = numbering.ngrams(batch["text"], order)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), ngrams_per_text)
                yield from _build_lookup_requests(doc_ids, ngrams, summary).to_batches()

        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias(
            "doc_id"
        )
        requests = docs.select(doc_id, text_bytes()).mapInArrow(
            emit_requests, packets.SCHEMA
        )
        partial_sums = []
        with default_settings(docs.sparkSession, _SPARK_CONF):
            for level, lower in zip(self.levels[::-1], [*self.levels[-2::-1], None]):
                results = materialize(
                    _resolve_lookups(requests, level, lower and lower.summary, copies)
                )
                partial_sums.append(results.where("settled").drop("settled"))
                requests = results.where("settled IS NULL").drop("settled")
        shuffled = _create_document_exchange(summary, copies).deliver(
            union_all(partial_sums), fields=2
        )
        return shuffled.groupBy("shard").applyInArrow(
            _aggregate_scores, "doc_id long, score double"
        )

    def _beside_yardstick(self, docs: DataFrame, copies: int) -> DataFrame:
        scores = self.score(docs, copies).withColumnRenamed("doc_id", "scored")
        baseline = self.lexicon.additive_scores(docs)
        return baseline.join(scores, F.expr("doc_id <=> scored")).drop("scored")


def fit(
    docs: DataFrame,
    model_dir: str,
    order: int = 3,
    discount_up_to: int = 5,
    shard_tokens: int = 1 << 20,
) -> KatzModel:
    """Train a model on the n-grams of the ``text`` column and save it to a new directory.

    Null text is treated as empty, and duplicate rows are counted each time. If the input is empty,
    every token maps to the unknown word and has probability 1.

    Args:
        discount_up_to: The highest count to discount. Higher counts are left unchanged.
        shard_tokens: The approximate number of corpus tokens per shard.
    """
    spark = docs.sparkSession
    model_dir = files.qualify_path(spark, model_dir)
    with default_settings(spark, _SPARK_CONF):
        count_tokens(docs).write.parquet(f"{model_dir}/tokens")
        lexicon = Lexicon.of(spark.read.parquet(f"{model_dir}/tokens"))
        shards_for_parallelism = min(
            lexicon.tokens // _MIN_SHARD_SIZE, 4 * spark.sparkContext.defaultParallelism
        )
        num_shards = max(
            1, shards_for_parallelism, math.ceil(lexicon.tokens / shard_tokens)
        )
        skew_threshold = max(
            1, lexicon.tokens * max(_PART_SHARE / num_shards, 1 / _MAX_FREQUENT_NGRAMS)
        )

        levels = []
        for n in range(1, order + 1):
            lower = levels[-1] if levels else None
            partitioner = _build_partitioner(lexicon, lower, num_shards, skew_threshold)
            with scratch_scope(spark):
                if lower:
                    ngram_counts = _count_ngrams(
                        docs, lexicon, lower, partitioner, discount_up_to
                    )
                else:
                    ngram_counts = _count_unigrams(lexicon, partitioner, discount_up_to)
                _write_order(
                    materialize(ngram_counts), model_dir, n, partitioner, skew_threshold
                )
            levels.append(Level.load(spark, model_dir, n))
    return KatzModel(lexicon, levels)


def _build_partitioner(
    lexicon: Lexicon, lower: Level | None, num_shards: int, skew_threshold: float
) -> ShardPartitioner:
    """Build a partitioner that splits skewed contexts across shards.

    These are the start-of-text context and the frequent n-grams of the next lower order.
    """
    if lower is None:
        return ShardPartitioner(
            num_shards, hash_ngrams(np.empty((0, 1), np.int64)), np.array([num_shards])
        )
    split_keys = np.append(
        hash_ngrams(np.full((lower.order, 1), BOUNDARY_ID)), lower.summary.frequent
    )
    counts = np.append(lexicon.texts + 1, lower.summary.counts)
    return ShardPartitioner(
        num_shards,
        split_keys,
        np.minimum(np.ceil(counts / skew_threshold), num_shards).astype(np.int64),
    )


def _count_unigrams(
    lexicon: Lexicon, partitioner: ShardPartitioner, discount_up_to: int
) -> DataFrame:
    numbering = lexicon.numbering

    def route_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.coalesce_batches(batches, _WORDS_PER_CHUNK):
            ngram_counts = np.stack(
                [numbering.numbers(chunk["key"].to_numpy()), chunk["count"]]
            )
            # Unigrams back off only to the unknown word, so their lower-order probability is 0.
            yield from _route_counts(
                ngram_counts, np.zeros(len(chunk)), partitioner, discount_up_to
            ).to_batches()

    return lexicon.counts.mapInArrow(route_unigrams, from_arrow_schema(_COUNTS_SCHEMA))


def _count_ngrams(
    docs: DataFrame,
    lexicon: Lexicon,
    lower: Level,
    partitioner: ShardPartitioner,
    discount_up_to: int,
) -> DataFrame:
    """Aggregate each n-gram's counts on a lower-order shard that holds its suffix's probability."""
    numbering = lexicon.numbering
    order = lower.order + 1
    lower_summary = lower.summary
    exchange = Exchange(partitioner.shards)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.limit_batch_bytes(batches, BATCH_BYTES):
            ngram_counts = katz_shards.sum_ngram_counts(
                numbering.ngrams(batch["text"], order)[0]
            )
            shard_ids = lower_summary.route(
                ngram_counts[1:-1], spread_by=ngram_counts[:-1]
            )
            yield from exchange.send(ngram_counts, shard_ids).to_batches()

    def merge_counts(arrived: pa.Table, shard_row: pa.Table) -> pa.Table:
        ngram_counts = packets.unpack(arrived["packet"], order + 1)
        ngram_counts = katz_shards.sum_ngram_counts(ngram_counts[:-1], ngram_counts[-1])
        suffix_probs = Shard(shard_row, order - 1, lower_summary).probabilities(
            ngram_counts[1:-1]
        )
        return _route_counts(ngram_counts, suffix_probs, partitioner, discount_up_to)

    partial_counts = docs.select(text_bytes()).mapInArrow(count_batches, packets.SCHEMA)
    return _map_shards(
        exchange.deliver(partial_counts, order + 1), lower, merge_counts, _COUNTS_SCHEMA
    )


def _route_counts(
    ngram_counts: np.ndarray,
    suffix_probs: np.ndarray,
    partitioner: ShardPartitioner,
    discount_up_to: int,
) -> pa.Table:
    """Return the n-gram counts as packets keyed by shard, plus one row of counts of counts."""
    records = [*ngram_counts, suffix_probs.view(np.int64)]
    count_packets = Exchange(partitioner.shards).send(
        records, partitioner.shard_of(ngram_counts[:-1])
    )
    counts_of_counts = np.bincount(
        ngram_counts[-1][ngram_counts[-1] <= discount_up_to + 1],
        minlength=discount_up_to + 2,
    )
    return _union_by_name(
        _COUNTS_SCHEMA, count_packets, pa.table({"spectrum": [counts_of_counts]})
    )


def _write_order(
    ngram_counts: DataFrame,
    model_dir: str,
    order: int,
    partitioner: ShardPartitioner,
    skew_threshold: float,
):
    """Discount and normalize the counts of one order, then write its shards and summary."""
    spark = ngram_counts.sparkSession
    [counts_of_counts] = _sum_by_position(
        ngram_counts.select(F.posexplode("spectrum").alias("at", "n")), at_least=2
    )
    discounts = katz_shards.good_turing_discounts(counts_of_counts)

    def build_shard(key: tuple, arrived: pa.Table) -> pa.Table:
        records = packets.unpack(arrived["packet"], order + 2)
        return katz_shards.build(
            key[0].as_py(), records, partitioner, discounts, skew_threshold
        )

    count_packets = ngram_counts.where(F.isnotnull("shard")).select("shard", "packet")
    num_buckets = _num_buckets(partitioner.shards)
    path = f"{model_dir}/order-{order}"
    shuffled = (
        Exchange(partitioner.shards)
        .deliver(count_packets, order + 2)
        .repartition(num_buckets, "shard")
    )
    shards = shuffled.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    with _temporary_table(spark) as name:
        shards.write.bucketBy(num_buckets, "shard").saveAsTable(
            name, "parquet", path=path
        )

    saved_shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    sums = _sum_by_position(
        saved_shards.select(F.inline("sums")), at_least=len(partitioner.split)
    )
    frequent_ngrams = saved_shards.select(F.inline("frequent")).toArrow()
    frequent_columns = (
        frequent_ngrams[name].to_numpy() for name in ("key", "count", "at")
    )
    summary = vars(
        OrderSummary(
            partitioner,
            discounts,
            *katz_shards.compute_backoff_weights(*sums),
            *frequent_columns,
        )
    )
    fields = vars(summary.pop("placement")) | summary
    row = pa.table({name: [value] for name, value in fields.items()})
    spark.createDataFrame(row).write.parquet(f"{model_dir}/summary-{order}")


def _build_lookup_requests(
    doc_ids: np.ndarray, ngrams: np.ndarray, summary: OrderSummary
) -> pa.Table:
    shard_ids = summary.route(ngrams, spread_by=doc_ids[None])
    return Exchange(summary.placement.shards).send([doc_ids, *ngrams], shard_ids)


def _resolve_lookups(
    requests: DataFrame, level: Level, lower_summary: OrderSummary | None, copies: int
) -> DataFrame:
    """Run one step of the backoff recursion.

    Returns partial log-probability sums, flagged as ``settled``, and the lookup requests for the
    next lower order.
    """
    order, summary = level.order, level.summary
    doc_exchange = _create_document_exchange(summary, copies)

    def resolve_shard(arrived: pa.Table, shard_row: pa.Table) -> pa.Table:
        shard = Shard(shard_row, order, summary)
        backoff_requests = []
        sums = [np.empty((2, 0), np.int64)]
        for chunk in texts.slice_by_bytes(arrived["packet"], BATCH_BYTES // 2):
            records = packets.unpack(arrived["packet"][chunk], order + 1)
            doc_ids, ngrams = records[0], records[1:]
            factors = shard.probabilities(ngrams)
            unseen_idx = np.flatnonzero(factors == 0)
            ngrams = ngrams.take(unseen_idx, axis=1)
            factors[unseen_idx] = shard.backoffs(ngrams)
            sums.append(_sum_log_probs_by_doc(doc_ids, np.log10(factors)))
            if lower_summary:
                backoff_requests.append(
                    _build_lookup_requests(
                        doc_ids[unseen_idx], ngrams[1:], lower_summary
                    )
                )
        sums = np.hstack(sums)
        score_packets = doc_exchange.send(
            sums, hash_ngrams(sums[:1]) % doc_exchange.shards
        )
        score_packets = score_packets.append_column(
            "settled", pa.repeat(True, len(score_packets))
        )
        return _union_by_name(_LOOKUP_RESULT_SCHEMA, score_packets, *backoff_requests)

    shuffled = Exchange(summary.placement.shards).deliver(requests, order + 1)
    return _map_shards(shuffled, level, resolve_shard, _LOOKUP_RESULT_SCHEMA, copies)


def _create_document_exchange(summary: OrderSummary, copies: int) -> Exchange:
    """Create the exchange that shuffles partial scores by document.

    It needs fewer shards than the lookups: there is at most one partial sum per token, and a sum is
    smaller than an n-gram.
    """
    return Exchange(math.ceil(summary.placement.shards * copies / 2))


def _sum_log_probs_by_doc(doc_ids: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    starts = arrays.run_starts([doc_ids], len(log_probs))
    return np.stack(
        [doc_ids[starts], np.add.reduceat(log_probs, starts).view(np.int64)]
    )


def _aggregate_scores(arrived: pa.Table) -> pa.Table:
    raw_ids, sums = packets.unpack(arrived["packet"], fields=2)
    doc_ids = pa.array(raw_ids, mask=raw_ids == _NULL_ID)
    grouped = pa.table({"doc_id": doc_ids, "part": sums.view(np.float64)}).group_by(
        "doc_id", False
    )
    return grouped.aggregate([("part", "sum")]).rename_columns({"part_sum": "score"})


def _map_shards(
    packets_df: DataFrame,
    level: Level,
    func: Callable,
    schema: pa.Schema,
    copies: int = 1,
) -> DataFrame:
    """Cogroup each shard's packets with its stored row and apply ``func`` to each group."""
    shards_df = level.table.select("shard", "ngrams", "contexts")
    keys = ["shard"]
    if copies > 1:
        shards_df = shards_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )
        packets_df = packets_df.withColumn(
            "copy", F.pmod(F.hash("packet"), F.lit(copies))
        )
        keys.append("copy")
    cogrouped = packets_df.groupBy(keys).cogroup(shards_df.groupBy(keys))
    return cogrouped.applyInArrow(func, from_arrow_schema(schema))


def _union_by_name(schema: pa.Schema, *tables: pa.Table) -> pa.Table:
    """Union Arrow tables by column name, filling missing columns with nulls."""
    return pa.concat_tables([schema.empty_table(), *tables], promote_options="default")


def _sum_by_position(df: DataFrame, at_least: int) -> list[np.ndarray]:
    """Group by the index column ``at`` and return one dense array of sums per remaining column."""
    value_cols = [name for name in df.columns if name != "at"]
    indices, *sums = map(
        np.asarray, df.groupBy("at").agg(*map(F.sum, value_cols)).toArrow().columns
    )
    return [
        np.bincount(indices, values, at_least).astype(values.dtype) for values in sums
    ]


def _num_buckets(num_shards: int) -> int:
    return min(math.ceil(num_shards / 2), _MAX_BUCKETS)


def _read_bucketed(spark: SparkSession, path: str, num_buckets: int) -> DataFrame:
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({_SHARD_SCHEMA.toDDL()}) USING parquet"
            f" CLUSTERED BY (shard) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": path},
        )
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    A table is needed because Spark only tracks bucketing metadata in its catalog.
    """
    name = f"ngrams_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
