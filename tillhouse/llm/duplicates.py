"""Near-duplicate detection: a Jaccard similarity self-join on word n-grams, using an LSH forest.

1. Compute a MinHash sketch of every text during the scan, and deduplicate exact copies.
2. Split each tree into subtrees at the shortest prefix that the target recall requires. This only
   shuffles ids, and texts that share no subtree with another text need no further processing.
3. Group subtrees with the same minimum text id into a cell, to avoid shuffling a text once per
   tree. Large cells are split into blocks, and each pair of blocks (a tile) goes to one task.
4. In each task, sort the texts into tries, generate candidate pairs from progressively shorter
   prefixes, and verify them with the exact Jaccard similarity.
5. Emit one row per text rather than one per edge, and compute connected components from those rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import components, sieve, texts
from tillhouse.llm.forest import (
    LABEL_DTYPE,
    LSHForest,
    jaccard,
    label_connected_components,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

_BATCH_BYTES = 1 << 20
# Target number of shingles per block. Each text adds a fixed overhead to its own shingle count.
_BLOCK_SHINGLES = 1 << 20
_MAX_SHINGLES_PER_TEXT = 1 << 10
_MIN_BLOCK_SIZE = 64
_TILE_KEYS = ("cell", "first_block", "second_block")


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join that finds near-duplicates in a table of ``doc_id`` and ``text``.

    Every row is treated as a document, so repeated rows count as exact duplicates. Texts that are
    null or contain no words never match. Other columns are ignored.

    Attributes:
        sketches: One row per document, with its ``doc_id``, text ``digest`` and ``shingles`` count.
        distinct: One row per distinct text that contains words, with its ``text_id``, minimum
            ``doc_id`` and number of ``copies``.
    """

    docs: DataFrame
    forest: LSHForest
    sketches: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, forest: LSHForest = LSHForest()) -> "JaccardJoin":
        """Build the join by computing a MinHash sketch of every document."""
        sketches = materialize(_compute_sketches(docs, forest))
        distinct = (
            sketches.filter(F.col("shingles") > 0)
            .groupBy("digest", "shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        return cls(docs, forest, sketches.drop("signature"), materialize(distinct))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

        ``class_id`` is the minimum id in the document's connected component. ``n_links`` counts the
        other documents whose similarity to this one meets the threshold, exact duplicates included.
        """
        return self._classified().select("doc_id", "class_id", "n_links")

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` once per pair of near-duplicate texts.

        Each distinct text is identified by its minimum ``doc_id``. The number of pairs can grow
        quadratically with the size of a cluster.
        """
        forest = self.forest

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for members, left, right, similarity in _find_edges_by_tile(
                batches, forest
            ):
                ids = pa.array([member.doc_id for member in members], pa.int64())
                yield pa.record_batch(
                    {"a": ids.take(left), "b": ids.take(right), "s": similarity}
                )

        edges = self._tiles().mapInArrow(emit_edges, "a long, b long, s double")
        ordered = edges.select(F.least("a", "b"), F.greatest("a", "b"), "s")
        return ordered.toDF("doc_id", "other_id", "similarity")

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the minimum id in each cluster unchanged."""
        sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")
        duplicates = materialize(self._classified().filter(F.col("n_links") > 0))
        canonical = duplicates.groupBy("root").agg(F.min(sort_key).alias("keeper"))
        # Most canonical rows pass through. Repeated ones are removed and then added back once.
        to_remove = materialize(
            lookup(duplicates, canonical, "root", spread_by="doc_id")
            .groupBy("doc_id", "digest", (sort_key == F.col("keeper")).alias("stays"))
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
        )
        candidates, retained = sieve.split(self.docs, to_remove.select("doc_id"))
        retained = retained.union(
            candidates.join(
                to_remove, _doc_join_condition(candidates, to_remove), "left_anti"
            )
        )
        repeated = to_remove.filter("stays")
        if repeated.isEmpty():
            return retained
        to_restore = candidates.join(
            repeated, _doc_join_condition(candidates, repeated), "left_semi"
        )
        return retained.union(to_restore.dropDuplicates(["doc_id", "text"]))

    def _classified(self) -> DataFrame:
        forest = self.forest

        def summarize_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for members, left, right, _ in _find_edges_by_tile(batches, forest):
                yield _summarize_edges(members, left, right)

        edges = materialize(
            self._tiles().mapInArrow(summarize_tiles, "text_id long, to long, n long")
        )
        roots = components.find_component_roots(edges.select("text_id", "to")).toDF(
            "text_id", "root"
        )
        duplicates = materialize(
            self.distinct.select("text_id", "digest", "doc_id", "copies")
            .join(
                edges.groupBy("text_id").agg(F.sum("n").alias("n")), "text_id", "left"
            )
            .withColumn("n_links", F.coalesce("n", F.lit(0)) + F.col("copies") - 1)
            .filter(F.col("n_links") > 0)
            .join(roots, "text_id", "left")
            .select(
                "digest",
                "doc_id",
                "n_links",
                F.coalesce("root", "text_id").alias("root"),
            )
        )
        class_ids = duplicates.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        labeled = lookup(
            duplicates.drop("doc_id"), class_ids, "root", spread_by="digest"
        )
        return lookup(
            self.sketches, labeled, "digest", "left", spread_by="doc_id"
        ).withColumns(
            {
                "class_id": F.coalesce("class_id", "doc_id"),
                "n_links": F.zeroifnull("n_links"),
            }
        )

    def _cells(self) -> DataFrame:
        """Assign texts that share a subtree to cells.

        Returns one row per ``cell`` and text, with a bitmask of the ``trees`` that put it there.
        """
        forest = self.forest
        start = F.col("tree") * (forest.depth * LABEL_DTYPE.itemsize) + 1
        prefix = F.substr(
            "signature", start, F.lit(forest.prefixes[-1] * LABEL_DTYPE.itemsize)
        )
        paths = self.distinct.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
        ).select(
            "text_id", "shingles", "tree", F.xxhash64("tree", prefix).alias("subtree")
        )
        shared_subtrees = materialize(
            paths.groupBy("subtree")
            .agg(F.min("text_id").alias("cell"), F.count("*").alias("texts"))
            .filter(F.col("texts") > 1)
            .drop("texts")
        )
        return materialize(
            lookup(paths, shared_subtrees, "subtree", spread_by="text_id")
            .groupBy("cell", "text_id", "shingles")
            .agg(F.bit_or(F.expr("shiftleft(1L, tree)")).alias("trees"))
        )

    def _tiles(self) -> DataFrame:
        """Return the texts of each tile, partitioned and sorted so that tiles are contiguous."""
        cells = self._cells()
        blocks_for_size = F.ceil(
            F.sum(F.col("shingles") + _MAX_SHINGLES_PER_TEXT) / _BLOCK_SHINGLES
        )
        max_parallel_blocks = math.isqrt(
            get_shuffle_partitions(cells.sparkSession) // 2
        )
        blocks_for_parallelism = F.least(
            F.ceil(F.count("*") / _MIN_BLOCK_SIZE), F.lit(max_parallel_blocks)
        )
        block_counts = cells.groupBy("cell").agg(
            F.greatest(blocks_for_size, blocks_for_parallelism).alias("blocks")
        )

        candidates = materialize(self.distinct.join(cells, "text_id", "left_semi"))
        docs, _ = sieve.split(
            self.docs.select("doc_id", "text"), candidates.select("doc_id")
        )
        with_text = docs.join(candidates, _doc_join_condition(docs, candidates)).select(
            "text_id",
            candidates["doc_id"],
            "copies",
            "signature",
            texts.sanitize_utf8("text").alias("text"),
        )
        return (
            lookup(cells, block_counts, "cell", spread_by="text_id")
            .join(with_text.dropDuplicates(["text_id"]), "text_id")
            .withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
            .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first_block", F.least("block", "facing"))
            .withColumn("second_block", F.greatest("block", "facing"))
            .select(*_TileMember._fields[:-1], "text")
            .repartition(get_shuffle_partitions(cells.sparkSession), *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "text_id")
        )


class _TileMember(NamedTuple):
    cell: int
    first_block: int
    second_block: int
    block: int
    trees: int
    text_id: int
    doc_id: int | None
    copies: int
    signature: bytes
    shingles: np.ndarray


def _hash_text(text: Column | str) -> Column:
    return F.unhex(F.sha1(texts.sanitize_utf8(text)))


def _doc_join_condition(docs: DataFrame, doc_keys: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & (
        _hash_text(docs["text"]) == doc_keys["digest"]
    )


def _compute_sketches(docs: DataFrame, forest: LSHForest) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.limit_batch_bytes(batches, _BATCH_BYTES):
            shingles, counts = forest.shingles(batch["text"])
            signatures = [
                labels.tobytes() for labels in forest.signatures(shingles, counts)
            ]
            with_counts = batch.drop_columns("text").append_column(
                "shingles", pa.array(counts)
            )
            yield with_counts.append_column("signature", pa.array(signatures))

    return docs.select(
        F.col("doc_id").cast("long"),
        _hash_text("text").alias("digest"),
        texts.sanitize_utf8("text").alias("text"),
    ).mapInArrow(
        sketch_batches, "doc_id long, digest binary, shingles long, signature binary"
    )


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[_TileMember]:
    for batch in texts.limit_batch_bytes(batches, _BATCH_BYTES):
        shingles, counts = forest.shingles(batch["text"])
        shingle_sets = map(np.unique, np.split(shingles, np.cumsum(counts[:-1])))
        yield from map(
            _TileMember, *batch.drop_columns("text").to_pydict().values(), shingle_sets
        )


def _find_edges_by_tile(batches: Iterator[pa.RecordBatch], forest: LSHForest):
    """Yield each tile's members, with the endpoint indices and similarity of the edges it owns."""
    for (_, first_block, second_block), tile in groupby(
        _iter_tile_members(batches, forest), lambda member: member[:3]
    ):
        members = list(tile)
        blocks, tree_masks = np.array(
            [(member.block, member.trees) for member in members]
        ).T
        left = np.flatnonzero(blocks == first_block)
        right = np.flatnonzero(blocks == second_block)
        if not len(left) or not len(right):
            continue
        signatures = np.frombuffer(
            b"".join(member.signature for member in members), LABEL_DTYPE
        )
        trees = forest.meeting_trees(signatures, left, right)
        is_owned = (trees >= 0) & (
            (tree_masks[left, None] >> np.maximum(trees, 0)) & 1 == 1
        )
        rows, columns = np.nonzero(
            np.triu(is_owned, 1) if first_block == second_block else is_owned
        )
        if not len(rows):
            continue
        left, right = left[rows], right[columns]
        similarity = jaccard([member.shingles for member in members], left, right)
        if (is_match := similarity >= forest.threshold).any():
            yield members, left[is_match], right[is_match], similarity[is_match]


def _summarize_edges(
    members: list[_TileMember], left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce a tile's edges to one row per matched text.

    ``to`` is the minimum text id in its component within the tile, and ``n`` is the number of
    documents it matches.
    """
    ids, copies = np.array([(member.text_id, member.copies) for member in members]).T
    degrees = np.zeros(len(members), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    root_ids = ids[label_connected_components(len(members), left, right)]
    return pa.record_batch({"text_id": ids, "to": root_ids, "n": degrees}).filter(
        pa.array(degrees > 0)
    )
