"""Approximate nearest neighbours by largest inner product, from a permutation index.

Every vector is represented by its nearest pivots in order. Each block of the index keeps
one inverted file per pivot with the vectors that have it and at which place; a query
reads the files of its own pivots only, ranks vectors by the footrule distance between the
two orders, and takes exact inner products of the best ranked. That distance follows the
angle and hardly the length, so the best of every band of similar length are taken too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.sources.tables import read_table
from precinct.storage import write_checkpoint

NEIGHBOURS = 20
#: Vectors drawn as pivots, and how many of them represent a vector.
PIVOTS = 256
PLACES = 64
#: Share of a block and of each of its length bands, and least number of their vectors, whose exact products are taken.
RERANKED_SHARE = 0.2
RERANKED_LEAST = 400
#: How many times longer than its shortest vector the longest of a band may be.
BAND_RATIO = 1.5
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
QUERY_EVERY = 20


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without vectors that are null, zero or hold null or non-finite components."""
    whole = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    return vectors.select("vec_id", "embedding").where(whole & F.expr("exists(embedding, x -> x != 0)"))


class InvertedFiles:
    """The vectors of one block, posted under each of their nearest pivots with its place."""

    def __init__(self, vectors: np.ndarray, orders: np.ndarray, pivots: int):
        self.vectors, self.places = vectors, orders.shape[1]
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows, self.at = np.divmod(by_pivot, self.places)
        self.ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        _, band = np.unique(np.floor(np.log(lengths.max() / lengths) / np.log(BAND_RATIO)), return_inverse=True)
        bands = np.split(np.argsort(band, kind="stable"), np.cumsum(np.bincount(band))[:-1])
        #: The whole block, and its bands if there are several.
        self.groups = [np.arange(len(vectors)), *(bands if len(bands) > 1 else [])]

    def ranked(self, order: np.ndarray) -> np.ndarray:
        """The rows nearest to ``order`` by footrule distance, in the block and in each length band.

        A pivot that one order lacks counts as standing after its last place, so the
        distance is a constant less twice what the common pivots add up to here.
        """
        common = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            posted = slice(self.ends[pivot], self.ends[pivot + 1])
            common[self.rows[posted]] += self.places - np.maximum(self.at[posted], place)
        near = np.zeros(len(common), bool)
        for rows in self.groups:
            most = max(RERANKED_LEAST, int(len(rows) * RERANKED_SHARE))
            near[rows[np.argpartition(-common[rows], most - 1)[:most]] if most < len(rows) else rows] = True
        return np.flatnonzero(near)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def search(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``count`` nearest found among ``vectors``.

    Both tables hold ``vec_id`` and ``embedding``; a vector is no neighbour of the query
    with its own id. Ties go to the smaller id. Vectors that :func:`usable` drops, or whose
    length is not the commonest, take no part. Equal vectors are searched once and keep the
    ``count + 1`` smallest ids, as no other can be among the nearest. Every vector is
    indexed; only the pivots are a sample.
    """
    vectors, queries = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    shape = vectors.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm"))
    top = shape.orderBy(F.desc("n"), "length").first()
    if top is None:
        return _ranked(vectors.select(F.lit(0).cast("long").alias("query_id"), "vec_id", F.lit(0.0).alias("score")).limit(0), count)
    vectors, queries = (t.where(F.size("embedding") == top["length"]) for t in (vectors, queries))

    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (vectors.withColumn("nth", nth).where(F.col("nth") <= count + 1).groupBy("embedding")
                .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = write_checkpoint(distinct, "distinct_vectors")
    asked = write_checkpoint(queries.groupBy("embedding").agg(F.min("vec_id").alias("query")), "distinct_queries")

    pivots = np.array([r["embedding"] for r in distinct.orderBy(F.xxhash64("ids"), "ids").limit(PIVOTS).collect()], np.float64)
    blocks, query_blocks = -(-distinct.count() // BLOCK_VECTORS), max(1, -(-asked.count() // BLOCK_QUERIES))
    rows = distinct.select("embedding", "ids", F.lit(None).cast("long").alias("query"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)).alias("block"),
                           F.expr(f"explode(sequence(0L, {query_blocks - 1}L))").alias("query_block"))
    wanted = asked.select("embedding", F.lit(None).cast("array<long>").alias("ids"), "query",
                          F.expr(f"explode(sequence(0L, {blocks - 1}L))").alias("block"),
                          F.pmod(F.xxhash64("query"), F.lit(query_blocks)).alias("query_block"))
    found = rows.unionByName(wanted).groupBy("block", "query_block").applyInArrow(
        _search_block(pivots, float(top["norm"]), count), "query long, vec_id long, score double")

    best = _top(found, "query", count + 1).drop("rank")
    named = queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    return _ranked(named.join(best, "query").where("query_id != vec_id"), count)


def _search_block(pivots: np.ndarray, longest: float, count: int):
    # One more component gives all vectors the same length, so the nearest by angle has the largest product.
    def lengthened(m: np.ndarray) -> np.ndarray:
        return np.column_stack([m, np.sqrt(np.maximum(longest ** 2 - (m ** 2).sum(axis=1), 0))])

    places = min(PLACES, len(pivots))

    def orders(products: np.ndarray) -> np.ndarray:
        return np.argsort(-products, axis=1, kind="stable")[:, :places]

    def run(table: pa.Table) -> pa.Table:
        asks = pc.is_valid(table.column("query"))
        queries, posted = table.filter(asks), table.filter(pc.invert(asks))
        if not queries.num_rows or not posted.num_rows:
            return pa.table({"query": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64")})
        vectors, wanted, ids = _matrix(posted.column("embedding")), _matrix(queries.column("embedding")), posted.column("ids").to_pylist()
        first = np.array([i[0] for i in ids])
        files = InvertedFiles(vectors, orders(lengthened(vectors) @ lengthened(pivots).T), len(pivots))
        out: list[tuple[int, int, float]] = []
        for query, vector, order in zip(queries.column("query").to_pylist(), wanted, orders(wanted @ pivots.T)):
            rows = files.ranked(order)
            scores = vectors[rows] @ vector
            for k in np.lexsort((first[rows], -scores))[:count + 1].tolist():
                out.extend((query, i, scores[k]) for i in ids[rows[k]])
        return pa.table(dict(zip(("query", "vec_id", "score"), map(pa.array, zip(*out)))))

    return run


def _top(found: DataFrame, query: str, count: int) -> DataFrame:
    nearest = Window.partitionBy(query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    return _top(found, "query_id", count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all of them."""
    vectors = read_table(spark, base_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
