"""Exact top-k search by inner product with a pivot table.

With one coordinate added that gives every vector the same length, the largest
inner product is the smallest distance.  By the triangle inequality, the largest
difference between a query's and a candidate's distance to any pivot is a lower
bound of their distance, so it limits their inner product.

Vectors lie in the cell of their nearest pivot.  A query searches its own cell
first and then goes only to cells whose range of distances allows a score as high
as its k-th best so far.  Inside a cell, candidates are evaluated in the order of
their bound until no other can enter the top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged

#: Components of the vectors that one task holds of either side.
BLOCK_VALUES = 1 << 20
LOWEST = -(1 << 63)
FOUND = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Pivots:
    """Pivot vectors, and the largest squared length among candidates and among queries."""

    points: np.ndarray
    longest: float
    longest_query: float

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        """Vectors as rows, in the smallest type in which their inner products are exact."""
        most = max(self.longest, self.longest_query)
        out = np.zeros((len(vectors), self.points.shape[1]),
                       np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64)
        for i, v in enumerate(vectors):
            out[i, :len(v)] = v
        return out

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((self.points ** 2).sum(1) - 2 * (vectors.astype(float) @ self.points.T)).argmin(1)

    def distances(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """One row per pivot.  Candidates have the added coordinate, queries and pivots zero there."""
        vectors = vectors.astype(float)
        squares = (vectors ** 2).sum(1) if queries else self.longest
        return np.sqrt(np.maximum(squares + (self.points ** 2).sum(1)[:, None] - 2 * (self.points @ vectors.T), 0))

    def most(self, square: np.ndarray | float, bound: np.ndarray) -> np.ndarray:
        """The highest inner product at a distance of at least ``bound``, with room for rounding."""
        return (square + self.longest - bound ** 2) / 2 + 1 + 1e-6 * max(self.longest, self.longest_query)


def _place(pivots: Pivots):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=pivots.cells(pivots.matrix(batch["vector"])))

    return place


def _ranges(pivots: Pivots):
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances, cells = pivots.distances(pivots.matrix(batch["vector"]), False), batch["cell"].to_numpy()
            for cell in np.unique(cells):
                inside = distances[:, cells == cell]
                yield pd.DataFrame({"cell": cell, "pivot": np.arange(len(inside)), "least": inside.min(1),
                                    "most": inside.max(1), "n": inside.shape[1]})

    return ranges


def _reach(pivots: Pivots, least: np.ndarray, most: np.ndarray):
    """Add the other cells in which a query can find a score of at least ``floor``."""
    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = pivots.matrix(batch["vector"])
            distances, squares = pivots.distances(vectors, True), (vectors.astype(float) ** 2).sum(1)
            cells = []
            for own, away, square, floor in zip(batch["cell"], distances.T, squares, batch["floor"], strict=True):
                bound = np.maximum(np.maximum(least - away, away - most).max(1), 0)
                near = np.flatnonzero(pivots.most(square, bound) >= floor)
                cells.append(near[near != own].tolist())
            yield batch.assign(cells=cells)

    return reach


def _search(k: int, pivots: Pivots) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(rows):
            ids, vectors, asked = rows["vec_id"].to_numpy(), pivots.matrix(rows["vector"]), pivots.matrix(queries["vector"])
            from_rows, from_queries = pivots.distances(vectors, False), pivots.distances(asked, True)
            squares = (asked.astype(float) ** 2).sum(1)
            for i, (query, floor) in enumerate(zip(queries["vec_id"], queries["floor"], strict=True)):
                most = pivots.most(squares[i], np.abs(from_rows - from_queries[:, i, None]).max(0))
                order = np.flatnonzero((most >= floor) & (ids != query))
                order = order[np.argsort(-most[order])]
                best, at, step = np.empty((0, 2), np.int64), 0, 512
                while at < len(order) and most[order[at]] >= floor:
                    part = order[at:at + step]
                    scores = (vectors[part] @ asked[i]).astype(np.int64)
                    good = scores >= floor
                    best = np.concatenate([best, np.stack([scores[good], ids[part[good]]], 1)])
                    best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
                    floor = max(floor, best[-1, 0]) if len(best) == k else floor
                    at, step = at + step, step * 2
                found.append(pd.DataFrame({"query_id": query, "vec_id": best[:, 1], "score": best[:, 0]}))
        return pd.concat(found)

    return search


def _of_cell(values: list[int]) -> Column:
    return F.array(*[F.lit(int(x)).cast("bigint") for x in values])[F.col("cell")]


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables hold ``vec_id`` and ``vector`` (array of bigint).  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id.  Rows without an
    id or vector take no part, equal rows count once, and missing components of
    shorter vectors are zero.  Large cells are cut into parts and queries into
    blocks, so no task holds a cell or either table whole.
    """
    usable = "vec_id is not null and vector is not null"
    vectors, queries = (x.select("vec_id", "vector").where(usable).distinct() for x in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest, width = vectors.agg(F.max(square), F.max(F.size("vector"))).first()
    longest_query, query_width = queries.agg(F.max(square), F.max(F.size("vector"))).first()
    if longest is None or longest_query is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, query_width, 1)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    points = np.zeros((len(chosen), width))
    for i, v in enumerate(chosen["vector"]):
        points[i, :len(v)] = v
    table, block_rows = Pivots(points, longest, longest_query), max(1, BLOCK_VALUES // width)

    placed = "vec_id long, vector array<bigint>, cell int"
    held = staged(vectors.mapInPandas(_place(table), placed), "vectors")
    asked = staged(queries.mapInPandas(_place(table), placed), "queries")
    # at most one row for each pair of pivots
    ranges = (held.mapInPandas(_ranges(table), "cell int, pivot int, least double, most double, n long")
              .groupBy("cell", "pivot").agg(F.min("least"), F.max("most"), F.sum("n")).collect())
    least, most = np.full((len(points), len(points)), np.inf), np.full((len(points), len(points)), -np.inf)
    parts, waiting = [0] * len(points), [0] * len(points)
    for cell, pivot, low, high, n in ranges:
        least[cell, pivot], most[cell, pivot], parts[cell] = low, high, -(-n // block_rows)
    for cell, n in asked.groupBy("cell").count().collect():
        waiting[cell] = n

    # queries of one cell stay together, and small cells share a block
    place = _of_cell(np.cumsum([0, *waiting[:-1]]).tolist()) + F.pmod(F.xxhash64("vec_id"), _of_cell(waiting))
    asked = asked.withColumn("block", F.floor(place / block_rows))
    held = held.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), _of_cell(parts)))
    keys = ("block", "cell", "part")

    def meet(sent: DataFrame) -> DataFrame:
        wanted = staged(sent.select("block", "cell").distinct(), "wanted_cells")
        left = (sent.where(_of_cell(parts) > 0)
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), _of_cell(parts) - 1))))
        return (left.groupBy(*keys).cogroup(held.join(wanted, "cell").groupBy(*keys))
                .applyInPandas(_search(k, table), FOUND))

    own = staged(meet(asked.withColumn("floor", F.lit(LOWEST))), "own_cells")
    floors = _ranked(own).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = staged(asked.join(floors, "vec_id", "left").fillna(LOWEST, ["floor"])
                     .mapInPandas(_reach(table, least, most), f"{placed}, block long, floor long, cells array<int>"), "reach")
    others = meet(further.withColumn("cell", F.explode("cells")).drop("cells"))
    return _ranked(own.union(others)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
