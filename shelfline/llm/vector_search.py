"""Exact nearest vectors by inner product with a vector-approximation file.

Vectors are rounded to integers, and each block of candidates also keeps, per dimension, only
the cell that a value falls in. Scanning the cells gives every candidate a lower and an upper
bound on its score. Exact vectors are then read from the highest upper bound downwards, until
the kth best exact score beats all bounds that are left. The best of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Bits of a cell number; candidates and queries in one block.
CELL_BITS = 6
BLOCK = 4096
QUERY_BLOCK = 4096
#: Exact vectors read at a time.
READ = 32


class Cells:
    """The approximation file of one block."""

    def __init__(self, vectors: np.ndarray):
        self.low = vectors.min(axis=0)
        self.width = np.maximum(1, np.ceil((vectors.max(axis=0) - self.low + 1) / 2**CELL_BITS))
        self.codes = ((vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query (rows) a score per candidate, and what to add for its bounds."""
        corner = (queries * self.width) @ self.codes.T.astype(np.float64) + (queries @ self.low)[:, None]
        inside = queries * (self.width - 1)
        return corner, np.minimum(inside, 0).sum(axis=1), np.maximum(inside, 0).sum(axis=1)


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of every query: query positions, ids, exact scores."""
    cells = Cells(vectors)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        corners, lows, highs = cells.bounds(queries[part])
        for at, (corner, low, high) in enumerate(zip(corners, lows, highs, strict=True), start):
            corner[ids == query_ids[at]] = -np.inf  # the query's own row
            certain = np.partition(corner, -k)[-k] + low if len(corner) > k else -np.inf
            hopeful = np.flatnonzero((corner + high >= certain) & (corner > -np.inf))
            hopeful = hopeful[np.argsort(-corner[hopeful], kind="stable")]
            found, scores = np.zeros(0, np.int64), np.zeros(0)
            for first in range(0, len(hopeful), READ):
                if len(found) == k and corner[hopeful[first]] + high < scores[-1]:
                    break
                read = hopeful[first : first + READ]
                found = np.concatenate((found, ids[read]))
                scores = np.concatenate((scores, vectors[read] @ queries[at]))
                order = np.lexsort((found, -scores))[:k]
                found, scores = found[order], scores[order]
            out.append((np.full(len(found), at), found, scores))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, <id>, score``: the k rows of ``vectors`` with the highest score.

    Components x count as floor(256 * x) and the score is their integer inner product; ties go
    to the smaller id. A row is never its own neighbour, nor is another row with its id.
    Vectors that are null, empty or hold a null or non-finite component, and rows without an
    id, take no part; only vectors of equal length are compared. Repeated candidate rows each
    count, a repeated query is asked once. Candidates and queries meet in blocks.
    """

    def rounded(df: DataFrame) -> DataFrame:
        good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & good).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"),
            F.size(vector_col).alias("dim"),
        )

    asked, offered = rounded(queries).distinct(), rounded(vectors)
    blocks = vectors.count() // BLOCK + 1
    query_blocks = asked.count() // QUERY_BLOCK + 1
    split = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dim", "block", "query_block"]

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        ids = q["id"].to_numpy()
        at, found, scores = best_of_block(ids, np.stack(q["v"]), c["id"].to_numpy(), np.stack(c["v"]), k)
        return pd.DataFrame({"query_id": ids[at], "id": found, "score": scores.astype(np.int64)})

    best = (
        asked.withColumns({"query_block": split(query_blocks), "block": each(blocks)})
        .groupBy(*keys)
        .cogroup(offered.withColumns({"block": split(blocks), "query_block": each(query_blocks)}).groupBy(*keys))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
    )
