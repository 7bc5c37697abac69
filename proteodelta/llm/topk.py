"""Exact search for the vectors with the greatest inner products.

Vectors are quantised to whole numbers and indexed as bit slices: for each
component and each binary digit, a bitmap over the rows. A query's inner product
with all rows of a block comes from adding those bitmaps with logical
operations, which again gives bit slices. From the most significant slice down,
rows with a one go ahead of rows with a zero until ``k`` are left; rows that tie
at the boundary are taken by the least id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one index block, and queries that are put to it at a time.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of rows of booleans, as 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    pad = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)])).view(np.uint64)


class BitSlices:
    """Bit-sliced index of a block: ``slices[d, b]`` has bit b of component d of each row."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low = int(rows.min()) if rows.size else 0
        above = rows - self.low
        self.bits = max(1, int(above.max()).bit_length()) if rows.size else 1
        digits = above.T[:, None, :] >> np.arange(self.bits)[None, :, None] & 1
        self.slices = _pack(digits.astype(bool))
        self.all = _pack(np.ones(len(rows), bool))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices, least first, of every row's score plus a constant.

        A negative factor multiplies the complement of its component, so that all
        addends are positive.
        """
        columns: dict[int, list[np.ndarray]] = {}
        for factor, sign in ((np.maximum(query, 0), 0), (np.maximum(-query, 0), 1)):
            for digit in range(int(factor.max(initial=0)).bit_length()):
                chosen = self.slices[(factor >> digit & 1).astype(bool)]
                chosen = self.all ^ chosen if sign else chosen
                for b in range(self.bits if len(chosen) else 0):
                    columns.setdefault(digit + b, []).append(chosen[:, b])
        sums, place = [], 0
        while columns:
            rest = columns.pop(place, None)
            rest = np.concatenate(rest) if rest else np.zeros((1, len(self.all)), np.uint64)
            while len(rest) > 1:
                # Full adders turn three bitmaps into a sum and a carry.
                n = max(1, len(rest) // 3)
                a, b = rest[:n], rest[n : 2 * n]
                c = rest[2 * n : 3 * n] if len(rest) > 2 else np.zeros_like(a)
                half = a ^ b
                columns.setdefault(place + 1, []).append(a & b | half & c)
                rest = np.concatenate([half ^ c, rest[3 * n :]])
            sums.append(rest[0])
            place += 1
        return sums

    def top(self, query: np.ndarray, k: int, among: np.ndarray) -> np.ndarray:
        """Places of the ``k`` best rows of the bitmap ``among``; ties by place."""
        sure, open_rows = np.zeros_like(among), among
        for ones in reversed(self.scores(query)):
            ahead = sure | open_rows & ones
            n = int(np.bitwise_count(ahead).sum())
            if n > k:
                open_rows = open_rows & ones
            else:
                sure, open_rows = ahead, open_rows & ~ones
        places, ties = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_rows))
        return np.concatenate([places, ties[: k - len(places)]])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector array<long>): floor(scale * x); without vectors that are null or not finite throughout."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector")
    )


def search(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best rows by inner product.

    Both tables are (id, vector array<long>) as from ``quantised``. Rows with the
    query's own id do not take part; ties go to the smaller id. Components that
    one of two vectors lacks count as zero. Queries without any row to find give
    no result; repeated queries are answered once.
    """
    queries = queries.dropDuplicates(["id"])
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    askers = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    # Both sides need keys of one type: equal numbers of different types go to different tasks.
    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def share(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    held = rows.select(share(blocks).alias("block"), each(askers).alias("asker"), "id", "vector")
    asked = queries.select(each(blocks).alias("block"), share(askers).alias("asker"), "id", "vector")

    def answer(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("id", kind="stable")
            ids = rows["id"].to_numpy()
            width = max(rows["vector"].map(len).max(), queries["vector"].map(len).max())
            index = BitSlices(_matrix(rows["vector"], width))
            for own, query in zip(queries["id"].tolist(), _matrix(queries["vector"], width), strict=True):
                among = index.all
                if len(same := np.arange(*np.searchsorted(ids, [own, own + 1]))):
                    among = among & ~_pack(np.isin(np.arange(len(ids)), same))
                best = index.top(query, k, among)
                found += [(own, i, s) for i, s in zip(ids[best].tolist(), (index.rows[best] @ query).tolist(), strict=True)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    near = held.groupBy("block", "asker").cogroup(asked.groupBy("block", "asker")).applyInPandas(answer, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
