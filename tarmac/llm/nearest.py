"""Nearest neighbours by inner product, along shifted Hilbert curves.

Vectors are projected to a few dimensions and laid out along several Hilbert
curves, each through a shifted and rotated copy of the space. Spark cuts every
curve into ranges of neighbouring keys; a query is compared with the rows in a
window of ranges around its own on each curve, and the candidates are merged
and ranked by their exact inner products.

How wide the windows must be depends on the data. They are measured: for a
bounded sample of queries the true neighbours are found among all rows, and the
windows grow until they hold the wanted share of them. Vectors that cluster need
narrow windows; vectors without any structure need nearly all ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

CURVES = 3
DIMENSIONS = 6
BITS = 10

# Rows in one range of a curve, queries compared at once, and rows on which the
# projection and the ranges' bounds are fitted.
RANGE_ROWS = 8192
QUERY_ROWS = 4096
SAMPLE_ROWS = 20_000

# Queries whose true neighbours set the windows, and the share they must hold.
MEASURED_QUERIES = 100
TARGET_RECALL = 0.97


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points, one row each.

    Each coordinate has ``bits`` bits; ``bits`` times the number of columns may
    be 63 at most.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    # From the highest bit down, undo the reflections and swaps of the sub-cubes.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            is_set = (x[i] >> bit) & 1 == 1
            exchanged = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(is_set, low, exchanged)
            x[i] ^= exchanged
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= parity
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


@dataclass
class Curves:
    """Projections, value bounds and range bounds of the curves; of fixed size."""

    projections: np.ndarray
    lows: np.ndarray
    spans: np.ndarray
    bounds: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, ranges: int, seed: int = 11) -> Curves:
        """Curves over a sample's main directions, each rotated and shifted."""
        random = np.random.default_rng(seed)
        dims = min(DIMENSIONS, sample.shape[1])
        _, _, directions = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
        main = np.zeros((dims, sample.shape[1]))
        main[:len(directions[:dims])] = directions[:dims]
        projections, lows, spans = [], [], []
        for _ in range(CURVES):
            turned = np.linalg.qr(random.normal(size=(dims, dims)))[0] @ main
            values = sample @ turned.T
            low, high = values.min(axis=0), values.max(axis=0)
            projections.append(turned)
            spans.append(2 * np.maximum(high - low, 1e-9))
            lows.append(low - random.uniform(0, 0.5, dims) * spans[-1])
        curves = cls(np.array(projections), np.array(lows), np.array(spans), [])
        shares = np.linspace(0, 1, ranges + 1)[1:-1]
        curves.bounds = [np.quantile(k, shares, method="nearest") for k in curves.keys(sample)]
        return curves

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        cells = [(vectors @ p.T - low) / span * (1 << BITS)
                 for p, low, span in zip(self.projections, self.lows, self.spans)]
        return [hilbert_keys(np.clip(c, 0, (1 << BITS) - 1).astype(np.int64), BITS) for c in cells]

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range in which each vector lies, one column for each curve."""
        return np.stack([np.searchsorted(b, k, side="right")
                         for b, k in zip(self.bounds, self.keys(vectors))], axis=1)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows that take part.

    Null vectors, zero vectors and those with null or non-finite components
    don't.
    """
    vector = F.col(vector_col).cast("array<double>")
    return (rows.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .filter("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) "
                    "AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(queries: DataFrame, rows: DataFrame, on: list[str], k: int) -> DataFrame:
    """The k best rows for each query within each pair of blocks.

    Both sides hold blocks: ``ids`` and ``vectors`` (flattened) as arrays.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                q_ids, q, r_ids, r = (batch.column(c)[i].values for c in range(4))
                q_ids, r_ids = q_ids.to_numpy(), r_ids.to_numpy()
                q, r = (x.to_numpy().reshape(len(n), -1) for x, n in ((q, q_ids), (r, r_ids)))
                order = np.argsort(r_ids, kind="stable")
                r_ids, r = r_ids[order], r[order]
                for part in range(0, len(q_ids), 256):
                    yield _top(q_ids[part:part + 256], q[part:part + 256], r_ids, r, k)

    joined = queries.join(rows, on).select("q_ids", "q_vectors", "r_ids", "r_vectors")
    return joined.mapInArrow(compare, "query_id long, found array<struct<score:double,vec_id:long>>")


def _top(q_ids, q, r_ids, r, k) -> pa.RecordBatch:
    """For each query its k best rows; ``r_ids`` ascend, so ties go to small ids."""
    scores = q @ r.T
    scores[q_ids[:, None] == r_ids[None, :]] = -np.inf
    if len(r_ids) > k:
        # All rows as good as the k-th best (but for rounding) stay in the running.
        floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        floor -= 1e-12 * np.maximum(1, np.abs(np.where(np.isfinite(floor), floor, 0)))
    else:
        floor = np.full(len(q_ids), -np.inf)
    found = []
    for i in range(len(q_ids)):
        near = np.flatnonzero((scores[i] >= floor[i]) & (scores[i] > -np.inf))
        exact = np.array([np.sum(q[i] * r[j]) for j in near])
        best = np.lexsort((r_ids[near], -exact))[:k]
        found.append([{"score": exact[j], "vec_id": r_ids[near[j]]} for j in best])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(q_ids), pa.array(found, kind)], ["query_id", "found"])


def _blocks(vectors: DataFrame, keys: list[str], rows: int, prefix: str) -> DataFrame:
    """Rows with equal keys gathered into blocks of about ``rows``."""
    counts = vectors.groupBy(*keys).count()
    parts = vectors.join(counts, keys).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.floor(F.col("count") / rows) + 1))
    return (parts.groupBy(*keys, "part").agg(F.collect_list(F.struct("id", "vector")).alias("members"))
            .select(*keys, F.col("members.id").alias(f"{prefix}_ids"),
                    F.flatten("members.vector").alias(f"{prefix}_vectors")))


def _merged(found: DataFrame, k: int) -> DataFrame:
    """One row for each query with its k best over all blocks and curves."""
    better = F.expr(f"""slice(array_sort(array_distinct(flatten(collect_list(found))), (x, y) ->
        CASE WHEN x.score > y.score THEN -1 WHEN x.score < y.score THEN 1
             WHEN x.vec_id < y.vec_id THEN -1 WHEN x.vec_id > y.vec_id THEN 1 ELSE 0 END), 1, {k})""")
    return found.groupBy("query_id").agg(better.alias("found"))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` nearest rows other than itself, nearest first.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product of the original vectors in double precision. Ties go to the
    smaller id. With fewer than ``k`` candidates all are returned. All vectors
    need the same length; repeated ids count as one row.
    """
    vectors = stored(usable_vectors(rows, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    asked = stored(usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"]), "queries")
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    empty = asked.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not total or asked.isEmpty():
        return empty
    ranges = -(-total // RANGE_ROWS)
    curves = Curves.fit(_matrix(sample.column(0).combine_chunks()), ranges)
    placed = _placed(vectors, curves)
    located = _placed(asked, curves)
    windows = _window_widths(vectors, placed, located, ranges, k)

    curve = F.posexplode("ranges").alias("curve", "range")
    row_blocks = _blocks(placed.select("id", "vector", curve).filter(
        F.col("curve").isin([c for c, w in enumerate(windows) if w is not None])), ["curve", "range"],
        RANGE_ROWS, "r")
    query_blocks = _blocks(located.select("id", "vector", curve), ["curve", "range"], QUERY_ROWS, "q")
    widths = F.element_at(F.array(*[F.lit(-1 if w is None else w) for w in windows]), F.col("curve") + 1)
    visits = query_blocks.withColumn("width", widths).filter("width >= 0").withColumn(
        "range", F.explode(F.expr(f"sequence(greatest(0, range - width), least({ranges - 1}, range + width))")))
    found = _merged(_best(visits, row_blocks, ["curve", "range"], k), k)
    return (found.select("query_id", F.posexplode("found").alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score"))


def _placed(vectors: DataFrame, curves: Curves) -> DataFrame:
    """Add ``ranges``: where each vector lies on each curve."""
    shared = vectors.sparkSession.sparkContext.broadcast(curves)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ranges = shared.value.ranges(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(ranges.astype(np.int32)), pa.list_(pa.int32()))],
                    ["id", "vector", "ranges"])

    return vectors.mapInArrow(place, "id long, vector array<double>, ranges array<int>")


def _window_widths(vectors: DataFrame, placed: DataFrame, located: DataFrame, ranges: int,
                   k: int) -> list[int | None]:
    """Ranges to visit on either side, for each curve; None where it isn't needed.

    The least widths, equal on all curves, that hold the target share of the
    measured queries' true neighbours. If they would cover the whole of the
    curves, one curve is enough.
    """
    if ranges == 1:
        return [0] + [None] * (CURVES - 1)
    measured = located.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MEASURED_QUERIES)
    one = F.broadcast(_blocks(measured.select("id", "vector", F.lit(0).alias("all")), ["all"],
                              QUERY_ROWS, "q"))
    groups = F.pmod(F.xxhash64("id"), F.lit(ranges)).alias("group")
    rows = _blocks(vectors.select("id", "vector", F.lit(0).alias("all"), groups), ["all", "group"],
                   RANGE_ROWS, "r")
    true = _merged(_best(one, rows, ["all"], k), k)
    pairs = (true.select("query_id", F.explode("found.vec_id").alias("id"))
             .join(placed.select("id", "ranges"), "id")
             .join(measured.select(F.col("id").alias("query_id"), F.col("ranges").alias("own")), "query_id")
             .select("ranges", "own").collect())  # k rows for each measured query
    apart = np.abs(np.array([p["ranges"] for p in pairs]) - np.array([p["own"] for p in pairs]))
    if not len(apart):
        return [ranges - 1] + [None] * (CURVES - 1)
    width = int(np.quantile(apart.min(axis=1), TARGET_RECALL, method="higher"))
    if CURVES * (2 * width + 1) >= ranges:
        return [ranges - 1] + [None] * (CURVES - 1)
    return [width] * CURVES
