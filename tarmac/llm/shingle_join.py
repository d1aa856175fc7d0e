"""Documents that share most of their word n-grams, joined exactly.

The documents form a sparse matrix with one column for each n-gram (shingle).
Two documents link when their sets' Jaccard similarity reaches a threshold. The
join computes the matrix product only where a link is possible:

- Equal sets are one row of the matrix.
- A row enters the product with its first shingles in an order that puts the
  corpus's common ones last. Linked rows share some of these for certain.
- A first round compares every row only with the row at the head of each of its
  columns: the one that has most in common with the others, which is the
  original among near copies. Columns whose rows are then in one component are
  finished, so a large group of near copies never forms all its pairs.
- In the other columns the product accumulates how many shingles two rows
  share. It forms pairs by their least common column they share, so rows around
  one original that each differ too much from it meet only where they have
  changes in common.
- Pairs below the bound that their sizes imply are dropped, then those whose
  shingles are spread too differently. Only the texts of the rest are fetched
  and compared.

The order affects only the work. It comes from counts over all documents, in a
table of fixed size that can be broadcast at any corpus size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.repeated_text import RollingHash
from tarmac.llm.storage import stored
from tarmac.operators.components import connected_components

WORDS = 5
PERCENT = 80

COUNT_BITS = 20
_CHUNKS = 16

# Slots of the small table that bounds what two sets can share.
SPREAD = 512

# Texts whose shingles a task keeps, since hot rows are compared many times.
KEPT_TEXTS = 2000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    A-Z count as lower case; words are runs of characters other than ASCII
    white space. A shorter text is one shingle; without words there is none.
    """
    data = np.frombuffer((text or "").encode().translate(_LOWER), np.uint8)
    edges = np.diff(_IS_WORD[data].astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    hashed = _mixed(RollingHash(data, 3)(starts, ends))
    size = min(words, len(hashed))
    combined = np.full(len(hashed) - size + 1, size, np.uint64)
    for k in range(size):
        combined = _mixed(combined * np.uint64(0x9E3779B97F4A7C15)
                          + hashed[k:len(hashed) - size + 1 + k])
    return np.unique(combined)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two shingle sets reach the similarity, exactly."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared) and shared > 0


def _set_id(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _summarised(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Size and set id of each document, and the counts of hashed shingles."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        names = ["id", "n", "set", "chunk", "counts"]
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            sizes, sets, slots = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words)
                slots.append(found >> np.uint64(64 - COUNT_BITS))
                sizes.append(len(found))
                sets.append(_set_id(found))
            if slots:
                counts += np.bincount(np.concatenate(slots).astype(np.int64),
                                      minlength=len(counts)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
        if kind is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(_CHUNKS, kind), pa.nulls(_CHUNKS, pa.int64()), pa.nulls(_CHUNKS, pa.int64()),
                 pa.array(range(_CHUNKS), pa.int32()),
                 pa.array([c.tobytes() for c in np.split(counts, _CHUNKS)], pa.binary())], names)

    kind = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(
        summarise, f"id {kind}, n long, set long, chunk int, counts binary"), "summaries")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(counts.as_py(), np.uint32 if len(counts.as_py()) <
                                     (8 << COUNT_BITS) // _CHUNKS else np.uint64)
                sums[chunk] = sums.get(chunk, 0) + part.astype(np.uint64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()),
                 pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["chunk", "counts"])

    # Each task adds up its files' counts first, then one task per chunk.
    partial = rows.filter("chunk IS NOT NULL").select("chunk", "counts").mapInArrow(
        add, "chunk int, counts binary")
    total = np.zeros((_CHUNKS, (1 << COUNT_BITS) // _CHUNKS), np.uint64)
    for row in partial.repartition(_CHUNKS, "chunk").mapInArrow(add, "chunk int, counts binary").collect():
        total[row["chunk"]] = np.frombuffer(row["counts"], np.uint64)
    return rows.filter("chunk IS NULL").select("id", "n", "set"), total.ravel()


def _commonness(counts: np.ndarray) -> np.ndarray:
    """A level from 0 to 255 for each slot, higher for larger counts.

    Many shingles share a slot, so a common one shows only as an excess over the
    usual count. Levels are fine around that count and one doubling takes about
    eight of them far above it.
    """
    usual = max(float(np.median(counts)), 1.0)
    excess = (counts.astype(np.float64) - usual) / np.sqrt(usual)
    return np.clip(np.rint(11 * (np.arcsinh(excess / 2) + 2)), 0, 255).astype(np.uint64)


def _leading(docs: DataFrame, common, words: int, percent: int) -> DataFrame:
    """Each row's ``set``, its ``spread`` and its first shingles in order, as ``keys``.

    There are as many keys as a linked row must share one of.
    """
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for text in batch.column(1) if len(f := shingles(text.as_py(), words))]
            keys = [_ordered(f, common.value)[:_prefix(len(f), percent)].view(np.int64) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(f) for f in found], pa.int64()),
                 pa.array([_spread(f) for f in found], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["set", "spread", "keys"])

    return docs.mapInArrow(lead, "set long, spread binary, keys array<long>")


def _ordered(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles as sort keys, commonness in the highest bits, in order."""
    level = common[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    return np.sort((level << np.uint64(56)) | (found >> np.uint64(8)))


def _prefix(size: int, percent: int) -> int:
    """Of a set's elements, so many that a linked set shares one of them."""
    return size + 1 - -(-percent * size // 100)


def _spread(found: np.ndarray) -> bytes:
    """How many shingles fall into each of ``SPREAD`` slots, up to 255."""
    slots = np.bincount((found & np.uint64(SPREAD - 1)).astype(np.int64), minlength=SPREAD)
    return np.minimum(slots, 255).astype(np.uint8).tobytes()


def _texts_of(wanted: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """One text for each ``set`` of ``wanted``, found by the ``id`` of a row that has it."""

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An id may stand for several texts; the right one has the wanted set.
        for batch in batches:
            same = [_set_id(shingles(t.as_py(), words)) == s.as_py()
                    for s, t in zip(batch.column(0), batch.column(1))]
            yield batch.filter(pa.array(same, pa.bool_()))

    return (docs.join(wanted, "id").select("set", "text")
            .mapInArrow(matching, "set long, text string").dropDuplicates(["set"]))


def _possible(pairs: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Pairs that can share enough going by their spreads.

    Two sets share in each slot no more than the smaller count. This bound is
    certain, and a spread is far smaller than a text.
    """
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8)
                    .reshape(len(batch), -1) for i in (2, 3))
            least = np.minimum(x, y)
            total = batch.column(4).to_numpy()
            enough = (least.sum(axis=1, dtype=np.int64) * (100 + percent) >= percent * total)
            yield batch.select(["a", "b"]).filter(pa.array(enough | (least == 255).any(axis=1)))

    sides = [spreads.select(F.col("set").alias(s), F.col("spread").alias(f"{s}_spread"),
                          F.col("n").alias(f"{s}_n")) for s in ("a", "b")]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", "a_spread", "b_spread", F.expr("a_n + b_n").alias("total"))
            .mapInArrow(bound, "a long, b long"))


def _verified(pairs: DataFrame, spreads: DataFrame, docs: DataFrame, words: int,
              percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets whose texts link."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(KEPT_TEXTS)(lambda text: shingles(text, words))
        for batch in batches:
            keep = [linked(known(x.as_py()), known(y.as_py()), percent)
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    possible = stored(_possible(pairs, spreads, percent), "possible_pairs")
    either = possible.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = stored(spreads.join(either, "set").select("id", "set"), "compared_sets")
    texts = stored(_texts_of(wanted, docs, words), "texts")
    return (possible.join(texts.select(F.col("set").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("set").alias("b"), F.col("text").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"))


def _sharing_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose count of shared leading columns allows a link.

    ``pairs`` has one row for each shared column of a ``level``, and how many
    ``others`` the two may share. Up to the end of the shorter prefix (in the
    order) all shared shingles are counted; that row can share no more than its
    remaining shingles besides.
    """
    rest = "greatest(n - n_prefix, m - m_prefix)"
    return (pairs.groupBy("a", "b", "level")
            .agg(F.count("*").alias("shared"),
                 *(F.first(c).alias(c) for c in ("n", "n_prefix", "m", "m_prefix", "others")))
            .filter(f"(shared + others + {rest}) * {100 + percent} >= {percent} * (n + m)")
            .select("a", "b"))


def _heads(rows: DataFrame, percent: int) -> DataFrame:
    """Each row with the heads of its columns, where the two may link.

    A row's weight is the mean size of its columns, which is largest for the
    row that most others resemble.
    """
    weights = rows.groupBy("set").agg((F.sum("size") / F.first("prefix")).alias("weight"))
    weighed = rows.select("key", "set", "n", "prefix").join(weights, "set")
    heads = weighed.groupBy("key").agg(F.max(F.struct("weight", "set", "n", "prefix")).alias("head"))
    return _sharing_enough(
        weighed.join(heads, "key").filter("set != head.set")
        .select(F.col("set").alias("a"), F.col("head.set").alias("b"), "n",
                F.col("prefix").alias("n_prefix"), F.col("head.n").alias("m"),
                F.col("head.prefix").alias("m_prefix"), F.lit(0).alias("level"),
                F.lit(0).alias("others")), percent)


def _mixed_columns(rows: DataFrame) -> DataFrame:
    """The columns whose rows lie in several components, with what bounds a pair.

    A column's ``level`` is the power of two that its number of rows reaches.
    ``before`` counts a row's columns ahead of this one, ``larger`` those of a
    higher level and ``fitting`` those of this or a higher level.
    """
    mixed = (rows.groupBy("key")
             .agg(F.min("part").alias("p"), F.max("part").alias("q"),
                  F.floor(F.log2(F.count("*"))).alias("level"))
             .filter("p != q").select("key", "level"))
    row = Window.partitionBy("set")
    return (rows.join(mixed, "key")
            .withColumn("fitting", F.count("*").over(row.orderBy(F.desc("level"))))
            .withColumn("larger", F.col("fitting") - F.count("*").over(Window.partitionBy("set", "level")))
            .withColumn("before", F.row_number().over(row.orderBy("pos")) - 1))


def _meeting(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of different components that may link, once for each column where they meet.

    Two bounds hold in every column of the lowest level that linked rows share.
    A pair is formed only where both suffice.

    - They share at most the smaller ``before`` ahead of the column, and from its
      place ``pos`` in the order on no more than either has left. So texts around
      one common passage form no pairs.
    - They share no leading column of a lower level, so at most the smaller
      ``fitting`` of these, and no more than the rest behind them. So near copies
      of one text form no pairs by that text's columns alone if either has too
      many shingles besides.
    """
    a, b = rows.alias("a"), rows.alias("b")
    enough = f"* {100 + percent} >= {percent} * (a.n + b.n)"
    return a.join(b, F.expr(f"""
        a.key = b.key AND a.part != b.part AND 100 * a.n >= {percent} * b.n
        AND (a.n < b.n OR (a.n = b.n AND a.set < b.set))
        AND (least(a.before, b.before) + least(a.n - a.pos, b.n - b.pos)) {enough}
        AND (least(a.fitting, b.fitting) + greatest(a.n - a.prefix, b.n - b.prefix)) {enough}""")).select(
            F.col("a.set").alias("a"), F.col("b.set").alias("b"), "a.n",
            F.col("a.prefix").alias("n_prefix"), F.col("b.n").alias("m"),
            F.col("b.prefix").alias("m_prefix"), "a.level",
            F.least("a.larger", "b.larger").alias("others"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` and ``component_id``, the least id it links to.

    Two documents link when ``percent`` % of their joint shingles are shared.
    Links carry on: a component holds all that can be reached. A text without
    words, or null, links with nothing. Ids are expected to be unique; rows
    repeated with one id are one document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    members, counts = _summarised(docs, words)
    common = docs.sparkSession.sparkContext.broadcast(_commonness(counts))
    sets = stored(members.filter("n > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.first("n").alias("n")), "sets")

    # Columns that hold more than one row, with all that the rounds need.
    leading = stored(_leading(docs, common, words, percent), "leading")
    keys = leading.select("set", F.posexplode("keys").alias("pos", "key"))
    columns = (keys.groupBy("key")
               .agg(F.count("*").alias("size"), (F.min("set") != F.max("set")).alias("several"))
               .filter("several").select("key", "size"))
    prefix = F.expr(f"n + 1 - ceil({percent} * n / 100)").cast("long")
    shared = stored(keys.join(columns, "key").distinct().join(sets.select("set", "n"), "set")
                    .withColumn("prefix", prefix), "shared_columns")
    spreads = stored(leading.select("set", "spread").join(shared.select("set").distinct(), "set")
                     .dropDuplicates(["set"]).join(sets, "set"), "spreads")

    links = stored(_verified(_heads(shared, percent), spreads, docs, words, percent), "head_links")
    merged = connected_components(links)
    rows = (shared.join(merged.withColumnRenamed("node", "set"), "set", "left")
            .withColumn("part", F.coalesce("component", "set")))
    rows = stored(_mixed_columns(rows), "mixed_columns")
    pairs = stored(_sharing_enough(_meeting(rows, percent), percent).distinct(), "pairs")
    links = stored(links.unionByName(_verified(pairs, spreads, docs, words, percent)), "links")

    # The least id of each component, first by set, so that copies are joined once.
    merged = stored(sets.join(connected_components(links).withColumnRenamed("node", "set"), "set"), "merged")
    least = merged.groupBy("component").agg(F.min("id").alias("least"))
    linked_sets = merged.join(least, "component").select("set", "least")
    classes = stored(sets.join(linked_sets, "set", "left")
                     .select("set", F.coalesce("least", "id").alias("least")), "classes")
    return members.join(classes, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, of each class of near copies exactly one row.

    The row with the least id stays, one without an id only if no other has
    one. Ids may repeat or be null: rows are told apart by id and text, and of
    rows that are equal in both, one stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text).alias("a"), F.xxhash64(F.lit("b"), text).alias("b"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    copies = (near_duplicates(keyed.select("key", F.col("row")[text_col].alias("text")),
                              words, percent, "key", "text")
              .filter("component_id != key").select("key"))
    return (keyed.join(copies, "key", "left_anti").dropDuplicates(["key"])
            .select(*(F.col("row")[c].alias(c) for c in docs.columns)))
