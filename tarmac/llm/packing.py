"""Packing of tokenised documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. The histogram of piece lengths
has one entry for each length, so it has a fixed size at any corpus size; the
packing is planned on it alone:

1. patterns of two or three lengths that fill a sequence are enumerated;
2. non-negative least squares fits how often to use each, so that together
   they use up the histogram; the counts are rounded down;
3. what is left is packed best-fit, the longest pieces first.

Spark then deals the pieces of each length out to the planned places.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

CAPACITY = 2048

# How the vocabulary splits a text into words, as its tokenizer defines it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

# Pieces of one length are numbered in groups of about this many.
GROUP_ROWS = 100_000

# Second lengths tried with each first length when patterns are enumerated.
PARTNERS = 12


def tokenise(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens, one row each, without their ids.

    A document's ids are its text's, then ``end_id``; a null text is empty. A
    document longer than ``capacity`` is cut into full pieces, of which the
    first may be shorter. Columns: id, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # under 1 MB, fixed

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"),
                                np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(columns[0]), columns[1].cast(pa.int32()), *columns[2:]],
                ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col)
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """This process's encoder for a file of base64 tokens and their ranks."""
    key = zlib.crc32(ranks)
    if key not in _ENCODINGS:
        tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens,
            special_tokens={END_OF_TEXT: len(tokens)})
    return _ENCODINGS[key]


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that exist and fill a sequence exactly.

    ``histogram[n]`` counts the pieces of length n; its last index is the
    capacity. All pairs are listed, and for each first length the triples with
    evenly spread second lengths.
    """
    capacity = len(histogram) - 1
    there = histogram > 0
    there[[0, capacity]] = False
    first = np.flatnonzero(there)
    pairs = first[(2 * first >= capacity) & there[capacity - first]]
    rows = [np.stack([pairs, capacity - pairs, 0 * pairs], axis=1)]
    for a in first:
        seconds = first[(first <= a) & (first >= (capacity - a + 1) // 2) & (first < capacity - a)]
        seconds = seconds[there[capacity - a - seconds]]
        if len(seconds) > PARTNERS:
            seconds = seconds[np.linspace(0, len(seconds) - 1, PARTNERS).astype(int)]
        rows.append(np.stack([0 * seconds + a, seconds, capacity - a - seconds], axis=1))
    return np.concatenate(rows).astype(np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares on the histogram.

    Accelerated projected gradient steps; errors count relative to the square
    root of a length's count, so frequent lengths don't drown the rare ones.
    """
    if not len(patterns):
        return np.zeros(0)
    weight = 1 / np.maximum(histogram, 1.0)
    weight[0] = 0
    size = len(histogram)
    used = np.bincount(patterns.ravel(), minlength=size).astype(float)
    used[0] = 0
    # Row sums bound the curvature; each pattern has a step of its own.
    step = 1 / (3 * (weight * used)[patterns]).sum(axis=1)
    x = ahead = np.zeros(len(patterns))
    for k in range(steps):
        fitted = np.bincount(patterns.ravel(), np.repeat(ahead, 3), size)
        gradient = (weight * (fitted - histogram))[patterns].sum(axis=1)
        new = np.maximum(ahead - step * gradient, 0)
        ahead = np.maximum(new + k / (k + 3) * (new - x), 0)
        x = new
    return x


def plan_packing(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences to fill with each.

    Every piece of the histogram is used exactly once.
    """
    left = np.array(histogram, np.int64)
    capacity = len(left) - 1
    plan = []
    patterns = enumerate_patterns(left)
    repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths = tuple(int(n) for n in patterns[i] if n)
        times = min(int(repeats[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    while left.any():
        lengths, space = [], capacity
        free = left.copy()
        while space and (fits := np.flatnonzero(free[:space + 1])).size:
            n = int(fits[-1])
            lengths.append(n)
            free[n] -= 1
            space -= n
        times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        plan.append((tuple(lengths), times))
        for n in lengths:
            left[n] -= times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    Pieces of one length are interchangeable: each gets a number among them,
    and the plan says which numbers go where. Lengths that many pieces share
    are numbered in hashed groups, so no task holds them all.
    """
    spark = pieces.sparkSession
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    places, first_of, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan_packing(histogram):
        offset = 0
        for n in lengths:
            places.append((n, int(first_of[n]), int(first_of[n]) + times, sequence, offset))
            first_of[n] += times
            offset += n
        sequence += times
    planned = spark.createDataFrame(
        places, "length long, from_number long, to_number long, first_sequence long, offset long")

    groups = int(histogram.sum()) // GROUP_ROWS + 1
    order = [F.col(c) for c in (id_col, "piece", "ids_crc32")]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = (grouped.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("_group")) - F.col("count"))
              .drop("count"))
    numbered = (grouped
                .withColumn("_number", F.row_number().over(
                    Window.partitionBy("length", "_group").orderBy(*order)))
                .join(before, ["length", "_group"])
                .withColumn("_number", F.col("_number") - 1 + F.col("_before")))
    return (numbered.join(F.broadcast(planned), "length")  # a few thousand rows
            .filter((F.col("_number") >= F.col("from_number"))
                    & (F.col("_number") < F.col("to_number")))
            .select(id_col, "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("_number") - F.col("from_number"))
                    .alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack documents; one row for each piece.

    An empty table gives an empty result. A document with an empty or null text
    is one token, the end mark.
    """
    return pack(stored(tokenise(docs, ranks_path, capacity, id_col=id_col, text_col=text_col),
                       "pieces"), capacity, id_col)
