"""Removal of long repeated byte strings, by bucket-pointer refinement.

The strings sought are all windows of ``length`` bytes. A window is filed under
the suffix that starts at its least q-gram (by hash), so equal windows are filed
under equal q-grams at equal offsets, and only about one suffix in ``length / 3``
needs an entry in the suffix array.

The first buckets hold the suffixes with one q-gram. A bucket is then refined by
the identifiers of the buckets that its suffixes have at other offsets: hashes
of the bytes that all windows of an offset range share (``core``) and of all
bytes that they span (``whole``). A suffix alone in its core bucket has no
repeated window there and leaves. Suffixes together in a whole bucket have
nothing but repeated windows there; one of them stands for all in the next
round. What is undecided is refined with narrower offset ranges, down to single
windows. Buckets are counted by partial aggregation, so a passage that a third
of all documents share is spread over many tasks, and no pairs are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.llm.storage import stored, with_new_text

LENGTH = 400
GRAM = 100

# Bits of a sort key that hold a position; the others hold a q-gram's hash.
_POSITION_BITS = np.uint64(31)

_INVERSE_STEPS = 6  # each doubles the correct low bits of an inverse modulo 2**64


class RollingHash:
    """Hashes of all substrings of a text, from prefix sums modulo 2**64."""

    _tables: dict[int, tuple[np.uint64, np.uint64, np.ndarray]] = {}
    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, text: np.ndarray, seed: int):
        if seed not in self._tables:
            random = np.random.default_rng(seed)
            base = int(random.integers(1 << 60)) * 8 + 5
            inverse = 1
            for _ in range(_INVERSE_STEPS):
                inverse = inverse * (2 - base * inverse) % (1 << 64)
            self._tables[seed] = (np.uint64(base), np.uint64(inverse),
                                  random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1))
        base, inverse, values = self._tables[seed]
        powers, inverses = self._powers.get(seed, (np.ones(1, np.uint64),) * 2)
        if len(powers) <= len(text):
            size = max(1 << 14, 1 << len(text).bit_length())
            powers, inverses = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, x)]))
                for x in (base, inverse))
            self._powers[seed] = powers, inverses
        self._inverses = inverses
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * powers[:len(text)], out=self._sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to ``end``."""
        return (self._sums[end] - self._sums[start]) * self._inverses[start]

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of one size, in order."""
        return (self._sums[size:] - self._sums[:-size]) * self._inverses[:len(self._sums) - size]


def filed_windows(text: np.ndarray, grams: np.ndarray, length: int, gram: int):
    """Where windows are filed: suffix, first and last window start.

    A window's suffix is the leftmost of its least q-grams. Windows that share
    it are neighbours, so each suffix has one range of window starts.
    """
    positions = np.arange(len(grams), dtype=np.uint64)
    least = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> _POSITION_BITS << _POSITION_BITS) | positions
    reach, width = length - gram + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    suffix = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], suffix[1:] != suffix[:-1]]))
    return suffix[first], first, np.append(first[1:], len(suffix)) - 1


def _bucket_ids(cores: RollingHash, wholes: RollingHash, at, lo, hi, far, near, length: int):
    """Core and whole bucket of windows ``lo`` to ``hi`` filed under ``at``.

    ``far`` and ``near`` bound the offsets of the range that the core covers,
    which may reach beyond the suffix's own windows.
    """
    core = cores(at - near, at - far + length) * np.uint64(0x9E3779B97F4A7C15) + far.astype(np.uint64)
    whole = (wholes(lo, hi + length) * np.uint64(0xD6E8FEB86659FD93)
             + (at - lo).astype(np.uint64) * np.uint64(1 << 20) + (at - hi).astype(np.uint64))
    return core.view(np.int64), whole.view(np.int64)


_NODE = "at long, lo long, hi long, core long, whole long"


def _nodes(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """The first buckets: one row for each suffix that windows are filed under."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, value in enumerate(batch.column(1)):
                text = np.frombuffer(value.as_py() or b"", np.uint8)
                if len(text) < length:
                    continue
                cores, wholes = RollingHash(text, 1), RollingHash(text, 2)
                at, lo, hi = filed_windows(text, cores.grams(gram), length, gram)
                # All windows under a suffix share its q-gram at least.
                core = cores(at, at + gram).view(np.int64)
                whole = _bucket_ids(cores, wholes, at, lo, hi, at - lo, at - hi, length)[1]
                rows.append(np.full(len(at), row))
                columns.append((at, lo, hi, core, whole))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(c)) for c in zip(*columns))],
                    ["doc", "at", "lo", "hi", "core", "whole"])

    return docs.select("doc", "bytes").mapInArrow(file, _schema(docs, _NODE))


def _schema(docs: DataFrame, columns: str) -> StructType:
    doc = StructType([docs.schema["doc"]])
    return StructType(doc.fields + StructType.fromDDL(columns).fields)


def _refine(nodes: DataFrame, length: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Repeated spans (``doc``, ``start``, ``end``) and the suffixes still undecided."""
    cores = (nodes.groupBy("core")
             .agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
             .filter("n > 1").drop("n"))
    shared = stored(nodes.join(cores, "core"), f"{name}_shared")
    wholes = shared.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"),
        F.min(F.struct("doc", "at", "lo", "hi")).alias("one"))
    repeated = (shared.join(wholes.filter("n > 1").select("core", "whole"), ["core", "whole"])
                .select("doc", F.col("lo").alias("start"), (F.col("hi") + length).alias("end")))
    undecided = wholes.filter("mixed").select("one.*")
    return repeated, undecided


def _narrower(contexts: DataFrame, width: int, length: int) -> DataFrame:
    """Buckets of the undecided ranges, cut at multiples of ``width`` from the suffix."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            values = [batch.column(i).to_numpy() for i in (1, 2, 3)]
            for row, (at, lo, hi, context) in enumerate(zip(*values, batch.column(4))):
                text = np.frombuffer(context.as_py(), np.uint8)
                cores, wholes = RollingHash(text, 1), RollingHash(text, 2)
                cells = np.arange((at - hi) // width, (at - lo) // width + 1)
                far = np.minimum(cells * width + width - 1, at - lo)
                near = np.maximum(cells * width, at - hi)
                # The core is what all windows of the full cell share. At the ends
                # of the range it is longer than that, so it is cut to the cell.
                ends = _bucket_ids(cores, wholes, at - lo + 0 * cells, at - lo - far, at - lo - near,
                                   cells * width + width - 1, cells * width, length)
                rows.append(np.full(len(cells), row))
                columns.append((at + 0 * cells, at - far, at - near, *ends))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(c)) for c in zip(*columns))],
                    ["doc", "at", "lo", "hi", "core", "whole"])

    return contexts.mapInArrow(cut, _schema(contexts, _NODE))


def _contexts(docs: DataFrame, undecided: DataFrame, length: int) -> DataFrame:
    """The undecided suffixes with the bytes that their windows span."""
    grouped = undecided.groupBy("doc").agg(F.collect_list(F.struct("at", "lo", "hi")).alias("ranges"))
    return (docs.select("doc", "bytes").join(grouped, "doc")
            .select("doc", "bytes", F.explode("ranges").alias("r"))
            .select("doc", "r.*", F.expr(f"substring(bytes, int(r.lo) + 1, int(r.hi - r.lo) + {length})")
                    .alias("context")))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Spans (``doc``, ``start``, ``end``) whose every window of ``length`` bytes
    also starts elsewhere; ``docs`` has ``doc`` and ``bytes``. Spans may overlap."""
    found, undecided = _refine(stored(_nodes(docs, length, gram), "suffixes"), length, "first")
    contexts = stored(_contexts(docs, undecided, length), "contexts")
    spans, width = found, length - gram + 1
    while width > 1:
        width = -(-width // 8)
        nodes = stored(_narrower(contexts, width, length), f"buckets_{width}")
        found, undecided = _refine(nodes, length, f"width_{width}")
        spans = spans.unionByName(found)
        if width > 1:
            outer = contexts.select("doc", "at", F.col("lo").alias("from"), "context")
            contexts = stored(
                undecided.join(outer, ["doc", "at"])
                .filter("lo >= from AND hi - from + {0} <= length(context)".format(length))
                .select("doc", "at", "lo", "hi", F.expr(
                    f"substring(context, int(lo - from) + 1, int(hi - lo) + {length})")
                    .alias("context")), f"contexts_{width}")
    return spans


def keyed_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the id with a hash of the text) and the text's UTF-8 ``bytes``."""
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(_doc_key(id_col, text_col), F.encode(text, "UTF-8").alias("bytes"))


def _doc_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"),
                    F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text")).alias("doc")


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    merged: list[list[int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _with_spans(docs: DataFrame, id_col: str, text_col: str, length: int, gram: int) -> DataFrame:
    """The rows as ``row``, with ``starts`` and ``ends`` of their repeated spans (or null)."""
    spans = (repeated_spans(keyed_bytes(docs, id_col, text_col), length, gram)
             .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return (docs.select(F.struct("*").alias("row"), _doc_key(id_col, text_col))
            .join(spans, "doc", "left")
            .select("row", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))


def _kept(text: str | None, starts, ends) -> tuple[bytes, list[tuple[int, int]], int]:
    """What is left of a text, the maximal removed spans and its size in bytes."""
    data = (text or "").encode()
    if starts is None:
        return data, [], len(data)
    removed = merged_spans(np.asarray(starts), np.asarray(ends))
    kept = [data[a:b] for a, b in zip([0, *(e for _, e in removed)],
                                      [*(s for s, _ in removed), len(data)])]
    return b"".join(kept), removed, len(data)


def repeated_text_report(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``spans``.

    Every byte that lies in a string of ``length`` bytes which also starts
    elsewhere is removed, in the same document or another, first copies
    included. A null text is empty. Rows repeated with one id and text are
    copies of each other.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
                kept, removed, size = _kept(text.as_py(), starts.as_py(), ends.as_py())
                rows.append((size, size - len(kept), len(removed), hashlib.sha256(kept).hexdigest(),
                             [{"start": a, "end": b} for a, b in removed]))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(
                pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (_with_spans(docs.select(id_col, text_col), id_col, text_col, length, gram)
            .select(F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"), "starts", "ends")
            .mapInArrow(report, f"id {kind}, n_bytes long, n_removed long, n_spans long, "
                                "kept_sha256 string, spans array<struct<start:long,end:long>>")
            .withColumnRenamed("id", id_col))


def without_repeated_text(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, without their repeated strings.

    A character that a removed string cuts in two goes as a whole. A text of
    which nothing is left is empty. ``n_chars``, if there, follows the text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _kept(t, s, e)[0].decode(errors="ignore")
                          for t, s, e in zip(texts, starts, ends)], dtype=object)

    return with_new_text(docs, _with_spans(docs, id_col, text_col, length, gram).select(
        "row", cut(F.col("row")[text_col], "starts", "ends").alias("new")), text_col)
