"""Deletion of repeated runs of lines, exact for runs of any length.

A run of lines counts if it has a least number of characters. Its copies are not
compared as a whole: every line of a run lies in a window of the run that
reaches this number with the fewest lines, counted either on from the window's
first line or back from its last. A window's bounds depend on its own lines
only, so equal runs have equal windows. Grouping the windows by content thus
finds the later copies of every run, however long, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored, with_new_text

# One visible character is enough. Blank lines alone are no run: they part
# paragraphs and go only with a repeated line next to them.
MIN_CHARS = 1

# A window's content is a polynomial of its lines' hashes modulo this prime, so
# that long windows cost no more than short ones.
_PRIME = (1 << 127) - 1
_BASE = 0x2545F4914F6CDD1D9E3779B97F4A7C15


def least_windows(lines: list[str], min_chars: int) -> list[tuple[int, int]]:
    """First line and end of each window that reaches ``min_chars`` with the fewest lines.

    Lines of white space have no characters.
    """
    sums = np.cumsum([0, *(len(line) if line.strip() else 0 for line in lines)])
    on = zip(range(len(lines)), np.searchsorted(sums, sums[:-1] + min_chars).tolist())
    back = zip((np.searchsorted(sums, sums[1:] - min_chars, "right") - 1).tolist(),
               range(1, len(lines) + 1))
    return sorted({(a, b) for a, b in on if b <= len(lines)} | {(a, b) for a, b in back if a >= 0})


def line_windows(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per window: ``doc``, first ``line`` (from 0), ``lines`` and 127-bit ``run`` id.

    ``doc`` is the id with a hash of the text, so rows that share an id but not
    a text stay apart.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [1]
        for batch in batches:
            row, first, count, run = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                lines = (text.as_py() or "").split("\n")
                hashes = (int.from_bytes(blake2b(line.encode(), digest_size=16).digest()) for line in lines)
                upto = list(accumulate(hashes, lambda p, h: (p * _BASE + h) % _PRIME, initial=0))
                for a, b in least_windows(lines, min_chars):
                    while len(powers) <= b - a:
                        powers.append(powers[-1] * _BASE % _PRIME)
                    row.append(i)
                    first.append(a)
                    count.append(b - a)
                    run.append(((upto[b] - upto[a] * powers[b - a]) % _PRIME).to_bytes(16))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(first, pa.int32()),
                 pa.array(count, pa.int32()), pa.array(run, pa.binary())], ["doc", "line", "lines", "run"])

    keyed = docs.select(_doc_key(id_col, text_col), F.col(text_col).alias("text"))
    kind = keyed.schema["doc"].dataType.simpleString()
    return keyed.mapInArrow(windows, f"doc {kind}, line int, lines int, run binary")


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Windows that also start at an earlier place: ``doc``, ``line`` and ``lines``.

    Together they cover all later copies of runs of at least ``min_chars``
    characters. First places are stored before they are joined back, so that
    the rows of a very common run can be spread over many tasks.
    """
    windows = stored(line_windows(docs, min_chars, id_col, text_col), "line_windows")
    place = F.struct("doc", "line")
    first = stored(windows.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .filter("first != last").drop("last"), "first_places")
    return windows.join(first, "run").filter(F.col("first") != place).select("doc", "line", "lines")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents, their later copies of repeated line runs deleted.

    A line goes if it lies in a run of lines with at least ``min_chars``
    characters (1 or more) that also starts at an earlier place; places are
    ordered by id, then line. The first copy stays. All rows and columns stay;
    a text of which nothing is left is empty, and a null text stays null. Rows
    repeated with the same id and text count as one document. The column
    ``n_chars``, where there is one, is the length of the new text.
    """
    runs = (repeated_runs(docs, min_chars, id_col, text_col)
            .groupBy("doc").agg(F.collect_list(F.struct("line", "lines")).alias("runs")))

    @F.pandas_udf("string")
    def delete(texts: pd.Series, first: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([t if f is None else _delete(t, f, n)
                          for t, f, n in zip(texts, first, lines)], dtype=object)

    joined = docs.select(F.struct("*").alias("row"), _doc_key(id_col, text_col)).join(runs, "doc", "left")
    return with_new_text(docs, joined.select(
        "row", delete(F.col("row")[text_col], "runs.line", "runs.lines").alias("new")), text_col)


def _doc_key(id_col: str, text_col: str) -> Column:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("doc")


def _delete(text: str, first: np.ndarray, count: np.ndarray) -> str:
    """The text without the lines that its runs cover."""
    lines = text.split("\n")
    covered = np.zeros(len(lines) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + count, -1)
    return "\n".join(line for line, n in zip(lines, np.cumsum(covered)) if not n)
