"""Fill-in-the-middle training texts: a text cut in three, its middle moved to the end.

A text is a sequence of units (code points, or matches of a pattern such as
words). Two hashed ranks cut it between units. Ranks become code-point offsets
through a skip list over the units: every link of every lane carries its width in
units and in code points, so a descent adds up both until the rank is reached.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Of 100 texts, this many are cut; of 100 cut ones, this many start with the suffix.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

# One unit in eight rises to the next lane.
_RISE_BITS = 3


class SkipList:
    """The units of one text, found by rank; ``widths`` are their code points."""

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        starts = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
        self.length = int(starts[-1])
        self._lanes = []
        below = None
        for units in _lane_units(self.size):
            ends = np.append(units[1:], self.size)
            down = None if below is None else np.searchsorted(below, units)
            self._lanes.append((ends - units, starts[ends] - starts[units], down))
            below = units

    def offset(self, rank: int) -> int:
        """Code points before the unit with this rank; the whole length for the last rank."""
        units = chars = at = 0
        for unit_widths, char_widths, down in reversed(self._lanes):
            while units < rank and units + unit_widths[at] <= rank:
                units += int(unit_widths[at])
                chars += int(char_widths[at])
                at += 1
            if units == rank:
                break
            at = at if down is None else int(down[at])
        return chars


_known_lanes: list[np.ndarray] = [np.arange(0)]


def _lane_units(size: int) -> list[np.ndarray]:
    """The units on each lane, the lowest first; the first unit is on all of them.

    A unit's height depends on its rank alone, so texts share the lanes' heads.
    """
    if size > len(_known_lanes[0]):
        ranks = np.arange(max(size, 2 * len(_known_lanes[0])))
        coins = ranks.astype(np.uint32) * np.uint32(0x9E3779B1)
        coins ^= coins >> np.uint32(15)
        coins *= np.uint32(0x85EBCA77)
        coins ^= coins >> np.uint32(13)
        coins[0] = 0
        _known_lanes[:] = [ranks]
        for bits in range(_RISE_BITS, 32, _RISE_BITS):
            ranks = ranks[coins[ranks] & ((1 << bits) - 1) == 0]
            _known_lanes.append(ranks)
    lanes = [lane[:np.searchsorted(lane, size)] for lane in _known_lanes]
    return [lane for k, lane in enumerate(lanes) if k == 0 or len(lane) > 1]


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit: one each, or up to the end of each match of ``unit``.

    Text after the last match is a unit of its own; empty matches are none.
    """
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = [m.end() for m in unit.finditer(text) if m.end() > m.start()]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.diff(ends, prepend=0)


def cut_text(text: str, key: str, unit: re.Pattern | None = None) -> tuple[int, str, int, int]:
    """Units, form (``plain``, ``psm`` or ``spm``) and the two cuts in code points.

    ``key`` is hashed for both cuts and the form. A text that is empty or holds
    one of the three marks stays plain; so do the texts not chosen for a cut.
    """
    digest = sha256(key.encode()).digest()
    first, second, cut, order = (int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))
    units = SkipList(unit_widths(text, unit))
    if not text or cut % 100 >= CUT_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return units.size, "plain", 0, 0
    ranks = sorted((first % (units.size + 1), second % (units.size + 1)))
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return units.size, form, units.offset(ranks[0]), units.offset(ranks[1])


def fill_in_middle(docs: DataFrame, unit: str | None = None, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``output`` is the text as it is (``plain``), or its parts behind their marks
    with the prefix first (``psm``) or the suffix first (``spm``). Cuts depend on
    ``seed`` and the id, so equal rows are cut alike. A null text counts as
    empty and a null id as an empty one; plain rows have no prefix or middle.
    """
    pattern = None if unit is None else re.compile(unit)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1)):
                text, key = text.as_py() or "", key.as_py()
                n, form, a, b = cut_text(text, f"{seed}:{'' if key is None else key}", pattern)
                if form == "plain":
                    rows.append((n, form, None, None, text))
                    continue
                prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
                start = prefix + suffix if form == "psm" else suffix + prefix
                rows.append((n, form, a, b - a, start + MIDDLE + text[a:b]))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, _OUTPUT.values())], ["id", *_OUTPUT])

    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(
        transform, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                   "output string").withColumnRenamed("id", id_col)


_OUTPUT = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
           "middle_chars": pa.int64(), "output": pa.string()}


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
