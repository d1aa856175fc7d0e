"""License notices in texts, found through their rarest words and these words' places.

Each notice is known by its words that the fewest documents hold, with their
places in the notice. A text's own rarest license words are looked up first; each
proposes where a notice would start. A start holds as far as the notice's other
words stand where they should, and the notice's key phrases must be there. No
notice can match without any of its rarest words, so most texts are done after
the first lookup.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.license_notices import NOTICES, PHRASES

# The share of a notice's word weights that must be found in place.
LEAST_SHARE = 0.8

# A word may be off its place by one in ten words of the notice: names and
# years are filled in, and some words are left out.
SLACK = 0.1

# ASCII letters folded to lower case; all ASCII but letters and digits parts words.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32
                for c in bytes(range(256)).lower())


def license_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of ASCII letters, digits and all else beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


@dataclass
class Notice:
    """One notice or phrase; a phrase (``exact``) has to match word for word."""

    label: str
    words: list[bytes]
    key_phrases: list[bytes] = field(default_factory=list)
    exact: bool = False

    @property
    def slack(self) -> int:
        return 0 if self.exact else int(len(self.words) * SLACK)

    @property
    def least_share(self) -> float:
        return 1.0 if self.exact else LEAST_SHARE


def default_notices() -> list[Notice]:
    """The notices and phrases of ``license_notices``."""
    return [Notice(label, license_words(text), [b" ".join(license_words(k)) for k in keys])
            for label, text, keys in NOTICES] + [
        Notice(label, license_words(phrase), exact=True) for phrase, label in PHRASES.items()]


def document_frequencies(docs: DataFrame, notices: list[Notice],
                         text_col: str = "text") -> tuple[int, dict[bytes, int]]:
    """All documents, and how many of them hold each word of the notices."""
    vocabulary = frozenset(w for notice in notices for w in notice.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[b""] += batch.num_rows
            for text in batch.column(0):
                seen.update(vocabulary.intersection(license_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()),
                                          pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    found = {bytes(word): n for word, n in rows.collect()}
    return found.pop(b"", 0), found


class LicenseIndex:
    """Notices by their rarest words, weighted by inverse document frequency."""

    def __init__(self, notices: list[Notice], n_docs: int, frequencies: dict[bytes, int]):
        self.notices = notices
        self._places: list[list[tuple[bytes, int, float]]] = []
        self._postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, notice in enumerate(notices):
            places = sorted(((w, at, log((n_docs + 2) / (frequencies.get(w, 0) + 1)))
                             for at, w in enumerate(notice.words)), key=lambda p: (-p[2], p[1]))
            total = sum(weight for _, _, weight in places)
            self._places.append([(w, at, weight / total) for w, at, weight in places])
            # Without all of these the share that is left is too small.
            missing = 0.0
            for word, at, share in self._places[-1]:
                self._postings[word].append((k, at))
                missing += share
                if missing > 1 - notice.least_share + 1e-9:
                    break
        self._rare = frozenset(self._postings)
        self._all = frozenset(w for notice in notices for w in notice.words)

    def matches(self, words: list[bytes]) -> list[tuple[str, int, float, bool]]:
        """(label, first word, share, exact): every place of a phrase, a notice's best place."""
        if self._rare.isdisjoint(words):
            return []
        found: dict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in self._all:
                found[word].append(at)
        at = {word: np.array(places) for word, places in found.items()}
        starts = defaultdict(list)
        for word in self._rare.intersection(at):
            for k, place in self._postings[word]:
                starts[k].append(at[word] - place)
        matches = []
        for k in sorted(starts):
            matches += self._aligned(k, np.unique(np.concatenate(starts[k])), at, words)
        return matches

    def _aligned(self, k: int, starts: np.ndarray, at: dict, words: list[bytes]) -> list:
        """The starts where notice ``k`` stands, by its words' places and its key phrases."""
        notice, share = self.notices[k], np.zeros(len(starts))
        for word, place, weight in self._places[k]:
            if word in at:
                near = np.searchsorted(at[word], starts + place - notice.slack)
                hit = at[word][np.minimum(near, len(at[word]) - 1)]
                share += weight * (np.abs(hit - starts - place) <= notice.slack)
        good = np.flatnonzero(share >= notice.least_share - 1e-9)
        if notice.exact:
            return [(notice.label, int(starts[i]), 1.0, True) for i in good]
        for i in good[np.argsort(-share[good], kind="stable")]:
            first = max(0, int(starts[i]) - notice.slack)
            region = words[first:int(starts[i]) + len(notice.words) + notice.slack]
            joined = b" %b " % b" ".join(region)
            if all(b" %b " % phrase in joined for phrase in notice.key_phrases):
                return [(notice.label, max(0, int(starts[i])), min(1.0, float(share[i])), False)]
        return []


MATCHES = "array<struct<label: string, first_word: long, share: double, exact: boolean>>"
_MATCH_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                  ("share", pa.float64()), ("exact", pa.bool_())]))


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words`` and ``matches``, the license notices in its whole text.

    Every place of a phrase is a match, and the best place of every other notice;
    ``first_word`` counts from 0 and ``share`` is the weight found in place. How
    rare a word is comes from all documents. A null or empty text has no words;
    repeated rows are scanned alike; other columns aren't read.
    """
    notices = notices or default_notices()
    index = LicenseIndex(notices, *document_frequencies(docs, notices, text_col))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in _MATCH_TYPE.value_type]
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                words = license_words(text.as_py())
                counts.append(len(words))
                matches.append([dict(zip(names, m)) for m in index.matches(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, _MATCH_TYPE)],
                ["id", "n_words", "matches"])

    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(scan, f"id {kind}, n_words long, matches {MATCHES}") \
        .withColumnRenamed("id", id_col)
