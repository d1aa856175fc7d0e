"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A word is held as a doubly linked list of symbols. A priority queue holds the
possible merges by rank, then position; an entry whose symbols have changed
since it was queued is stale and is skipped. Decoding joins the vocabulary
strings of the ids.

Spark splits the documents over tasks; a task keeps the encodings of the words
it has met, since words repeat far more often than they are new. The
vocabulary file (about 2 MB, fixed) is read once and broadcast.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Encodings in each of the two generations of a process's caches: bounds on
# memory (about 150 bytes an entry), not on the result.
CACHED_WORDS = 1_000_000
CACHED_CHUNKS = 250_000

# Words of text in plain ASCII, as the vocabulary's split pattern finds them.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\r\x0b\x0ca-z0-9]+")
_PLAIN = re.compile(r"[!-~]*")


class RecentCache(dict):
    """A dictionary that computes missing values and forgets the unused ones.

    When it is full, its entries become the old generation; those asked for
    again come back, the rest go when it next fills.
    """

    def __init__(self, compute, entries: int):
        super().__init__()
        self._compute, self._entries, self._old = compute, entries, {}

    def __missing__(self, key):
        if len(self) >= self._entries:
            self._old = dict(self)
            self.clear()
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
        self[key] = value
        return value


class BpeCodec:
    """Encoder and decoder for one vocabulary file with word-end symbols."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._vocab = vocab
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self._ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [vocab[a + b] for a, b in pairs]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self._special, key=len, reverse=True)) + ")"
        ) if self._special else None
        self._strings = {i: s for s, i in vocab.items()}
        self._strings.update({i: s for s, i in self._special.items()})
        # The library's text normaliser and word splitter; the merging is ours.
        library = Tokenizer.from_str(vocabulary_json)
        self._normalise = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._chunks = RecentCache(self._encode_chunk, CACHED_CHUNKS)
        self._words = RecentCache(
            lambda word: np.array(self._merge(word), "<u4").tobytes(), CACHED_WORDS)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as unsigned 32-bit integers."""
        for space in "\n\t\r\x0b\x0c":
            if space in text:
                text = text.replace(space, " ")
        return np.frombuffer(b"".join(map(self._chunks.__getitem__, text.split(" "))), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, special tokens included."""
        return " ".join(map(self._strings.__getitem__, ids.tolist()))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without plain white space; specials stand for themselves."""
        if self._special_pattern is None or "<" not in chunk:
            return self._encode_plain(chunk)
        return b"".join(
            np.array([self._special[part]], "<u4").tobytes() if part in self._special
            else self._encode_plain(part) for part in self._special_pattern.split(chunk))

    def _encode_plain(self, chunk: str) -> bytes:
        if _PLAIN.fullmatch(chunk):
            words = _ASCII_WORDS.findall(chunk.lower())
        else:
            words = [w for w, _ in self._split(self._normalise(chunk))]
        return b"".join([self._words[w] for w in words])

    def _merge(self, word: str) -> list[int]:
        """Merge a word's symbols in order of rank, leftmost first.

        A queue entry is one number, ``rank * size + position``. It is stale if
        the pair now at its position has another rank or is gone.
        """
        symbols = [self._vocab[c] for c in word[:-1]]
        symbols.append(self._vocab[word[-1] + self._suffix])
        size = len(symbols)
        rank_of, merged_by = self._ranks.get, self._merged
        queue = []
        for i in range(size - 1):
            rank = rank_of(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                queue.append(rank * size + i)
        if not queue:
            return symbols
        heapify(queue)
        symbols.append(-1)  # the end: pairs with nothing
        before = list(range(-1, size))
        after = list(range(1, size + 2))
        while queue:
            rank, i = divmod(heappop(queue), size)
            j = after[i]
            if symbols[i] < 0 or symbols[j] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue
            merged = symbols[i] = merged_by[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            before[k] = i
            if symbols[k] >= 0:
                rank = rank_of(merged << 32 | symbols[k])
                if rank is not None:
                    heappush(queue, rank * size + i)
            h = before[i]
            if h >= 0:
                rank = rank_of(symbols[h] << 32 | merged)
                if rank is not None:
                    heappush(queue, rank * size + h)
        return [s for s in symbols if s >= 0]


_CODECS: dict[str, BpeCodec] = {}


def codec(vocabulary_json: str) -> BpeCodec:
    """This process's codec for a vocabulary; its word cache outlives one task."""
    key = hashlib.sha256(vocabulary_json.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BpeCodec(vocabulary_json)
    return _CODECS[key]


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: its id, ``ids`` (array of token ids) and ``decoded`` text.

    A null text counts as empty and has no ids. Repeated rows stay repeated.
    """
    return _encoded(docs, vocabulary_path, id_col, text_col, digest=False)


def encoding_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_tokens`` and SHA-256 of the ids and of the decoded text.

    The ids are hashed as little-endian unsigned 32-bit integers, the text in
    UTF-8. Digests let two encodings be compared without storing the ids.
    """
    return _encoded(docs, vocabulary_path, id_col, text_col, digest=True)


def _encoded(docs, vocabulary_path, id_col, text_col, digest) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary.value)
        for batch in batches:
            first, second, counts = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                decoded = bpe.decode(ids)
                counts.append(len(ids))
                if digest:
                    first.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    second.append(hashlib.sha256(decoded.encode()).hexdigest())
                else:
                    first.append(ids.astype(np.int32))
                    second.append(decoded)
            if digest:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()),
                     pa.array(first, pa.string()), pa.array(second, pa.string())],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(first, pa.list_(pa.int32())),
                     pa.array(second, pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest \
        else "ids array<int>, decoded string"
    return (docs.select(id_col, text_col)
            .mapInArrow(encode, f"id {kind}, {columns}")
            .withColumnRenamed("id", id_col))
