"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import bpe, line_runs, packing, quality, repeated_text, shingle_join
from tarmac.llm.queries import tokenizer_file
from tarmac.llm.storage import stored

DOCS = "doc_id long, text string, ids string, bytes string, _spans string"


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def random_texts(seed, words, count, longest):
    """Made-up texts, copies with a few changed words and odd ones."""
    source = random.Random(seed)
    texts = [None, "", " \n\t", "A b", "a B", "x" * 900, "x" * 450, "naïve Σ😀 " * 40]
    while len(texts) < count:
        base = [source.choice(words) for _ in range(source.randint(1, longest))]
        for _ in range(source.randint(1, 5)):
            copy = list(base)
            for _ in range(source.randint(0, 2)):
                copy[source.randrange(len(copy))] = source.choice(words)
            texts.append(source.choice([" ", "\n"]).join(copy))
    return texts


WORDS = [f"w{i}" for i in range(40)] + ["The", "end.", "#", "é"]


def test_bpe_equals_the_tokenizers_library(spark):
    source = random.Random(3)
    odd = list("abAB '’sSt\t\n\x0b\x1c\x85\xa0ΣσİßÉé̈<|>12½好😀_-.,\x00") + ["<|endoftext|>", "'re", " "]
    texts = [None, ""] + ["".join(source.choices(odd, k=source.randint(0, 30))) for _ in range(500)]
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_texts(frame(spark, texts), path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def brute_repeated(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    for d in data:
        covered = np.zeros(len(d), bool)
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                covered[p:p + length] = True
        kept = np.frombuffer(d, np.uint8)[~covered].tobytes()
        starts = np.diff(np.concatenate([[0], covered.astype(int)])) == 1
        yield len(d), int(covered.sum()), int(starts.sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length, gram", [(40, 10), (100, 25)])
def test_repeated_text_equals_a_search_of_all_windows(spark, length, gram):
    texts = random_texts(5, WORDS, 120, 80)
    expected = list(brute_repeated(texts, length))
    rows = repeated_text.repeated_text_report(frame(spark, texts), length, gram).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
            for r in rows} == dict(enumerate(expected))


def test_text_without_repeats_keeps_columns_and_whole_characters(spark):
    docs = frame(spark, ["é" * 60 + "a", "é" * 60 + "b", "unique", None])
    kept = repeated_text.without_repeated_text(docs, 41, 10)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {0: "a", 1: "b", 2: "unique", 3: None}


def brute_lines(texts, min_chars):
    lines = [(t or "").split("\n") for t in texts]
    first = {}
    runs = [(i, p, n) for i, ls in enumerate(lines) for p in range(len(ls))
            for n in range(1, len(ls) - p + 1)]
    for i, p, n in runs:
        first.setdefault(tuple(lines[i][p:p + n]), (i, p))
    gone = defaultdict(set)
    for i, p, n in runs:
        run = lines[i][p:p + n]
        if sum(len(x) for x in run if x.strip()) >= min_chars and first[tuple(run)] != (i, p):
            gone[i].update(range(p, p + n))
    return ["\n".join(x for q, x in enumerate(ls) if q not in gone[i]) for i, ls in enumerate(lines)]


def test_repeated_lines_equal_a_search_of_all_runs(spark):
    texts = random_texts(7, WORDS, 100, 30)
    docs = frame(spark, texts)
    kept = line_runs.without_repeated_lines(docs, min_chars=8)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r["text"] or "" for r in kept.collect()}
    assert found == dict(enumerate(brute_lines(texts, 8)))


def test_short_repeated_lines_go_and_paragraphs_stay_apart(spark):
    texts = ["Home\n\nOne.\n\nTwo.", "Three.\n\nFour.\nHome\n\nFive.", "Six.\n \nSeven.\n \nEight."]
    kept = line_runs.without_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == [texts[0], "Three.\n\nFour.\nFive.", texts[2]]


def test_a_run_counts_with_all_its_lines(spark):
    run = "\n".join(f"{word} line of 25 characters"[:25] for word in ("First", "Second", "Third"))
    docs = frame(spark, [f"a\n{run}\nb", f"c\n{run}\nd"])
    kept = line_runs.without_repeated_lines(docs, min_chars=60).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == [f"a\n{run}\nb", "c\nd"]


def brute_classes(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = least[i], least[j]
                least = [min(x, y) if c in (x, y) else c for c in least]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    texts = random_texts(11, WORDS, 250, 70)
    rows = shingle_join.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_classes(texts)


def test_large_groups_of_near_copies_and_shared_passages_equal_a_comparison_of_all_pairs(spark):
    # Made-up texts: edited copies around the threshold, and own words around one common passage.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(160):
        words = list(base)
        for place in rng.sample(range(120), rng.randint(0, 5)):
            words[place] = f"edit{rng.randint(0, 40)}"
        texts.append(" ".join(words))
    for i in range(120):
        own = [f"own{i}x{k}" for k in range(rng.randint(0, 12))]
        texts.append(" ".join([*own, *(f"p{k}" for k in range(40))]))
    rows = shingle_join.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_classes(texts)


def test_edited_copies_of_one_text_do_not_form_all_pairs(spark):
    # Made-up rows of 146 shingles: each has 12 leading ones of a common original, which
    # is too few for a link, and four that it shares with one other row only.
    count = 200
    columns = [(row, pos, f"{row // 2}-{pos}" if pos < 4 else f"common-{pos}")
               for row in range(count) for pos in (0, 1, 2, 3, *range(18, 30))]
    rows = spark.createDataFrame(columns, "set long, pos int, key string").selectExpr(
        "*", "146L AS n", "30L AS prefix", "set AS part")
    meeting = shingle_join._meeting(shingle_join._mixed_columns(rows), 80)
    pairs = {(r["a"], r["b"]) for r in meeting.collect()}
    assert pairs == {(row, row + 1) for row in range(0, count, 2)}


def test_texts_under_one_id_keep_their_own_classes(spark):
    # Made-up texts; two of them share an id, and each has a near copy.
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    docs = spark.createDataFrame([(1, a), (1, b), (2, a + " end"), (3, b + " end")], "doc_id long, text string")
    rows = shingle_join.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_the_pipeline_deletes_repeated_passages_of_over_fifty_words(spark):
    # Made-up texts: 51 words of 305 bytes stand in two of them, between words of their own.
    passage = " ".join(f"pas{i:02}" for i in range(51))
    own = [" ".join(f"{name}{i}" for i in range(80)) for name in ("ab", "cd", "ef")]
    texts = [f"{own[0]} {passage} end", f"{passage} {own[1]}", own[2]]
    kept = corpus_pipeline.delete_repeated_text(spark, frame(spark, texts), "").orderBy("doc_id").collect()
    assert [r["text"].split() for r in kept] == [[*own[0].split(), "end"], own[1].split(), own[2].split()]


def test_a_document_delivered_twice_is_kept_once(spark):
    # Made-up texts, long enough for their strings to count as repeated.
    a, b, c = (" ".join(f"{name}{i}" for i in range(200)) for name in "abc")
    rows = [(1, a), (1, a), (2, a + " end"), (None, b), (None, b), (None, b + " end"), (None, c), (3, c),
            (4, "one"), (4, "two"), (5, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.delete_repeated_text):
        docs = stored(stage(spark, docs, ""), "stage")
    kept = sorted(((r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    assert len(kept) == 7 and kept[0][1] in (b, b + " end")
    assert kept[1:] == [(1, a), (3, c), (4, "one"), (4, "two"), (5, ""), (6, "")]


def test_quality_measures_and_cascade(spark):
    texts = random_texts(13, WORDS, 80, 90) + ["one two three four five six seven eight nine\n" * 5]
    for row in quality.judge_quality(frame(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {p for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1
                    for p in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert row["base_failed"] == failed
        assert row["kept"] == (not failed and row["failed_rule"] is None)


def test_rules_run_in_order_of_rejection_per_cost():
    measured = [{"rule": "slow", "cost": 2.0, "rejects": 0.5}, {"rule": "fast", "cost": 0.1, "rejects": 0.2},
                {"rule": "idle", "cost": 0.1, "rejects": 0.0}]
    assert quality.rule_order(measured) == ["fast", "slow", "idle"]


def test_packing_places_every_token_once(spark):
    texts = random_texts(17, WORDS, 150, 200)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(frame(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken"),
                                  capacity=128).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in enumerate(texts):
        size = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        cut = sorted(pieces[doc])
        assert [p for p, _, _ in cut] == list(range(-(-size // 128)))
        assert all(n == 128 for _, _, n in cut[1:]) and sum(n for _, _, n in cut) == size
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 128
    tokens = sum(r["length"] for r in rows)
    assert len(places) <= tokens / 128 * 1.05 + 1


def test_packing_plan_uses_the_histogram_up():
    histogram = np.random.default_rng(1).integers(0, 40, 257)
    histogram[0] = 0
    used = np.zeros(257, int)
    for lengths, times in packing.plan_packing(histogram):
        assert sum(lengths) <= 256
        for n in lengths:
            used[n] += times
    assert (used == histogram).all()


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, ["x"]).filter(F.lit(False))
    assert bpe.encoding_digests(none, tokenizer_file("word_bpe_49k.json")).isEmpty()
    assert repeated_text.repeated_text_report(none).isEmpty()
    assert line_runs.without_repeated_lines(none).isEmpty()
    assert shingle_join.near_duplicates(none).isEmpty()
    assert quality.judge_quality(none).isEmpty()
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.tiktoken")).isEmpty()


def test_rows_repeated_with_one_id_stay(spark):
    text = "a line that is long enough to be found again\nand another one of the same length"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    assert line_runs.without_repeated_lines(docs).count() == 4
    assert repeated_text.repeated_text_report(docs, 40, 10).count() == 4
    assert packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 4
    assert os.environ["TOKENIZER_DIR"]
