"""Filter audits, license scans and fill-in-the-middle texts against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import fill_middle, filter_audit, license_scan, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def save(spark, root, **tables):
    """Write tables as (schema, rows) into a folder that the queries read."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


# Columns beyond the usual ones have names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, id string, output string, fails int, words string"


def docs(texts, langs=("en", "fr", None)):
    return DOCS, [(i, t, langs[i % len(langs)], "x", "y", 3, "z") for i, t in enumerate(texts)]


# Fill in the middle --------------------------------------------------------------

def plain_cut(doc_id, text, units):
    """Form, parts and output by slicing a list of units."""
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def middle_texts():
    source = random.Random(1)
    odd = list("ab <>PSM\n\t\x00é😀̈") + ["<", "<P", "S>", "word ", "<"]
    return [None, "", "a", "<P>", "x<M>y", " ", "\n\n", "é😀" * 60_000] + [
        "".join(source.choices(odd, k=source.randint(1, 60))) for _ in range(400)]


def test_fill_in_middle_equals_slicing_and_restores(spark, scratch):
    texts = middle_texts()
    save(spark, scratch, documents=docs(texts))
    rows = {r["doc_id"]: r for r in queries.fill_in_middle_texts(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        form, prefix, middle, output = plain_cut(i, text, text)
        assert tuple(rows[i])[1:] == (
            len(text), form, prefix, middle, sha256(output.encode()).hexdigest(),
            sha256(text.encode()).hexdigest())
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_fill_in_middle_cuts_between_words(spark):
    texts = ["", "one", "one two  three ", " leading", "a b c d e f g h i j k " * 50]
    schema, rows = docs(texts)
    cut = fill_middle.fill_in_middle(spark.createDataFrame(rows, schema), unit=r"\S+\s*")
    for row in cut.collect():
        text = texts[row["doc_id"]]
        units = re.findall(r"\s*\S+\s*", text) if text.startswith(" ") else re.findall(r"\S+\s*", text)
        assert row["n"] == len(units)
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == \
            plain_cut(row["doc_id"], text, units)


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(2).integers(1, 9, 5000)
    units = fill_middle.SkipList(widths)
    assert [units.offset(r) for r in range(5001)] == [0, *np.cumsum(widths)]
    assert fill_middle.SkipList(widths[:0]).offset(0) == 0


# Filter audit -----------------------------------------------------------------------

def failing(i, texts):
    text = texts[i] or ""
    words = WORD.findall(text)
    return ("A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
            + "C" * (100 * sum(c.isascii() and c.isupper() for c in text) > 10 * len(text))
            + "D" * bool(re.search("[#$%&*|]", text)) + "E" * ((texts[i] or "") in [t or "" for t in texts[:i]]))


def test_filter_audit_equals_running_every_order(spark, scratch):
    source = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["UPPER"] * 40 + ["#"]
    made = ["", None, " \n", "A", "é" * 30] + [
        " ".join(source.sample(vocabulary, source.choice([20, 120, 300]))) for _ in range(60)]
    texts = made + [source.choice(made) for _ in range(90)]
    labels = [(i, source.choice([0, 1, None]), source.choice([0, 1, None])) for i in range(0, 170, 2)]
    save(spark, scratch, documents=docs(texts),
         labels=("doc_id long, quality int, toxic int", labels + labels[:5]))
    rows = queries.filter_interactions(spark, scratch).collect()
    marks = {i: (q, t) for i, q, t in labels}
    expected = {}
    for part in ("en", "fr", ""):
        part_docs = [i for i in range(len(texts)) if ("en", "fr", "")[i % 3] == part]
        fails = {i: failing(i, texts) for i in part_docs}
        shares = Counter()
        for order in permutations("ABCDE"):
            left = set(part_docs)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                shares[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f in fails.values()) - len(gone),
                    sum(f == name for f in fails.values()),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(marks.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shares[order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected
    assert len(rows) == len(expected) == 3 * 600


def test_filter_audit_of_empty_tables(spark):
    schema, rows = docs(["one", "one"])
    table = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_sets(table.limit(0), labels)).count() == 0
    first = filter_audit.audit_orders(filter_audit.failure_sets(table, labels)).first()
    assert first["good_lost"] == first["toxic_lost"] == 0


# License scan -------------------------------------------------------------------------

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
       "associated documentation files (the Software), to deal in the Software without restriction, including "
       "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
       "sell copies of the Software")
GPL = "This work is licensed under the GNU General Public License, version {}."


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    places = []
    for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"),
                          ("cc by nc", "cc-by-nc")):
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), places


def test_license_phrases_equal_a_search_of_all_places(spark, scratch):
    source = random.Random(6)
    parts = ["under the", "MIT", "License", "apache", "version", "2", "CC", "BY", "NC", "cc-by-nc",
             "UNDER the mit\nlicense", "Apache License, Version 2.0", "é", "ſ", "İ", "mitlicense", "x_y"]
    texts = [None, "", " ", "cc by nc " * 30_000] + [
        source.choice([" ", "-", ", "]).join(source.choices(parts, k=source.randint(1, 40)))
        for _ in range(400)]
    save(spark, scratch, documents=docs(texts))
    for row in queries.license_matches(spark, scratch).collect():
        n_words, places = plain_places(texts[row["doc_id"]] or "")
        starts = [at for at, _ in places]
        base = sorted({label for _, label in places})
        assert tuple(row)[1:6] == (n_words, len(places), min(starts, default=None),
                                   max(starts, default=None), ",".join(base))
        assert set(base) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
        assert row["score"] == 1 or not base


@pytest.mark.parametrize("text, expected", [
    (MIT, "mit"),
    (MIT.replace("this software", "this fine piece of software").replace("merge, ", ""), "mit"),
    (GPL.format(3), "gpl-3"),
    (GPL.format(2), "gpl-2"),
    (GPL.format("3 or later, Apache License, Version 2.0"), "apache-2,gpl-3"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("The public library has a general license to lend this version of the work to any person.", ""),
    (MIT[:150], ""),
])
def test_license_notices_with_changes(spark, text, expected):
    texts = [text, "nothing here", f"word {text} word"]
    schema, rows = docs(texts)
    found = license_scan.scan_licenses(spark.createDataFrame(rows, schema)).orderBy("doc_id").collect()
    assert [",".join(sorted({m["label"] for m in r["matches"]})) for r in found] == [expected, "", expected]


def test_operators_on_empty_documents(spark):
    schema, rows = docs(["one"])
    none = spark.createDataFrame(rows, schema).filter(F.lit(False))
    assert license_scan.scan_licenses(none).count() == 0
    assert fill_middle.fill_in_middle(none).count() == 0
