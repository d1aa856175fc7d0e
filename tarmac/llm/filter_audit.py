"""How document filters overlap: what each removes, in any order and on its own merit.

A document's failures are a set of filters, so a corpus shrinks to counts of at
most 32 sets for five filters. From these come the removals of every coalition
(the documents that at least one of its filters fails). Differences between
coalitions give each step of each order. A filter's fair share of all removals,
its Shapley value, is the exact solution of a weighted least-squares fit: shares
that best add up to every coalition's removals and exactly to those of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters on a text and its words alone, true where it fails.

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals
    A-Z; D: holds one of ``#$%&*|``.
    """
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_sets(docs: DataFrame, labels: DataFrame, part_col: str = "lang",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents by ``part`` and ``fails`` (bit k for the k-th filter): ``n``, ``good``, ``toxic``.

    The filters are those of ``text_failures`` and E, which fails every copy of a
    text but the one with the least id in the whole table. Copies fail the same
    filters otherwise, so they are counted by text and never joined or gathered.
    A null text is empty and a null part an empty string; null ids come last. Of
    rows with equal text and id one is the original. ``labels`` tells which
    documents are good (``quality``) or toxic; a repeated id counts once.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    text = F.coalesce(text_col, F.lit(""))
    failures = text_failures(F.col("text"), F.col("words"))
    fails = sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failures.values())), F.lit(0))
    judged = (docs.select(F.col(id_col).alias("id"), text.alias("text"),
                          F.coalesce(part_col, F.lit("")).alias("part"))
              .withColumn("words", F.array_remove(F.split("text", f"{SPACE}+"), ""))
              .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), fails.alias("fails")))
    alike = ["digest", "part", "fails", "good", "toxic"]
    copies = (judged.join(marks, "id", "left").fillna(0, ["good", "toxic"])
              .groupBy(*alike).agg(F.count("*").alias("n"), F.min("id").alias("id")))
    # A text has few kinds of copies (by part and label), however many copies.
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(),
                                                                     *alike[1:])) == 1
    copy_bit = 1 << len(failures)
    kinds = copies.withColumn("original", first.cast("int")).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("fails"), F.col("original").cast("long").alias("n")),
            F.struct((F.col("fails") + copy_bit).alias("fails"),
                     (F.col("n") - F.col("original")).alias("n")))).alias("set"))
    return kinds.groupBy("part", "set.fails").agg(
        F.sum("set.n").alias("n"), F.sum(F.col("set.n") * F.col("good")).alias("good"),
        F.sum(F.col("set.n") * F.col("toxic")).alias("toxic"))


def coalition_removals(counts: dict[int, int], n_filters: int) -> list[int]:
    """For each coalition of filters (as bits), the documents that any of them fails."""
    return [sum(n for fails, n in counts.items() if fails & coalition)
            for coalition in range(1 << n_filters)]


def shapley_values(removals: list[int], n_filters: int) -> list[Fraction]:
    """Each filter's share of the removals by all, by constrained least squares.

    The shares of a coalition's filters should add up to its removals. Squared
    errors weigh (n-1) / (C(n,s) s (n-s)) for a coalition of s filters, and the
    shares of all filters must add up exactly; the normal equations with this
    condition are solved in rationals.
    """
    n, everyone = n_filters, (1 << n_filters) - 1
    system = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, everyone):
        s = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, s) * s * (n - s))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            system[i][-1] += weight * removals[coalition]
            for j in members:
                system[i][j] += weight
    for i in range(n):
        system[i][n] = system[n][i] = Fraction(1)
    system[n][-1] = Fraction(removals[everyone])
    return _solve(system)[:n]


def _solve(system: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, each given as coefficients and right side."""
    size = len(system)
    for i in range(size):
        pivot = next(r for r in range(i, size) if system[r][i])
        system[i], system[pivot] = system[pivot], system[i]
        system[i] = [x / system[i][i] for x in system[i]]
        for r in range(size):
            if r != i and system[r][i]:
                system[r] = [x - system[r][i] * y for x, y in zip(system[r], system[i])]
    return [row[-1] for row in system]


AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_orders(sets: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every order of the filters, step by step, for each part of ``failure_sets``.

    Per part, order and step: documents ``kept`` after it and ``removed`` by it,
    those ``redundant`` (failing its filter but removed before), failing this
    filter only (``unique_fails``), good and toxic ones removed, and its filter's
    removals summed over all orders (``shapley``). ``filters`` names the bits of
    ``fails`` by one letter each. An empty table gives no rows.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1

    def steps(part: str, sets: list) -> Iterator[tuple]:
        total = sum(s["n"] for s in sets)
        gone, good, toxic = (coalition_removals({s["fails"]: s[c] for s in sets}, n)
                             for c in ("n", "good", "toxic"))
        shares = [int(factorial(n) * share) for share in shapley_values(gone, n)]
        for order in permutations(range(n)):
            before = 0
            for step, f in enumerate(order, 1):
                after = before | 1 << f
                removed = gone[after] - gone[before]
                yield (part, "".join(filters[i] for i in order), step, total - gone[after], removed,
                       gone[1 << f] - removed, gone[everyone] - gone[everyone ^ 1 << f],
                       good[after] - good[before], toxic[after] - toxic[before], shares[f])
                before = after

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, part_sets in zip(batch["part"], batch["sets"]):
                yield pd.DataFrame(list(steps(part, part_sets)), columns=names)

    names = [column.split()[0] for column in AUDIT.split(", ")]
    return (sets.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
            .mapInPandas(audit, AUDIT))
