"""Quality rules over documents, as a cascade that stops at the first failure.

Every rule is a boolean column expression: true where a document fails. On a
sample, each rule's cost (seconds) and selectivity (share of documents that it
rejects) are measured; rules then run in order of rejection per cost inside
one CASE expression, so a document that one rule rejects is never put to the
later ones. The order decides the work, never the verdict: a document is kept
exactly when no rule fails.

Only DataFrame functions are used; Spark evaluates the rules in the JVM.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Rows of the sample on which costs and selectivities are measured.
SAMPLE_ROWS = 500


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words`` and the counts that the rules use.

    Words are runs of characters other than ASCII white space. A null text has
    no words and no lines. ``n_repeat_words`` counts the words covered by
    8-word windows that occur at least twice in the text.
    """
    words = docs.select(
        id_col, F.coalesce(text_col, F.lit("")).alias("text")).select(
        id_col, "text", F.expr(f"filter(split(text, r'{SPACE}+'), w -> w != '')").alias("words"))
    parts = words.select(
        id_col, "text", "words", F.size("words").cast("long").alias("n_words"),
        F.expr(f"filter(split(text, '\\n'), line -> line rlike r'{WORD}')").alias("lines"),
        F.expr(_window_hashes(0, 2, 3, WINDOW - 1)).alias("probes"))
    return parts.select(
        id_col, "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("probes") == F.size(F.array_distinct("probes")), F.lit(0))
         .otherwise(_repeated_words()).cast("long").alias("n_repeat_words"))


def _window_hashes(*offsets: int) -> str:
    """SQL for a hash of each window in order, over the words at the offsets."""
    words = ", ".join(f"get(words, i + {k})" for k in offsets)
    return (f"transform(slice(words, 1, greatest(0, size(words) - {WINDOW - 1})), "
            f"(w, i) -> xxhash64({words}))")


def _repeated_words() -> Column:
    """Words in repeated windows.

    Needed only where four words of two windows agree, which few texts have.
    Windows are sorted by hash; those beside an equal one repeat. Their starts,
    sorted, each add the words up to the next start, eight at most.
    """
    return F.expr(f"""aggregate(
        array_sort(transform(
            filter(transform(
                array(sort_array(transform({_window_hashes(*range(WINDOW))},
                                           (h, i) -> struct(h AS h, i AS i)))),
                s -> transform(s, (w, k) -> struct(
                    w.i AS i,
                    coalesce(get(s, k - 1).h = w.h, false)
                    OR coalesce(get(s, k + 1).h = w.h, false) AS twice)))[0],
                w -> w.twice),
            w -> w.i)),
        struct(0 AS n, -{WINDOW} AS last),
        (acc, i) -> struct(acc.n + least({WINDOW}, i - acc.last) AS n, i AS last),
        acc -> acc.n)""")


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Rules on the measured counts; true where a document fails.

    The bounds are wide: they reject texts of symbols, of copied lines or of
    words no language has, and leave ordinary prose of any language alone.
    """
    return {
        "many_symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "copied_lines": F.col("n_dup_lines") * 20 > F.col("n_words"),
        "short_words": F.col("word_chars") < 2 * F.col("n_words"),
        "long_words": F.col("word_chars") > 15 * F.col("n_words"),
    }


def measure_rules(sample: DataFrame, rules: dict[str, Column]) -> list[dict]:
    """Each rule's cost in seconds and the share of the sample it rejects."""
    total = sample.count()
    measured = []
    for name, fails in rules.items():
        began = time.perf_counter()
        rejected = sample.filter(F.coalesce(fails, F.lit(False))).count()
        cost = time.perf_counter() - began
        measured.append({"rule": name, "cost": cost,
                         "rejects": rejected / total if total else 0.0})
    return measured


def rule_order(measured: list[dict]) -> list[str]:
    """Rule names by rejection per cost, the best first; ties by name."""
    return [m["rule"] for m in sorted(
        measured, key=lambda m: (-m["rejects"] / max(m["cost"], 1e-9), m["rule"]))]


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The first failing rule's name, or null; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: dict[str, Column] | None = None) -> DataFrame:
    """Per row: id, the measures, ``base_failed``, ``kept`` and ``failed_rule``.

    A null or empty text fails the base rules. ``failed_rule`` names the first
    rule of the cascade that failed, null where the base rules decided or the
    document is kept. An empty table gives an empty result.
    """
    rules = rules or default_rules()
    sample = text_measures(docs.select(id_col, text_col).limit(SAMPLE_ROWS), id_col, text_col)
    order = rule_order(measure_rules(sample, rules))
    judged = text_measures(docs, id_col, text_col).withColumn("base_failed", base_failed())
    return (judged
            .withColumn("failed_rule", F.when(~F.col("base_failed"), cascade(rules, order)))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))
