"""URL verdicts: explicit rules first, gradient-boosted trees for the rest.

A rule names a host and a path. It fits the host and its subdomains where the
URL's path starts with the rule's, and the longest fitting rule decides. Other
URLs are judged by boosted trees over lexical features: lengths, depth, digit
ratio, entropy, parameter counts and statistics of the host's suffix.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host suffixes are counted in this many hashed bins, so their statistics have
# a fixed size and can be broadcast.
SUFFIX_BINS = 4096

FEATURES = ["url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio",
            "host_entropy", "hyphens", "parameters", "extension", "top_rate", "domain_rate",
            "folder_rate"]


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` for a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` to the rows; both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr("substring(`_url`, instr(`_url`, '://') + 3)")).otherwise("")
    rows = pages.withColumn("_url", url).withColumn("_rest", rest)
    rows = rows.withColumn("_host", F.regexp_extract("_rest", r"^[^/?#]*", 0))
    path = F.regexp_extract(F.expr("substring(`_rest`, length(`_host`) + 1)"), r"^[^?#]*", 0)
    return (rows.withColumn("path", path)
            .withColumn("host", F.translate("_host", ascii_uppercase, ascii_lowercase))
            .drop("_rest", "_host"))


def fitting_rule(rules: list[UrlRule]) -> tuple[Column, Column]:
    """Columns with the longest fitting rule's name and verdict, else null."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _suffixes() -> dict[str, Column]:
    """Hashed bins of the host's last label, its last two, and with the first folder."""
    two = F.substring_index("host", ".", -2)
    parts = {"top": F.substring_index("host", ".", -1), "domain": two,
             "folder": F.concat_ws("/", two, F.substring_index(F.expr("substring(path, 2)"), "/", 1))}
    return {n: F.pmod(F.xxhash64(F.lit(n), c), F.lit(SUFFIX_BINS)).cast("int")
            for n, c in parts.items()}


def _with_features(parts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the lexical features; ``rates`` maps a bin to its smoothed block rate."""
    url = F.col("_url")
    length = F.length(url)
    rows = parts.withColumns({
        "url_length": length, "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/")),
        "host_labels": F.regexp_count("host", F.lit("[.]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "host_entropy": F.expr("""aggregate(array_distinct(split(host, '')), 0D, (e, c) -> e
            - CASE WHEN c = '' THEN 0D ELSE
              (length(host) - length(replace(host, c, ''))) / length(host)
              * log2((length(host) - length(replace(host, c, ''))) / length(host)) END)"""),
        "hyphens": F.regexp_count("host", F.lit("-")),
        "parameters": F.regexp_count(url, F.lit("[?&]")),
        "extension": F.col("path").rlike(r"\.[A-Za-z0-9]{1,5}$").cast("int")})
    for name, bin_of in _suffixes().items():
        rate = rates.filter(F.col("part") == name).select(
            F.col("bin").alias(f"_{name}"), F.col("rate").alias(f"{name}_rate"))
        rows = rows.withColumn(f"_{name}", bin_of).join(F.broadcast(rate), f"_{name}", "left")
        rows = rows.fillna(0.0, [f"{name}_rate"])
    return rows


@dataclass
class UrlModel:
    """Fitted trees and the suffix statistics they were fitted with."""

    rates: DataFrame
    trees: PipelineModel

    def judge(self, parts: DataFrame) -> DataFrame:
        """Add ``judged`` (1.0: block) to rows that hold ``url_parts``."""
        return self.trees.transform(_with_features(parts, self.rates)).withColumnRenamed(
            "prediction", "judged")


def fit_url_model(labelled: DataFrame, max_rows: int = 20_000, url_col: str = "url",
                  label_col: str = "blocked", trees: int = 15, depth: int = 4,
                  seed: int = 7) -> UrlModel | None:
    """Fit on labelled URLs (``blocked`` 1 or 0), at most ``max_rows`` for the trees.

    The rows are chosen by a hash of the URL. Suffix statistics count all
    labelled URLs. Returns None if either label is missing.
    """
    parts = url_parts(labelled.select(url_col, F.col(label_col).cast("int").alias("label"))
                      .filter("label is not null"), url_col)
    binned = F.explode(F.array(*[F.struct(F.lit(n).alias("part"), c.alias("bin"))
                                 for n, c in _suffixes().items()]))
    spark = labelled.sparkSession
    counted = parts.select("label", binned.alias("b")).groupBy("b.part", "b.bin").agg(
        F.sum("label").alias("blocked"), F.count("*").alias("n")).collect()
    blocked = sum(r["blocked"] for r in counted if r["part"] == "top")
    if not 0 < blocked < sum(r["n"] for r in counted if r["part"] == "top"):
        return None
    rates = spark.createDataFrame(
        [(r["part"], r["bin"], r["blocked"] / (r["n"] + 2.0)) for r in counted],
        "part string, bin int, rate double")
    sample = _with_features(parts.orderBy(F.xxhash64("_url"), "_url").limit(max_rows), rates)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    sample = assembled.transform(sample).select("_features", "label").repartition(4).cache()
    fitted = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees,
                           maxDepth=depth, seed=seed).fit(sample)
    sample.unpersist()
    fitted.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    return UrlModel(rates, PipelineModel([assembled, fitted]))


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: UrlModel | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: id, ``host``, ``path``, ``rule`` and ``verdict`` (block or allow).

    Without a model, one is fitted on those of the given URLs that a rule
    decides, and carries the rules' pattern to the others. If the rules decide
    nothing or all alike, URLs without a rule are allowed. A null URL has an
    empty host and path and no rule.
    """
    name, decided = fitting_rule(rules)
    parts = url_parts(pages.select(id_col, url_col), url_col)
    if model is None:
        labelled = parts.select("_url", (decided == "block").cast("int").alias("blocked"))
        model = fit_url_model(labelled.withColumnRenamed("_url", url_col), url_col=url_col)
    judged = model.judge(parts) if model else parts.withColumn("judged", F.lit(0.0))
    return judged.select(
        id_col, "host", "path", name.alias("rule"),
        F.coalesce(decided, F.when(F.col("judged") == 1.0, "block").otherwise("allow"))
         .alias("verdict"))
