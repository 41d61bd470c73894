"""URL filtering by rules and by two character models.

A short list of host and path rules decides what it covers. The URLs that it
allows and blocks train two smoothed variable-order Markov models over
characters, and every other URL goes by the difference of its log-likelihoods
per character, against a threshold set on URLs kept out of training. All of it
is grouping and joining of character n-grams, with built-in functions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, fold
from punctual.session import shared_dir

GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Covers a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


EXAMPLE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for NULL or a text without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule as a struct of text and verdict, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_grams(url: Column, gram: int = GRAM) -> Column:
    """Every run of ``gram`` characters of a lower-cased URL, digits as zeros, with a padded start and an end mark."""
    text = F.translate(F.coalesce(url, F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    padded = F.concat(F.lit("\u0002" * (gram - 1)), text, F.lit("\u0003"))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{gram}}}))"), F.lit(1))


def character_models(grams: DataFrame, gram: int = GRAM, weight: float = 4.0) -> DataFrame:
    """For every n-gram, the log-ratio of its last character's chance among allowed and among blocked URLs.

    ``grams`` has one row per n-gram with the counts ``allow`` and ``block``, zero where only URLs to be judged
    hold it. A chance is the count in its context, smoothed with ``weight`` times the chance in the next
    shorter context, down to the even chance of 1 in 256.
    """
    tables = {gram: grams}
    for length in range(gram - 1, 0, -1):
        tables[length] = (tables[length + 1].groupBy(F.expr(f"right(gram, {length})").alias("gram"))
                          .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    chance = None
    for length in range(1, gram + 1):
        now = tables[length].withColumn("context", F.expr(f"left(gram, {length - 1})"))
        contexts = now.groupBy("context").agg(F.sum("allow").alias("allow_all"), F.sum("block").alias("block_all"))
        now = now.join(contexts, "context")
        if chance is None:
            now = now.withColumns({"p_allow": F.lit(1 / 256), "p_block": F.lit(1 / 256)})
        else:
            now = now.withColumn("shorter", F.expr(f"right(gram, {length - 1})")).join(chance, "shorter")
        chance = now.select(
            F.col("gram").alias("shorter"),
            *(((F.col(c) + weight * F.col(f"p_{c}")) / (F.col(f"{c}_all") + weight)).alias(f"p_{c}")
              for c in ("allow", "block")))
    return chance.select(F.col("shorter").alias("gram"), (F.ln("p_allow") - F.ln("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url",
               rules: tuple[UrlRule, ...] = EXAMPLE_RULES, folds: int = 5) -> DataFrame:
    """Verdict on every row's URL: the longest rule's, else the character models'.

    Adds host, path, rule, verdict and score (the log-likelihood difference per character, NULL where a rule
    decides) to ``key``. The models learn from ruled URLs outside fold 0 of ``key``; those of fold 0 set the
    threshold, at equal distance from both classes in units of their spread. A URL is allowed where the
    models have no URL of one class to learn from, and where it is NULL or empty. Equal URLs get equal verdicts.
    """
    shared_dir(pages.sparkSession)
    host, path = host_and_path(url)
    rows = (pages.select(key, F.col(url).alias("url")).withColumns({"host": host, "path": path})
            .withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
            .withColumn("url_key", F.xxhash64("url")))
    texts = (rows.where(F.length("url") > 0).groupBy("url_key")
             .agg(F.first("url").alias("url"), F.max("ruled.verdict").alias("known"),
                  F.min(fold(key, folds)).alias("fold")))
    texts = texts.select("url_key", "known", (F.col("known").isNull() | (F.col("fold") == 0)).alias("judged"),
                         F.explode(url_grams(F.col("url"))).alias("gram"))
    learns = ~F.col("judged")
    grams = texts.groupBy("gram").agg(
        *(F.count(F.when(learns & (F.col("known") == c), 1)).alias(c) for c in ("allow", "block"))).checkpoint()
    scored = (texts.where("judged").join(character_models(grams), "gram")
              .groupBy("url_key", "known").agg(F.avg("ratio").alias("score")).checkpoint())
    spread = {r["known"]: r for r in scored.where("known is not null").groupBy("known")
              .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("dev")).collect()}
    trained = grams.agg(F.sum("allow"), F.sum("block")).first()
    if len(spread) == 2 and all(trained):
        good, bad = spread["allow"], spread["block"]
        wide = good["dev"] + bad["dev"]
        at = (good["mean"] * bad["dev"] + bad["mean"] * good["dev"]) / wide if wide else (good["mean"] + bad["mean"]) / 2
        passes = F.coalesce(F.col("score") >= at, F.lit(True))
    else:
        passes = F.lit(True) if not all(trained) else F.coalesce(F.col("score") >= 0, F.lit(True))
    return (rows.join(scored.where("known is null").select("url_key", "score"), "url_key", "left")
            .select(key, "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce("ruled.verdict", F.when(passes, "allow").otherwise("block")).alias("verdict"), "score"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with the example rules."""
    return judge_urls(corpus_table(spark, base_dir, "pages"))
