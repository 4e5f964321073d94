"""URL verdicts from given rules and from association rules mined with FP-growth.

Given rules name a host and the beginning of a path. The URLs that they decide
are labels: FP-growth finds the combinations of URL tokens that go with one
verdict, and combinations with enough support and confidence decide the rest.

All tokens and combinations with enough support take part. Their number may
double with each token that URLs share, so those that can't change a verdict are
not mined: a token that only ever goes with one verdict is a rule by itself, which
no combination with it can beat, and tokens that the same labelled URLs have count
as one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT, MIN_CONFIDENCE = 0.02, 0.8

RULE_TYPES = "key string, antecedent array<string>, verdict string, confidence double, support double"
RULE_COLUMNS = ["key", "antecedent", "verdict", "confidence", "support"]


@dataclass(frozen=True)
class UrlRule:
    """``prefix`` is a host and the beginning of its paths: ``example.org/en/`` also fits ``www.example.org/en/1``."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.prefix.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), capitals, capitals.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """What rules can combine: scheme, host names, directories, file type and names of parameters; numbers are one token."""
    mark = lambda kind, values: F.transform(values, lambda x: F.concat(F.lit(kind), F.regexp_replace(x, r"\d+", "0")))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    steps = F.split(F.regexp_replace(path, "^/", ""), "/")
    names = F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]*)"), 1)
    kind = F.regexp_extract_all(path, F.lit(r"(\.[A-Za-z]+)$"), 1)
    return F.array_distinct(F.concat(mark("scheme:", F.array(F.regexp_extract(url, r"^([A-Za-z]+)://", 1))), domains, mark("path:", steps), mark("query:", names), mark("type:", kind)))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``mined``.

    Of the given rules that fit, the longest decides and is returned in
    ``rule``. Else the mined combination of highest confidence, then support,
    decides and is returned in ``mined``, where one token stands for all that the
    same labelled URLs have; where none fits, ``default``. Null
    URLs and those without ``://`` have an empty host and path. Repeated rows
    are judged each; an empty table gives an empty result.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    longest_first = sorted(rules, key=lambda r: (-len(r.prefix), r.prefix))
    first = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.prefix).alias("prefix"), F.lit(r.verdict).alias("verdict"))) for r in longest_first])
    tokens = F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(url_tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")))
    parts = parts.withColumn("given", first).withColumn("tokens", tokens)
    labelled = parts.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict"))
    sure, names = frequent_tokens(labelled)
    mined = mine_rules(labelled.withColumn("tokens", renamed("tokens", names)))
    mined = mined.select(*RULE_COLUMNS).union(pages.sparkSession.createDataFrame(sure, RULE_TYPES))
    parts = parts.withColumn("tokens", renamed("tokens", names | {rule[0]: rule[0] for rule in sure}))
    # URLs with the same tokens get the same verdict, so each set of tokens is looked up once
    sets = parts.where("given is null").groupBy("tokens").agg(F.count("*").alias("urls"))
    by_key = sets.select("tokens", F.explode("tokens").alias("key")).join(mined, "key").where("size(array_except(antecedent, tokens)) = 0")
    best = by_key.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "antecedent", F.col("verdict").alias("mined_verdict"))).alias("best"))
    return parts.join(best, "tokens", "left").select(
        id_col, "host", "path", F.col("given.prefix").alias("rule"),
        F.when(F.col("given").isNotNull(), F.col("given.verdict")).otherwise(F.coalesce("best.mined_verdict", F.lit(default))).alias("verdict"),
        F.when(F.col("given").isNull(), F.array_join("best.antecedent", " ")).alias("mined"),
    )


def frequent_tokens(labelled: DataFrame) -> tuple[list[tuple], dict[str, str]]:
    """The tokens of ``labelled`` (tokens, verdict) with enough support for a rule, in two parts.

    First, rules (``RULE_TYPES``) from the tokens that go with one verdict only.
    Second, for each other token the name that it shares with all tokens of the
    same URLs. Few tokens reach the support: at most the mean number of tokens
    of a URL divided by ``MIN_SUPPORT``.
    """
    total = labelled.count()
    alike = [F.xxhash64(F.lit(seed), "tokens", "verdict").alias(f"hash{seed}") for seed in (0, 1)]
    sets = labelled.groupBy("tokens", "verdict").agg(F.count("*").alias("n")).select(F.explode("tokens").alias("token"), "verdict", "n", *alike)
    tokens = sets.groupBy("token").agg(F.sum("n").alias("urls"), F.min("verdict").alias("verdict"), F.max("verdict").alias("other"), F.bit_xor("hash0").alias("hash0"), F.bit_xor("hash1").alias("hash1"))
    found = tokens.where(F.col("urls") >= MIN_SUPPORT * total).orderBy("token").collect()
    sure = [(r.token, [r.token], r.verdict, 1.0, r.urls / total) for r in found if r.verdict == r.other]
    first: dict[tuple[int, int], str] = {}
    return sure, {r.token: first.setdefault((r.hash0, r.hash1), r.token) for r in found if r.verdict != r.other}


def renamed(tokens: str, names: dict[str, str]) -> Column:
    """The distinct ``names`` of the tokens that have one."""
    if not names:
        return F.array().cast("array<string>")
    name = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return F.array_distinct(F.transform(F.array_intersect(F.lit(list(names)), F.col(tokens)), lambda token: F.element_at(name, token)))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """An inverted index of the association rules from ``tokens`` to ``verdict``.

    A rule has ``antecedent``, ``verdict``, ``confidence`` and ``support`` and
    stands under one ``key``, the rarest of its tokens, so a common token never
    gathers candidates. Combinations below the minimum support are pruned
    while mining.
    """
    mark = F.concat(F.lit("verdict="), "verdict")
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(labelled.select(F.array_append("tokens", mark).alias("items")))
    rules = model.associationRules.where(F.get("consequent", F.lit(0)).startswith("verdict=") & ~F.exists("antecedent", lambda x: x.startswith("verdict=")))
    counts = model.freqItemsets.where("size(items) = 1").select(F.get("items", F.lit(0)).alias("key"), "freq")
    keyed = rules.select("antecedent", F.substring_index(F.get("consequent", F.lit(0)), "=", -1).alias("verdict"), "confidence", "support", F.explode("antecedent").alias("key")).join(counts, "key")
    return keyed.groupBy("antecedent", "verdict").agg(F.min(F.struct("freq", "key")).getField("key").alias("key"), F.first("confidence").alias("confidence"), F.first("support").alias("support"))
