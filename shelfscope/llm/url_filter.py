"""Judge web addresses by listed rules and, where none fits, by mined association rules.

The addresses that a listed rule decides are the labelled examples. FP-growth mines, from their
tokens, the combinations that go with one verdict; they then judge the rest. An inverted index
from token to mined rules finds those whose tokens an address has.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_folder, stored

#: Mined rules hold for at least this share of the examples.
SUPPORT = 0.02
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``place`` is a host, followed by the beginning of a path."""

    verdict: str
    place: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, its ASCII letters in lower case, and the path; both empty without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def listed_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule, as a struct of length, place and verdict; NULL if none fits."""
    fitting = []
    for rule in rules:
        name, slash, rest = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.struct(F.lit(len(rule.place)).alias("length"), F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def tokens(host: Column, path: Column) -> Column:
    """The distinct labels of a host and segments of a path, digits as one sign."""
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("path:"), x)),
    )
    return F.array_distinct(F.filter(parts, lambda x: ~x.isin("host:", "path:")))


def frequent_tokens(examples: DataFrame, support: float) -> dict[str, str]:
    """The tokens that a share of ``support`` of ``examples`` (tokens) has, and a name for each. Tokens
    that always come together have one name.

    Examples are counted and their hashes summed up for each token, so tokens with the same sums are in
    the same examples. An example has few tokens, so few of all tokens can be so frequent.
    """
    least = max(1, math.ceil(support * examples.count()))
    sums = examples.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(38,0)").alias("of"))
    found = sums.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("of").alias("sum")).where(F.col("n") >= least)
    groups: dict[tuple, list[str]] = {}
    for row in found.orderBy("token").collect():
        groups.setdefault((row["n"], row["sum"]), []).append(row["token"])
    return {token: tokens[0] for tokens in groups.values() for token in tokens}


def named(items: Column, names: dict[str, str]) -> Column:
    """The distinct names of ``items``; those without one are left out."""
    if not names:
        return F.array().cast("array<string>")
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.array_distinct(F.filter(F.transform(items, lambda x: F.try_element_at(table, x)), lambda x: x.isNotNull()))


def mine_rules(examples: DataFrame, support: float = SUPPORT, confidence: float = 0.9) -> list[Row]:
    """Token combinations that go with one verdict, from ``examples`` (tokens, verdict).

    A combination is kept if it occurs with its verdict in a share of ``support`` of the examples
    and in a share of ``confidence`` of those that have it, and if no part of it says the same as
    surely. The share of support bounds how many tokens they are made of, whatever the input. Tokens
    that always come together must have one name by now, as all their combinations would be kept.
    """
    label = F.concat(F.lit("verdict:"), "verdict")
    baskets = examples.select(F.array_append("tokens", label).alias("items"))
    mined = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    verdict = F.get("consequent", F.lit(0))
    found = mined.where(verdict.startswith("verdict:")).select(
        F.array_sort("antecedent").alias("items"),
        F.substring(verdict, len("verdict:") + 1, 1_000).alias("verdict"),
        "confidence",
        "support",
    )
    kept: list[Row] = []
    for rule in sorted(found.collect(), key=lambda rule: (len(rule["items"]), rule["items"], rule["verdict"])):
        items = set(rule["items"])
        if not any(
            k["verdict"] == rule["verdict"] and k["confidence"] >= rule["confidence"] and items.issuperset(k["items"])
            for k in kept
        ):
            kept.append(rule)
    return kept


def judge(items: Column, rules: list[Row], otherwise: str) -> Column:
    """The verdict of the surest mined rule whose tokens are all among ``items``.

    Of equally sure rules the one with more support decides, then the one with more tokens. What no
    rule fits gets ``otherwise``.
    """
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        for item in rule["items"]:
            index.setdefault(item, []).append(number)
    index_map = F.create_map(*[x for item, held in index.items() for x in (F.lit(item), F.array(*map(F.lit, held)))])
    powers = F.array(
        *[
            F.struct(
                F.lit(rule["confidence"]).alias("confidence"),
                F.lit(rule["support"]).alias("support"),
                F.lit(len(rule["items"])).alias("needs"),
                F.lit(rule["verdict"]).alias("verdict"),
            )
            for rule in rules
        ]
    )
    none = F.array().cast("array<int>")
    found = F.flatten(F.transform(items, lambda item: F.coalesce(F.try_element_at(index_map, item), none)))
    whole = F.filter(
        F.transform(
            F.array_distinct(found),
            lambda rule: F.struct(
                F.get(powers, rule).alias("power"), F.size(F.filter(found, lambda x: x == rule)).alias("has")
            ),
        ),
        lambda x: x["has"] == x["power"]["needs"],
    )
    return F.coalesce(F.array_max(F.transform(whole, lambda x: x["power"]))["verdict"], F.lit(otherwise))


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url): host, path, rule and verdict.

    ``rule`` is the listed rule that decides, NULL where the mined rules do. NULL addresses and
    those without ``://`` have an empty host and path, fit no rule and get ``otherwise``. Repeated
    rows are judged alike. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "listed", listed_rule(F.col("host"), F.col("path"), rules)
    )
    items = tokens(F.col("host"), F.col("path"))
    examples = stored(
        parsed.where("listed is not null").select(items.alias("tokens"), F.col("listed.verdict").alias("verdict")),
        new_folder(pages.sparkSession, "url-examples"),
    )
    names = frequent_tokens(examples, SUPPORT)
    mined = mine_rules(examples.select(named(F.col("tokens"), names).alias("tokens"), "verdict"), SUPPORT) if names else []
    learned = judge(named(items, names), mined, otherwise) if mined else F.lit(otherwise)
    return parsed.select(
        "page_id", "host", "path", F.col("listed.place").alias("rule"),
        F.coalesce("listed.verdict", learned).alias("verdict"),
    )
