"""URL verdicts from host and path rules, and from the link graph where no rule fits.

A rule names a host and a path. It fits that host and its subdomains where the path of the URL
starts with the rule's; of several rules the longest decides. Hosts that rules say nothing
about are judged by two personalised PageRanks over the links between hosts. Trust starts at
hosts with allowed pages and follows links. Distrust starts at hosts with blocked pages and
follows links backwards, to those who link there. Both count in full at the hosts where they
start. A host is blocked when it has more distrust than trust.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sinks.storage import checkpoint_root

#: (verdict, host, path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
ROUNDS = 12
#: A host is blocked when its distrust exceeds its trust times this.
TOLERANCE = 1.0

_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts`` with ``rules``: all rules for the host or a parent domain, the longest first.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. Of equally long rules the one
    with the longer host comes first, then the blocking one.
    """
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rank = F.struct((F.char_length("of") + F.char_length("path")).alias("length"), F.char_length("of").alias("host_length"),
                    (F.col("verdict") == "block").alias("blocks"), F.concat("of", "path").alias("rule"), "path", "verdict")
    return hosts.select("host", F.explode(F.array_distinct(parents)).alias("of")) \
        .join(rules.withColumnRenamed("host", "of"), "of") \
        .groupBy("host").agg(F.sort_array(F.collect_set(rank), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of links."""
    targets = F.regexp_extract_all("html", F.lit(_LINK), 1)
    return pages.select(F.col("host").alias("source"), F.explode(F.transform(targets, _lower)).alias("target")) \
        .where("source <> '' AND source <> target") \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: each host's own share as a seed and what reaches it over ``links``.

    ``seeds`` has ``host``, ``kind`` (trust or distrust) and ``weight``. Both ranks run in the
    same joins. State is cut from its lineage every few rounds.
    """
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"),
                     F.col("source").alias("target"), "links"))
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    shares = edges.join(out, ["kind", "source"]) \
        .select("kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(F.broadcast(total), "kind") \
        .select("kind", "host", (F.col("weight") / F.col("total") * (1 - damping)).alias("score")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    scores = start
    for turn in range(rounds if not shares.isEmpty() else 0):
        reached = shares.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]) \
            .groupBy("kind", F.col("target").alias("host")) \
            .agg((F.sum(F.col("share") * F.col("score")) * damping).alias("score"))
        if turn % 4 == 3:
            reached = reached.checkpoint()
        scores = start.unionByName(reached).groupBy("kind", "host").agg(F.sum("score").alias("score"))
    of = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return scores.groupBy("host").agg(of["trust"], of["distrust"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", rounds: int = ROUNDS) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``rule`` is null where the link graph decided. Null URLs and those without ``://`` have an
    empty host; no rule and no link reaches it, so they are allowed. Pages without HTML have no
    links. Repeated rows are judged alike, and other columns are ignored, whatever their names.
    """
    checkpoint_root(pages.sparkSession)
    host, path = split_url(F.col(f"`{url_col}`"))
    own = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    linked = pages.select(host.alias("host"), F.col(f"`{html_col}`").alias("html"))

    known = host_rules(own.select("host").distinct(), rules)
    first = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = own.join(known, "host", "left") \
        .select("id", "host", "path", F.get(first, F.lit(0)).alias("found")) \
        .select("id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    seeds = ruled.where("ruled IS NOT NULL") \
        .groupBy("host", F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind")) \
        .agg(F.count(F.lit(1)).alias("weight"))
    scores = spread(host_links(linked), seeds, rounds=rounds)
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    judged = F.when(distrust > trust * TOLERANCE, "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored page's URL may be used, and why."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark))
