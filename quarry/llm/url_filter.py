"""Which pages to keep by their address: stated rules first, then what links say about a host.

Pages that a rule allows make their host trusted, blocked ones make it distrusted. Trust flows
along the links between hosts, as in a PageRank that restarts at trusted hosts. Distrust flows
against them: whoever links to blocked hosts is suspect. Pages without a rule follow their host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.tables import read_table, stored

# Host and start of the path; a rule also holds for all subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

LONGEST_HOST = 253
PAGE_UNITS = 1_000_000
DAMPING = 0.85
ROUNDS = 20
BLOCK_FROM = 0.5

LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of the url, both empty where it is null or has no ``://``."""
    rest = F.coalesce(F.when(F.contains("url", F.lit("://")), F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))
    return pages.withColumns({"host": _lower(F.regexp_extract(rest, "^[^/?#]*", 0)),
                              "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host the rules of its own and its parent domains, as an array. Host names have at
    most 253 characters, so longer ends of an odd url are not looked up."""
    labels = F.split(F.right("host", F.lit(LONGEST_HOST + 1)), r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(F.length("rule").alias("length"), "rule", F.expr("substring(rule, instr(rule, '/'))").alias("path"), "verdict")
    by_domain = (rules.select(F.substring_index("rule", "/", 1).alias("domain"), rule.alias("rule"))
                 .groupBy("domain").agg(F.collect_set("rule").alias("rules")))
    return (hosts.select("host", F.explode(F.filter(ends, lambda e: F.length(e) <= LONGEST_HOST)).alias("domain"))
            .join(by_domain, "domain").groupBy("host").agg(F.flatten(F.collect_list("rules")).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from the addresses in pages' links."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
    return (with_host_and_path(pages).select(F.col("host").alias("source"), linked.alias("link"))
            .select("source", _lower(F.col("link")).alias("target"))
            .where("source <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) after both have spread from the seeds (host, trust, distrust).

    Each round passes on ``damping`` of what came in the round before, divided by the number of
    links. Amounts are whole numbers, so the order of summing never matters; what falls below
    one or reaches a host without links ends there, and the loop ends when nothing moves.
    """
    folder = new_run_dir(links.sparkSession, "link_propagation")
    both = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                      F.col("source").alias("to"), "links")))
    totals = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    shares = stored(both.join(totals, ["kind", "host"])
                    .select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share")), f"{folder}/shares")
    moving = stored(seeds.unpivot("host", ["trust", "distrust"], "kind", "amount").where("amount > 0"), f"{folder}/0")
    arrived = [moving]
    for turn in range(1, rounds + 1):
        passed = F.floor(F.col("amount") * F.col("share") * damping)
        moving = stored(moving.join(shares, ["kind", "host"]).groupBy(F.col("to").alias("host"), "kind")
                        .agg(F.sum(passed).alias("amount")).where("amount > 0"), f"{folder}/{turn}")
        if moving.isEmpty():
            break
        arrived.append(moving)
    everything = arrived[0]
    for part in arrived[1:]:
        everything = everything.unionByName(part)
    return everything.groupBy("host").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0)).alias(kind) for kind in ("trust", "distrust")])


def judge_pages(pages: DataFrame, rules: DataFrame, block_from: float = BLOCK_FROM) -> DataFrame:
    """Allow or block every page.

    ``rules`` holds ``rule`` (a domain and the start of a path, like ``example.org/news/``) and
    its ``verdict``; of the rules that fit a page the longest decides. For the rest the page's
    host does: it is blocked if distrust makes up at least ``block_from`` of all that reached it,
    and allowed otherwise, also if no link or rule says anything about it.

    Returns page_id, host, path, rule, verdict and ``distrust`` (that share, or null). Null urls
    and those without ``://`` have an empty host and path, no rule, and are allowed. Links in null
    or empty html count as none. Repeated rows are judged each.
    """
    located = with_host_and_path(pages.select("page_id", "url")).drop("url")
    # Tables with a row per host are stored, so that small ones are known to be small and pages
    # of a frequent host need not meet in one task.
    folder = new_run_dir(pages.sparkSession, "page_verdicts")
    by_host = stored(_host_rules(located.select("host").where("host <> ''").distinct(), rules), f"{folder}/rules")
    fitting = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = (located.join(by_host, "host", "left").withColumn("best", fitting)
             .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("stated")))
    seeds = ruled.where("rule IS NOT NULL").groupBy("host").agg(*[
        (F.count_if(F.col("stated") == verdict) * PAGE_UNITS).alias(name)
        for verdict, name in (("allow", "trust"), ("block", "distrust"))])
    hosts = propagate(host_links(pages), seeds).select(
        "host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust"))
    hosts = stored(hosts, f"{folder}/hosts")
    follows = F.when(F.col("distrust") >= block_from, "block").otherwise("allow")
    return (ruled.join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("stated", follows).alias("verdict"), "distrust"))


def judged_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages under the standing rules."""
    return judge_pages(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
