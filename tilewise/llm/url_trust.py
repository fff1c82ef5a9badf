"""Judges URLs by rules and, where no rule speaks, by trust spread over the host graph.

Personalised PageRank runs from hosts with allowed pages along the links, and
from hosts with blocked pages against them: who links to bad hosts is suspect.
All steps are DataFrame joins and aggregates over hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.storage import stored
from tilewise.sources.tables import read_table

# Host and path prefix; a rule covers the host's subdomains too.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
DAMPING = 0.85
SETTLED = 1e-4  # summed change of the ranks, over TURNS turns, at which they count as final
TURNS = 5
LINK = r"""(?i)<a\s[^>]*href\s*=\s*["']?(?:https?:)?//([^/"'?#\s>]+)"""


def lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for a null or a text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    return lowered(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the URL, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        covered = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(covered, rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between hosts: hyperlinks, and each host with its parent domain."""
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to"))
    linked = linked.select(F.col("host").alias("source"), lowered(F.col("to")).alias("target")).groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    labels = F.split("host", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    chains = pages.select("host").distinct().where(F.size(labels) > 2).select(levels.alias("up"))
    steps = chains.select(F.explode(F.arrays_zip(F.slice("up", 1, F.size("up") - 1).alias("a"), F.slice("up", 2, F.size("up")).alias("b"))).alias("s")).select("s.a", "s.b").distinct()
    both = steps.select(F.col("a").alias("source"), F.col("b").alias("target")).unionByName(steps.select(F.col("b").alias("source"), F.col("a").alias("target")))
    return linked.unionByName(both.withColumn("weight", F.lit(1.0))).where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of both kinds, ``allow`` along and ``block`` against the links.

    ``seeds`` has (kind, host, seed), summing to 1 for each kind; so do the ranks
    that come back, but for what dangling hosts lose.
    """
    edges = links.select(F.lit("allow").alias("kind"), "source", "target", "weight").unionByName(
        links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    total = edges.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    edges = stored(edges.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("total")).alias("share")), "edges")
    start = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("rank"))
    ranks, total, change = start, 0.0, 1.0
    while change > SETTLED:
        for _ in range(TURNS):
            sent = edges.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"]).select("kind", F.col("target").alias("host"), (F.col("share") * F.col("rank") * DAMPING).alias("rank"))
            ranks = sent.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "ranks")
        grown = ranks.agg(F.sum("rank")).first()[0] or 0.0
        total, change = grown, grown - total  # no rank ever falls, so this is the change of them all
    return ranks


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, suspicion: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    ``pages`` needs page_id, url and html. A rule's verdict holds; other pages are
    blocked where their host's distrust exceeds ``suspicion`` times its trust, so
    hosts that nothing reaches are allowed. Null and odd URLs have an empty host
    and path, and are allowed. Rows are judged one by one; repeated ones count
    as often as they occur.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    parts = parts.withColumn("said", said)
    seeds = parts.where("said is not null").groupBy(F.col("said").alias("kind"), "host").agg(F.count("*").alias("n"))
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = stored(seeds.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("seed")), "seeds")
    ranks = spread(host_links(parts), seeds)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    scores = ranks.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    judged = parts.drop("html").join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > suspicion * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("said", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by URL rules and host trust."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
