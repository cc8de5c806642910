"""Filtering pages by their url: explicit rules first, the host's reputation otherwise.

A host's share of good pages is estimated from labelled pages. Hosts with few
labels are shrunk towards their registered domain, domains towards their
suffix and suffixes towards the whole web, by beta-binomial priors whose
strengths come from the data. Only DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm.sizes import broadcast_if_small

LEAST_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
STRENGTHS = (1.0, 1000.0)
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _levels(hosts: DataFrame) -> DataFrame:
    """Add the registered domain and the suffix of each host."""
    one, two, three = (F.substring_index("host", ".", -labels) for labels in (1, 2, 3))
    long = two.isin(*LONG_SUFFIXES)
    return hosts.withColumns({"suffix": F.when(long, two).otherwise(one), "domain": F.when(long, three).otherwise(two)})


def _strength(groups: DataFrame) -> float:
    """How many labelled pages the prior is worth, from how far shares (good of n) scatter around ``prior``."""
    spread = F.col("prior") * (1 - F.col("prior"))
    over, pairs = groups.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread),
                             F.sum(F.col("n") * (F.col("n") - 1) * spread)).first()
    low, high = STRENGTHS
    return min(high, max(low, pairs / over - 1)) if over and over > 0 and pairs > 0 else high


def reputations(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``reputation`` of every host: the lower bound of its posterior share of good pages.

    ``outcomes`` has host, n (labelled pages) and good (those that are good).
    Hosts without labels get what their domain, suffix or the web suggests.
    The pages of one host resemble one another, so a large host counts for
    little more than a small one when its domain is judged.
    """
    known = checkpoint(_levels(hosts.select("host").distinct().join(outcomes, "host", "full").fillna(0)), "outcomes")
    n, good = known.agg(F.sum("n"), F.sum("good")).first()
    prior = known.withColumn("prior", F.lit((good + 1) / (n + 2) if n else 0.5))
    alike = _strength(prior)
    weight = (alike + 1) / (alike + F.greatest("n", F.lit(1)))
    for level in ("suffix", "domain"):
        groups = prior.groupBy(level).agg(F.sum(F.col("n") * weight).alias("n"), F.sum(F.col("good") * weight).alias("good"),
                                          F.first("prior").alias("prior"))
        worth = _strength(groups)
        mean = (F.col("good") + worth * F.col("prior")) / (F.col("n") + worth)
        prior = prior.drop("prior").join(groups.select(level, mean.alias("prior")), level)
    worth = _strength(prior)
    total = F.col("n") + worth
    mean = (F.col("good") + worth * F.col("prior")) / total
    return prior.select("host", (mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (total + 1))).alias("reputation"))


_RULES_TYPE = "array<struct<length: int, rule: string, path: string, verdict: string>>"


def _rules_of(hosts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rules that may fit pages of each host, joined on the host's parents."""
    if not rules:
        return hosts.select("host", F.expr(f"CAST(NULL AS {_RULES_TYPE})").alias("rules"))
    listed = F.array(*[F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                                F.lit(r.path).alias("path"), F.lit(r.verdict).alias("verdict"), F.lit(r.host).alias("parent"))
                       for r in rules])
    table = hosts.sparkSession.range(1).select(F.inline(listed))
    labels = F.split("host", r"\.")
    most = max(r.host.count(".") + 1 for r in rules)
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                          lambda i: F.array_join(F.slice(labels, -i, i), "."))
    found = hosts.select("host", F.explode(parents).alias("parent")).join(F.broadcast(table), "parent")  # as long as the given list
    return found.groupBy("host").agg(F.collect_list(F.struct("length", "rule", "path", "verdict")).alias("rules"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = LEAST_GOOD_SHARE) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the longest fitting rule, verdict and reputation.

    Without a rule a page is allowed if its host's reputation is at least
    ``least``. A url that is null or has no ``://`` has an empty host and path
    and is judged as a host of its own.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = parsed.select("host").distinct()
    judged = hosts.join(reputations(outcomes, hosts), "host").join(_rules_of(hosts, rules), "host", "left")
    known = broadcast_if_small(judged, "hosts")
    fitting = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    by_host = F.when(F.col("reputation") >= least, "allow").otherwise("block")
    return parsed.join(known, "host").withColumn("fitting", fitting).select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"), F.coalesce("fitting.verdict", by_host).alias("verdict"), "reputation")


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled and good pages per host; the last number in a page's path is the labelled document's id."""
    document = F.expr("try_cast(regexp_extract(path, '([0-9]+)[^/0-9]*/?$', 1) AS bigint)")
    seen = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    seen = seen.groupBy("host", document.alias("doc_id")).agg(F.count("*").alias("n"))
    quality = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return seen.join(quality, "doc_id").groupBy("host").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("quality")).alias("good"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, labelled_outcomes(pages, spark.read.parquet(f"{tables_dir}/labels.parquet")))
