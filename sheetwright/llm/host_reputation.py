"""URL filters: fixed rules, and the reputation of a host where no rule fits.

Reputation is empirical Bayes. Pages whose outcome is known are counted by host, by registered
domain and by suffix. Each level's share of blocked pages is shrunk towards the next one's by a
beta-binomial prior, so a host with few known pages is judged by its domain, and a domain with
few by its suffix. A page is blocked only if the lower bound of its host's posterior share
exceeds a limit, so that hosts of which little is known pass.

A url that is null or has no ``://`` has an empty host and path. It fits no rule and is judged by
the share over all pages. With no known outcome at all, every page passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """Holds for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a url, both empty if it has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, "^[^/]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "(?s)/.*$", 0)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = (F.concat(F.lit("."), host).endswith("." + rule.host)
                 & path.startswith(rule.path))
        fits = F.when(found, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def reputations(outcomes: DataFrame, strength: float = 10.0, bound: float = 1.645) -> DataFrame:
    """The posterior share of blocked pages of each host and its lower bound.

    ``outcomes`` has ``host`` and ``blocked`` (null where the outcome isn't known). ``strength``
    is the number of pages that a prior counts for.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("blocked").alias("known"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad"))
    hosts = hosts.select("*", F.substring_index("host", ".", -2).alias("domain"),
                         F.substring_index("host", ".", -1).alias("suffix"))

    def counts(level: str) -> DataFrame:
        return hosts.groupBy(level).agg(F.sum("known").alias(f"{level}_known"),
                                        F.sum("bad").alias(f"{level}_bad"))

    everything = hosts.agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
    # one row of two sums
    joined = (hosts.join(counts("domain"), "domain").join(counts("suffix"), "suffix")
              .join(F.broadcast(everything)))
    prior = F.col("all_bad") / F.greatest(F.col("all_known"), F.lit(1))
    for level in ("suffix", "domain"):
        prior = ((F.col(f"{level}_bad") + strength * prior)
                 / (F.col(f"{level}_known") + strength))
    alpha = F.col("bad") + strength * prior
    beta = F.col("known") - F.col("bad") + strength * (1 - prior)
    mean = alpha / (alpha + beta)
    spread = F.sqrt(mean * (1 - mean) / (alpha + beta + 1))
    return joined.select("host", "known", mean.alias("share"),
                         F.greatest(mean - bound * spread, F.lit(0.0)).alias("share_from"))


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", page_id: str = "page_id",
          limit: float = 0.5) -> DataFrame:
    """A verdict on every page. Pages that a rule judges are the known outcomes from which the
    reputation of their hosts is learned."""
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = reputations(ruled.select("host", (F.col("fit.verdict") == BLOCK).alias("blocked")))
    method = F.when(F.col("share_from") > limit, BLOCK).otherwise(ALLOW)
    return (ruled.join(known, "host", "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", method).alias("verdict"),
                    "known", "share", "share_from"))
