"""URL verdicts from curated rules and from the reputation of hosts.

A host's share of bad pages is uncertain while few of them are labelled. It is
therefore shrunk towards the share of its registered domain, that one towards
its suffix, and that towards all pages. Each level has a beta prior whose
strength is fitted to how much the shares below really differ. A host is
blocked only if even the lower bound of its share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookupforge.session import checkpointed


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


#: The curated list in force.
RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``, or NULL."""
    def fits(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: len(rule.text), reverse=True)
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
                        for rule in longest_first),
                      F.lit(None).cast("struct<rule: string, verdict: string>"))


def registered_domain(host: Column) -> Column:
    size = F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), 3).otherwise(2)
    return F.when(size == 3, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def suffix_of(domain: Column) -> Column:
    return F.regexp_extract(domain, r"\.(.*)\z", 1)


def _prior_strength(groups: DataFrame) -> float:
    """Labelled pages that a prior weighs, by the method of moments.

    ``groups`` has ``n`` pages, ``bad`` among them and the ``prior`` share. The
    more the groups' shares spread beyond chance, the less the prior weighs.
    """
    n, prior = F.col("n"), F.col("prior")
    chance = n * prior * (1 - prior)
    spread, room = groups.agg(F.sum(F.pow(F.col("bad") - n * prior, 2) - chance), F.sum(chance * (n - 1))).first()
    correlation = min(max((spread or 0.0) / room, 0.001), 0.999) if room else 0.5
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, bad_share, lower_bound`` for each host with labelled pages.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) for each labelled page.
    ``lower_bound`` lies ``z`` standard deviations below the posterior mean.
    """
    hosts = checkpointed(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
                         .withColumn("domain", registered_domain(F.col("host"))))
    domains = (hosts.groupBy("domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
               .withColumn("suffix", suffix_of(F.col("domain"))))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    level = suffixes.withColumn("prior", F.lit((bad or 0) / (n or 1)))
    for below, key in ((domains, "suffix"), (hosts, "domain")):
        strength = _prior_strength(level)
        shrunk = ((F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).alias("prior")
        level = below.join(level.select(key, shrunk), key)
    strength = _prior_strength(level)
    weight = F.col("n") + strength
    share = (F.col("bad") + strength * F.col("prior")) / weight
    return (level.select("host", share.alias("bad_share"), weight.alias("weight"))
            .select("host", "bad_share", (F.col("bad_share") - z * F.sqrt(
                F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("weight") + 1))).alias("lower_bound")))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[UrlRule] = RULES,
               most_bad: float = 0.5) -> DataFrame:
    """A verdict for the URL of every row of ``pages``.

    ``labels`` has ``page_id`` and ``bad`` (0 or 1); rows with a NULL are ignored
    and a page with several counts as bad if one says so. Returns ``page_id,
    host, path, rule`` (the longest that fits, else NULL), ``verdict`` and
    ``bad_share`` (NULL for a host without labelled pages, which is allowed
    unless a rule blocks it). A URL that is NULL or has no ``://`` has an empty
    host and path. Repeated rows are judged each.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    outcomes = (labels.where(F.col("page_id").isNotNull() & F.col("bad").isNotNull())
                .groupBy("page_id").agg(F.max("bad").alias("bad")))
    reputation = host_reputation(urls.select("page_id", "host").distinct().join(outcomes, "page_id"))
    fitting = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")
    return (urls.join(reputation, "host", "left").withColumn("fitting", fitting)
            .select("page_id", "host", "path", F.col("fitting.rule").alias("rule"),
                    F.coalesce("fitting.verdict", learned).alias("verdict"), "bad_share"))
