"""Judge web addresses by rules and by the reputation of their hosts.

A host's share of bad pages is estimated from its labelled pages and from those of its surroundings: the
suffix's share is the prior of the registered domain, the domain's that of the host (beta-binomial
shrinkage). A host is blocked only if its share is high even at the lower end of the posterior.
Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.storage import saved

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = (
    "ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr",
    "gov.au", "gov.uk", "ne.jp", "net.au", "net.br", "or.jp", "org.au", "org.br", "org.uk",
)


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """After the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """After the host up to ?, # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (host and path) that fits, as struct(verdict, rule); null if none does."""
    out = F.lit(None).cast("struct<verdict: string, rule: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(out)
    return out


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def host_reputation(outcomes: DataFrame, strength: float = 10.0, deviations: float = 1.64) -> DataFrame:
    """Per host of `outcomes` (url, bad 0/1): host, pages, share and the lower bound of the share of bad pages.

    `strength` is how many pages a prior counts as. The bound lies `deviations` standard deviations of the
    posterior below its mean. Rows without label are left out. Hosts are first counted, so that
    a host with very many pages costs one row.
    """
    counted = (
        outcomes.where(F.col("bad").isNotNull())
        .groupBy(url_host(F.col("url")).alias("host"))
        .agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
        .select("*", _domain(F.col("host")).alias("domain"), _suffix(F.col("host")).alias("suffix"))
    )
    domains = counted.groupBy("suffix", "domain").agg(F.sum("pages").alias("domain_pages"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_pages").alias("suffix_pages"), F.sum("domain_bad").alias("suffix_bad"))
    total = counted.agg(F.sum("bad") / F.sum("pages")).first()[0] or 0.0  # one figure, the prior of all suffixes

    def shrunk(bad: str, pages: str, prior: Column) -> Column:
        return (F.col(bad) + strength * prior) / (F.col(pages) + strength)

    priors = (
        domains.join(suffixes, "suffix")
        .withColumn("suffix_share", shrunk("suffix_bad", "suffix_pages", F.lit(total)))
        .select("domain", shrunk("domain_bad", "domain_pages", F.col("suffix_share")).alias("prior"))
    )
    share = shrunk("bad", "pages", F.col("prior"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + strength + 1))
    return (
        counted.join(priors, "domain")
        .withColumn("share", share)
        .select("host", "pages", "share", F.greatest(F.lit(0.0), F.col("share") - deviations * spread).alias("bound"))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], highest: float = 0.5) -> DataFrame:
    """Per row of `pages` (page_id, url): page_id, host, path, rule and verdict (allow or block).

    The longest rule that fits decides. Without one, a host is blocked if the lower bound of its share of bad pages
    is over `highest`, and allowed else, as are hosts without labelled pages. Null urls have an empty host.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = host_reputation(outcomes).where(F.col("bound") > highest).select("host", F.lit("block").alias("judged"))
    known = saved(known, "blocked-hosts")  # so that Spark can split a host with very many pages in the join
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.join(known, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "judged", F.lit("allow")).alias("verdict"),
    )
