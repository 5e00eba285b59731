"""URL filter: explicit rules first, then each host's reputation from labelled pages.

A host with few labelled pages says little about itself, so its share of bad pages is
shrunk towards that of its registered domain, and the domain's towards its public
suffix: beta-binomial posteriors, each level serving as the prior of the next.  A page
is blocked when even the lower bound of its host's posterior exceeds the limit.

Within a suffix each domain counts once, however many pages it has: they have different
owners, so one bad domain says little about the next.  A host without labelled pages is
judged by its domain's record, and a domain without any by its suffix, or else by all domains.

All of it is column expressions, hash aggregates and joins on short keys.  Pages are
never shuffled by host: per-host counts are summed before the exchange, and adaptive
execution splits a join partition that one host fills.

Defined results: a URL that is null or has no ``://`` has an empty host and path, which
no rule fits; its reputation is that of all such pages.  Repeated rows are judged each on
their own.  Outcomes that are null are ignored.  Without outcomes nothing is blocked but
by a rule.  Other columns of the inputs are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public suffixes of two labels, below which anyone may register a domain.  Other suffixes are the last label.
TWO_LABEL_SUFFIXES = tuple("""
    ac.at co.at gv.at or.at com.au edu.au gov.au id.au net.au org.au com.ar edu.ar gob.ar net.ar org.ar
    com.bd com.br edu.br gov.br net.br org.br ac.cn com.cn edu.cn gov.cn net.cn org.cn com.co edu.co gov.co net.co org.co
    com.eg edu.eg com.es edu.es gob.es nom.es org.es asso.fr com.fr gouv.fr nom.fr com.gh com.gr edu.gr gov.gr
    com.hk edu.hk gov.hk net.hk org.hk co.hu org.hu ac.id co.id go.id or.id web.id ac.il co.il gov.il org.il
    ac.in co.in edu.in firm.in gen.in gov.in ind.in net.in org.in ac.ir co.ir edu.it gov.it
    ac.jp ad.jp co.jp ed.jp go.jp gr.jp lg.jp ne.jp or.jp ac.ke co.ke go.ke or.ke ac.kr co.kr go.kr ne.kr or.kr re.kr
    com.mx edu.mx gob.mx net.mx org.mx com.my edu.my gov.my net.my org.my com.ng edu.ng gov.ng org.ng
    ac.nz co.nz geek.nz govt.nz net.nz org.nz school.nz com.pe edu.pe gob.pe com.ph edu.ph gov.ph com.pk edu.pk gov.pk
    com.pl edu.pl gov.pl net.pl org.pl com.pt edu.pt gov.pt com.sa edu.sa gov.sa com.sg edu.sg gov.sg net.sg org.sg
    ac.th co.th go.th in.th or.th com.tr edu.tr gov.tr net.tr org.tr com.tw edu.tw gov.tw org.tw com.ua gov.ua
    ac.uk co.uk gov.uk ltd.uk me.uk net.uk nhs.uk org.uk plc.uk sch.uk com.vn edu.vn gov.vn
    ac.za co.za gov.za net.za org.za web.za
""".split())

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of name and verdict, or null."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    found = [F.when(fits(r), F.struct(F.lit(str(r)).alias("name"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<name:string,verdict:string>")


def site_of(host: Column) -> Column:
    """The host without a user name or port."""
    return F.regexp_replace(F.substring_index(host, "@", -1), ":[0-9]*$", "")


def is_address(site: Column) -> Column:
    """Whether a host is an IP address, which belongs to no domain but itself."""
    return site.rlike(r"^([0-9.]+|\[.*\])$")


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, or the last two where these are a suffix; an IP address has an empty one."""
    site = site_of(host)
    two = F.substring_index(site, ".", -2)
    return F.when(is_address(site), "").when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(site, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the public suffix and the label before it; an IP address is its own."""
    site = site_of(host)
    two = F.substring_index(site, ".", -2)
    return F.when(is_address(site), site).when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(site, ".", -3)).otherwise(two)


def host_reputation(outcomes: DataFrame, others: DataFrame, strength: float = 20.0, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages per host from ``outcomes`` (url, bad): host, pages, mean, lower.

    ``others`` has more hosts to judge, with labelled pages or without.

    ``strength`` is how many pages the level above counts for; ``z`` sets the bound
    (1.645: 95 % of the posterior lies above ``lower``).
    """
    labelled = outcomes.where(F.col("bad").isNotNull()).select(host_of(F.col("url")).alias("host"), F.col("bad").cast("double").alias("bad"))
    hosts = (labelled.unionByName(others.select("host", F.lit(None).cast("double").alias("bad")))
             .groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
             .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))

    def shrunk(bad: str, pages: str, prior: Column) -> Column:
        return (F.col(bad) + strength * prior) / (F.col(pages) + strength)

    share = F.try_divide("domain_bad", "domain_pages")  # null without labelled pages
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("pages").alias("domain_pages"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.count(share).alias("owners"), F.coalesce(F.sum(share), F.lit(0.0)).alias("shares"))
    overall = suffixes.agg(F.try_divide(F.sum("shares"), F.sum("owners")).alias("overall"))
    suffixes = suffixes.crossJoin(F.broadcast(overall)).select("suffix", shrunk("shares", "owners", F.col("overall")).alias("suffix_mean"))  # one row
    domains = domains.join(suffixes, "suffix").select("domain", shrunk("domain_bad", "domain_pages", F.col("suffix_mean")).alias("domain_mean"))
    mean = shrunk("bad", "pages", F.col("domain_mean"))
    return (hosts.join(domains, "domain").withColumn("mean", mean)
            .select("host", "pages", "mean",
                    (F.col("mean") - z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + strength + 1)))
                    .alias("lower")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], limit: float = 0.5,
               id_column: str = "page_id") -> DataFrame:
    """Judge every page: id, host, path, rule, verdict, and its host's posterior ``mean`` and ``lower``.

    The verdict is the longest fitting rule's; where none fits, ``block`` if the lower bound
    of the host's share of bad pages is above ``limit``, else ``allow``.
    """
    url = F.col("url")
    judged = (pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("found", rule_for(F.col("host"), F.col("path"), rules)))
    reputation = host_reputation(outcomes, judged.select("host")).select("host", "mean", "lower")
    by_host = F.when(F.col("lower") > limit, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        id_column, "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"), "mean", "lower")
