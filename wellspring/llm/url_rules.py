"""Allow and block rules for web addresses, extended to addresses of the same page.

Redirects and canonical links tie addresses to each other. All addresses tied
together form one page; where no rule fits an address itself, a block on any
other address of the page holds for it too, unless one is explicitly allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.llm.components import components
from wellspring.llm.tables import saved

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tags that send a reader elsewhere or name the page's main address, and where in them the address is.
LINK_TAGS = r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>|<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)"
LINK_TARGET = r"(?is)(?:href\s*=\s*[\"']?|url\s*=\s*[\"']?)([^\"'\s>]+)"


#: Begins the names of pages that stand for all variants of an address.
PLAIN = "\n"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is `host` or a parent domain of it and whose path starts `path`, as a struct or null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def plain_form(url: Column) -> Column:
    """What servers redirect variants of an address to: no scheme, fragment or closing slash.

    It is a name for the page and no address, and starts with PLAIN so that it can't be taken for one.
    """
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)^.*?://[^/?#]*|#.*$", ""), r"/+$", "")
    return F.concat(F.lit(PLAIN), host_of(url), rest)


def resolved(link: Column, base: Column) -> Column:
    """The full address that a link on page `base` leads to."""
    site, path = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), path_of(base)
    folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_extract(path, r"(?s)^.*/", 0))
    rooted = F.when(link.startswith("/"), link).otherwise(F.concat(folder, link))
    steps = F.split(F.regexp_extract(rooted, r"(?s)^[^?#]*", 0), "/")
    back = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda kept, step: F.when(step == "..", back(kept)).when(step == ".", kept).otherwise(F.concat(kept, F.array(step))))
    within = F.concat(site, F.array_join(walked, "/"), F.regexp_extract(rooted, r"(?s)[?#].*$", 0))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .otherwise(within)
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between addresses, and from each to its plain form: redirects, canonical links and variants."""
    tags = pages.where(host_of(F.col("url")) != "").select("url", F.explode(F.regexp_extract_all("html", F.lit(LINK_TAGS), 1)).alias("tag"))
    linked = tags.select("url", F.replace(F.regexp_extract("tag", LINK_TARGET, 1), F.lit("&amp;"), F.lit("&")).alias("link")).where("link <> '' and not startswith(link, '#')")
    return with_plain_forms(linked.select(F.col("url").alias("a"), resolved(F.col("link"), F.col("url")).alias("b")), pages.select("url"))


def with_plain_forms(links: DataFrame, urls: DataFrame) -> DataFrame:
    """`links` (a, b) and the tie of each of their ends, and of `urls`, to its plain form."""
    ends = links.select(F.explode(F.array("a", "b")).alias("url")).union(urls).where(host_of(F.col("url")) != "")
    return links.union(ends.select("url", plain_form(F.col("url"))))


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """Per page: page_id, url, host, path, rule (such as `net/`, or null) and verdict (`allow` or `block`).

    `links` adds edges (a, b) between addresses, such as logged redirects, to
    those found in the pages. Without a rule and a blocked alias an address is
    allowed; so is one that is null or has no ://. Each row gives one row,
    repeated rows included; other columns are ignored.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = page_links(pages)
    if links is not None:
        edges = edges.union(with_plain_forms(links.select("a", "b"), links.select("a").limit(0)))
    aliases = components(edges)
    own = F.when(~F.col("node").startswith(PLAIN), fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    votes = aliases.withColumn("own", own).groupBy("component").agg(F.max(F.col("own") == "block").alias("blocked"), F.max(F.col("own") == "allow").alias("allowed"))
    spread = votes.where("blocked and not coalesce(allowed, false)").select("component")
    blocked = saved(aliases.join(spread, "component", "left_semi").select(F.col("node").alias("url"), F.lit("block").alias("spread")), "blocked-aliases")
    found = judged.join(blocked, "url", "left")
    return found.select("page_id", "url", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", "spread", F.lit("allow")).alias("verdict"))
