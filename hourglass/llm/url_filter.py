"""Judge URLs by rules and by a list of addresses.

The list can be long, so a blocked Bloom filter goes first: it has a bounded
size, every executor gets a copy, and most addresses end there.  Those that
may be listed are looked up in the list itself, which removes false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.bloom import with_possible

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that don't change the page.
TRACKING = r"(?:utm_[^=&]*|ref|gclid|fbclid)(?:=[^&]*)?"


class Rule(NamedTuple):
    """Applies to a host with its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str


def _rest(url: Column) -> Column:
    """What follows the first ``://``; NULL without one."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """Host with A-Z as a-z; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Without scheme, ``www.``, default port, fragment, tracking parameters,
    closing slash and ``.html``.  NULL for anything without a host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(path_of(url), "//+", "/"), r"(?:/|/index\.html?|\.html?)$", "")
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that applies, as a struct with its text and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        applies = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(applies, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """Host, path, rule and verdict for each page's URL.

    ``pages`` needs ``page_id`` and ``url``; ``listed`` has addresses to block
    in its column ``address``, spelled as by ``canonical``.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (NULL if none applies),
    ``verdict`` and ``listed``.  The longest rule decides; without a rule,
    listed addresses are blocked and all others allowed.

    URLs that are NULL or lack ``://`` have an empty host and path, no rule,
    and are allowed.  Repeated rows each get a row; an empty list blocks nothing.
    """
    url = F.col("url").cast("string")
    pages = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("address"))
    listed = listed.select("address").where("address is not null").distinct()
    probed = with_possible(pages, "address", listed)

    columns = ["page_id", "host", "path"]
    clean = probed.where("not possible").select(*columns, F.lit(False).alias("listed"))
    looked_up = probed.where("possible").join(listed.withColumn("there", F.lit(True)), "address", "left")
    judged = clean.union(looked_up.select(*columns, F.coalesce("there", F.lit(False))))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.withColumn("found", found).select(*columns, "found.rule", F.coalesce("found.verdict", own).alias("verdict"), "listed")
