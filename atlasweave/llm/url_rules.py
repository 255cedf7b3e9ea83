"""URL rules with the decisions carried over to aliases of a page.

A redirect or a canonical link says that two addresses name the same page. All addresses
joined by such links form a class, found as connected components over the links of the
whole crawl. A page that no rule names is blocked when a rule blocks another address of its
class. A rule that names the page itself always comes first, so an explicit allow holds
whatever its aliases are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.storage import stored
from atlasweave.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
LINK_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
CANONICAL = r"(?is)\brel\s*=\s*[\"']?canonical\b"
CANONICAL_TARGET = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REDIRECT = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
REDIRECT_TARGET = r"(?is)\bcontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*[\"']?([^\"'\s>]+)"
BASE_TARGET = r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:"


class Rule(NamedTuple):
    """Names a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL for none."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def without_dots(path: Column) -> Column:
    """The path after taking the steps ``.`` (stay) and ``..`` (one up) in it."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def _address(url: Column) -> Column:
    """What identifies a page on the web: host, path and query, without scheme and fragment."""
    return F.concat(F.lit("//"), url_host(url), without_dots(_part(url, 2)), _part(url, 3))


def link_target(target: Column, base: Column) -> Column:
    """The full URL of a link on a page with the URL ``base``; NULL when it names no other page."""
    host = F.concat(F.lit("http://"), url_host(base))
    folder = F.regexp_replace(F.concat(F.lit("/"), F.ltrim(url_path(base), F.lit("/"))), "[^/]*$", "")
    return (
        F.when((target == "") | target.startswith("#"), None)
        .when(target.rlike(SCHEME + "//"), target)
        .when(target.rlike(SCHEME), None)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(host, target))
        .when(target.startswith("?"), F.concat(host, url_path(base), target))
        .otherwise(F.concat(host, folder, target))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url, html`` to pairs of addresses joined by a redirect or canonical link."""
    base = F.coalesce(link_target(F.regexp_extract("html", BASE_TARGET, 1), F.col("url")), "url")
    tags = pages.where("url LIKE '%://%'").select("url", base.alias("base"), F.explode(F.regexp_extract_all("html", F.lit(LINK_TAG), F.lit(0))).alias("tag"))
    target = F.when(F.col("tag").rlike(CANONICAL), F.regexp_extract("tag", CANONICAL_TARGET, 1)).when(
        F.col("tag").rlike(REDIRECT), F.regexp_extract("tag", REDIRECT_TARGET, 1)
    )
    full = link_target(F.replace(target, F.lit("&amp;"), F.lit("&")), F.col("base"))
    links = tags.select("url", full.alias("target")).where("target IS NOT NULL")
    return links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")).where("a <> b")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Allow or block every page by rules and by the decisions for its aliases.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule`` (the longest
    that fits, like ``example.com/en/``, else NULL) and ``verdict``: the rule's; without a
    rule "block" when an alias is blocked, else "allow". A URL that is NULL or has no
    ``://`` has empty host and path and is allowed. Relative link targets start from the
    page's ``base`` tag, else from its URL. Other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    classes = stored(connected_components(page_links(pages)))
    node = F.concat(F.lit("http:"), "node")
    judged = classes.withColumn("own", matching_rule(url_host(node), url_path(node), rules))
    blocked = judged.where("own.verdict = 'block'").select("component").distinct()
    aliases = classes.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    own = pages.select("id", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("address"))
    own = own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "address", "left")
    return own.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )
