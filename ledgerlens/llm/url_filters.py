"""URL filter rules that also hold for a page's aliases.

Redirects, canonical links and spellings of one address tie URLs together.
Connected components over these ties carry a block from one address to all its
aliases, unless one of them is allowed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.session import checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rules (host and path) up to which the counted rule table is broadcast.
BROADCAST_RULES = 200_000


def _rest(url: str) -> Column:
    found = F.instr(F.col(url), "://")
    return F.when(found > 0, F.substring(F.col(url), found + 3, F.length(url))).otherwise("")


def host(url: str) -> Column:
    """Lower-cased host with any port; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path(url: str) -> Column:
    """Path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: str) -> Column:
    """One spelling for an address: no fragment, tracking parameters, closing slash or plain http."""
    bare = F.regexp_replace(F.concat(F.lit("https://"), host(url), F.regexp_extract(_rest(url), r"^[^/?#]*([^#]*)", 1)), r"([?&])(?:utm_[a-z]+|ref)=[^&]*", "$1")
    return F.regexp_replace(F.regexp_replace(bare, r"[?&]+$", ""), r"/$", "")


def _attribute(tag: Column, name: str) -> Column:
    """Value of a tag's attribute, quoted or not; empty without it."""
    value = lambda inner, end: F.regexp_extract(tag, rf"(?is)\s{name}\s*=\s*{end}({inner}){end}", 1)
    found = [value('[^"]*', '"'), value("[^']*", "'"), value(r"""[^\s"'>]+""", "")]
    return F.trim(F.replace(F.coalesce(*[F.nullif(x, F.lit("")) for x in found], F.lit("")), F.lit("&amp;"), F.lit("&")))


def absolute(target: Column, base: Column) -> Column:
    """``target`` as a browser reads it on the page ``base``; null if it is empty or no web address."""
    site = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0)
    place = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.when(place == "", "/").otherwise(F.regexp_replace(place, "[^/]*$", ""))
    way = F.regexp_extract(target, "^[^?#]*", 0)
    rest = F.substr(target, F.length(way) + 1)
    steps = F.split(F.when(way.startswith("/"), way).otherwise(F.concat(folder, way)), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    walk = lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), walk)
    closing = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return (
        F.when(target.rlike("(?i)^https?://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, "^[^:/?#]+:", 0), target))
        .when((target == "") | target.startswith("#") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(way == "", F.concat(site, place, rest))
        .otherwise(F.concat(site, F.array_join(walked, "/"), closing, rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that tie a page's URL to its other addresses.

    These are its plain address, the canonical links it declares and the targets of its
    immediate redirects, with their plain addresses. Attributes may stand in any order
    and case, and targets may be relative to the page.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    canonical = lambda tag: F.lower(_attribute(tag, "rel")).rlike(r"(^|\s)canonical(\s|$)")
    refresh = lambda tag: F.lower(_attribute(tag, "http-equiv")) == "refresh"
    goal = lambda tag: F.regexp_extract(_attribute(tag, "content"), r"""(?i)^[\d.\s]*[;,]?\s*url\s*=\s*["']?([^"']*)""", 1)
    target = lambda tag: F.when(canonical(tag), _attribute(tag, "href")).when(refresh(tag), goal(tag))
    linked = F.when(F.col("html").rlike("(?i)canonical|refresh"), F.transform(tags, lambda tag: absolute(F.trim(target(tag)), F.col("url"))))
    known = pages.where(F.instr("url", "://") > 0)
    targets = known.select("url", F.explode(linked).alias("b")).where("b is not null")
    edges = known.select(F.col("url").alias("a"), plain_address("url").alias("b"))
    edges = edges.union(targets).union(targets.select("b", plain_address("b")))
    return edges.where("b like '%://%' and a <> b")


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of the distinct ``url``; URLs without one are left out."""
    n_rules, most = rules.agg(F.count("*"), F.max(F.size(F.split("host", r"\.")))).first()
    labels = F.slice(F.reverse(F.split(F.col("host"), r"\.")), 1, most or 1)  # no rule has more of them
    parts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.reverse(F.slice(labels, 1, k)), "."))
    spread = urls.select("url", host("url").alias("host"), path("url").alias("path"))
    spread = spread.select("url", F.col("path").alias("at"), F.explode(parts).alias("host"))
    few = n_rules <= BROADCAST_RULES
    fits = spread.join(F.broadcast(rules) if few else rules, "host").where(F.col("at").startswith(F.col("path")))
    name = F.concat("host", "path")
    best = F.max(F.struct(F.length(name).alias("n"), F.length("host").alias("h"), (F.col("verdict") == "allow").alias("ok"), name.alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains where the path starts with the rule's
    path; the longest wins. A URL without a fitting rule follows its aliases over
    ``links`` (``a``, ``b``): ``allow`` if any of them is allowed by a rule, else
    ``block`` if any is blocked, else ``allow``. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict``, one row per input row. A
    null URL or one without ``://`` has an empty host and path and is allowed.
    """
    groups = connected_components(links, "a", "b")
    nodes = groups.select("node", "component").union(groups.select("component", "component")).distinct()
    urls = pages.select("url").where("url is not null").union(nodes.select("node")).distinct()
    ruled = checkpoint(_ruled(urls, rules))
    decided = (
        nodes.join(ruled, nodes.node == ruled.url)
        .groupBy("component")
        .agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"))
    )
    aliases = nodes.join(decided, "component").select(F.col("node").alias("url"), "allowed")
    by_alias = F.when(F.col("allowed") == F.lit(False), "block").otherwise("allow")
    return (
        pages.select("page_id", "url")
        .join(ruled, "url", "left")
        .join(aliases, "url", "left")
        .select("page_id", host("url").alias("host"), path("url").alias("path"), "rule", F.coalesce("verdict", by_alias).alias("verdict"))
    )
