"""URL filters with redirect equivalence: a block reaches every alias of a blocked address.

Redirects and canonical links say that two addresses are the same resource. Their connected components
are the aliases; a block rule that hits one address of a component blocks all of it, except addresses
that an allow rule names explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.text_bytes import corpus_table

# (host, start of the path, verdict) applied to the pages of a corpus folder.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = r"(?i)<(?:link|meta)\b[^>]*>"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))


def host_of(url: Column) -> Column:
    """From after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The URL without scheme and fragment, the host in lower case: one resource, one address."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)?", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(host_of(url), path_of(url), query))


def rule_matches(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of each address that a rule fits.

    A rule fits its host and all subdomains if the path starts with the rule's. The longest rule wins;
    of rules equally long allow, then the smaller one. Rules are looked up by equality: for each
    parent domain, path starts of just the lengths its rules have.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("verdict")).distinct()
    lengths = rules.select("rule_host", F.length("rule_path").alias("length")).distinct()
    parents = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))),
                          lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    starts = (addresses.select("host", "path").distinct().withColumn("rule_host", F.explode(parents))
              .join(lengths, "rule_host").filter(F.length("path") >= F.col("length"))
              .withColumn("rule_path", F.substr("path", F.lit(1), F.col("length"))))
    rule = F.concat("rule_host", "rule_path")
    best = F.struct(-F.length(rule), F.col("verdict"), rule.alias("rule"))
    return (starts.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.min(best).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def page_aliases(pages: DataFrame) -> DataFrame:
    """(url, alias) for every canonical link and every redirect that the markup of a page declares."""
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_TAG), F.lit(0))).alias("tag"))
    value = lambda name: F.coalesce(*[F.nullif(F.regexp_extract("tag", rf"(?i)\b{name}\s*=\s*{form}", 1), F.lit(""))
                                      for form in (r'"([^"]*)"', r"'([^']*)'", r"([^\s>\"']+)")])
    canonical = F.when(F.lower(value("rel")) == "canonical", value("href"))
    refresh = F.when(F.lower(value("http-equiv")) == "refresh",
                     F.regexp_extract(value("content"), r"(?i)url\s*=\s*['\"]?([^'\"\s]+)", 1))
    target = F.replace(F.trim(F.coalesce(canonical, refresh)), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", r"^[^:/?#]*://", 0)
    site = F.concat(scheme, host_of(F.col("url")))
    folder = F.regexp_extract(path_of(F.col("url")), r"^.*/", 0)
    alias = (F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
             .when(F.startswith("target", F.lit("//")), F.concat(F.regexp_extract(scheme, "^[^/]*", 0), "target"))
             .when(F.startswith("target", F.lit("/")), F.concat(site, "target"))
             .otherwise(F.concat(site, F.when(folder == "", F.lit("/")).otherwise(folder), "target")))
    return tags.withColumn("target", target).filter("target <> ''").select("url", alias.alias("alias"))


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    A page that a rule fits (see `rule_matches`) gets the rule's verdict. Another page is blocked if a
    rule blocks any of its aliases, the addresses connected to its own by (url, alias) rows, whether
    crawled or not; else it is allowed. A null URL, or one without `://`, has an empty host and path
    and no aliases. Repeated pages are judged each; other columns are ignored.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          address_of(F.col("url")).alias("address"))
    edges = aliases.select(address_of(F.col("url")).alias("a"), address_of(F.col("alias")).alias("b"))
    nodes = connected_components(edges.filter("a <> b"))
    places = nodes.withColumn("host", F.regexp_extract("node", r"^[^/?]*", 0)).withColumn(
        "path", F.regexp_extract("node", r"^[^/?]*([^?]*)", 1))
    matches = rule_matches(judged.select("host", "path").union(places.select("host", "path")), rules)
    blocked = (places.join(matches.filter("verdict = 'block'"), ["host", "path"]).select("component").distinct())
    by_alias = nodes.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("by_alias"))
    return (judged.join(matches, ["host", "path"], "left").join(by_alias, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict")))


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Judges every page of a corpus folder by RULES and by the aliases that the pages declare."""
    pages = corpus_table(spark, root, "pages")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, page_aliases(pages))
