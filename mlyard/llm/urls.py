"""URL rules, and block decisions carried over to aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import ascii_lower, connected, stored, table

#: (verdict, rule): a host with its subdomains, and the start of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Rule tables up to this many rows are broadcast.
BROADCAST_ROWS = 500_000

#: Query parameters that name a visit, not a page.
TRACKING = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid)="


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """The plain form shared by a page's usual aliases.

    The scheme, a leading ``www.`` or ``m.``, the fragment, tracking
    parameters, a closing slash and an ``.html`` ending are left out.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING))
    page = F.regexp_replace(path_of(url), r"(\.html?|/+)$", "")
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host_of(url) != "", F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), page, tail))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, x: F.when(x == "..", up(done)).when(x == ".", done).otherwise(F.concat(done, F.array(x))))
    return F.when(path.rlike(r"/\.{1,2}(/|$)"), F.array_join(taken, "/")).otherwise(path)


def resolved(link: Column, page: Column) -> Column:
    """The full address of a link on the page at url ``page``; null where there is none, as for ``mailto:``."""
    link = F.replace(F.trim(link), F.lit("&amp;"), F.lit("&"))
    scheme, site = F.regexp_extract(page, r"^[^:/?#]+:", 0), F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path_of(page), r"(?s)^.*/", 0), F.lit("")), F.lit("/")))
    full = F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.rlike("^[^:]+://"), link))
    full = full.when((site == "") | (link == "") | link.startswith("#"), None).when(link.startswith("//"), F.concat(scheme, link))
    full = full.when(link.startswith("/"), F.concat(site, link)).when(link.startswith("?"), F.concat(site, path_of(page), link))
    full = full.otherwise(F.concat(folder, link))
    tail = F.regexp_extract(full, r"(?s)^[^?#]*(.*)$", 1)
    return F.concat(F.regexp_extract(full, r"^[^:/?#]+://[^/?#]*", 0), without_dots(path_of(full)), tail)


def page_links(pages: DataFrame) -> DataFrame:
    """Pairs (a, b) of urls and plain forms that stand for one page.

    A page is linked with the address in its ``<link rel="canonical">`` and with
    the target of a refresh redirect, and each of these urls with its own plain form.
    """
    tag = lambda name, mark: F.regexp_extract("html", rf"(?is)<{name}\b(?=[^>]*{mark})[^>]*>", 0)
    link = F.regexp_extract(tag("link", r"\brel\s*=\s*.?canonical"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    jump = F.regexp_extract(tag("meta", r"\bhttp-equiv\s*=\s*.?refresh"), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    targets = F.explode(F.filter(F.array(F.nullif(link, F.lit("")), F.nullif(jump, F.lit(""))), lambda x: x.isNotNull()))
    targets = pages.select(F.col("url").alias("a"), targets.alias("b")).select("a", resolved(F.col("b"), F.col("a")).alias("b"))
    found = targets.where("b is not null").select("a", "b", canonical(F.col("b")).alias("plain"))
    # Both pairs of a target come from one row, so the pages are searched once.
    found = found.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("plain").alias("b")))))
    plain = pages.select(F.col("url").alias("a"), canonical(F.col("url")).alias("b"))
    return found.unionByName(plain).where("a is not null and b != '' and a != b").distinct()


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """A table (verdict, rule, rule_host, rule_path) from pairs of verdict and rule."""
    made = spark.createDataFrame(list(rules), "verdict string, rule string")
    slash = F.locate("/", F.col("rule"))
    return made.select("verdict", "rule", F.expr("left(rule, locate('/', rule) - 1)").alias("rule_host"), F.expr("substr(rule, locate('/', rule))").alias("rule_path")).where(slash > 0)


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, and the verdict and text of the longest fitting rule, to a table of distinct urls."""
    parted = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    if rules.count() <= BROADCAST_ROWS:
        rules = F.broadcast(rules)
    fits = parted.select("url", "path", F.explode(suffixes).alias("rule_host")).join(rules, "rule_host")
    fits = fits.where(F.col("path").startswith(F.col("rule_path")))
    longest = fits.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("r"))
    return parted.join(longest.select("url", "r.rule", F.col("r.verdict").alias("ruled")), "url", "left")


def judge(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """url, host, path, rule and verdict for each distinct url.

    The longest fitting rule decides. A url without a rule is blocked when an
    alias, reached over any number of links, is blocked by a rule, whether or not
    the alias is among ``urls``; an explicit
    allow holds for its own url whatever its aliases are. Null urls and
    others without ``://`` have an empty host and path and are allowed.
    """
    links = stored(links, "url-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("url")).where("url like '%://%'")
    every = urls.select("url", F.lit(True).alias("own")).unionByName(ends.select("url", F.lit(False).alias("own")))
    every = stored(every.groupBy("url").agg(F.max("own").alias("own")), "all-urls")
    ruled = stored(apply_rules(every, rules), "ruled-urls")
    groups = stored(connected(links), "url-groups")
    blocked = ruled.where("ruled = 'block'").join(groups, ruled.url == groups.node).select("component").distinct()
    spread = groups.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("shared"))
    verdict = F.coalesce("ruled", "shared", F.lit("allow"))
    return ruled.where("own").join(spread, "url", "left").select("url", "host", "path", "rule", verdict.alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    found = judge(pages, page_links(pages), rule_table(spark)).withColumnRenamed("url", "u")
    joined = pages.select("page_id", "url").join(found, F.col("url").eqNullSafe(F.col("u")), "left")
    return joined.select("page_id", "host", "path", "rule", "verdict")
