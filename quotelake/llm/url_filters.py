"""Allow and block rules for urls, carried over to aliases.

Pages name their canonical address and redirect to others. Such links make
addresses equivalent; the equivalence classes are connected components over
all links. A url that no rule fits takes the decision of its class, which also
counts addresses that are only linked to and are no pages themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import let, lower_ascii
from quotelake.llm.graph import components, stored
from quotelake.sources.tables import read_table

#: Host, beginning of the path, and whether such urls are allowed.
RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
]


def host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """A number for what a url points to: scheme, fragment and a final slash make no difference; else null."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.xxhash64(host(url), F.regexp_replace(path(url), "/$", ""), query))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    def step(taken: Column, part: Column) -> Column:
        return (F.when(part == ".", taken).when(part == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1))))
                .otherwise(F.concat(taken, F.array(part))))

    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(
        F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step), "/")).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The full url that ``target`` means on the page ``url``."""
    place = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.regexp_extract(path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    full = (F.when(place == "", path(url)).when(place.startswith("/"), _without_dots(place))
            .otherwise(_without_dots(F.concat(folder, place))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(host(url) != "", F.concat(F.lit("http://"), host(url), full, rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url, to_url``: pages and what their canonical links and refreshing redirects name."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    linking = F.filter(tags, lambda t: t.rlike(r"(?i)rel\s*=\s*[\"']?canonical\b|http-equiv\s*=\s*[\"']?refresh\b"))
    target = F.regexp_extract("tag", r"(?is)(?:href\s*=\s*[\"']?|url\s*=\s*[\"']?)([^\"'>\s]+)", 1)
    return (pages.select("url", F.explode(linking).alias("tag")).select("url", target.alias("target"))
            .where("target != ''").select(F.col("url").alias("from_url"),
                                          resolved(F.col("target"), F.col("url")).alias("to_url")))


def _fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each ``host, path``; of equal ones the allowing."""
    labels = F.split("host", r"\.")
    parents = let(labels, lambda x: F.transform(x, lambda _, i: F.array_join(F.slice(x, i + 1, F.size(x)), ".")))
    return (places.select("host", "path", F.explode(parents).alias("parent"))
            .join(rules.toDF("parent", "start", "allowed"), "parent").where(F.col("path").startswith(F.col("start")))
            .withColumn("rule", F.concat("parent", "start"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "allowed", "rule")).alias("best"))
            .select("host", "path", "best.rule", "best.allowed"))


def url_verdicts(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judges every row of ``pages`` (``page_id, url, html``; other columns are ignored).

    ``rules`` has a host, the beginning of a path and whether to allow, in this
    order. A rule fits its host and all subdomains; the longest wins.
    ``redirects`` may add known redirects, as ``from_url, to_url``. Returns
    ``page_id, host, path, rule, verdict``. Without a rule, a url is allowed if
    a rule allows an alias, else blocked if one blocks an alias, else allowed.
    Host and path of a null url, or one without ``://``, are empty; it has no
    aliases. Repeated pages are judged alike.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    links = stored(links.where(address(F.col("from_url")) != address(F.col("to_url"))), "links")

    def places(url: Column) -> list[Column]:
        return [host(url).alias("host"), path(url).alias("path"), address(url).alias("node")]

    parsed = stored(pages.select("page_id", *places(F.col("url"))), "pages")
    linked = links.select(F.explode(F.array("from_url", "to_url")).alias("url")).select(*places(F.col("url")))
    known = parsed.select("host", "path", "node").union(linked).distinct()
    fitting = stored(_fitting_rules(known.select("host", "path").distinct(), rules), "fitting")
    ruled = parsed.join(fitting, ["host", "path"], "left")
    classes = stored(components(links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b"))),
                     "classes")
    decided = (known.join(fitting, ["host", "path"]).join(classes, "node").groupBy("component")
               .agg(F.max("allowed").alias("class_allowed")))
    aliases = classes.join(decided, "component").select("node", "class_allowed")
    allowed = F.coalesce("allowed", "class_allowed", F.lit(True))
    return ruled.join(aliases, "node", "left").select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the stored pages under ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, start string, allowed boolean")
    return url_verdicts(read_table(spark, data_dir, "pages"), rules)
