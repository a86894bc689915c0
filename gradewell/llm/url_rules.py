"""Allow and block decisions for URLs: stated rules first, mined association rules for the rest.

URLs that a stated rule fits are the labelled ones. FP-growth finds combinations of host and path parts that go
with a verdict; rules of enough support and confidence are kept and matched through an inverted index from their
rarest part.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import join_sized, written
from gradewell.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Host and path rules with their verdicts.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.7
#: Parent domains and path segments of a URL that rules are mined from. Every subset of them can be a rule.
DOMAINS = 3
SEGMENTS = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty for null or no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty for null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_parts(host: Column, path: Column) -> Column:
    """The parts that rules are mined from: the host, its last parent domains, and the first path segments by depth.

    Segments of digits only, which name single pages, are left out.
    """
    labels = F.split(host, r"\.")
    whole_and_last = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: (i == 1) | (i > F.size(labels) - DOMAINS))
    domains = F.transform(whole_and_last, lambda i: F.concat(
        F.lit("host "), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    segments = F.transform(F.split(path, "/"), lambda s, i: F.concat_ws(" ", F.lit("path"), i, s))
    named = F.filter(segments, lambda s: ~s.rlike(r"^path \d+ (\d+(\.\w+)?)?$"))
    return F.array_sort(F.array_distinct(F.concat(domains, F.slice(named, 1, SEGMENTS))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``(parts, verdict, confidence, support)`` from rows ``(parts, verdict)``, as a written table.

    Their number is bounded by the least support, not by the rows. A rule is dropped if a part of it alone
    gives the same verdict as surely. No rows give no rules.
    """
    baskets = labelled.select(F.concat("parts", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    rules = written(model.associationRules.where(verdict.startswith("verdict ")).select(
        F.array_sort("antecedent").alias("parts"), F.substring(verdict, 9, 99).alias("verdict"), "confidence",
        "support"), "mined-rules")
    simpler = rules.select(F.col("parts").alias("fewer"), F.col("verdict").alias("same"),
                           F.col("confidence").alias("surety"), F.col("parts")[0].alias("part"))
    covered = (F.col("verdict") == F.col("same")) & (F.size("fewer") < F.size("parts")) & (
        F.size(F.array_except("fewer", "parts")) == 0) & (F.col("surety") >= F.col("confidence"))
    needless = rules.withColumn("part", F.explode("parts")).join(simpler, "part").where(covered)
    return written(rules.join(needless.select("parts", "verdict").distinct(), ["parts", "verdict"], "left_anti"),
                   "rules")


def apply_rules(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """``(parts, mined)``: the verdict of the surest mined rule that fits each of the distinct ``sites(parts)``.

    The index lists every rule under the rarest of its parts, so a site meets only rules it may fit. Of equally
    sure rules the one of more support wins, then allow. Sites that no rule fits are left out.
    """
    each = sites.select("parts", F.explode("parts").alias("part"))
    counts = each.groupBy("part").agg(F.count("*").alias("n"))
    index = rules.select(F.col("parts").alias("needed"), "verdict", "confidence", "support", F.explode("parts").alias(
        "part")).join(counts, "part").groupBy("needed", "verdict", "confidence", "support").agg(
        F.min_by("part", F.struct("n", "part")).alias("part"))
    fitting = each.join(index, "part").where(F.size(F.array_except("needed", "parts")) == 0)
    return fitting.groupBy("parts").agg(F.max_by("verdict", F.struct(
        "confidence", "support", F.col("verdict") == ALLOW)).alias("mined"))


def judge_urls(pages: DataFrame, rules: dict[str, str], min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    ``rule`` is the stated rule that decides, else null; then a mined rule does, and without one the page is
    allowed. That also holds for null URLs and ones without ``://``. Other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules),
                             "parts": url_parts(F.col("host"), F.col("path"))})
    stated = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule"))
    urls = urls.withColumn("verdict", F.when(F.col("rule").isNotNull(), stated))
    mined = mine_rules(urls.where("rule is not null").select("parts", "verdict"), min_support, min_confidence)
    sites = written(urls.where("rule is null").select("parts").distinct(), "sites")
    decided = written(apply_rules(sites, mined), "site-verdicts")
    return join_sized(urls, decided, "parts", "left", 400).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark, root: str) -> DataFrame:
    """Every page with the verdict on its URL."""
    return judge_urls(read_table(spark, root, "pages"), SITE_RULES)
