"""Filter web pages by their urls: host and path rules, and a tree of path templates for the rest.

A rule decides every url that it fits.  The other urls are judged by templates.  Per host, the paths form a
tree of segments.  Its variable segments (numbers, and whatever few of the parent's pages share) become wildcards, and
branches whose shares of bad pages do not differ significantly become one.  A template is rejected when its
purity, the smoothed share of good pages among its labelled ones, is low.

Labels come from the pages' own content: words that tell bad documents apart are learned from labelled
documents, and a page that holds one of them counts as bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.llm.decontamination import LOWER, UPPER
from cytocohort.llm.ranking import top_rows
from cytocohort.sources.stage import stage

#: Segments told apart; a template ends with ** where paths go on.
DEPTH = 3
#: A segment stays in a template if so many pages, and this share of its parent's pages, have it.
LEAST_PAGES, LEAST_SHARE = 20, 0.02
#: Two shares that differ by more standard errors than this belong to different branches.
DIFFERENT = 1.96
#: Pages of average purity that are added to each template's own.
SMOOTHING = 5.0
#: Templates of lower purity are rejected.
LEAST_PURITY = 0.5
#: Labelled documents of each kind, good and bad, from which the telling words are learned.
LABELLED_SAMPLE = 20_000
TELLING_WORDS = 32
#: A telling word occurs in at least so many bad documents, and in hardly any other.
LEAST_DOCUMENTS, LEAST_TELLING = 10, 0.95
#: Copies of the smaller side when rows with few keys are joined.
SPREAD = 16


class Rule(NamedTuple):
    """Fits the host and its subdomains where the path starts with `path`."""

    host: str
    path: str
    allow: bool


#: More rules than this would make a plan too large.
MOST_RULES = 1000
RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)


def host_of(url: Column) -> Column:
    """Host (with port and user, if any) after the first ://, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path as written, without query and fragment; empty for a url without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct of rule and allow; null if none does."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules")
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    each = [F.when(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))) for r in longest_first]
    return F.coalesce(*each, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def _spread_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a table of distinct keys.  Rows of one key are dealt over several tasks."""
    copies = table.withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_spread", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")).join(copies, [*keys, "_spread"], "left").drop("_spread")


def _branches(paths: DataFrame, at: int) -> DataFrame:
    """Names of the literal segments number `at`: host, template, segment, branch.  Similar siblings share a branch."""
    totals = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    each = paths.where(F.size("segments") > at).groupBy("host", "template", F.get("segments", F.lit(at)).alias("segment")).agg(*totals)
    parents = each.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
    # No more segments than this can hold the least share, so no parent keeps many branches.
    largest = top_rows(each.where(F.col("pages") >= LEAST_PAGES), ["host", "template"], [F.desc("pages"), F.asc("segment")], round(1 / LEAST_SHARE), "place")
    literal = largest.join(parents, ["host", "template"]).where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    siblings = Window.partitionBy("host", "template")
    share = F.col("bad") / F.greatest("labelled", F.lit(1))
    ordered = siblings.orderBy("share", "segment")
    before = {c: F.lag(c).over(ordered) for c in ("labelled", "bad", "share")}
    both = before["labelled"] + F.col("labelled")
    pooled = (before["bad"] + F.col("bad")) / F.greatest(both, F.lit(1))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(before["labelled"], F.lit(1))))
    apart = (F.col("share") - before["share"]) > DIFFERENT * error
    literal = literal.withColumn("share", share).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    literal = literal.withColumn("group", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    names = F.array_sort(F.collect_list("segment").over(Window.partitionBy("host", "template", "group")))
    return literal.select("host", "template", "segment", F.array_join(names, "|").alias("branch"))


def shape_of(path: Column) -> Column:
    """The path with every run of digits as one wildcard, without a closing slash."""
    return F.regexp_replace(F.regexp_replace(path, "/+$", ""), "[0-9]+", "*")


def path_templates(pages: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Template of every path shape: host, shape, template, pages, labelled, bad (of the whole template), purity.

    pages has host, path and bad (true, false or, for an unlabelled page, null).
    """
    shapes = pages.groupBy("host", shape_of(F.col("path")).alias("shape")).agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    segments = F.expr("filter(split(shape, '/'), (x, i) -> i > 0)")
    shapes = stage(shapes.withColumn("segments", segments).withColumn("template", F.lit("")), "url-shapes")
    for at in range(depth):
        named = _spread_join(shapes.withColumn("segment", F.get("segments", F.lit(at))), _branches(shapes, at), ["host", "template", "segment"])
        here = F.when(F.size("segments") > at, F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))).otherwise(F.col("template"))
        shapes = stage(named.withColumn("template", here).drop("segment", "branch"), "url-templates")
    shapes = shapes.withColumn("template", F.when(F.size("segments") > depth, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
    totals = shapes.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")])
    overall = totals.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    usual = (overall["bad"] or 0) / max(overall["labelled"] or 0, 1)
    purity = 1 - (F.col("bad") + SMOOTHING * usual) / (F.col("labelled") + SMOOTHING)
    return _spread_join(shapes.select("host", "shape", "template"), totals.withColumn("purity", purity), ["host", "template"])


def telling_words(documents: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> list[str]:
    """Words that occur almost only in documents labelled toxic, most frequent first.

    They are learned from at most `sample` toxic and as many other labelled documents.
    """
    graded = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = reduce(DataFrame.unionByName, [graded.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in ("toxic = 1", "toxic <> 1")])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,30}"), F.lit(0)))
    each = documents.select("doc_id", "text").join(chosen, "doc_id").select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count("*").alias("n"))
    telling = each.where((F.col("bad") >= LEAST_DOCUMENTS) & (F.col("bad") >= LEAST_TELLING * F.col("n")))
    return [r["word"] for r in telling.orderBy(F.desc("bad"), "word").limit(TELLING_WORDS).collect()]


def holds_word(text: Column, words: Sequence[str]) -> Column:
    """Whether a text holds one of the words; null for a null text, or if there are no words to look for."""
    return text.rlike(rf"(?i)\b(?:{'|'.join(words)})\b") if words else F.lit(None).cast("boolean")


def judge_urls(pages: DataFrame, bad: Column, rules: Sequence[Rule] = RULES, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on every url: page id, host, path, rule (null if none fits), template (null if a rule fits), verdict.

    bad labels a page, null where it is unknown.  A null url, or one without ://, has an empty host and path; such pages
    form a template of their own.  Every row gives a row.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), bad.alias("bad"))
    rows = stage(rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "urls")
    templates = path_templates(rows.select("host", "path", "bad")).select("host", "shape", "template", (F.col("purity") >= LEAST_PURITY).alias("pure"))
    judged = _spread_join(rows.withColumn("shape", shape_of(F.col("path"))), templates, ["host", "shape"])
    allowed = F.coalesce("fit.allow", "pure")
    template = F.when(F.col("fit").isNull(), F.col("template"))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.when(allowed, "allow").otherwise("block").alias("verdict"), template.alias("template"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page by its url."""
    documents, labels, pages = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels", "pages"))
    return judge_urls(pages, holds_word(F.col("html"), telling_words(documents, labels)))
