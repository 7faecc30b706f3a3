"""Find personal data and secrets in texts: rules first, boosted trees for the rest.

Exact rules find e-mail addresses, IP addresses, payment cards and phone numbers.  High-recall generators
propose further, overlapping spans: values named as secrets, code-like strings, and groups of digits.  Gradient-boosted
trees score each by its format and the words before it, and a threshold calibrated on
candidates the trees have not seen selects what else to redact.

Everything runs inside one scan: a text is cut at its matches, running lengths give their positions, and
the trees are applied as a plain conditional expression.

Candidates in a published key format are always selected.  The trees learn from the corpus itself what other strings look
like them, on all candidates outside the rules' spans: those in a published format are positive, all others negative.
Candidates with equal features count as one row with a weight, so the training table stays far smaller than the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.sources.stage import stage

CUT = "\x01"
SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"

# The patterns hold no group that a long text could make Java's matcher nest: possessive loops do not recurse.
# A match begins where a run of its characters begins, or right behind the match before it.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a rule to match anywhere.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
GENERATORS = {
    "secret": r"(?i)(?<![a-z0-9])(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key)\x20?[=:]\x20?[^\s,;]{4,}+",
    "code": r"(?<![\w=+/-])(?=[A-Za-z_=+/-]*+[0-9])[\w=+/-]{10,}+",
    "number": r"(?:\G|(?<![0-9]))[0-9](?:[\x20./()-]{0,2}[0-9]){6,}+",
}
PUBLISHED_KEY = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk_live_\w{24,}|(?i:pass(word|wd)?|pwd|secret|token|api[_-]?key)\s?[=:]\s?\S*[0-9]\S*)$"
FEATURES = ("length", "digits", "upper", "lower", "other", "groups", "named", "labelled", "plus", "luhn")
LEAST_PRECISION = 0.98


def _running(lengths: Column) -> Column:
    """Sums of the numbers before each element, by blocks so that the work stays near-linear."""
    block = 256

    def run(numbers: Column, first: Column) -> Column:
        start = F.struct(first.cast("int").alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(numbers, start, lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["all"], F.array(a["sum"])).alias("all")), lambda a: a["all"])

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(block)), lambda i: F.slice(lengths, i, F.lit(block)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
    return F.flatten(F.zip_with(blocks, run(sums, F.lit(0)), run))


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """Non-overlapping matches of a pattern with their code-point range and the 24 characters before."""
    # A cut mark inside the text becomes another control character, so positions stay.
    marked = F.regexp_replace(F.replace(text, F.lit(CUT), F.lit("\x02")), pattern, f"{CUT}$0{CUT}")
    parts = F.split(marked, CUT, -1)
    starts = _running(F.transform(parts, lambda p: F.char_length(p)))
    placed = F.zip_with(parts, starts, lambda p, s: F.struct(F.lit(kind).alias("kind"), s.alias("start"), (s + F.char_length(p)).alias("end"), p.alias("value"), F.lit("").alias("before")))
    named = F.transform(placed, lambda p, i: F.struct(p["kind"], p["start"], p["end"], p["value"], F.when(i % 2 == 1, F.right(F.get(parts, i - 1), F.lit(24))).otherwise("").alias("before")))
    found = F.filter(named, lambda p, i: i % 2 == 1).cast(SPAN)
    none = F.array().cast(SPAN)
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(none) if kind in NEEDS else F.when(text.rlike("[0-9]") if kind != "secret" else text.rlike("[=:]"), found).otherwise(none)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a number pass the Luhn check (an even last digit sum)."""
    return F.call_function("luhn_check", digits_of(value))


def is_valid(span: Column) -> Column:
    """Whether a match of an exact rule passes the rule's own check."""
    value, size = span["value"], F.char_length(digits_of(span["value"]))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(span["kind"] == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(span["kind"] == "card", size.between(14, 19) & passes_luhn(F.when(size.between(14, 19), value).otherwise("1")))
        .when(span["kind"] == "phone", size.between(10, 15)).otherwise(True)
    )


def base_spans(text: Column) -> Column:
    """Valid matches of the exact rules, by start, then in the order of RULES."""
    return F.filter(F.concat(*[spans_of(text, kind, pattern) for kind, pattern in RULES.items()]), is_valid)


def candidates(text: Column) -> Column:
    return F.concat(*[spans_of(text, kind, pattern) for kind, pattern in GENERATORS.items()])


def _features(span: Column) -> dict[str, Column]:
    value, before = span["value"], span["before"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    size = F.char_length(value).cast("double")
    return dict(zip(FEATURES, (
        size, count("[0-9]") / size, count("[A-Z]") / size, count("[a-z]") / size, count("[^A-Za-z0-9]") / size, count("[0-9]+"),
        value.rlike("[=:]").cast("double"), before.rlike(r"(?i)(call|tel|phone|fax|card|key|token|secret|pass\w*|login|id)\W*$").cast("double"),
        before.rlike(r"\+$").cast("double"), passes_luhn(F.concat(F.lit("0"), value)).cast("double"),
    )))


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _tree(node, features: tuple[str, ...]):
    """A fitted tree as a function from a feature struct to its value."""
    if node.subtreeDepth() == 0:
        value = float(node.prediction())
        return lambda x: F.lit(value)
    at, cut = features[node.split().featureIndex()], float(node.split().threshold())
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return lambda x: F.when(x[at] <= cut, left(x)).otherwise(right(x))


def fit_selector(documents: DataFrame, precision: float = LEAST_PRECISION, id_column: str = "doc_id", text: str = "text"):
    """Fit the trees and their threshold on all candidates outside exact spans, a quarter of them held out for the
    threshold.  Returns a function from a candidate to whether it is selected.
    If the documents hold too few candidates of either sort, only published key formats are selected.
    """
    published = lambda span: span["value"].rlike(PUBLISHED_KEY)
    holds = reduce(Column.__or__, (F.col(text).rlike(pattern) for pattern in GENERATORS.values()))
    texts = documents.where(holds).select(F.col(id_column).alias("_id"), F.col(text).alias("_text"))
    both = texts.select("_id", base_spans(F.col("_text")).alias("base"), F.explode(candidates(F.col("_text"))).alias("span")).where(~_overlaps(F.col("base"), F.col("span")))
    each = both.select((F.pmod(F.xxhash64("_id", "span.start"), F.lit(4)) == 0).alias("held_out"), published(F.col("span")).cast("double").alias("label"), *[c.alias(n) for n, c in _features(F.col("span")).items()])
    rows = stage(each.groupBy(*each.columns).agg(F.count("*").cast("double").alias("weight")), "personal-data-candidates")
    sizes = {(r["held_out"], r["label"]): r["weight"] for r in rows.groupBy("held_out", "label").agg(F.sum("weight").alias("weight")).collect()}
    if min((sizes.get((held, label), 0) for held in (True, False) for label in (0.0, 1.0)), default=0) < 5:
        return published
    fitted = GBTClassifier(labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, seed=1).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("NOT held_out")))
    trees = [(float(w), _tree(t._call_java("rootNode"), FEATURES)) for w, t in zip(fitted.treeWeights, fitted.trees)]
    score = lambda x: reduce(Column.__add__, (w * tree(x) for w, tree in trees))
    every = rows.where("held_out").select("label", "weight", score(F.struct(*FEATURES)).alias("score")).groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    # A tree ensemble of this size has a bounded number of scores; take the lowest that keeps the precision.
    threshold, right, total = float("inf"), 0.0, 0
    for row in sorted(every.collect(), key=lambda r: -r["score"]):
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total:
            threshold = row["score"]
    return lambda span: published(span) | (score(F.struct(*[c.alias(n) for n, c in _features(span).items()])) >= threshold - 1e-9)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of every row's whole text: row (all columns of documents), base and added, arrays of
    (kind, start, end, value, before).  Added spans overlap no base span.  A null text has none.
    """
    selected = fit_selector(documents, id_column=id_column, text=text)
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select("row", base_spans(F.col("_text")).alias("base"), candidates(F.col("_text")).alias("proposed"))
    added = F.filter("proposed", lambda s: ~_overlaps(F.col("base"), s) & selected(s))
    return rows.select("row", "base", added.alias("added"))


def _ordered(spans: Column) -> Column:
    order = F.array(*map(F.lit, [*RULES, *GENERATORS]))
    placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(placed)


def redact(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with every span replaced by its kind in brackets; overlapping spans become one."""
    found = find_personal_data(documents, id_column, text)
    whole = F.col(f"row.{text}")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        fresh = F.concat(F.substr(whole, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))), F.when(s["start"] >= a["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["parts"], F.array(fresh)).alias("parts"))

    spans = _ordered(F.concat("base", "added"))
    clean = F.aggregate(spans, start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substr(whole, a["at"] + 1)))
    clean = F.when(F.size(spans) > 0, clean).otherwise(whole)
    return found.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in documents.columns])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(_ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of e-mail addresses, IP addresses, cards and phone numbers of every document, and all spans to redact."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, RULES), F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"), _written(F.concat("base", "added")).alias("spans"))
