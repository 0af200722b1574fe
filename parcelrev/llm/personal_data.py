"""Personal data in texts: generous candidates, chosen by rules and boosted trees.

For each kind a pattern proposes spans without asking whether they are valid, so
candidates of different kinds may overlap. Those that pass the kind's rule (a checksum,
a range, a number of digits) are always reported. They also teach gradient-boosted
trees, from a candidate's format and the text around it but not from the rule, what
personal data looks like. Candidates that fail their rule, such as a card number with a
mistyped digit, are added where the trees score them above a threshold, set on held-back
candidates so that a given share of what lies above it passes its rule.

Phone numbers in national formats and addresses written to hide from programs have no
rule. They teach the trees nothing and are added where the trees score them high enough.

Everything is built from Spark's own functions and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrev.llm.storage import stored

# Possessive repeats and the conditions on where a match may start keep the search linear
# in the length of a text; they find the same spans as the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# Other ways to write a kind. None can take in the start of a match of the plain pattern.
VARIANTS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:"
             r"\x20?[\[({]\x20?(?i:at)\x20?[\])}]\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[\[({]\x20?(?i:dot)\x20?[\])}]\x20?|\x20(?i:dot)\x20)[A-Za-z0-9-]++)*+"
             r"|\x20(?i:at)\x20[A-Za-z0-9-]++(?:\x20(?i:dot)\x20[A-Za-z0-9-]++)++)(?![A-Za-z0-9._%+-]*+@)",
    "phone": r"(?<![0-9A-Za-z+])(?<![0-9][\x20.-])(?![0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9]))"
             r"(?:\([0-9]{2,5}\)[\x20./-]{0,2}[0-9]{2,8}(?:[\x20./-][0-9]{2,8}){0,4}"
             r"|[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4}"
             r"|0[0-9]{1,4}[\x20/-][0-9]{2,8}(?:[\x20/-][0-9]{2,8}){0,4})(?![0-9A-Za-z])(?![\x20.-][0-9])",
}
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
HINTS = r"(?i)(?:card|visa|phone|call|tel|mobile|mail|contact|address|host|server|ip)\W*$"
MARK = "\u0001"
CONTEXT = 24


def _found(text: Column, kind: str) -> Column:
    """Every match of a kind: its number, the characters since the last match, value and context."""
    pattern = "|".join(p[kind] for p in (PATTERNS, VARIANTS) if kind in p)
    parts = F.split(F.regexp_replace(F.translate(text, MARK, "\u0002"), pattern, f"{MARK}$0{MARK}"), MARK, -1)

    def match(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
            F.lit(kind).alias("kind"), i.alias("at"), F.length(F.get(parts, i - 1)).alias("gap"),
            F.get(parts, i).alias("value"), F.right(F.get(parts, i - 1), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(parts, i + 1), F.lit(1)).alias("after")))

    # The single element makes the parts a value, computed once for all matches.
    return F.flatten(F.transform(F.filter(F.array(parts), lambda p: F.size(p) > 2), match))


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(row, key, kind, start, end, plain, valid, ...features)``; a text without candidates gives one row of nulls."""
    found = F.concat(*(_found(F.coalesce(F.col(text), F.lit("")), kind) for kind in KINDS))
    rows = (docs.select(F.col(key).alias("key"), found.alias("found")).withColumn("row", F.monotonically_increasing_id())
            .select("row", "key", F.explode_outer("found").alias("c")).select("row", "key", "c.*")
            .repartition("row"))
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    value, length = F.col("value"), F.length("value")
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    plain = (F.when(F.col("kind") == "email", value.contains("@")).when(F.col("kind") == "phone", value.startswith("+"))
             .otherwise(True))
    valid = (F.when(~plain, False)
             .when(F.col("kind") == "email", True)
             .when(F.col("kind") == "ip", value.rlike(BYTE_PARTS))
             .when(F.col("kind") == "card", digits.between(16, 19)
                   & F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")))
             .when(F.col("kind") == "phone", digits.between(8, 15)))
    end = F.sum(F.col("gap") + length).over(so_far)
    features = {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "length": length, "digits": digits,
        "groups": F.size(F.split(value, "[^0-9A-Za-z]+")),
        "dashes": length - F.length(F.translate(value, "-", "")),
        "after_letter": F.col("before").rlike(r"\p{L}$"), "after_mark": F.col("before").rlike(r"[^\p{L}\s]$"),
        "before_letter": F.col("after").rlike(r"\p{L}"), "before_mark": F.col("after").rlike(r"[^\p{L}\s]"),
        "hinted": F.col("before").rlike(HINTS),
    }
    return rows.select("row", "key", "kind", (end - length).alias("start"), end.alias("end"), plain.alias("plain"),
                       F.coalesce(valid, F.lit(False)).alias("valid"),
                       *(F.coalesce(f.cast("double"), F.lit(0.0)).alias(f"f_{n}") for n, f in features.items()))


def _scored(found: DataFrame, precision: float) -> DataFrame:
    """``found`` with ``chosen``: valid candidates, and those that the trees are sure of."""
    names = [c for c in found.columns if c.startswith("f_")]
    held = F.pmod(F.xxhash64("row", "kind", "start"), F.lit(3)) == 0
    # Candidates that look alike are one row with their number as its weight, so the trees learn from all.
    alike = (found.where(F.col("kind").isNotNull() & F.col("plain"))
             .groupBy(*names, F.col("valid").cast("double").alias("label"), held.alias("held"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    alike = stored(alike, "labelled-candidates")
    labels = {r["label"]: r["n"] for r in alike.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if min(labels.get(1.0, 0), labels.get(0.0, 0)) < 20:
        return found.withColumn("chosen", F.col("valid"))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    alike = assembler.transform(alike)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(alike.where("not held"))
    sure = vector_to_array(F.col("probability"))[1]
    bins = (model.transform(alike.where("held")).groupBy(F.floor(sure * 100).alias("bin"))
            .agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right"))
            .orderBy(F.desc("bin")).collect())
    threshold, n, right = 2.0, 0, 0.0
    for b in bins:  # at most 101
        n, right = n + b["n"], right + b["right"]
        if right >= precision * n:
            threshold = b["bin"] / 100
    return (model.transform(assembler.transform(found))
            .withColumn("chosen", F.col("valid") | (F.col("kind").isNotNull() & (sure >= threshold))))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", precision: float = 0.98) -> DataFrame:
    """Each row's ``key`` and ``spans``: ``array<struct<kind, start, end, valid>>`` in code points.

    Spans are sorted by kind, in the order of ``KINDS``, then by start. Every row of ``docs``
    gives one row, repeated rows and null keys included; null and empty texts have no spans.
    The trees learn from two thirds of all candidates that have a rule, and the threshold is
    set on the others; without enough that pass and that fail their rules, only those that
    pass are reported.
    """
    found = _scored(stored(candidates(docs, key, text), "candidates"), precision)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("chosen"), F.struct(order.alias("order"), "start", "end", "kind", "valid"))
    spans = F.array_sort(F.collect_list(span))  # bounded by the length of one text
    return (found.groupBy("row", "key").agg(spans.alias("spans"))
            .select(F.col("key").alias(key), F.transform("spans", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["valid"].alias("valid")))
                .alias("spans")))
