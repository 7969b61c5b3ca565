"""Personal data in texts: email and network addresses, card and phone numbers.

Strict patterns find the certain spans; each is kept if it passes the check of its kind.
They miss what stands too close to other text: digits next to a card number, say, are
read as part of it and the number fails its check. They also miss free spellings, such as
phone numbers without a country code and addresses with ``(at)`` for the sign. So broad
patterns propose further spans, which may overlap each other and the certain ones.
Gradient-boosted trees judge them by format and context. They learn from all documents which
proposals are right: those that agree with certain spans or, in a free spelling that no strict
pattern can match, those of sound format whose surroundings do not speak against them. Since
format and context are a handful of yes-or-no features, proposals are counted per feature
pattern, and the trees are fitted to and applied to these few patterns. A pattern is
accepted from the score on at which, among documents the trees did not learn from, at least
``PRECISION`` of the proposals are right.

Everything is built from column functions and Spark's own trees and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.shared import bound, documents, hash_share, stored

KINDS = ("email", "ip", "card", "phone")
# Certain spans. Possessive and bounded forms find what the plain ones find, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Spellings of the signs in an address.
AT = r"\x20?(?:@|\(at\)|\[at\])\x20?"
DOT = r"\x20?(?:\(dot\)|\[dot\])\x20?"
# Proposals, several per kind.
BROAD = [
    ("email", r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+" + AT + r"[\w-]{1,63}+(?:(?:\.|" + DOT + r")[\w-]{1,63}+)++"),
    ("ip", r"(?<![0-9])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}"),
    ("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9])\+?(?:[0-9]{1,3}[\x20.-])?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}\)?[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
]
PRECISION = 0.95
CONTEXT = 24
SPAN = "array<struct<start:int,end:int,kind:int,value:string,before:string,after:string>>"
CUES = {
    "email": r"(?i)(mail|contact|write)\W*\w*\W*$", "ip": r"(?i)(\bip|address|host|server)\W*\w*\W*$",
    "card": r"(?i)(card|visa|account|pay)\W*\w*\W*$", "phone": r"(?i)(phone|call|tel|mobile|fax)\W*\w*\W*$",
}
# Words before a number that is no phone number.
OTHER_NUMBER = r"(?i)\b(order|invoice|item|isbn|part|serial|ref|reference|article|id|code)\W*(?:(?:no|nr|number)\W*)?$"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their code points, end exclusive, and the text around them."""
    number = KINDS.index(kind)

    def place(found: Column) -> Column:
        def all_(parts: Column) -> Column:
            def add(done: Column, i: Column) -> Column:
                value, before = F.get(found, i), F.get(parts, i)
                start = done["at"] + F.length(before)
                span = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), F.lit(number).alias("kind"),
                                value.alias("value"), F.substring(before, -CONTEXT, CONTEXT).alias("before"),
                                F.substring(F.get(parts, i + 1), 1, 2).alias("after"))
                return F.struct((start + F.length(value)).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
            first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, add, lambda done: done["spans"])
        return F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), all_)).otherwise(F.array().cast(SPAN))
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(span: Column) -> Column:
    """Whether a strict match passes the check of its kind."""
    value, number = span["value"], F.length(digits(span["value"]))
    parts = F.forall(F.split(value, r"\."), lambda p: F.coalesce(
        p.try_cast("decimal(38,0)") <= 255, F.regexp_replace(p, "^0+", "") == ""))
    return (F.when(span["kind"] == KINDS.index("email"), True).when(span["kind"] == KINDS.index("ip"), parts)
            .when(span["kind"] == KINDS.index("card"), number.between(12, 19) & F.call_function("luhn_check", digits(value)))
            .otherwise(number.between(9, 15)))


def free(span: Column) -> Column:
    """Whether a proposal is spelled in a way that no strict pattern can match."""
    value = span["value"]
    return (F.when(span["kind"] == KINDS.index("email"), value.rlike(r"[\x20(\[]"))
            .when(span["kind"] == KINDS.index("phone"), ~value.startswith("+")).otherwise(False))


def touches(span: Column) -> tuple[Column, Column]:
    """Whether letters, digits or an at sign stand right before and right after a span."""
    return span["before"].rlike(r"[\w@]$"), span["after"].rlike(r"^[\w@]")


def doubtful(span: Column) -> Column:
    """Whether format or surroundings speak against a free spelling.

    An address needs a domain that ends in letters. A phone number needs both brackets or
    none, and is neither part of a longer row of numbers nor announced as another number.
    """
    value, before, after = span["value"], span["before"], span["after"]
    row = (before.rlike(r"[0-9][.-]$") | after.rlike(r"^[.-][0-9]")
           | (value.rlike(r"^[0-9]+\x20") & before.rlike(r"[0-9]\x20$")) | (value.rlike(r"\x20[0-9]+$") & after.rlike(r"^\x20[0-9]")))
    return free(span) & F.when(span["kind"] == KINDS.index("email"), ~value.rlike(r"(?i)(?:\.|[)\]]\x20?)[a-z]{2,}$")).otherwise(
        row | (value.contains("(") != value.contains(")")) | before.rlike(OTHER_NUMBER))


def right(span: Column, certain: Column) -> Column:
    """Whether the trees learn a proposal as personal data."""
    before, after = touches(span)
    agrees = F.exists(certain, lambda c: (c["kind"] == span["kind"]) & (c["start"] == span["start"]) & (c["end"] == span["end"]))
    return F.when(free(span), ~(doubtful(span) | before | after)).otherwise(agrees)


def features(span: Column) -> list[Column]:
    """Yes-or-no features of a proposal's format and context; addresses count as spelled with plain signs."""
    value = F.when(span["kind"] == KINDS.index("email"), F.regexp_replace(
        F.regexp_replace(span["value"], "(?i)" + AT, "@"), "(?i)" + DOT, ".")).otherwise(span["value"])
    number = F.length(digits(value))
    cue = F.lit(False)
    for kind, pattern in CUES.items():
        cue = cue | ((span["kind"] == KINDS.index(kind)) & span["before"].rlike(pattern))
    return [
        *[span["kind"] == i for i in range(len(KINDS))], *touches(span), cue,
        doubtful(span), value.contains("("), value.rlike(r"[\x20-]"), value.rlike(r"@[\w-]+\."), number == 16,
        number.between(12, 19) & F.call_function("luhn_check", digits(value)), number.between(9, 15),
        F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))),
    ]


def pattern(span: Column) -> Column:
    """The features of a proposal as the bits of a number."""
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(features(span))), F.lit(0))


def accepted_patterns(proposals: DataFrame) -> list[int]:
    """Feature patterns to accept, from proposals counted by (learns, pattern, right).

    With fewer than two kinds of outcome to learn from, those with a majority of right ones.
    """
    bits = 15  # as many as features
    rows = proposals.groupBy("learns", "pattern", "right").agg(F.count("*").cast("double").alias("n"))
    rows = rows.withColumns({f"f{i}": F.shiftright("pattern", i).bitwiseAND(F.lit(1)) for i in range(bits)})
    rows = stored(VectorAssembler(inputCols=[f"f{i}" for i in range(bits)], outputCol="features").transform(rows).select(
        "learns", "pattern", F.col("right").cast("double").alias("label"), "n", "features").coalesce(1), "patterns")
    learning = rows.where("learns")
    if learning.select("label").distinct().count() < 2:
        return [r[0] for r in rows.groupBy("pattern").agg((F.sum(F.col("n") * (2 * F.col("label") - 1))).alias("more"))
                .where("more > 0").orderBy("pattern").collect()]
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=1, weightCol="n").fit(learning)
    scored = trees.transform(rows).select("pattern", "learns", "label", "n", vector_to_array("probability")[1].alias("score"))
    # At most two to the number of features: lowest score from which on the proposals left out of learning are certain enough.
    table = scored.groupBy("pattern").agg(F.first("score").alias("score"), F.sum(F.when(~F.col("learns"), F.col("n"))).alias("n"),
                                          F.sum(F.when(~F.col("learns"), F.col("n") * F.col("label"))).alias("hits"))
    ranked = sorted(table.collect(), key=lambda r: (-r["score"], r["pattern"]))
    accepted, total, hits = 0, 0.0, 0.0
    for i, row in enumerate(ranked):
        total, hits = total + (row["n"] or 0), hits + (row["hits"] or 0)
        last_of_score = i + 1 == len(ranked) or ranked[i + 1]["score"] < row["score"]
        if last_of_score and row["score"] > 0.5 and hits >= PRECISION * total:
            accepted = i + 1
    return sorted(r["pattern"] for r in ranked[:accepted])


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def find_spans(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with its ``certain`` spans and all its ``spans``, in order.

    ``doc`` holds the columns named by ``keep``, or all. A span is (start, end, kind, ...).
    ``spans`` has the certain ones and the accepted proposals that overlap none of them; of
    proposals that overlap each other the first stays. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast(SPAN)
    has_digit, has_at = text.rlike("[0-9]"), text.rlike(r"(?i)@|\(at\)|\[at\]")
    when = lambda kind: has_at if kind == "email" else has_digit
    strict = F.concat(*[F.when(when(k), matches(text, p, k)).otherwise(nothing) for k, p in STRICT.items()])
    broad = F.concat(*[F.when(when(k), matches(text, p, k)).otherwise(nothing) for k, p in BROAD])
    by_place = lambda spans: F.array_sort(spans, lambda a, b: F.when(
        F.struct(a["start"], a["kind"], a["end"]) < F.struct(b["start"], b["kind"], b["end"]), -1).when(
        F.struct(a["start"], a["kind"], a["end"]) > F.struct(b["start"], b["kind"], b["end"]), 1).otherwise(0))
    # Each row is written beside its proposals, so that no join has to bring them together again.
    found = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"),
                               (hash_share(F.col("doc_id"), 4) != 0).alias("learns"),
                               by_place(F.filter(strict, valid)).alias("certain"), by_place(broad).alias("proposed")),
                   "proposals")
    proposals = found.select("learns", "certain", F.explode("proposed").alias("p"))
    accepted = accepted_patterns(proposals.select("learns", pattern(F.col("p")).alias("pattern"),
                                                  right(F.col("p"), F.col("certain")).alias("right")))
    allowed = F.array(*map(F.lit, accepted)).cast("array<int>")
    free = F.filter("proposed", lambda p: F.array_contains(allowed, pattern(p)) & ~F.exists(
        "certain", lambda c: _overlaps(c, p)))
    added = F.aggregate(free, nothing, lambda kept, p: F.when(F.exists(kept, lambda k: _overlaps(k, p)), kept).otherwise(
        F.concat(kept, F.array(p))))
    return found.select("doc", "certain", by_place(F.concat("certain", added)).alias("spans"))


def listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, such as ``[email]``."""
    kinds = F.array(*map(F.lit, KINDS))

    def cut(done: Column, span: Column) -> Column:
        plain = F.substring("doc.text", done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(
            done["parts"], F.array(plain, F.concat(F.lit("["), F.get(kinds, span["kind"]), F.lit("]")))).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("doc.text", done["at"] + 1, F.length("doc.text")))
    text = F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(F.aggregate("spans", first, cut, rest))
    return find_spans(docs).select([text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the certain spans and all spans."""
    found = find_spans(documents(spark, sf_dir), keep=["doc_id"])
    count = lambda i: F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc.doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
