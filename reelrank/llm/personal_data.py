"""Personal data in texts: strict formats, and look-alikes that boosted trees select.

Strict formats (``find_strict``) are always reported. Beside them, high-recall generators propose every
stretch that could be a contact, an account number, an address or a secret such as an access token; proposals may
overlap. Gradient-boosted trees score each by its format and context. They learn from the corpus itself: a proposal is a
positive example if it holds a strict match, or if the text gives it a name such as ``password =``. Codes without such a
name teach nothing, as they may be secrets too; long words without digits are the counterexamples. What makes a match
strict (a check digit, a leading plus) and the name are no features, so look-alikes without them can score as high. A
threshold calibrated on held-out proposals selects among them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.running import with_total_before
from reelrank.session import run_dir, ship_with_tasks, table_path
from reelrank.sources.store import write_and_read

ship_with_tasks(__name__)

#: Kinds with a strict format, in order of report, and the look-alike kinds that may be added.
STRICT = ("email", "ip", "card", "phone")
ADDED = ("handle", "network", "account", "contact", "secret")
#: A run of characters is consumed whole, with or without the rest of the format, so scanning stays linear.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
    "ip": r"[0-9]++((?:\.[0-9]+){3})?",
    "card": r"([0-9](?:[\x20-]?[0-9])+)",
    "phone": r"(\+[0-9][\x20().0-9-]+[0-9])",
}
PROPOSALS = {
    "handle": r"[^\s@]{0,64}@[^\s@]{1,64}",
    "network": r"[0-9]{1,3}(?:[.:][0-9]{1,3}){2,7}",
    "account": r"[0-9](?:[ -]?[0-9]){9,22}",
    "contact": r"[(+]?[0-9][0-9 ().-]{6,20}[0-9]",
    "secret": r"(?<![\w+/=-])(?=[0-9_+/=-]*[A-Za-z])[A-Za-z0-9_+/=-]{16,512}(?![\w+/=-])",
}
#: What names a secret right before it.
NAME = re.compile(r"""(token|secret|passw(or)?d|api.?key|access.?key|credentials?)["']?\s*[:=]\s*["']?$""", re.IGNORECASE)
FEATURES = ("length", "digits", "letters", "dots", "blanks", "dashes", "brackets", "groups", "longest_group",
            "distinct", "letter_before", "letter_after", "symbol_before", "symbol_after", "words_before")
SPAN = "struct<kind: int, start: bigint, end: bigint>"
PROPOSAL = "struct<kind: int, start: bigint, end: bigint, strict: boolean, named: boolean, x: array<double>>"
#: Least share of positives among the held-out proposals that the threshold lets through.
PRECISION = 0.95


def passes_checksum(digits: str) -> bool:
    """Luhn check: every second digit from the right counts double, with its digits added."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def find_strict(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of strict matches by kind, leftmost first; ends are exclusive."""
    out = []
    for k, kind in enumerate(STRICT):
        if {"email": "@", "phone": "+"}.get(kind, "") not in text:
            continue
        for m in re.finditer(FORMATS[kind], text):
            if not m.group(1):
                continue
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m.group().split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and passes_checksum(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((k, m.start(), m.end()))
    return out


def describe(text: str, start: int, end: int) -> list[float]:
    """The numbers in ``FEATURES`` for one proposed stretch."""
    body, before, after = text[start:end].lstrip("+"), text[max(start - 24, 0):start], text[end:end + 2]
    groups = re.findall("[0-9]+", body)
    near = [before[-1:] or " ", after[:1] or " "]
    return [float(v) for v in (
        len(body), sum(map(len, groups)), sum(c.isalpha() for c in body), body.count("."), body.count(" "), body.count("-"),
        body.count("("), len(groups), max(map(len, groups), default=0), len(set(body)), near[0].isalpha(), near[1].isalpha(),
        not (near[0].isalnum() or near[0].isspace()), not (near[1].isalnum() or near[1].isspace()), before.count(" "))]


def scan(texts: pa.Array) -> pa.Array:
    """Strict matches of each text, and the proposals with their features."""
    digit, out = re.compile("[0-9@]"), []
    for text in texts:
        text = text.as_py() or ""
        strict = find_strict(text) if digit.search(text) else []
        proposals = [] if not digit.search(text) else [
            {"kind": k, "start": m.start(), "end": m.end(), "x": describe(text, m.start(), m.end()),
             "strict": any(m.start() < b and a < m.end() for _, a, b in strict),
             "named": kind == "secret" and bool(NAME.search(text, max(m.start() - 32, 0), m.start()))}
            for k, kind in enumerate(ADDED) for m in re.finditer(PROPOSALS[kind], text)]
        out.append({"strict": [{"kind": k, "start": a, "end": b} for k, a, b in strict], "proposals": proposals})
    span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    return pa.array(out, pa.struct([("strict", pa.list_(pa.struct(span))), ("proposals", pa.list_(pa.struct(
        [*span, ("strict", pa.bool_()), ("named", pa.bool_()), ("x", pa.list_(pa.float64()))])))]))


def precise_threshold(scored: DataFrame, precision: float) -> float | None:
    """The lowest ``p`` at which at least ``precision`` of the rows ``label, p`` from there up are positive, if there is one."""
    unit = 1_000_000
    surplus = (F.sum("label") * unit).cast("long") - F.count(F.lit(1)) * round(precision * unit)
    scores = with_total_before(scored.groupBy("p").agg(surplus.alias("surplus")), "surplus", [F.desc("p")])
    return scores.where(F.col("before") + F.col("surplus") >= 0).agg(F.min("p")).first()[0]


def select_proposals(proposals: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The proposals outside strict matches that the trees select.

    Four fifths of all labelled proposals are fitted. The threshold is the lowest score at which at least ``precision`` of
    the other fifth above it are positive. Without positive or negative examples, or if no score is that precise, none
    is selected.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rows = proposals.withColumn("features", array_to_vector(F.concat(F.array(F.col("kind").cast("double")), "x")))
    code = (F.col("kind") == ADDED.index("secret")) & (F.col("x")[FEATURES.index("digits")] > 0)
    label = F.when(F.col("strict") | F.col("named"), 1.0).when(~code, 0.0)
    known = rows.withColumn("label", label).dropna(subset="label")
    fifth = F.pmod(F.xxhash64("x", "start", "row"), F.lit(5)) == 0
    if known.where(~fifth).select("label").distinct().count() < 2:
        return rows.where("false").drop("features").withColumn("p", F.lit(0.0))
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(known.where(~fifth).select("label", "features"))
    score = vector_to_array("probability")[1]
    threshold = precise_threshold(model.transform(known.where(fifth)).select("label", score.alias("p")), precision)
    if threshold is None:
        return rows.where("false").drop("features").withColumn("p", F.lit(0.0))
    return model.transform(rows.where("not strict")).where(score >= max(threshold, 0.5)).withColumn("p", score).select(
        *proposals.columns, "p")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id and ``spans``, an array of ``kind, start, end`` in characters of the text.

    Strict matches come first, by kind and place, then the selected look-alikes. Of overlapping look-alikes
    the best scored stay: by descending score, each is taken unless it overlaps one already taken. Null texts have
    no spans.
    """
    found = write_and_read(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.arrow_udf(
            scan, f"struct<strict: array<{SPAN}>, proposals: array<{PROPOSAL}>>").asNondeterministic()(text_col).alias("f")),
        run_dir(docs.sparkSession, "spans"))
    proposals = found.select("row", F.inline("f.proposals"))
    best = (select_proposals(proposals).groupBy("row")
            .agg(F.collect_list(F.struct("kind", "start", "end", "p")).alias("all")))
    ranked = F.array_sort(F.transform("all", lambda s: F.struct(
        (-s.p).alias("p"), s.start.alias("start"), (-s.end).alias("until"), s.kind.alias("kind"))))
    taken = F.aggregate(
        F.transform(ranked, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), (-s.until).alias("end"))),
        F.array().cast(f"array<{SPAN}>"),
        lambda kept, s: F.when(F.exists(kept, lambda o: (o.start < s.end) & (s.start < o.end)), kept)
        .otherwise(F.concat(kept, F.array(s))))
    kinds = F.array(*[F.lit(k) for k in (*STRICT, *ADDED)])
    named = lambda spans, shift: F.transform(F.array_sort(spans), lambda s: F.struct(
        kinds[s.kind + shift].alias("kind"), s.start.alias("start"), s.end.alias("end")))
    added = best.select("row", taken.alias("added"))
    extra = F.coalesce("added", F.array().cast(f"array<{SPAN}>"))
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_col), F.concat(named(F.col("f.strict"), 0), named(extra, len(STRICT))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans leave one mark each."""
    parts = F.aggregate(F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end, s.kind))),
                        F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")),
                        lambda done, s: F.struct(
                            F.concat(done.out, F.substring(text, (done.at + 1).cast("int"), F.greatest(s.start - done.at, F.lit(0)).cast("int")),
                                     F.lit("["), s.kind, F.lit("]")).alias("out"), F.greatest(done.at, s.end).alias("at")))
    return F.concat(parts.out, F.substring(text, (parts.at + 1).cast("int"), F.lit(2**31 - 1)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every stored document: counts and checksum of strict matches, and all spans."""
    spans = personal_spans(spark.read.parquet(table_path(data_dir, "documents")))
    line = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    strict = F.filter("spans", lambda s: s.kind.isin(*STRICT))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return spans.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in STRICT], F.sha2(line(strict), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
