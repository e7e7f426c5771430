"""Personal data in texts: candidate spans judged by boosted trees.

Validated formats give the base spans: email and IP addresses, card numbers that
pass the Luhn test, and international phone numbers. High-recall generators
propose further, overlapping spans (spelled-out addresses, any run that looks
like a number). Gradient-boosted trees score each candidate from its format and
its context. They learn from the base formats: a candidate counts as personal data
if it overlaps a base span, or is an email address once "(at)" and "(dot)" are
replaced by their signs. For each generator, the threshold is the lowest score at
which held-out candidates reach the wanted precision. Candidates above it that
overlap no base span are added to the result; base spans always stay.

Defined results: null and empty texts hold nothing; every row gets one result row,
repeated rows too. Without candidates of both classes nothing is learned and
only base spans are returned.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import spans
from ordermart.llm.tables import from_files, locator, stored

#: Base kinds in order, with patterns whose matches are checked further. Possessive loops keep the search linear on very long texts.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
    "card": r"(?=(?:[0-9][ -]?){12})[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SMALL_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Generators of further candidates.
WIDE = {
    "address": r"[A-Za-z0-9._%+-]{1,64}(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]{1,63}(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z]{2,24}",
    "number": r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}",
}
SPELLED = {"@": r" ?[(\[]at[)\]] ?", ".": r" ?[(\[]dot[)\]] ?"}
CONTEXT = 24
FEATURES = ("chars", "digits", "groups", "dots", "dashes", "brackets", "plus", "at", "luhn", "letters_before", "letters_after", "digits_near", "named")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def with_signs(text: Column) -> Column:
    """The text of an address with its spelled-out signs replaced."""
    for sign, pattern in SPELLED.items():
        text = F.regexp_replace(text, pattern, sign)
    return text


def is_valid(span: Column) -> Column:
    """Whether a match of a base pattern passes its kind's further test."""
    number = digits(span["hit"])
    return (
        (span["kind"] == "email")
        | ((span["kind"] == "ip") & span["hit"].rlike(SMALL_PARTS))
        | ((span["kind"] == "card") & F.length(number).between(12, 19) & F.call_function("luhn_check", number))
        | ((span["kind"] == "phone") & F.length(number).between(9, 15))
    )


def base_spans(text: Column) -> Column:
    return F.filter(F.concat(*(spans.find(text, kind, pattern) for kind, pattern in BASE.items())), is_valid)


def with_context(text: Column, found: Column) -> Column:
    """Spans with the characters before and after them."""
    before = lambda s: F.substr(text, F.greatest(s["start"] - CONTEXT, F.lit(0)).cast("int") + 1, F.least(s["start"], F.lit(CONTEXT)).cast("int"))
    after = lambda s: F.substr(text, (s["end"] + 1).cast("int"), F.lit(CONTEXT))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["hit"].alias("hit"), before(s).alias("before"), after(s).alias("after")))


def features(candidates: DataFrame) -> DataFrame:
    """Candidates with their format and context as numbers."""
    hit, before, after = with_signs(F.col("span.hit")), F.col("span.before"), F.col("span.after")
    kept = lambda text, chars: F.length(F.regexp_replace(text, f"[^{chars}]", "")).cast("double")
    values = {
        "chars": F.length(hit).cast("double"),
        "digits": kept(hit, "0-9"),
        "groups": F.size(F.split(hit, "[^0-9A-Za-z]+")).cast("double"),
        "dots": kept(hit, "."),
        "dashes": kept(hit, "-"),
        "brackets": kept(hit, r"()\[\]"),
        "plus": (F.contains(hit, F.lit("+")) | F.endswith(before, F.lit("+"))).cast("double"),
        "at": F.contains(hit, F.lit("@")).cast("double"),
        "luhn": F.call_function("luhn_check", digits(hit)).cast("double"),
        "letters_before": before.rlike(r"\p{L}$").cast("double"),
        "letters_after": after.rlike(r"^\p{L}").cast("double"),
        "digits_near": kept(F.concat(before, after), "0-9"),
        "named": before.rlike(r"(?i)(phone|tel|call|fax|mail|contact|card|visa|account|ip)\W{0,3}$").cast("double"),
    }
    numbers = candidates.withColumns({name: F.coalesce(value, F.lit(0.0)) for name, value in values.items()})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(numbers)


def select_spans(candidates: DataFrame, train_rows: int, precision: float) -> DataFrame | None:
    """locator and more (array of added spans), or None if there is nothing to learn from.

    candidates has locator, span, known (whether it overlaps a base span) and private (0.0 or 1.0).
    """
    judged = features(candidates)
    order = F.xxhash64("locator", "span.start", "span.kind")
    learned = judged.where(F.pmod(order, F.lit(4)) != 0).orderBy(order).limit(train_rows).select("features", "private")
    learned = stored(learned, "training")
    if learned.select("private").distinct().count() < 2:
        return None
    model = GBTClassifier(labelCol="private", maxIter=8, maxDepth=4, seed=7).fit(learned)
    scored = model.transform(judged).withColumn("score", vector_to_array("probability")[1])
    scored = stored(scored.select("locator", "span", "known", "private", F.round("score", 2).alias("score"), (F.pmod(order, F.lit(4)) == 0).alias("held_out")), "scores")

    steps = scored.where("held_out").groupBy("span.kind", "score").agg(F.count("*").alias("n"), F.sum("private").alias("right"))
    thresholds: dict[str, float] = {}
    total: dict[str, tuple[float, float]] = {}
    for row in sorted(steps.collect(), key=lambda r: -r.score):  # at most 101 scores for each generator
        n, right = total.get(row.kind, (0, 0))
        total[row.kind] = n, right = n + row.n, right + row.right
        if right >= precision * n:
            thresholds[row.kind] = row.score
    passed = [(F.col("span.kind") == kind) & (F.col("score") >= least) for kind, least in thresholds.items()]
    added = scored.where("not known").where(F.greatest(F.lit(False), F.lit(False), *passed))
    return added.groupBy("locator").agg(F.collect_list(F.struct("span.start", "span.end", "span.kind", "span.hit")).alias("more"))


def find_personal_data(docs: DataFrame, train_rows: int = 20_000, precision: float = 0.98) -> DataFrame:
    """doc_id, base and more (arrays of start, end, kind, hit; code points, end exclusive) of every row of docs.

    train_rows bounds the candidates the trees learn from; every candidate is scored.
    """
    docs = from_files(docs, "documents")
    text = F.coalesce("text", F.lit(""))
    wide = F.concat(*(spans.find(text, kind, pattern) for kind, pattern in WIDE.items()))
    found = stored(docs.select("doc_id", locator().alias("locator"), base_spans(text).alias("base"), with_context(text, wide).alias("wide")), "spans")
    candidates = found.select("locator", "base", F.explode("wide").alias("span"))
    candidates = candidates.select("locator", "span", spans.overlaps_any(F.col("span"), F.col("base")).alias("known"))
    is_address = (F.col("span.kind") == "address") & with_signs(F.col("span.hit")).rlike(f"^{BASE['email']}$")
    candidates = candidates.withColumn("private", (F.col("known") | is_address).cast("double"))
    more = select_spans(candidates, train_rows, precision)
    nothing = F.array().cast(f"array<{spans.SPAN}>")
    if more is None:
        return found.select("doc_id", "base", nothing.alias("more"))
    return found.select("doc_id", "locator", "base").join(more, "locator", "left").select("doc_id", "base", F.coalesce("more", nothing).alias("more"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data in every document.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the base spans), spans (all spans, as text).
    """
    base = list(BASE)
    found = find_personal_data(docs)
    return found.select(
        "doc_id",
        *(spans.count(F.col("base"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans.told(spans.in_order(F.col("base"), base)), 256).alias("base_sha256"),
        spans.told(spans.in_order(F.concat("base", "more"), base + list(WIDE))).alias("spans"),
    )
