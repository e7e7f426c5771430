"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean trigram query: sets of
trigrams of which a matching text must hold at least one set whole. The index
holds, for every trigram that some query asks for, the rows whose lower-cased
text contains it. Intersecting the postings gives each rule's candidates, and
only those are searched with the expression. A rule without mandatory trigrams,
such as a long run of hexadecimal digits, is searched in every text.

Defined results: null and empty texts hold no secrets; every row gets one result
row, repeated rows too.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import spans
from ordermart.llm.tables import from_files, locator, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a match or of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def found(self, text: Column) -> Column:
        """Spans of matches that are long enough; shorter ones are dropped without another try."""
        long_enough = lambda span: F.length(F.regexp_extract(span["hit"], self.pattern, self.group)) >= self.least
        return F.filter(spans.find(text, self.kind, self.pattern), long_enough)


#: Credentials by assignment, cloud access keys and hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Tokens with a prefix of their own.
MORE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: Character sets of up to this many literals are followed one by one when trigrams are derived.
SMALL_SET = 6


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of a pattern, each the trigrams that it cannot match without; empty if one has none."""

    def follow(nodes, states: set[tuple[str, frozenset[str]]]) -> set[tuple[str, frozenset[str]]]:
        """states: the literal text just before, and the trigrams so far."""
        for kind, value in nodes:
            if kind is op.LITERAL:
                states = {grown(run, seen, chr(value)) for run, seen in states}
            elif kind is op.IN and len(value) <= SMALL_SET and all(k is op.LITERAL for k, _ in value):
                states = {grown(run, seen, chr(v)) for run, seen in states for _, v in value}
            elif kind is op.SUBPATTERN:
                states = follow(value[-1], states)
            elif kind is op.BRANCH:
                states = set().union(*(follow(branch, states) for branch in value[1]))
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                states = states | follow(value[2], states)
            elif kind is op.MAX_REPEAT and value[0]:
                states = {("", seen) for _, seen in follow(value[2], states)}
            else:
                states = {("", seen) for _, seen in states}
        return states

    def grown(run: str, seen: frozenset[str], char: str) -> tuple[str, frozenset[str]]:
        run = (run + char.lower())[-3:]
        return run, seen | {run} if len(run) == 3 else seen

    alternatives = {seen for _, seen in follow(parser.parse(pattern), {("", frozenset())})}
    if frozenset() in alternatives:
        return []
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """locator and rules (kinds whose query the row's trigrams satisfy) of every row that satisfies one."""
    trigrams = sorted(set().union(*(a for query in queries.values() for a in query)))
    in_text = lambda text: F.filter(F.lit(trigrams), lambda trigram: F.contains(text, trigram))
    held = F.transform(F.array(F.lower("text")), in_text)[0]  # bound by the lambda, so a text is lower-cased once
    postings = stored(docs.select(F.explode(held).alias("trigram"), locator().alias("locator")), "postings")
    rows = postings.groupBy("locator").agg(F.collect_set("trigram").alias("held"))  # at most one of each trigram
    whole = lambda alternative: F.size(F.array_except(F.lit(sorted(alternative)), F.col("held"))) == 0
    satisfied = [F.when(F.greatest(F.lit(False), *map(whole, query)), F.lit(kind)) for kind, query in queries.items()]
    rules = F.array_compact(F.array(*satisfied))
    return rows.select("locator", rules.alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and secrets (array of start, end, kind, hit; code points, end exclusive) of every row of docs."""
    docs = from_files(docs, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "_metadata")
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    searched = docs.select("doc_id", "text", locator().alias("locator")).join(candidates(docs, queries), "locator", "left")
    nothing = F.array().cast(f"array<{spans.SPAN}>")
    found = [
        F.when(F.array_contains("rules", rule.kind), rule.found(F.col("text"))).otherwise(nothing) if rule.kind in queries else rule.found(F.col("text"))
        for rule in rules
    ]
    return searched.select("doc_id", F.concat(*found).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets of every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of those three kinds), spans (all spans, as text).
    """
    base = [rule.kind for rule in BASE_RULES]
    kinds = base + [rule.kind for rule in MORE_RULES]
    found = find_secrets(docs).select("doc_id", spans.in_order(F.col("secrets"), kinds).alias("secrets"))
    own = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *(spans.count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans.told(own), 256).alias("base_sha256"),
        spans.told(F.col("secrets")).alias("spans"),
    )
