"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ordermart.llm import collocations
from ordermart.llm.collocations import Mining, mine

DOCS = "doc_id long, lang string, text string, phrase string, n string"  # the last two clash with names used inside
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, mining):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, mining.longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        n = sum(v for phrase, v in count.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= mining.least}
        longer = Counter()
        for phrase, a in frequent.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        longer[phrase[i:j]] = max(longer[phrase[i:j]], a)
        scored = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < mining.redundant_percent * a:
                score, _, l, r = min((1000 * a * n // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[: mining.first], 1)]
    return sorted(found)


def sample(seed: int, docs: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["new", "York", "times", "the", "THE", "été", "ÉTÉ", "a", "b", "漢字", " ", "c"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "; "]
    text = lambda: "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(80)))
    rows = [(rng.choice(["en", "fr", None]), text() + "in New York city of lights") for _ in range(docs)]
    return rows + [("en", None), ("de", ""), ("de", "  .,"), ("en", rows[0][1]), ("en", rows[0][1]), ("en", "a b " * 3000)]


@pytest.mark.parametrize("mining", [Mining(least=3), Mining(least=4, redundant_percent=60, first=10), Mining(longest=3, least=5), Mining(longest=2, least=2)])
def test_equals_brute_force(spark, monkeypatch, mining):
    monkeypatch.setattr(collocations, "HELD", 300)
    rows = sample(mining.least, 60)
    docs = spark.createDataFrame([(i, lang, text, "x", "y") for i, (lang, text) in enumerate(rows)], DOCS).repartition(3)
    assert sorted(map(tuple, mine(docs, mining).collect())) == brute_force(rows, mining) != []


def test_rare_phrases_stay_in_their_tasks(spark, monkeypatch):
    """Counts of rare phrases would take more room than the texts; tasks hand over only phrases that may be frequent."""
    handed_over, map_arrow = [], collocations.map_arrow

    def recorded(df, run, schema):
        found = map_arrow(df, run, schema)
        handed_over.extend([found] if schema == collocations.COUNTS else [])
        return found

    monkeypatch.setattr(collocations, "map_arrow", recorded)
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(500)) + ". new york" for _ in range(100)]
    docs = spark.createDataFrame([(i, "en", text, "x", "y") for i, text in enumerate(texts)], DOCS).repartition(2)
    assert [row["phrase"] for row in mine(docs).collect()] == ["new york"]
    assert sum(df.count() for df in handed_over) < 1000  # of 29,000 different pairs


def test_nothing_to_count(spark):
    assert mine(spark.createDataFrame([], DOCS)).collect() == []
    assert mine(spark.createDataFrame([(1, "en", None, "x", "y"), (2, None, "one", "x", "y")], DOCS)).collect() == []


def test_scores_beyond_64_bits_stay_exact(spark):
    """The product of three large counts, divided exactly."""
    a, n, l, r = 9_000_000_000, 80_000_000_000_007, 10_000_000_019, 9_000_000_011
    found = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(collocations.score()).collect()[0][0]
    assert found == 1000 * a * n // (l * r)
