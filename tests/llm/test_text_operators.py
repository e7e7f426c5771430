"""Text operators on small rows: plain rewritings of each job, and null, empty, repeated and clashing input."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ordermart.llm import bpe, chat_format, decontamination, exact_dedup, html_text, line_dedup, ngram_join, pii, secret_scan, spans, toxicity

DOCS = "doc_id long, text string, digest string, locator string, spans string"  # the last three clash with names used inside


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows], DOCS)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)]


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Same"), (5, "sAME"), (3, "same"), (2, None), (4, ""), (6, "Ä"), (7, "ä"), (8, "x"), (8, "x"), (None, "same")]
    found = exact_dedup.find_copies(docs_of(spark, rows)).collect()
    assert len(found) == len(rows)
    keep = {r.doc_id: (r.keep_id, r.group_size) for r in found}
    assert keep[1] == keep[3] == keep[5] == keep[None] == (5, 4)
    assert keep[2] == keep[4] == (4, 2) and keep[6] == (6, 1) and keep[7] == (7, 1)
    assert sum(r.kept for r in found) == 5 and sum(r.kept for r in found if r.doc_id == 8) == 1
    assert {r.text_sha256 for r in found if r.doc_id == 1} == {hashlib.sha256(b"same").hexdigest()}
    left = exact_dedup.drop_copies(docs_of(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == [4, 5, 6, 7, 8] and left.columns == docs_of(spark, rows).columns


def test_exact_copies_over_several_batches(spark):
    rows = docs_of(spark, [(i, str(i % 7)) for i in range(40)]).repartition(6)
    found = exact_dedup.find_copies(rows, files_per_batch=2).collect()
    assert all(r.keep_id == max(i for i in range(40) if i % 7 == r.doc_id % 7) for r in found)
    assert sum(r.kept for r in found) == 7


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows, sets = [], {}
    for i in range(120):
        words = prose(i % 12, 60 + i % 5)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "One two"), (203, "one\ttwo"), (204, "one two"), (300, rows[0][1])]
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    found = ngram_join.near_duplicates(docs_of(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 5)
    base = prose(1, 80)
    rows = [(i, " ".join([*base[:i], f"w{i}", *base[i + 1 :]])) for i in range(40)]
    assert {r.component_id for r in ngram_join.near_duplicates(docs_of(spark, rows)).collect()} == {0}


def test_repeated_passages_go_but_the_first_stays(spark):
    passage = [" ".join(prose(900 + i, 14)) for i in range(40)]
    own = lambda i: [" ".join(prose(10 * i + k, 12)) for k in range(4)]
    rows = [(i, "\n".join([*own(i), *passage, *own(i + 50)])) for i in range(1, 5)] + [(9, None), (10, ""), (11, "short\nshort")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated(docs_of(spark, rows)).collect()}
    assert [found[i].text for i in (1, 9, 10, 11)] == [dict(rows)[i] for i in (1, 9, 10, 11)]
    for i in (2, 3, 4):
        lines = found[i].text.split("\n")
        assert found[i].removed_chunks > 0 and set(own(i) + own(i + 50)) <= set(lines)
        assert not set(passage) & set(lines)


def test_passages_of_any_lines_go_whole(spark):
    rows, left = [], {}
    for n in range(1, 11):
        words = prose(7000 + n, 60)
        passage = "\n".join(" ".join(words[60 * k // n : 60 * (k + 1) // n]) for k in range(n))
        for copy in range(3):
            i, before, after = 10 * n + copy, " ".join(prose(100 * n + copy, 13 + copy)), " ".join(prose(5000 + 100 * n + copy, 30))
            rows.append((i, f"{before} {passage}\n{after}"))  # begins inside a line
            left[i] = f"{before}\n{after}" if copy else rows[-1][1]
    middle, around = " ".join(prose(1, 30)), [" ".join(prose(k, 15)) for k in range(2, 6)]
    rows += [(500, f"{around[0]} {middle} {around[1]}"), *((i, f"{around[2]} {middle} {around[3]}") for i in (501, 502))]
    left |= {500: rows[-3][1], 501: rows[-2][1], 502: ""}  # the first text with the middle shares too little
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated(docs_of(spark, rows)).collect()} == left


def test_benchmark_passages_with_substituted_words(spark):
    item = prose(5, 30)
    changed = [w if k not in (7, 20) else "other" for k, w in enumerate(item)]
    rows = [(1, " ".join(prose(6, 50) + item + prose(7, 9))), (2, "X " + ", ".join(changed).upper()), (3, " ".join(prose(8, 90))), (4, None), (5, " ".join(item[:9]))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_passages(docs_of(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs_of(spark, rows), benchmark).collect()} == {3, 4, 5}


def test_short_benchmark_items(spark):
    items = {n: prose(40 + n, n) for n in (2, 7, 8, 10, 11, 12)}
    rows, expected = [], set()
    for n, item in items.items():
        for changed in range(-1, n):  # -1: none
            words = ["other" if k == changed else word for k, word in enumerate(item)]
            rows.append((100 * n + changed + 1, " ".join(["before", *words, "after"] if changed % 2 else words)))
            if changed < 0 or n >= 8:
                expected.add((rows[-1][0], n))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs_of(spark, rows), benchmark).collect()} == expected


def test_masks_find_every_window_with_two_substitutions():
    for a in range(15):
        for b in range(15):
            assert any(not {a, b} & {start + i for i in mask} for mask in decontamination.MASKS for start in range(15 - decontamination.SPAN + 1))


def test_personal_data_spans(spark):
    text = "é mail a.b@c-d.org, ip 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, tel +49 (30) 123-4567."  # made up for the test
    found = {r.doc_id: r for r in pii.personal_data_report(docs_of(spark, [(1, text), (2, None), (3, "1 2 3 " * 9000)])).collect()}
    at = lambda part: (text.index(part), text.index(part) + len(part))
    spans = [("email", at("a.b@c-d.org")), ("ip", at("10.0.0.255")), ("card", at("4111 1111 1111 1111")), ("phone", at("+49 (30) 123-4567"))]
    told = ",".join(f"{kind}:{a}:{b}" for kind, (a, b) in spans)
    assert found[1].base_sha256 == hashlib.sha256(told.encode()).hexdigest() and found[1].n_phone == 1
    assert found[2].spans == found[3].spans == ""


def test_spelled_out_addresses(spark):
    # Addresses and numbers made up for the test.
    rows = [(i, f"write to {a}{i}@{b}.org, order {i + 1000000} of {i + 2000000}") for i, (a, b) in enumerate(zip(prose(1, 200), prose(2, 200)))]
    rows += [(i, f"write to {a} (at) {b} (dot) org, order {i + 3000000}") for i, (a, b) in enumerate(zip(prose(3, 5), prose(4, 5)), 500)]
    found = {r.doc_id: r.spans for r in pii.personal_data_report(docs_of(spark, rows)).collect()}
    assert {found[i] for i in range(500, 505)} == {"address:9:35"} and all(found[i].startswith("email:") and "," not in found[i] for i in range(200))


def test_secret_spans_and_trigram_queries(spark):
    text = "ü Password: \"hunter22\" token=abc AKIA" + "Q7" * 8 + " " + "0af1" * 6  # made up for the test
    found = {r.doc_id: r for r in secret_scan.secret_report(docs_of(spark, [(1, text), (2, None), (3, "no secret here")])).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[1].spans.startswith("assign:2:21,access:") and found[2].spans == found[3].spans == ""
    assert set(secret_scan.trigram_query("ab?cde")) == {frozenset({"acd", "cde"}), frozenset({"abc", "bcd", "cde"})}
    assert secret_scan.trigram_query("[0-9]+") == []


def test_conversations_read_back(spark):
    rows = [  # made-up turns with control strings
        (1, 2, "assistant", "b<|end|>\\"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 3, "assistant", "<"), (1, 4, None, None), (2, 1, "a|>b", "<|next|>"), (None, None, "user", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat_format.format_conversations(turns)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in done.select("conv_id", chat_format.read_turns(done.formatted).alias("turns")).collect()}
    assert read[1] == [("user", rows[1][3]), ("assistant", rows[0][3]), ("assistant", "<"), ("", "")]
    assert read[2] == [("a|>b", "<|next|>")] and read[None] == [("user", "")]
    loss = {r.conv_id: r.loss for r in done.select("conv_id", chat_format.read_loss(done.formatted, done.loss_spans).alias("loss")).collect()}
    assert loss == {1: "b<|end|>\\<", 2: "", None: ""}


def test_spans_of_many_matches(spark):
    rng = random.Random(9)
    text = "".join(rng.choice(["é", "x", "12", "7 ", "😀"]) for _ in range(9000))
    found = spark.createDataFrame([(text,), ("none",), ("",)], "t string").coalesce(1).select(spans.find(F.col("t"), "n", "[0-9]+").alias("found")).collect()
    assert [(s.start, s.end, s.hit) for s in found[0].found] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", text)]
    assert found[1].found == found[2].found == []


def test_long_conversations_read_back(spark):
    """Made-up turns: runs of one role of any length, over several blocks of sums."""
    rng = random.Random(8)
    rows = [(1, i, rng.choice(["user", "assistant", "assistant"]), f"text {i}" * (i % 3)) for i in range(3000)]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = done.select(chat_format.read_turns(done.formatted).alias("turns"), chat_format.read_loss(done.formatted, done.loss_spans).alias("loss")).first()
    assert [tuple(t) for t in read.turns] == [(role, text) for _, _, role, text in rows]
    assert read.loss == "".join(text for _, _, role, text in rows if role == "assistant")
    assert chat_format.format_conversations(done.select("conv_id", "conv_id", "formatted", "formatted").toDF("conv_id", "turn", "role", "text").limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("<nav><a href=x>Home</a></nav><footer>c</footer>", ""),
    ("<nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; b</h1><p>One\n two<p>x</article><div class=comments><p>Nice</p></div>", "A & b\nOne two\nx"),
    ("<div id=menu><a href=a>Home</a></div><div>" + "long text " * 20 + "</div><p>end</p><footer>f</footer>", ("long text " * 20).strip() + "\nend"),
    ("<div>\n <h1>Title</h1>\n <div>\n <div>\n <div>\n <p>" + "long text " * 20 + "</p>\n </div>\n </div>\n </div>\n <div>\n <div>\n <p>end</p></div></div></div>", "Title\n" + ("long text " * 20).strip() + "\nend"),
    ("<ul><li><a href=x>Home</a></ul><article><p>One</p><p><a href=y>The source</a></p></article>", "One\nThe source"),
    ("<article><h2 id='search'>How search works</h2><p>body</p></article>", "How search works\nbody"),
    ("<article><h2 id='related-work'>Related work</h2><section id='social'><p>One</p></section><section id=comments><p>Nice</p></section></article>", "Related work\nOne"),
    ("<article><p>One <span class='ad'>Buy <span>now</span></span> two</p><a class=ad><div>Buy</div></a><p>x<span class=ad>open</p><p>y</p></article>", "One two\nx\ny"),
    ("<article><p>One <button>Share</button> two <input> <svg><g><text>s</text></g></svg>three<select><option>a<option>b</select></p></article>", "One two three"),
    ("<div class='header'>My Site</div><div class='post-header'><h1>Title</h1></div><p>text</p>", "Title\ntext"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_link_lines_belong_to_the_text_around_them():
    """On made-up pages without a marked article, a link among paragraphs stays and menus without telling names go."""
    links = lambda *names: "".join(f"<div><a href=x>{name}</a></div>" for name in names)
    long = "Running text of an article. " * 5
    page = f"<p>My site</p>{links('Home', 'News')}<h1>Title</h1><p>{long}</p>{links('The source')}<p>Short.</p><p>{long}</p>{links('More', 'Other', 'Next')}<p>{long}</p>{links('Terms', 'Imprint')}"
    assert html_text.main_text(page).split("\n") == ["My site", "Title", long.strip(), "The source", "Short.", long.strip(), long.strip()]
    assert html_text.stretches([90, 0, 5, 90, 0, 0, 0, 90, 0]) == [(0, 4), (7, 8)]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's  a test\n\n aaaaaaa", "née 漢字 🙂  <|endoftext|> x", "", None, "՘  12a", "same", "same", "ab" * 5000]
    encoded = bpe.encode(docs_of(spark, list(enumerate(texts))), path)
    rows = {r.doc_id: r for r in bpe.decode(encoded, path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert rows[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].decoded == (text or "")


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, " ".join(prose(i, 30) + (["grumblefoo", f"zorkish{i % 9}"] if i % 4 == 0 else []))) for i in range(400)] + [(999, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_report(docs_of(spark, rows), labels).collect()}
    tested = [i for i in range(400) if found[i].held_out]
    assert len(tested) > 80 and sum(found[i].predicted == (i % 4 == 0) for i in tested) >= 0.95 * len(tested)
    assert found[999].predicted == 0 and all(0 <= r.score <= 1 for r in found.values())
    assert {r.score for r in toxicity.toxicity_report(docs_of(spark, rows[:3]), labels.limit(0)).collect()} == {0.0}


def test_terms_are_counted_in_all_texts(spark):
    rows = [(f"common {'grumblefoo' if i < 40 else 'plain'} w{i}", int(i < 40)) for i in range(400)]
    apart = spark.createDataFrame(rows, "text string, toxic int").repartitionByRange(4, "toxic")
    terms = toxicity.mine_lexicon(apart, 100)
    assert len(terms) == 4 and list(terms) == list(toxicity.mine_lexicon(apart.coalesce(1), 100))  # the word and its beginnings


def test_empty_tables(spark):
    none = docs_of(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.find_copies(none), ngram_join.near_duplicates(none), line_dedup.remove_repeated(none), decontamination.find_passages(none, benchmark),
        pii.personal_data_report(none), secret_scan.secret_report(none), toxicity.toxicity_report(none, labels),
    ):
        assert result.count() == 0 and re.match("doc_id", result.columns[0])
