"""The corpus operators on small built rows, against plain Python versions of the same rules.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cropcast.llm import (class_lm, decontaminate, html_text, line_dedup, packing, personal_data, quality, similar, toxicity,
                          warc)

SCHEMA = "doc_id long, text string, source string, n_chars long, key string, value string, row string"
WORDS = [a + b for a in "ka lo mi su te ra".split() for b in "n s r l dor vek bim".split()]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame(
        [(i, t, f"site{i % 4}", None if t is None else len(t), "k", "v", "r") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 300)
    return [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One two"), (5, long), (6, long + " extra"), (7, long), (7, long),
            (8, prose(2, 60)), (9, "ß é " + prose(2, 60)), (10, prose(3, 6000)), (11, " ".join(["same"] * 50)),
            (12, prose(4, 40) + "\n" + prose(5, 30) + "\n" + prose(4, 40))]


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for i, t in texts:
        w = words(lower(t))
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    expected = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    expected[a] = min(expected[a], expected[b])
    rows = similar.near_duplicates(frame(spark, texts)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert similar.keep_one(frame(spark, texts)).filter("doc_id in (4, 6)").count() == 0


def test_shared_shingles_are_found_in_one_move(spark, capsys):
    posted = spark.createDataFrame([(1, 9, 70), (2, 8, 70), (3, 7, 70), (3, 7, 71), (4, 6, 72), (2, 8, 73), (4, 6, 73)],
                                   "rep long, n_shingles long, token long")
    found = similar.sharing_shingles(posted)
    found.explain()
    assert len(re.findall(r"Exchange\b", capsys.readouterr().out)) == 1
    assert sorted(map(tuple, found.collect())) == [(1, 1, 9), (1, 2, 8), (1, 3, 7), (2, 2, 8), (2, 4, 6)]


def test_links_across_blocks_and_longer_prefixes(monkeypatch, spark):
    monkeypatch.setattr(similar, "BLOCK", 3)
    base = prose(9, 60).split()
    texts = [(i, " ".join(base[:i * 2] + ["new"] + base[i * 2:])) for i in range(12)]
    rows = similar.near_duplicates(frame(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


def test_links_near_the_limit_match_all_pairs(monkeypatch, spark):
    monkeypatch.setattr(similar, "BLOCK", 16)
    chance, texts = random.Random(5), []
    for family in range(8):
        base = prose(100 + family, 120).split() + prose(50, 25).split()
        for _ in range(12):
            words_ = list(base)
            for at in chance.sample(range(len(words_)), chance.randint(0, 4)):
                words_[at] = f"w{chance.random()}"
            texts.append((len(texts), " ".join(words_)))
    sets = [{tuple(w[k: k + 5]) for k in range(len(w) - 4)} for w in (lower(t).split() for _, t in texts)]
    reached = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((reached[a], reached[b]))
                reached = [low if x == high else x for x in reached]
    assert len(set(reached)) > 8
    rows = similar.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(reached))


def test_personal_data_by_form_and_by_context(spark):
    texts = [(0, None), (1, "mail a.b@c.example or x@y, ip 10.0.0.1 and 10.0.0.999"),
             (2, "é 4111 1111 1111 1111 and 4111 1111 1111 1112, call +1 (555) 010-9999."),
             *[(10 + i, f"my badge id a{i}@b.example today") for i in range(8)], (30, "my badge id QX-77-{1} today"), (31, "9" * 5000)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    found = {i: [(s.kind, s.value) for s in r.base] for i, r in rows.items()}
    assert found[0] == found[31] == [] and found[1] == [("email", "a.b@c.example"), ("ip", "10.0.0.1")]
    assert found[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert (rows[2].base[0].start, rows[2].base[0].end) == (2, 21)
    # Eight addresses follow "badge id"; what else stands there is found too.
    assert found[30] == [] and [s.value for s in rows[30].spans] == ["QX-77-{1"]
    assert all(r.spans == r.base for i, r in rows.items() if i != 30)


def test_personal_data_in_several_groups_of_digits(spark):
    # Made-up numbers in the place where the seeds stand.
    numbers = ["(423) 555-7379", "0423 555 7379", "0423-555 (73) 79"]
    texts = [*[(i, f"please call me +1 555 010 99{i} today") for i in range(10, 22)],
             *[(30 + i, f"please call me {x}, at 10:30") for i, x in enumerate(numbers)],
             (40, "room 7 please call me 0423 555 7379 or 12:30"), (41, "7 " * 20000), (42, "please call me (77) 4111 1111 1111 1111")]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    found = {i: [(s.kind, s.value) for s in r.spans] for i, r in rows.items()}
    assert [found[30 + i] for i in range(3)] == [[("phone", x)] for x in numbers]
    assert found[40] == [("phone", "0423 555 7379")] and found[41] == []
    assert found[42] == [("phone", "(77"), ("card", "4111 1111 1111 1111")]
    assert all(t[s.start:s.end] == s.value for i, t in texts for s in rows[i].spans)


def test_found_identifiers_lead_to_further_ones(spark):
    # Made-up numbers.  Only those of kind q stand where addresses do, r only with q, s only with r, u mostly alone.
    places = {"my badge id": [*(f"a{i}@b.example" for i in range(60)), *(f"q{i}" for i in range(12))],
              "holder of pass": [*(f"q{i}" for i in range(12)), *(f"r{i}" for i in range(4))],
              "opened with key": [*(f"r{i}" for i in range(4)), "s0"], "in room number": ["r0", *(f"u{i}" for i in range(6))]}
    texts = [f"{place} {x}" for place, values in places.items() for x in values]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, enumerate(texts))).collect()}
    assert [t for i, t in enumerate(texts) if not rows[i].spans] == [f"in room number {x}" for x in places["in room number"]]


def test_class_model_counts_exactly_and_beats_single_words(spark):
    pick = random.Random(3)
    sides = [[f"{p}{i}" for i in range(12)] for p in "ab"]
    texts = [(i, " ".join(pick.choice(sides[k % 2]) for k in range(80))) for i in range(120)] + [(500, None), (501, "unseen Words")]
    held = F.col("doc_id") % 4 == 0
    rows = {r.doc_id: r for r in class_lm.score_texts(frame(spark, texts), ~held).collect()}
    counts = Counter(w for i, t in texts if i % 4 for w in [*words(lower(t)), ""])
    n, v = sum(counts.values()), len(counts)
    for i, t in texts:
        w = [*words(lower(t)), ""]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(w), sum(counts[x] > 0 for x in w), n)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
    unseen = [r for r in rows.values() if r.doc_id % 4 == 0 and r.doc_id < 500]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) * 0.85


def test_words_get_classes_however_few_are_frequent(monkeypatch, spark):
    pick = random.Random(4)
    texts = [(i, " ".join([*(pick.choice("ab"[i % 2:][:1]) + str(pick.randrange(12)) for _ in range(80)), f"rare{i % 50}", "a1"]))
             for i in range(120)]

    def scores(share):
        monkeypatch.setattr(class_lm, "FREQUENT", share)
        return {r.doc_id: r for r in class_lm.score_texts(frame(spark, texts), F.col("doc_id") % 4 > 1).collect()}

    none = scores(1.0)
    unseen = [r for i, r in none.items() if i % 4 < 2]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) * 0.9
    # With a single class the split into frequent and other words must not change any score.
    monkeypatch.setattr(class_lm, "CLASSES", 1)
    monkeypatch.setattr(class_lm, "ROUNDS", 1)
    all_frequent, some = scores(0.0), scores(0.04)
    for i, r in all_frequent.items():
        assert math.isclose(r.score, some[i].score, rel_tol=1e-9) and math.isclose(r.base_score, none[i].base_score, rel_tol=1e-9)


def test_packing_keeps_every_id_once(spark, texts):
    from tokenizers import Tokenizer
    import os
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(frame(spark, texts), capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, t in {i: t for i, t in texts if i != 7}.items():
        ids = vocabulary.encode(t or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at: at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 + 2


def test_benchmark_hits(spark):
    passage = prose(20, 13)
    docs = [(0, None), (1, f"{prose(21, 30)}, {passage.upper()}! {prose(22, 30)}"), (2, prose(23, 50)), (3, "tiny test?"), (3, "tiny test?")]
    items = spark.createDataFrame([("a", passage), ("b", "Tiny; test"), ("c", None), ("d", passage)], "item_id string, text string")
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontaminate.find_hits(frame(spark, docs), items).collect()]
    assert sorted(rows) == [(0, 0, 0, [], False), (1, 73, 13, ["a", "d"], True), (2, 50, 0, [], False),
                            (3, 2, 2, ["b"], True), (3, 2, 2, ["b"], True)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(frame(spark, docs), items).collect()} == {0, 2}


def test_benchmark_hits_match_a_search_at_every_word(spark):
    chance, word = random.Random(8), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(f"i{n}", prose(200 + n, chance.choice([3, 12, 13, 20, 40]))) for n in range(12)]
    docs = []
    for i in range(40):
        parts = [prose(300 + i, chance.randint(5, 60))]
        for _ in range(chance.randint(0, 3)):
            passage = chance.choice(items)[1].split()
            at = chance.randint(0, 6)
            parts += [" - ".join(passage[at: at + chance.randint(10, 40)]).title(), prose(400 + i, chance.randint(0, 9))]
        docs.append((i, ", ".join(parts)))
    windows = {}
    for name, text in items:
        w = text.split()
        for k in range(max(1, len(w) - 12)):
            windows.setdefault(tuple(w[k: k + 13]), set()).add(name)
    expected = {}
    for i, text in docs:
        w, hit, found = word.findall(lower(text)), set(), set()
        for at in range(len(w)):
            for size in {len(x) for x in windows}:
                names = windows.get(tuple(w[at: at + size]), ()) if at + size <= len(w) else ()
                found |= set(names)
                hit |= set(range(at, at + size)) if names else set()
        places = [m.span() for m in word.finditer(lower(text))]
        ends = [start for start, _ in places[1:]] + [len(text)]
        rest = text[:places[0][0]] + "".join(text[a: b] for k, ((a, _), b) in enumerate(zip(places, ends)) if k not in hit)
        expected[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w), rest)
    assert len({x[3] for x in expected.values()}) == 2
    table = frame(spark, docs).select("doc_id", "text")
    found = decontaminate.find_hits(table, spark.createDataFrame(items, "item_id string, text string")).join(table, "doc_id").withColumn(
        "rest", decontaminate.cut_hits(F.col("text"), F.col("hits")))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated, r.rest) for r in found.collect()} == expected


def test_boilerplate_lines(spark):
    notice, long = "All rights reserved by nobody", prose(30, 60)
    docs = [(i, f"{prose(40 + i, 8)}\n{notice}{' ' * i}") for i in range(4)] + [(4, long), (5, f"own\n{long}"), (6, None), (7, "")]
    rows = {r.doc_id: r for r in line_dedup.remove_boilerplate(frame(spark, docs)).collect()}
    assert rows[0].text == docs[0][1] and rows[4].text == long and rows[6].text is None and rows[7].text == ""
    assert [rows[i].text for i in (1, 2, 3)] == [prose(40 + i, 8) for i in (1, 2, 3)] and rows[5].text == "own"
    assert rows[5].n_chars == 3


def test_host_rules_measure_repeats(spark, texts):
    rows = {r.doc_id: r for r in quality.apply_host_rules(frame(spark, texts)).collect()}
    for i, t in texts:
        w = words(t)
        seen = Counter(tuple(w[k: k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if seen[tuple(w[k: k + 8])] > 1 for j in range(8)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(w), len(again))
        assert rows[i].base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (rows[i].base_failed and rows[i].kept)


def test_archives_round_trip(spark):
    page = "<p>é " + "x" * 1000 + "\r\n\r\nWARC/1.1\r\n</p>"
    rows = spark.createDataFrame([(1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/3", "short"), (4, "u", "short"),
                                  (5, "u", None)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(rows).collect()}
    size = len(page.encode())
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, size), 2: ("response", None, size), 3: ("response", None, 5), 4: ("response", None, 5), 5: ("response", None, 0)}


def test_page_text(spark):
    plain = "<html><body><div>Shared top</div><p>{}</p><div>Shared end</div></body></html>"
    marked = "<nav>menu</nav><article><h1>Title &amp;  more</h1><p>Body<br>text</p></article><footer>end</footer>"
    rows = spark.createDataFrame([(1, "http://a.example/x/1", plain.format("first")), (2, "http://a.example/x/2", plain.format("second")),
                                  (3, "http://b.example/", marked), (4, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows.coalesce(1)).collect()}
    assert found[3] == "Title & more\nBody text" and found[4] == ""
    assert "first" in found[1] and "second" in found[2]


def test_frame_inside_marked_articles_is_deleted(spark):
    page = "<main><p>{}</p><div>Prices are delayed</div><p>{}</p></main><div>Outside {}</div>"
    rows = spark.createDataFrame(
        [(i, f"http://a.example/{i}", page.format(prose(i, 20), prose(10 + i, 20), i)) for i in range(3)]
        + [(i, f"http://b.example/{i}", f"<article>Closed</article><p>{prose(i, 9)}</p>") for i in (3, 4)],
        "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows.coalesce(1)).collect()}
    assert found == {**{i: f"{prose(i, 20)}\n{prose(10 + i, 20)}" for i in range(3)}, 3: "Closed", 4: "Closed"}


def test_article_text_stays_though_another_page_has_it(spark):
    page = "<article><h1>Report</h1><p>Prices rose again.</p><div>Read 5 times</div><p>{}</p></article>"
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(prose(i, 30))) for i in range(3)],
                                 "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows.coalesce(1)).collect()}
    assert found == {i: f"Report\nPrices rose again.\n{prose(i, 30)}" for i in range(3)}


@pytest.mark.parametrize(("html", "text"), [
    ("<form><article><p>One</p></article></form>", "One"), ("<form><p>A long page inside a form.</p></form>", "A long page inside a form."),
    ('<div class="content with-sidebar"><div class="sidebar">Links</div><main>Two</main></div>', "Two"),
    ('<div class="layout-no-comments"><p>A text of some length</p><div class="comments">So?</div></div>', "A text of some length"),
    ('<p>See <a class="related-link" href="x">the other</a> page.</p>', "See the other page."),
    ('<article><p>Short</p><div class="comments"><article>A very long comment by a reader</article></div></article>', "Short"),
    ('<div class="menu"><a>Home</a> <a>Everything there is</a></div><p>Few</p>', "Few"), ("", ""), (None, "")])
def test_names_of_parts_are_believed_only_for_frame(html, text):
    assert html_text.main_text(html_text.text_lines(html), None) == text


def test_copies_of_a_page_lose_their_frame_and_keep_their_text(spark):
    page = "<div>Top of all pages</div><p>{}</p><p>{}</p><div>End of all pages</div>"
    long = prose(1, 80)
    texts = [(long, "same")] * 4 + [(long, f"edit {i}") for i in range(3)] + [(prose(2, 80), "other")]
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(*t)) for i, t in enumerate(texts)] + [(9, "http://a.example/65", "")],
                                 "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows.coalesce(1)).collect()}
    assert found == {**{i: "\n".join(t) for i, t in enumerate(texts)}, 9: ""}


def test_toxicity_chain_learns_held_out_rows(spark):
    docs = [(i, prose(100 + i, 30) + (" vile rotten" if i % 3 == 0 else "")) for i in range(150)] + [(900, None)]
    rows = frame(spark, docs).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int")).withColumn("rude", F.col("toxic"))
    chain = toxicity.fit_chain(rows.filter("doc_id < 90"), ["rude", "toxic"])
    kept = {r.doc_id for r in toxicity.drop_toxic(frame(spark, docs), chain).collect()}
    assert kept == {i for i, _ in docs if i % 3 or i == 900}
    # Nothing labelled teaches nothing; one labelled row gives its answer to every text.
    for few in (rows.limit(0), rows.filter("doc_id = 1")):
        assert toxicity.drop_toxic(frame(spark, docs), toxicity.fit_chain(few, ["rude", "toxic"])).count() == len(docs)


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, [(1, "x")]).limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for made in (similar.near_duplicates(none), personal_data.find_personal_data(none), class_lm.score_texts(none, F.lit(True)),
                 packing.pack(none), decontaminate.find_hits(none, items), line_dedup.remove_boilerplate(none),
                 quality.apply_host_rules(none)):
        assert made.count() == 0
