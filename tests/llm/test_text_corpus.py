"""The corpus operators against brute-force versions, on small rows made up here.

All texts, names, numbers and credentials below are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from petalflow.llm import (host_reputation, licence_texts, line_templates, metric_tree, personal_data, phrase_index,
                           similar_documents, source_mixture, text_quality, token_counts)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
ODD = [None, "", " ", "\n\t", "word", "Éa é 中文", "x" * 30_000, "1 2 3\n\n4"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def frame(spark, texts):
    """Documents with a null id, a repeated row and a column that operators might use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "no id here at all", None, 0), (0, texts[0], "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score long")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    texts = ODD + ["a \n b", " lead", "trail ", "it's <|endoftext|> we'LL", "aaaaaaaa aaa"]
    texts += ["".join(rng.choice("ab e\n'té1٣! 中") for _ in range(40)) for _ in range(100)]
    library = Tokenizer.from_file(file)
    found = token_counts.count_tokens(frame(spark, texts), file, 10).where("doc_id is not null").collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 10)


@pytest.mark.parametrize("part_words", [500_000, 12])
def test_leaks_equal_a_scan_for_every_window(spark, part_words):
    rng = random.Random(2)
    items = [prose(rng, 14), "Short ITEM, of five words", None, "", prose(rng, 10)]
    texts = ODD + [f"{prose(rng, 20)} {items[0]}! {prose(rng, 5)}", items[1].upper(), "short item of six words", items[4][:-3]]
    texts += [prose(rng, 30) + " " + " ".join(items[0].split()[2:13])]
    items += [" ".join(items[0].split()[4:]) + " " + prose(rng, 6)]  # overlaps with the first, in another part
    texts += [items[0], items[0], items[5] + " " + items[0], " ".join(items[0].split()[:4]) + " " + items[5]]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in phrase_index.find_test_items(frame(spark, texts), tests, part_words).where("doc_id is not null").collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for item, text in enumerate(items):
            w = words(text)
            for window in [w[i: i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at: at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (row.n_words, row.n_hit, row.items) == (len(own), len(hit), sorted(found))
        assert set(row["items"]) <= set(row.near_items)


def test_leaking_rows_go_whatever_their_id(spark):
    item = prose(random.Random(4), 12)
    rows = [(None, f"so {item} then", 1), (1, item, 2), (1, "a clean text", 3), (2, None, 4), (None, "", 5), (3, "one WORD", 6)]
    tests = spark.createDataFrame([(0, item), (1, "word"), (2, None)], "item_id long, text string")
    kept = phrase_index.drop_leaks(spark.createDataFrame(rows, "doc_id long, text string, leaking_text long"), tests)
    assert sorted(r.leaking_text for r in kept.collect()) == [3, 4, 5, 6] and kept.columns == ["doc_id", "text", "leaking_text"]


@pytest.mark.parametrize("share", [80, 85])
def test_similar_documents_equal_all_pairs(spark, share):
    rng = random.Random(3)
    texts = list(ODD)
    for size in (5, 9, 12, 16, 25, 60, 200):
        base = prose(rng, size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy[rng.randrange(2):]))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i: i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= share * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_documents.similar_documents(frame(spark, texts), share=share).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_a_copy_with_a_fifth_of_new_text_goes(spark):
    words = [f"w{i}" for i in range(250)]
    texts = [" ".join(words[:100]), " ".join(words[:120]), " ".join(words[:160]), " ".join(words[200:])]
    kept = similar_documents.keep_one_of_each(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_metric_tree_equals_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-100, 100, (900, 8))
    vectors[300:500] = vectors[0]  # many equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (1000, None), (1001, []), (1002, [5])], "vec_id long, vector array<long>")
    found = metric_tree.nearest_vectors(table, table.where("vec_id % 100 = 0"), 5).collect()
    want = set()
    for q in range(0, 900, 100):
        scores = vectors @ vectors[q]
        ids = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(ids)}
    assert {tuple(r) for r in found} == want
    assert metric_tree.nearest_vectors(table.limit(0), table, 5).count() == 0


@pytest.mark.parametrize("size", [1, 3, 700, 1500])
def test_a_tree_answers_all_queries_together(size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-9, 10, (size, 3)).astype(float)
    vectors[size // 2:] = vectors[0]  # many equal vectors tie
    ids = np.arange(size) // 2  # ids come twice, and each counts as a vector of its own
    places, found, scores = metric_tree.Tree(ids, vectors).search(ids[:300], vectors[:300], 5)
    for q in range(len(vectors[:300])):
        products = vectors @ vectors[q]
        want = [(ids[i], products[i]) for i in np.lexsort((ids, -products)) if ids[i] != ids[q]][:5]
        assert [*zip(found[places == q], scores[places == q])] == want


def test_personal_data_spans(spark):
    texts = ODD + ["é mail a.b@c.de,x@y.zz_q@r.st end", "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8", "call +1 (456) 555-2186 now",
                   "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "password=9f86d081884c7d659a2f ok", "build 20240101120000 done"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    values = {k: [s.value for i in range(len(texts)) for s in found[i][k]] for k in personal_data.PATTERNS}
    assert values == {"email": ["a.b@c.de", "x@y.zz", "_q@r.st"], "ip": ["10.0.0.1", "1.2.3.4", "5.6.7.8"],
                      "card": ["4111 1111 1111 1111"], "phone": ["+1 (456) 555-2186"]}
    for i, text in enumerate(texts):
        assert all(text[s.start: s.end] == s.value for k in values for s in found[i][k])
    assert [texts[i][s.start: s.end] for i in range(len(texts)) for s in found[i].credential] == ["9f86d081884c7d659a2f"]


def test_credentials_ids_addresses_and_names(spark):
    """All secrets, numbers and people here are made up for the test."""
    private = {"login password: hunter2024 today": ["hunter2024"], "password=correcthorsebattery": ["correcthorsebattery"],
               "Authorization token: eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl sent": ["eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl"],
               "her SSN is 123-45-6789.": ["123-45-6789"],
               "Dear Mary Miller, of Leeds": ["Mary Miller"],
               "lives at 12 Long Meadow Road, Springfield": ["12 Long Meadow Road"]}
    clean = ["Part 123-45-6789 fits", "In 2024 Paris Fashion Week drew crowds", "The United Nations met. New York was cold", "key ideas: be kind",
             "we sold 40 Red Apples", "build 20240101120000 done", "version AB1234567 is out", "commit to it", "The Quick fox. Big Data, 3 ways"] * 3
    texts = [*private, *clean]
    for row in personal_data.find_personal_data(frame(spark, texts)).where("doc_id > 0").collect():
        text = texts[row.doc_id]
        assert [text[s.start: s.end] for k in personal_data.KINDS for s in row[k]] == private.get(text, []), text


def test_template_lines_go_and_copied_documents_stay(spark):
    rng = random.Random(5)
    copied = "\n".join(prose(rng, 12) for _ in range(6))
    texts = ODD + [copied] * 9 + [f"{prose(rng, 12)}\nPage {i} of 20, printed for reader number {i} of this site\n{prose(rng, 15)}" for i in range(9)]
    for row in line_templates.drop_recurring_lines(frame(spark, texts)).where("doc_id is not null").collect():
        text = texts[row.doc_id]
        kept = [line for line in (text or "").split("\n") if not line.startswith("Page ")]
        assert row.text == (text if text is None else "\n".join(kept))
        assert row.dropped_lines == (text or "").count("Page ") and row.node == "x"


def test_copies_neither_protect_boilerplate_nor_are_any(spark):
    rng = random.Random(9)
    passage, header, footer = prose(rng, 15), prose(rng, 20), prose(rng, 20)
    quoting = [f"{prose(rng, 15)}\n{passage}\n{prose(rng, 15)}" for _ in range(20)]
    pages = [f"{header}\n{prose(rng, 25)}\n{footer}" for _ in range(20)]
    base = [prose(rng, 12).split() for _ in range(8)]
    near = []
    for i in range(60):  # one word differs, each time in another line
        lines = [list(line) for line in base]
        lines[i % 8][i % 12] = f"new{'abcdefghij'[i % 10]}{'klmnop'[i // 10]}"
        near.append("\n".join(map(" ".join, lines)))
    texts = quoting + quoting[:1] * 60 + pages + near
    found = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    boilerplate = {passage, header, footer}
    for row in found.collect():
        assert row.text == "\n".join(line for line in texts[row.doc_id].split("\n") if line not in boilerplate)


def test_unique_sentences_and_rows_of_numbers_stay(spark):
    rng = random.Random(10)
    texts = [f"{prose(rng, 15)}\nIn the middle of {prose(rng, 5)}\n{i} {i * 7} {i + 3}\nx{i} | {i} | {i}\nPosted by {prose(rng, 2)} in our daily news section"
             for i in range(30)]
    for row in line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert row.text == texts[row.doc_id].rsplit("\n", 1)[0]


def test_varying_words_are_fields_of_a_template(spark):
    rng = random.Random(12)
    names = [f"{a}{b}" for a in "BCDFGHJKLM" for b in ("ana", "elo", "iro", "unn", "ost", "ide", "arro", "ilt", "ez", "op")]
    texts = [f"{prose(rng, 15)}\nWritten by {name} for us\n{prose(rng, 20)}\nSent from {names[-i]} by our reader {names[i * 7 % 100]} on the road"
             for i, name in enumerate(names)]
    for row in line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert row.text == "\n".join(texts[row.doc_id].split("\n")[::2]) and row.dropped_lines == 2


def test_long_passages_go_from_two_documents_on(spark):
    rng = random.Random(11)
    long, short = prose(rng, 60), prose(rng, 30)
    texts = [f"{prose(rng, 80)}\n{long}\n{short}\n{prose(rng, 40)}" for _ in range(2)]
    for row in line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert row.text == texts[row.doc_id].replace(long + "\n", "")


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    texts = [prose(rng, 40) + "." if i % 3 else "!! ".join(prose(rng, 40).upper().split()) for i in range(600)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    found = text_quality.score_quality(frame(spark, texts), labels).where("held_out and doc_id < 600").collect()
    assert len(found) > 60 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in found]) > 0.98
    unlabelled = text_quality.score_quality(frame(spark, texts), labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


def test_raking_meets_all_marginals(spark):
    rng = random.Random(7)
    cells = [(a, b, c, rng.randrange(1, 1000)) for a in "xyz" for b in "pq" for c in (None, "t")]
    targets = {"source": {"x": 0.5, "y": 0.3, "z": 0.2, "gone": 0.7}, "lang": {"p": 0.6, "q": 0.4}, "topic": {None: 0.7, "t": 0.3}}
    weights = source_mixture.rake(spark.createDataFrame(cells, "source string, lang string, topic string, n long"), targets).collect()
    total = sum(w.n for w in weights)
    targets["source"] = {"x": 0.5, "y": 0.3, "z": 0.2}
    for name, target in targets.items():
        for value, share in target.items():
            assert abs(sum(w.n * w.factor for w in weights if w[name] == value) / total - share) < 1e-6


def test_every_one_of_many_sources_keeps_its_share(spark):
    rows = [(i, f"s{i % 1200}", "en", "general", 0 if i % 100 == 0 else 10 + i % 1200 % 7) for i in range(60_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    found = source_mixture.with_keep_probability(table, {"source": {f"s{k}": 1.0 for k in range(1200)}}, keep=0.4).toPandas()
    assert found[found.tokens == 0].kept.all()
    some = found[found.tokens > 0]
    wanted = (some.tokens * some.keep_probability).groupby(some.source).sum()
    assert len(wanted) >= 1188 and wanted.max() / wanted.min() < 1.0001
    assert abs(wanted.sum() / some.tokens.sum() - 0.4) < 1e-4 and abs(some[some.kept].tokens.sum() / some.tokens.sum() - 0.4) < 0.02


def test_mixture_is_stable_and_handles_nulls(spark):
    rows = [(i, prose(random.Random(i), 20), None if i % 7 == 0 else "en", "big" if i % 5 else "small") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    once, again = (source_mixture.weigh_documents(table).orderBy("doc_id").collect() for _ in range(2))
    assert once == again and len(once) == 2000 and 0.45 < np.mean([r.kept for r in once]) < 0.55
    assert source_mixture.weigh_documents(table.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://a.com/x", "https://Example.COM/en/1", "http://www.example.com/en/?q", "http://b.net/es/1#x", "http://b.net", "no url", None, "http://notcom/"]
    urls += [f"http://bad.org/{i}" for i in range(40)] + [f"http://good.org/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame([(i, i >= 48) for i in range(8, 80)], "page_id long, good boolean")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, known).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(4)] == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("b.net", "/es/1", "net/es/", "block")]
    assert (found[4].path, found[4].rule, found[5].host, found[6].host, found[7].rule) == ("", None, "", "", None)
    assert {found[i].verdict for i in range(8, 48)} == {"block"} and {found[i].verdict for i in range(48, 88)} == {"allow"}


def test_pages_are_judged_by_their_own_text(spark):
    good, short, littered = "<p>" + "plain words " * 50, "<p>" + "few " * 9, "<p>" + "bad### words%%% " * 50
    pages = spark.createDataFrame(list(enumerate([good, short, littered, None, ""])), "page_id long, html string")
    assert [r.good for r in host_reputation.page_outcomes(pages).orderBy("page_id").collect()] == [True, False, False, None, False]
    hosts = [("http://spam.org/", short)] * 30 + [("http://a.fine.net/", good)] * 30 + [("http://new.fine.net/", None)]
    pages = spark.createDataFrame([(i, *h) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    found = host_reputation.judge_urls(pages, host_reputation.page_outcomes(pages)).groupBy("host").agg(F.collect_set("verdict")).collect()
    assert dict(map(tuple, found)) == {"spam.org": ["block"], "a.fine.net": ["allow"], "new.fine.net": ["allow"]}


def test_licence_digests_ignore_form_only(spark):
    text = (licence_texts.LICENCE_FOLDER / "MIT.txt").read_text()
    variant = text.replace("<year> <copyright holders>", "2021 Some Body").replace("sublicense", "SUBLICENCE").replace("\n\n", "\n").upper()
    texts = ODD + [text, variant, text + " and more", "released under the MIT licence"]
    found = {r.doc_id: r.licence for r in licence_texts.match_licences(frame(spark, texts), licence_texts.known_licences(spark)).collect()}
    assert [found[i] for i in range(len(texts))] == [None] * len(ODD) + ["MIT", "MIT", None, "MIT"]


def test_lines_with_a_known_notice_are_never_passed_over(spark):
    known = spark.createDataFrame(licence_texts.known_texts(), "licence string, text string")
    forms = [F.col("text"), F.upper("text"), licence_texts.canonical_text(F.col("text"))]
    assert known.where(~F.forall(F.array(*forms), lambda t: t.rlike(licence_texts.SIGNS))).count() == 0
    assert known.count() > 1000


def test_whole_licences_and_usual_notices_are_known(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"]
    texts = [(licence_texts.LICENCE_FOLDER / f"{name}.txt").read_text() for name in names]
    texts += [texts[0].split("   APPENDIX")[0], "This project is licensed under the Apache License 2.0.", "Licensed under the GNU GPL v3"]
    found = licence_texts.match_licences(frame(spark, texts), licence_texts.known_licences(spark)).where("doc_id is not null").collect()
    assert {r.doc_id: r.licence for r in found} == dict(enumerate([*names, "Apache-2.0", "Apache-2.0", "GPL-3.0"]))


def test_cards_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("0123456789" * 3 + "  -- x") for _ in range(rng.randint(0, 300))) for _ in range(2000)]
    texts += ["é4111111111111111", "0" * 100_000, " 12," * 100_000]  # long runs, and many numbers too short for a card

    def plain(text):
        for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text):
            digits = [int(c) for c in m.group() if c.isdigit()][::-1]
            if 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
                yield m.span()

    cards = personal_data.pattern_spans(F.col("text"), "card").alias("cards")
    found = frame(spark, texts).where("doc_id is not null").select("doc_id", cards).collect()
    assert all([(s.start, s.end) for s in r.cards] == list(plain(texts[r.doc_id])) for r in found)
    assert sum(len(r.cards) for r in found) > 100
