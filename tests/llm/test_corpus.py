"""The corpus operators against brute force, round trips and small odd tables.

All texts, credentials and addresses below are made up for these tests.
"""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agoralog.llm import (
    crf,
    leaked_questions,
    line_quality,
    line_templates,
    repeats,
    secret_scan,
    segmentations,
    simhash,
    toxicity,
    url_templates,
    vector_graph,
)

SYLLABLES = "ka to mi ren dol sa vu pel or thi na gru".split()
ODD = [(1, None), (2, ""), (None, "no id here at all"), (3, "same row"), (3, "same row"), (4, "\n\n \t"), (5, "é" * 3000), (6, "x")]
DOCS = "doc_id long, text string"


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def odd(spark):
    """Odd rows with extra columns whose names the operators use inside."""
    names = ("id", "key", "label", "score", "_dropped", "n_dropped")
    return frame(spark, ODD).selectExpr("*", *[f"'{name}' AS {name}" for name in names])


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(1)
    shared = [prose(rng, 30) for _ in range(3)]
    texts = []
    for _ in range(40):
        parts = [prose(rng, rng.randint(0, 30))] + rng.sample(shared, rng.randint(0, 2)) + [prose(rng, 5)]
        texts.append(" ".join(parts))
    texts += [texts[0], "ab" * 300, "", None, "é" * 200]
    length = 100
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, t in enumerate(data):
        for p in range(len(t) - length + 1):
            seen.setdefault(t[p : p + length], []).append((i, p))
    gone = [np.zeros(len(t), bool) for t in data]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                gone[i][p : p + length] = True
    docs = frame(spark, list(enumerate(texts)))
    found = {r.id: r for r in repeats.remove_repeats(docs, length=length, gram=32).collect()}
    for i, t in enumerate(data):
        kept = bytes(b for b, g in zip(t, gone[i]) if not g)
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(t), int(gone[i].sum()), kept)
        assert found[i].n_spans == int(np.sum(gone[i] & ~np.concatenate(([False], gone[i][:-1]))))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(30):
        words = prose(rng, 150).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += ["", None, " \n", "one", "ONE"]
    prints = [int.from_bytes(simhash.fingerprint((t or "").encode()), "big") for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.id: r.component_id for r in simhash.simhash_groups(frame(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(parent))


def test_crowded_groups_of_fingerprints_lose_no_pair(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre}
    while len(values) < 150:
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    points = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.src, r.dst) for r in simhash.near_pairs(points, crowd=20).collect()}
    mask = (1 << 64) - 1
    want = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & mask).bit_count() <= 3}
    assert got == want


def test_secrets_match_plain_scans(spark):
    rng = random.Random(4)
    keys = ["api_key=", 'PassWord": "', "token : ", "secret=token=", "AKIA", "deadbeef"]
    texts = [
        " ".join(rng.choice([prose(rng, 2), rng.choice(keys) + "".join(rng.choices("ABCDEF0123456789abcdef", k=rng.randint(5, 30)))]) for _ in range(12))
        for _ in range(150)
    ] + ["\U0001f600é token=abcdefghijkl1", "", None]
    found = {r.id: r.spans for r in secret_scan.find_secrets(frame(spark, list(enumerate(texts)))).collect()}
    assign = re.compile(secret_scan.BASE_RULES[0].pattern, re.A)
    for i, text in enumerate(texts):
        text = text or ""
        want = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        got = [(s.start, s.kind, s.end) for s in found[i] if s.kind in ("assign", "access", "hex")]
        assert sorted(got) == sorted(want) and [s.start for s in found[i]] == sorted(s.start for s in found[i])


def test_trigram_queries_hold_for_every_match():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("api_?key") == [frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"api", "pik", "ike", "key"})]


RULES = (url_templates.UrlRule("allow", "org", "/"), url_templates.UrlRule("block", "a.org", "/x/"))


def test_url_rules_and_templates(spark):
    rows = [(i, f"https://a.org/x/{i}") for i in range(40)] + [(100 + i, f"http://A.Org/y/{i}?q") for i in range(40)]
    rows += [(200, None), (201, "no scheme"), (202, "http://b.net"), (203, "x://sub.a.org/x/1#t"), (None, "http://nota.org/x/1")]
    got = {r.id: r for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert len(got) == len(rows)
    assert (got[3].rule, got[3].verdict, got[3].template) == ("a.org/x/", "block", "/x/*")
    assert (got[103].host, got[103].path, got[103].rule, got[103].verdict) == ("a.org", "/y/3", "org/", "allow")
    assert (got[200].host, got[200].path, got[200].rule, got[201].host) == ("", "", None, "")
    assert (got[203].rule, got[None].rule, got[202].rule) == ("a.org/x/", "org/", None)


def test_url_templates_are_rejected_by_their_own_labels_only(spark):
    rules = (url_templates.UrlRule("block", "com", "/de/"), url_templates.UrlRule("block", "b.net", "/x/1"))
    paths = {"a.com/de/x/": range(60), "a.com/en/x/": range(60), "b.net/x/": range(100, 190), "b.net/x/2": range(30), "b.net/y/": range(50)}
    urls = [f"http://{path}{i}" for path, numbers in paths.items() for i in numbers]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_templates.judge_urls(pages, rules).collect():
        assert row.verdict == ("block" if row.path.startswith(("/de/", "/x/")) else "allow"), row
        assert (row.rule is None) == (not row.path.startswith(("/de/", "/x/1")))
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(5)
    model, at = crf.Chain(np.zeros(1), rng.normal(size=(2, 2)), 0.4), np.array([0, 4, 4, 9])
    scores = rng.normal(size=9)
    got, _ = crf.marginals(model, scores, at)
    for a, b in ((0, 4), (4, 9)):
        total, ones = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            log = model.start * labels[0] + scores[a:b] @ labels + sum(model.moves[m] for m in zip(labels, labels[1:]))
            total, ones = total + math.exp(log), ones + math.exp(log) * np.array(labels)
        assert np.allclose(got[a:b], ones / total)


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_are_right_on_texts_not_learned_from(spark, label):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        words, bad = prose(rng, 60).split(), i % 2
        if bad and label == "toxic":
            for _ in range(3):
                words[rng.randrange(60)] = "blorgish" + rng.choice(SYLLABLES)
        elif bad:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words[:30]) + "\n" + " ".join(words[30:])))
        labels.append((i, bad if label == "toxic" else 1 - bad))
    docs, known = frame(spark, rows), spark.createDataFrame(labels, f"doc_id long, {label} int")
    learn, rest = docs.filter("doc_id < 200"), docs.filter("doc_id >= 200")
    if label == "toxic":
        scored = toxicity.score_toxicity(rest, toxicity.fit_toxicity(learn, known))
    else:
        scored = line_quality.score_quality(rest, line_quality.fit_line_quality(learn, known))
    truth = dict(labels)
    assert np.mean([(r.score >= 0.5) == truth[r.id] for r in scored.collect()]) > 0.97


def test_leaks_are_found_with_other_numbers_and_names_only_if_consistent(spark):
    item = "At noon Maria gave 12 red apples to her brother and Maria kept 5 of them for later"
    same = item.replace("Maria", "Petra").replace("12", "30").replace("5", "7")
    mixed = same.replace("and Petra", "and Olga")
    rng = random.Random(7)
    texts = [item, same, mixed, prose(rng, 50), None, f"{prose(rng, 30)}. {item}. {prose(rng, 30)}"]
    bench = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    got = {(r.id, r.item): r.changed for r in leaked_questions.find_leaks(frame(spark, list(enumerate(texts))), bench).collect()}
    assert got == {(0, 9): False, (1, 9): True, (5, 9): False}


def test_leaks_are_found_with_longer_values_and_inserted_words(spark):
    item = "the old farmer walked to market with his 12 geese and sold them all before the rain came down"
    town = "every single morning the fast train leaves from Boston and reaches the coast before the sun comes up"
    texts = [item.replace("12", "1,200"), item.replace("sold", "quickly sold"), town.replace("Boston", "New York"), item[:40]]
    bench = spark.createDataFrame([(1, item), (2, town)], "item_id long, text string")
    got = {(r.id, r.item): r.changed for r in leaked_questions.find_leaks(frame(spark, list(enumerate(texts))), bench).collect()}
    assert got == {(0, 1): True, (1, 1): False, (2, 2): True}


def test_leaks_are_found_in_capitals_of_any_script(spark):
    items = ["où était l'élève âgé né près de la forêt où règne l'été", "старая лошадь медленно шла через большое поле к реке"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = leaked_questions.find_leaks(frame(spark, [(i, t.upper()) for i, t in enumerate(items)]), bench).collect()
    assert {(r.id, r.item, r.share) for r in got} == {(i, i, 1.0) for i in range(2)}


def test_copies_of_formulas_lists_and_short_questions_are_found(spark):
    items = ["Compute 12 * 4 + 7 / 2", "ages: Maria 12, Petra 14, Olga 15, Irina 16, Elena 17", "Name three rivers", "we saw Maria and Petra and Olga there"]
    texts = [f"Some words before it. {item} = 3 and more after it" for item in items] + [items[3].upper(), "Name two rivers"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = leaked_questions.find_leaks(frame(spark, list(enumerate(texts))), bench).collect()
    assert {(r.id, r.item, r.share, r.changed) for r in got} == {(i, min(i, 3), 1.0, False) for i in range(5)}


def test_recurring_lines_go_but_copies_and_first_lines_stay(spark):
    rng = random.Random(8)
    rows = [(i, f"{prose(rng, 12)}\nPrinted for the readers of page {i}\n{prose(rng, 12)}") for i in range(10)]
    copy = "\n".join(prose(rng, 9) for _ in range(4))
    rows += [(20 + i, copy) for i in range(5)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    for i, text in rows:
        lines = text.split("\n")
        assert got[i].text == (text if i == 0 or i >= 20 else "\n".join([lines[0], lines[2]]))


def test_inner_lines_of_shared_passages_go(spark):
    rng = random.Random(11)
    block, pair = [[prose(rng, 9) for _ in range(n)] for n in (5, 3)]
    rows = [(i, "\n".join([prose(rng, 12), *block, prose(rng, 12)])) for i in range(6)]
    rows += [(10 + i, "\n".join([prose(rng, 12), *pair])) for i in range(2)]
    rows += [(20, rows[0][1]), (21, rows[1][1])]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    for i, text in rows:
        gone = () if i in (0, 10, 20) else block + pair
        assert got[i].text == "\n".join(line for line in text.split("\n") if line not in gone)


def test_lines_with_changing_words_and_short_lines_go(spark):
    rng = random.Random(12)
    rows = []
    for i in range(12):
        name, part, place = (prose(rng, 1) + c * (i + 1) for c in "xyz")
        long = f"This page was written by {name} for all readers of the {part} pages and printed in {place} by us"
        rows.append((i, "\n".join([prose(rng, 12), f"Posted by {name} in the {part} section", long, "Read more", str(1000 + i), prose(rng, 7)])))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    for i, text in rows:
        lines = text.split("\n")
        assert got[i] == (text if i == 0 else "\n".join([lines[0], *lines[4:]]))


def test_segmentations_are_distinct_exact_and_weighted_right(spark):
    pieces = segmentations.load_pieces()
    texts = ["a", "", None, " two  spaces\n▁ \U0001f600 ", "x" * 5000, prose(random.Random(9), 400)]
    encoded = segmentations.encode_samples(frame(spark, list(enumerate(texts))), pieces, k=3)
    rows = segmentations.decode_pieces(encoded, pieces).collect()
    assert {r.id for r in rows} == set(range(len(texts)))
    assert all(r.exact and r.text == (texts[r.id] or "") for r in rows)
    assert len({(r.id, tuple(r.pieces)) for r in rows}) == len(rows)
    many = segmentations.encode_samples(frame(spark, [(i, "thndouan") for i in range(3000)]), pieces, k=2).collect()
    first = [tuple(r.pieces) for r in many if r.sample == 1]
    for shown, log in {tuple(r.pieces): r.log_prob for r in many}.items():
        assert abs(first.count(shown) / 3000 - math.exp(log)) < 0.04
    assert abs(sum(math.exp(r.log_prob) / r.inclusion for r in many) / 3000 - 1) < 0.1


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(10)
    values = rng.normal(size=(1500, 16)).astype(np.float32)
    values[100:400] = values[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = vector_graph.nearest_by_product(table, table.filter("vec_id % 20 = 0"), k=10, shard_rows=600).collect()
    products, hits = values.astype(float) @ values.astype(float).T, 0
    for query in range(0, 1500, 20):
        order = [i for i in np.lexsort((np.arange(1500), -np.round(products[query], 9))) if i != query][:10]
        hits += len(set(order) & {r.id for r in got if r.query_id == query})
    assert hits / (75 * 10) >= 0.9 and len(got) == 75 * 10


def test_odd_rows_and_empty_tables(spark):
    docs, pieces = odd(spark), segmentations.load_pieces()
    known = spark.createDataFrame([(1, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, "same row")], "item_id long, text string")
    quality, tagger = line_quality.fit_line_quality(docs, known), toxicity.fit_toxicity(docs, known)
    for table, size in ((docs, len(ODD)), (docs.limit(0), 0)):
        assert repeats.remove_repeats(table, length=400).count() == size
        assert simhash.simhash_groups(table).count() == size
        assert secret_scan.find_secrets(table).count() == size
        assert line_quality.score_quality(table, quality).count() == size
        assert toxicity.score_toxicity(table, tagger).count() == size
        assert [(r.id, r.item) for r in leaked_questions.find_leaks(table, bench).collect()] == ([(3, 1)] if size else [])
        assert {tuple(r) for r in line_templates.drop_recurring_lines(table).select("doc_id", "text").collect()} == (set(ODD) if size else set())
        assert segmentations.encode_samples(table, pieces, k=1).count() == size
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.drop_recurring_lines):
        kept = stage(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "")
        assert len(kept.columns) == len(docs.columns) + 1 and 0 < kept.count() <= len(ODD)
    assert hashlib.sha256(b"").hexdigest() == hashlib.sha256(repeats.remove_repeats(docs).filter("id = 1").first().kept).hexdigest()


def test_vector_search_without_rows_and_beside_other_columns(spark):
    rows = [(n, [float(n % 7), 1.0, float(n % 3)], "made up", n) for n in range(30)] + [(30, None, "", 0), (None, [1.0, 1.0, 1.0], "", 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string, place long")
    found = vector_graph.nearest_by_product(table, table.filter("vec_id = 6 OR vec_id = 30"), k=40).orderBy("rank").collect()
    want = sorted((-sum(a * b for a, b in zip(rows[6][1], r[1])), r[0]) for r in rows[:30] if r[0] != 6)
    # All 21 different vectors are found, with up to 41 ids each, so every row is.
    assert [(-r.score, r.id) for r in found] == want
    for vectors, queries in ((table.limit(0), table), (table, table.limit(0)), (table.limit(0), table.limit(0))):
        assert vector_graph.nearest_by_product(vectors, queries).isEmpty()


def test_templates_reach_any_depth_and_any_number_of_branches(spark):
    """Made-up addresses that differ in verdict at their fifth segment only, and a node with forty common branches."""
    rules = (url_templates.UrlRule("block", "deep.test", "/a/b/c/d/bad/1"), url_templates.UrlRule("allow", "deep.test", "/a/b/c/d/good/"))
    urls = [f"http://deep.test/a/b/c/d/{part}/{number}{i}" for part in ("bad", "good") for number in (1, 2) for i in range(100)]
    wide = [url_templates.UrlRule("block" if n % 2 else "allow", "wide.test", f"/s{n}/1") for n in range(40)]
    urls += [f"http://wide.test/s{n}/{number}{i}" for n in range(40) for number in (1, 2) for i in range(60 if number == 1 else 5)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://deep.test/" + "x/" * 3000])), "page_id long, url string")
    found = url_templates.judge_urls(pages, (*rules, *wide)).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        first = row.path.split("/")[1]
        if row.host == "wide.test":
            assert row.template == f"/{first}/*" and row.verdict == ("block" if int(first[1:]) % 2 else "allow")
        elif first == "a":
            assert row.template.split("/")[5] == row.path.split("/")[5] and row.verdict == ("block" if "/bad/" in row.path else "allow")
        else:
            assert row.verdict == "allow"
