"""License notices, URL verdicts and toxic words on rows made up for the tests."""

from __future__ import annotations

import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from matchlens.llm import license_scan, toxicity, url_filter
from tests.llm.rows import documents, odd_texts, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_places(text: str | None) -> tuple[int, list[int], set[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places, labels = [], set()
    for t in license_scan.PHRASES:
        found = [k for k in range(len(words)) if words[k:k + len(t.words)] == t.words]
        places += found
        labels |= {t.label} if found else set()
    return len(words), places, labels


def test_every_phrase_place_is_found(spark):
    draw = random.Random(1)
    phrases = ["Under the MIT License", "under the\nmit-license", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by",
               "under the mit", "license mit the under", "the the under mit license"]
    texts = odd_texts() + [
        (100 + k, " ".join(draw.choice(phrases) if draw.random() < 0.08 else draw.choice(["the", "under", "x9", "by", "é"])
                           for _ in range(draw.randint(1, 300)))) for k in range(60)]
    texts = list({k: (k, t) for k, t in texts}.values())
    got = {r.doc_id: r for r in license_scan.license_notices(documents(spark, texts)).collect()}
    assert set(got) == {k for k, _ in texts}
    for key, text in texts:
        n_words, places, labels = brute_places(text)
        row = got[key]
        assert (row.n_words, row.n_places, set(row.phrase_labels)) == (n_words, len(places), labels)
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert labels <= set(row.labels) and 0 <= row.score <= 1


def test_containment_finds_notices_across_block_ends(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [(k, prose(k, k) + " " + notice + " " + prose(k + 1, 50)) for k in range(1, 70)] + [(99, prose(5, 200))]
    got = {r.doc_id: r for r in license_scan.license_notices(documents(spark, texts)).collect()}
    assert all("gpl-3" in got[k].labels and got[k].score >= 0.8 for k in range(1, 70))
    assert got[99].labels == [] and got[99].score == 0
    assert license_scan.license_notices(documents(spark, texts).limit(0)).count() == 0


def test_notices_get_the_labels_of_their_own_license_only(spark):
    gpl, creative = "GNU General Public License", "Creative Commons Attribution"
    notices = {
        f"under the {gpl}, version 3": ["gpl-3"], f"licensed under the {gpl} version 2.0": ["gpl-2"],
        f"version 2 of the {gpl}": ["gpl-2"], f"{gpl}, version 2 or 3": ["gpl-2", "gpl-3"],
        f"{gpl}, version 3, see section 2": ["gpl-3"], "GNU Lesser General Public License version 3": ["lgpl"],
        "GNU Affero General Public License version 3": [],
        f"{gpl} version 3 or the Apache License, version 2": ["apache-2", "gpl-3"],
        f"{creative}-ShareAlike 4.0 International License": ["cc-by-sa"],
        f"{creative}-NonCommercial 4.0 International License": ["cc-by-nc"],
        f"{creative}-Non-Commercial 4.0 International License": ["cc-by-nc"],
        f"{creative} 4.0 International License": [],
        "Licensed under the Apache License, Version 2.0": ["apache-2"], "Licensed under the Apache License, Version 1.1": [],
        "subject to the terms of the Mozilla Public License, v. 2.0": ["mpl-2"],
        "subject to the terms of the Mozilla Public License, v. 1.1": [],
    }
    got = {r.doc_id: r.labels for r in license_scan.license_notices(documents(spark, list(enumerate(notices)))).collect()}
    assert {text: got[k] for k, text in enumerate(notices)} == notices


# URLs made up for the test.
URLS = {
    1: ("http://A.Example.com/en/x?q=/es/", "a.example.com", "/en/x", "example.com/en/", "block"),
    2: ("https://www.example.com/en/1#top", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    3: ("https://m.www.example.com/en/1", "m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
    4: ("http://other.com/en/", "other.com", "/en/", "com/", "allow"),
    5: ("http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
    6: ("http://shop.net/fr/7", "shop.net", "/fr/7", "net/fr/", "block"),
    7: ("http://x.com?u=http://y.net/es/", "x.com", "", None, None),
    8: ("no host", "", "", None, None), 9: (None, "", "", None, None), 10: ("a://b://c.net/es/", "b:", "//c.net/es/", None, None),
    11: ("", "", "", None, None), 12: ("http://blog.net/en/3", "blog.net", "/en/3", None, None),
}


def test_rules_and_parts_of_urls(spark):
    pages = spark.createDataFrame([(k, v[0], "x") for k, v in URLS.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for key, (_, host, path, rule, verdict) in URLS.items():
        row = got[key]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id IN (8, 9)")).collect()} == {"allow"}


def test_url_model_on_held_out_urls(spark):
    draw = random.Random(2)
    rows = [(f"{draw.choice(['cheap', 'quality'])}-{'pills' if k % 2 else 'books'}{draw.randrange(99)}.org", f"/{k}",
             float(k % 2)) for k in range(600)]
    labelled = spark.createDataFrame(rows[:400], "host string, path string, blocked double")
    pages = spark.createDataFrame([(k, f"http://{h}{p}") for k, (h, p, _) in enumerate(rows[400:])], "page_id long, url string")
    got = url_filter.judge_urls(pages, labelled=labelled, rules=(url_filter.Rule("allow", "never.example/"),))
    right = sum((r.verdict == "block") == bool(rows[400 + r.page_id][2]) for r in got.collect())
    assert right / 200 > 0.95


# Words made up for the test stand for insults.
INSULTS = ["grobnik", "fluzzard", "snarkle"]


def toxic_corpus(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        words = [draw.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa"]) + draw.choice(["", "s", "n"])
                 for _ in range(draw.randint(20, 200))]
        toxic = k % 5 == 0
        for _ in range(draw.randint(1, 4) * toxic):
            words[draw.randrange(len(words))] = draw.choice(INSULTS).title()
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_short_texts_teach_toxic_words():
    # Made-up comments of 3 to 12 words; the last word of toxic ones is a made-up insult.
    draw = random.Random(3)
    plain = prose(9, 300).split()
    rows = [(draw.choices(plain, k=draw.randint(2, 11)) + [draw.choice(["zorgling", "quarbnit"] if k % 5 == 0 else plain)],
             int(k % 5 == 0)) for k in range(900)]
    model = toxicity.fit_toxicity([" ".join(words) for words, _ in rows[:600]], [y for _, y in rows[:600]])
    scores = model.document_score(toxicity.word_probabilities([model.emissions(w) for w, _ in rows[600:]], model.links))
    assert [int(s >= toxicity.TOXIC_SCORE) for s in scores] == [y for _, y in rows[600:]]


def test_toxic_documents_are_found_with_their_words(spark):
    rows = toxic_corpus(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    got = docs.select("doc_id", "text", toxicity.held_out().alias("test"), toxicity.toxicity("text", model).alias("found"))
    for r in got.where("test").collect():
        assert (r.found.score >= toxicity.TOXIC_SCORE) == bool(rows[r.doc_id][2])
        assert {r.text[s.begin:s.end].lower() for s in r.found.spans} == {
            w for w in r.text.lower().split() if w in INSULTS}
    odd = documents(spark, odd_texts())
    assert odd.select(toxicity.toxicity("text", model)["score"].alias("s")).where("s >= 0 AND s < 0.7").count() == odd.count()


def test_chain_probabilities_equal_enumeration():
    draw = np.random.default_rng(4)
    links, chains = draw.normal(size=(2, 2)), [draw.normal(size=n) for n in (1, 6, 0, 3, 6)]
    for e, got in zip(chains, toxicity.word_probabilities(chains, links)):
        weights = np.zeros((2 ** len(e), len(e) + 1))
        for code in range(2 ** len(e)):
            y = [code >> k & 1 for k in range(len(e))]
            weights[code] = [*y, np.exp(sum(e[k] * y[k] for k in range(len(e))) + sum(links[a, b] for a, b in zip(y, y[1:])))]
        want = (weights[:, :-1] * weights[:, -1:]).sum(0) / weights[:, -1].sum()
        assert np.allclose(got, want)


def test_without_labels_every_text_has_the_same_low_score(spark):
    docs = documents(spark, odd_texts())
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity("text", model)["score"].alias("s")).agg(F.max("s")).first()[0] < 0.7
