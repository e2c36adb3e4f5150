"""Exact, near and line duplicates against brute-force versions."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

from matchlens.llm import exact_dedup, line_dedup, simhash_dedup
from matchlens.llm.components import components
from tests.llm.rows import documents, odd_texts, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_duplicates_match_reference_sql(spark):
    texts = [t for t in odd_texts() if t[0] is not None]
    texts = list({key: (key, text) for key, text in texts}.values()) + [(20 + k, prose(9, 40)) for k in range(30)]
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)
    got = exact_dedup.exact_duplicates(documents(spark, texts), carry=[digest.alias("text_sha256")], filter_bits=1 << 15)
    db = duckdb.connect()
    db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    db.executemany("INSERT INTO documents VALUES (?, ?)", [(k, t) for k, t in texts if "\x00" not in (t or "")])
    want = db.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(tuple(r) for r in got.where("doc_id <> 12").collect()) == sorted(want)


def test_of_equal_rows_one_stays(spark):
    got = exact_dedup.exact_duplicates(documents(spark, odd_texts())).collect()
    assert len(got) == len(odd_texts())
    by_key = {}
    for row, (_, text) in zip(sorted(got, key=lambda r: (r.doc_id is None, r.doc_id)),
                              sorted(odd_texts(), key=lambda r: (r[0] is None, r[0]))):
        by_key.setdefault((text or "").translate(LOWER), []).append(row)
    for rows in by_key.values():
        assert sum(r.kept for r in rows) == 1
        assert {r.group_size for r in rows} == {len(rows)}


def brute_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[ \t-\r]+", (text or "").translate(LOWER)) if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_brute_force(spark):
    texts = list({k: (k, t) for k, t in odd_texts() if k is not None}.values())
    got = {r[0]: r[1] % (1 << 64) for r in simhash_dedup.simhash_fingerprints(documents(spark, texts)).collect()}
    assert got == {k: brute_fingerprint(t) for k, t in texts}


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("paired_bucket", [1, 5, 64])
def test_links_connect_all_close_fingerprints(spark, paired_bucket):
    draw = random.Random(5)
    values = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 4, 25])):
            values.add(value)
            for _ in range(draw.choice([1, 2, 2, 3])):
                value ^= 1 << draw.randrange(64)
    prints = dict(enumerate(draw.sample(sorted(values), len(values))))
    nodes = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()],
                                  "node long, fingerprint long")
    links = simhash_dedup.close_links(nodes, paired_bucket=paired_bucket)
    got = {k: k for k in prints} | {r.node: r.component_id for r in components(links).collect()}
    assert got == brute_components(prints)


def test_components_of_chains_stars_and_nothing(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(3, 3), (2, 1), (1, 2)]
    got = {r.node: r.component_id for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)} | {1: 1, 2: 1}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_near_duplicates_keep_the_smallest_id(spark):
    docs = documents(spark, odd_texts())
    kept = simhash_dedup.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 7, 9, 10, 13, None} <= set(ids) and not {2, 3, 5, 6} & set(ids) and 4 in ids
    assert simhash_dedup.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def brute_line_dedup(texts: list[tuple[int, str]], run_words: int) -> dict[int, set[int]]:
    """Every run of lines with enough words whose lines stand in the same order at an earlier place."""
    lines = {k: [(n, line.strip()) for n, line in enumerate(t.split("\n")) if line.strip()] for k, t in texts}
    places = {}
    for key in sorted(lines):
        own = lines[key]
        for a in range(len(own)):
            words = 0
            for b in range(a, len(own)):
                words += len(own[b][1].split())
                if words >= run_words:
                    run = tuple(line for _, line in own[a:b + 1])
                    places.setdefault(run, []).append((key, own[a][0], own[b][0]))
    gone = {}
    for found in places.values():
        for key, first, last in sorted(found)[1:]:
            gone.setdefault(key, set()).update(range(first, last + 1))
    return gone


def test_line_runs_equal_brute_force(spark):
    draw = random.Random(3)
    lines = [prose(100 + k, draw.randint(1, 9), 99) for k in range(14)] + ["", "  "]
    texts = [(k, "\n".join(draw.choices(lines, k=draw.randint(0, 14)))) for k in range(60)]
    got = line_dedup.repeated_runs(spark.createDataFrame(texts, "id long, text string"), run_words=10)
    gone = {r.id: {w for a, b in r.runs for w in range(a, b + 10)} for r in got.collect()}
    line_of = {k: [n for n, line in enumerate(t.split("\n")) for _ in line.split()] for k, t in texts}
    blank = {k: {n for n, line in enumerate(t.split("\n")) if not line.strip()} for k, t in texts}
    assert {k: {line_of[k][w] for w in v} for k, v in gone.items()} == {
        k: s for k, v in brute_line_dedup(texts, 10).items() if (s := v - blank[k])}
    # Lines go as a whole.
    assert all(w in v for k, v in gone.items() for w, n in enumerate(line_of[k]) if n in {line_of[k][x] for x in v})


def test_passages_inside_lines_equal_brute_force(spark):
    draw = random.Random(4)
    source = [prose(200 + k, 30, 30).split() for k in range(6)] + [["ha"] * 30, ["one", "two", "three"] * 10]
    texts = []
    for k in range(80):
        words = []
        for _ in range(draw.randint(0, 5)):
            part, start = draw.choice(source), draw.randint(0, 20)
            words += part[start:start + draw.randint(1, 30)] + [f"w{draw.randrange(10**6)}"] * draw.randint(0, 2)
        texts.append((k, "".join(w + draw.choice(["  ", " ", " ", "\n"]) for w in words)))
    seen, want = set(), {}
    for key, text in texts:
        words = text.split()
        for k in range(len(words) - 9):
            run = tuple(words[k:k + 10])
            if run in seen:
                want.setdefault(key, set()).update(range(k, k + 10))
            seen.add(run)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    after = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, run_words=10).collect()}
    for key, text in texts:
        assert after[key].split() == [w for k, w in enumerate(text.split()) if k not in want.get(key, ())]
        assert key in want or after[key] == text


def test_passage_in_the_middle_of_a_line_goes(spark):
    passage = prose(60, 52, 52)
    docs = spark.createDataFrame([(1, f"so it began {passage} and\nwent on"), (2, f"first line\nhere {passage} there\nlast"),
                                  (3, f"above\n{passage}\nbelow"), (4, f"top\n{passage}")], "doc_id long, text string")
    after = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert after == {1: docs.first().text, 2: "first line\nhere there\nlast", 3: "above\nbelow", 4: "top"}


def test_repeated_passage_stays_once_and_other_rows_are_untouched(spark):
    passage = prose(50, 60, 60)
    texts = odd_texts() + [(30, prose(31, 40) + "\n" + passage), (31, passage + "\n" + prose(32, 40)), (32, passage)]
    docs = documents(spark, texts)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    after = {r.doc_id: r.text for r in out.collect()}
    before = dict(texts)
    assert after[30] == before[30] and after[31] == prose(32, 40) and after[32] == ""
    for key in (1, 4, 5, 6, 7, 8, 9, 10, 12, 13, None):
        assert after[key] == before[key]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
