"""Tokens, ranked search and source differences against brute-force versions on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import string
import struct
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlens.llm import byte_bpe, lexical_search, source_divergence
from tests.llm.rows import documents, odd_texts, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def reference_encoding() -> tiktoken.Encoding:
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


REFERENCE = reference_encoding()
ENCODER = byte_bpe.Encoder(byte_bpe.default_ranks())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("aeinrst'l \n\t\u00a0\x1c1é.")), max_size=5))
def test_ids_are_those_of_the_public_library(texts):
    ids = [np.frombuffer(x, "<u4").tolist() for x in ENCODER.encode(texts)]
    assert ids == [REFERENCE.encode_ordinary(t) for t in texts]


def test_merges_may_come_up_out_of_order(tmp_path):
    """In this made-up vocabulary a late merge makes a pair that ranks before it."""
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"ab", b"aa", b"abcab", b"caa"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(4)
    words = ["".join(draw.choices("abc", k=draw.randint(1, 14))) for _ in range(2000)]
    ids = byte_bpe.Merges(str(path)).replay([w.encode() for w in words])
    expected = [own.encode_ordinary(w) for w in words]
    differ = [w for w, got, want in zip(words, ids, expected)
              if np.frombuffer(got, "<u4").tolist() != want and w.encode() not in tokens]
    assert differ == []


def test_documents_encode_and_decode(spark):
    texts = odd_texts() + [(50, "<|endoftext|> a  b\r\n\t x  "), (51, "a" * 3000)]
    got = byte_bpe.encode_documents(documents(spark, texts), byte_bpe.default_ranks()).collect()
    expected = Counter((key, struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()) for key, text in texts
                       for ids in [REFERENCE.encode_ordinary(text or "")])
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == expected


def test_token_digests(spark, tmp_path):
    documents(spark, odd_texts()).write.parquet(str(tmp_path / "documents.parquet"))
    rows = byte_bpe.document_tokens(spark, str(tmp_path))
    assert rows.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    ids = REFERENCE.encode_ordinary("Two words")
    [row] = rows.where("doc_id = 10").collect()
    assert row[1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                       hashlib.sha256(b"Two words").hexdigest())


def search_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_search(docs, items) -> set[tuple]:
    terms = [(key, search_terms(text)) for key, text in docs]
    n = sum(bool(t) for _, t in terms)
    total = sum(len(t) for _, t in terms)
    df = Counter(x for _, t in terms for x in set(t))
    found = set()
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(search_terms(text))
    for item, words in wanted.items():
        scored = []
        for key, t in terms:
            counts = Counter(t)
            m = 10 + 90 * len(t) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w in words if counts[w])
            if score > 0:
                scored.append((-score, math.inf if key is None else key))
        for rank, (score, key) in enumerate(sorted(scored)[:10], 1):
            found.add((item, rank, None if key == math.inf else key, -score))
    return found


def search_rows() -> tuple[list, list]:
    draw = random.Random(7)
    words = [f"w{k}" for k in range(60)] + ["É", "x1", "w", "İ", "a_b", "don't"]
    docs = odd_texts() + [(100 + k, " ".join(draw.choices(words, k=draw.randint(0, 80)))) for k in range(150)]
    docs += [(300 + k, docs[40][1]) for k in range(15)]
    items = [(k, " ".join(draw.choices(words, k=6)).upper()) for k in range(25)]
    return docs, items + [(30, None), (31, "..."), (None, "w1 W2"), (2, "w5"), (3, items[3][1]), (32, prose(2, 80))]


def test_search_ranks_like_brute_force(spark):
    docs, items = search_rows()
    expected = brute_search(docs, items)
    bench = spark.createDataFrame([(k, t, "x", 1) for k, t in items], "item_id long, text string, term string, block long")
    for block_terms in (lexical_search.BLOCK_TERMS, 40):
        got = lexical_search.ranked_search(documents(spark, docs), bench, block_terms=block_terms).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_search_without_documents_or_items(spark):
    docs, items = search_rows()
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.ranked_search(documents(spark, docs).limit(0), bench).count() == 0
    assert lexical_search.ranked_search(documents(spark, docs), bench.limit(0)).count() == 0


def brute_divergence(docs, least: int) -> set[tuple]:
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in docs):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        groups[lang, source].update(terms)
        held[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        counts = {source: c for (of, source), c in groups.items() if of == lang}

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {source: shares(c) for source, c in counts.items()}
        whole = shares(sum(counts.values(), Counter()))
        for source in counts:
            def difference(q, t):
                return (p[source][t] - q[t]) ** 2 // (p[source][t] + q[t])

            pairs = [(other, sum(difference(p[other], t) for t in kept)) for other in counts if other != source]
            terms = [(t, difference(whole, t)) for t in kept if counts[source][t] and p[source][t] > whole[t]]
            for part, rows, top in (("pair", pairs, None), ("term", terms, 10)):
                ordered = sorted(rows, key=lambda r: (-r[1], r[0].encode()))[:top]
                found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return found


def test_source_differences_like_brute_force(spark):
    draw = random.Random(3)
    words = ["the", "The", "there", "é", "éa", "x1y", "𝒳", "long" * 9, "long" * 9 + "er", "abcdefgh", "abcdefghi"] + [
        "".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(60)]
    docs = [(draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "c", None]),
             " ".join(draw.choices(words, k=draw.randint(0, 40)))) for _ in range(250)]
    docs += [("fr", s, t) for s, t in (("a", "rare"), ("b", None), ("z", ""))] + [("en", "silent", "1 2 3"), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, value long, term string")
    got = source_divergence.source_divergence(table).collect()
    expected = brute_divergence(docs, 10)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_odd_documents_have_source_differences(spark):
    texts = odd_texts()
    table = documents(spark, texts)
    docs = [(r.lang, r.source, r.text) for r in table.collect()]
    got = source_divergence.source_divergence(table, min_documents=2, prefix_bytes=(1, 3)).collect()
    assert {tuple(r) for r in got} == brute_divergence(docs, 2)


def term_table(rows: list[tuple[bytes, bytes, bytes]]) -> pa.Table:
    return pa.table({name: pa.array(column, pa.binary()) for name, column in zip(("lang", "source", "text"), zip(*rows))})


def plain_counts(rows: list[tuple[bytes, bytes, bytes]], size: int | None) -> tuple[dict, dict]:
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = text.translate(source_divergence.TERM_BYTES).split()
        if size:
            terms = [term[:size] for term in terms]
        uses[lang, source].update(terms)
        held[lang, source].update(set(terms))
    return uses, held


def test_terms_are_counted_in_blocks_of_any_size():
    draw = random.Random(5)
    words = ["a", "A", "ab", "abc", "é", "Éa", "1", "x2y", "\0", "𝒳", "-"]
    rows = [(draw.choice([b"en", b"de", b""]), draw.choice([b"a", b"b"]), "  ".join(draw.choices(words, k=draw.randint(0, 9))).encode())
            for _ in range(200)] + [(b"en", b"z", b""), (b"en", b"a", b"ab"), (b"en", b"a", b"c")]
    table = term_table(rows)
    for most in (1, 40, 1 << 20):
        for size in (None, 2):
            uses, held = Counter(), Counter()
            blocks = list(source_divergence._blocks(iter(table.to_batches(max_chunksize=37)), most))
            assert pa.concat_tables(blocks).equals(table)
            for block in blocks:
                for r in source_divergence.count_terms(block, ["lang", "source"], size).to_pylist():
                    uses[r["lang"], r["source"], r["term"]] += r["uses"]
                    held[r["lang"], r["source"], r["term"]] += r["documents"]
            assert [uses, held] == [{(*group, term): n for group, counts in found.items() for term, n in counts.items()}
                                    for found in plain_counts(rows, size)]


def test_counting_terms_costs_less_than_a_look_at_each_word():
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(4, 14))) for _ in range(100_000)]
    rows = [(b"en", b"%d" % (k % 20), " ".join(draw.choices(words, k=500)).encode()) for k in range(2000)]
    table = term_table(rows)

    def seconds(count) -> float:
        taken = []
        for _ in range(3):
            began = time.process_time()
            count()
            taken.append(time.process_time() - began)
        return min(taken)

    assert seconds(lambda: source_divergence.count_terms(table, ["lang", "source"])) < 0.8 * seconds(lambda: plain_counts(rows, None))


def test_registered_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert lexical_search.benchmark_documents(spark, folder).dtypes == [
        ("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert source_divergence.document_source_divergence(spark, folder).dtypes == [
        ("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
