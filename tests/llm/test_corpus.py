"""Fingerprints, mixing, archives and packing: exact round trips and known quantities."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlens.llm import packing, source_mixing, warc_archive, weighted_sampling
from matchlens.llm.shared import new_path
from tests.llm.rows import documents, odd_texts, prose


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_edited_texts_and_likeness(spark, ranges):
    texts = sorted({k: (k, t) for k, t in odd_texts() if k is not None}.values())[::-1]
    got = {r.doc_id: r for r in weighted_sampling.edit_fingerprints(documents(spark, texts), ranges=ranges).collect()}
    assert len(got) == len(texts)
    for (key, text), (after, following) in zip(texts, texts[1:] + texts[:1]):
        text, following, row = text or "", following or "", got[key]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_next == 1) == (row.fingerprint == got[after].fingerprint)
        assert (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
    assert got[1].fingerprint == got[2].fingerprint == got[3].fingerprint != got[13].fingerprint


def test_collisions_estimate_generalised_jaccard(spark):
    one = {k: k % 4 + 1 for k in range(60)}
    other = {k: (k * 7) % 5 + 1 for k in range(25, 90)}
    rows = [("a", k, w) for k, w in one.items()] + [("b", k, w) for k, w in other.items()]
    signed = weighted_sampling.signatures(spark.createDataFrame(rows, "id string, term long, weight long"), ["id"], 400)
    a, b = (r.signature for r in signed.orderBy("id").collect())
    keys = one.keys() | other.keys()
    want = sum(min(one.get(k, 0), other.get(k, 0)) for k in keys) / sum(max(one.get(k, 0), other.get(k, 0)) for k in keys)
    assert abs(np.mean(np.array(a) == np.array(b)) - want) < 0.08


def test_fingerprints_of_few_rows(spark):
    docs = documents(spark, odd_texts())
    assert weighted_sampling.edit_fingerprints(docs).count() == docs.count()
    assert weighted_sampling.edit_fingerprints(docs.limit(0)).count() == 0
    alone = weighted_sampling.edit_fingerprints(docs.where("doc_id = 1")).first()
    assert alone.near_next == 1


def test_raked_marginals_have_their_targets(spark):
    cells = spark.createDataFrame([(s, t, 10 * (s + 1) ** 3 + t) for s in range(5) for t in range(3)], "s int, t int, tokens long")
    targets = {"s": spark.createDataFrame([(k, 0.2) for k in range(5)], "s int, share double"),
               "t": spark.createDataFrame([(0, 0.5), (1, 0.3), (2, 0.2)], "t int, share double")}
    rows = source_mixing.rake(cells, targets).collect()
    total = sum(r.weight for r in rows)
    for k in range(5):
        assert abs(sum(r.weight for r in rows if r.s == k) / total - 0.2) < 0.002
    for k, share in enumerate((0.5, 0.3, 0.2)):
        assert abs(sum(r.weight for r in rows if r.t == k) / total - share) < 0.002


def test_sample_follows_the_plan(spark):
    texts = odd_texts() + [(100 + k, prose(k, 30)) for k in range(1500)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "hot").otherwise(F.col("source")))
    plan = source_mixing.sampling_plan(docs, {"source": 0.5, "lang": 1.0})
    rows = plan.collect()
    assert len(rows) == len(texts) and all(0 < r.probability <= 1 for r in rows)
    expected = sum(r.probability * r.tokens for r in rows) / sum(r.tokens for r in rows)
    assert abs(expected - source_mixing.SAMPLED_SHARE) < 0.001
    assert {r.source for r in rows} == {"hot", "", "src0", "src1", "src2"}
    assert abs(sum(r.sampled for r in rows) / sum(r.probability for r in rows) - 1) < 0.1
    assert source_mixing.mix_sources(spark, docs.limit(0), "").count() == 0
    kept = source_mixing.mix_sources(spark, docs, "")
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()


# Web pages made up for the test.
PAGES = [(1, "http://a.example/ü x\r\n", "<p>é</p>" * 40), (2, None, "<p>é</p>" * 40), (3, "u", "short"), (4, "u", "short"),
         (5, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 20), (8, "u", "x𝒳" * 70_000), (9, "u", "<p>é</p>" * 40)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    records = warc_archive.page_records(pages.repartition(3), chunk_chars=1000)
    archives = warc_archive.write_archives(records, new_path(spark, "warc"), archive_bytes=500)
    assert archives.agg(F.sum("records")).first()[0] == len(PAGES)
    chunks = defaultdict(list)
    for r in warc_archive.read_archives(archives, chunk_bytes=4096).collect():
        chunks[int(r.record_id)].append(r)
    for key, _, html in PAGES:
        payload, rows = (html or "").encode(), sorted(chunks[key], key=lambda r: r.chunk_no)
        refers = "1" if key in (2, 9) else None
        assert [r.last for r in rows] == [False] * (len(rows) - 1) + [True]
        assert b"".join(r.data for r in rows) == (b"" if refers else payload)
        assert rows[-1].digest == hashlib.sha256(payload).hexdigest() and rows[-1].payload_bytes == len(payload)
        assert (rows[0].record_type, rows[0].refers_to) == ("revisit" if refers else "response", refers)
        done = b""
        for r in rows if not refers else []:
            done += r.data
            assert r.digest == hashlib.sha256(done).hexdigest()
    assert len(chunks[8]) > 50
    empty = warc_archive.write_archives(warc_archive.page_records(pages.limit(0)), new_path(spark, "warc"))
    assert warc_archive.read_archives(empty).count() == 0


def test_pieces_hold_every_id_once(spark):
    path = packing.default_tokenizer()
    texts = [(k, t) for k, t in odd_texts() if k not in (None, 3)] + [(50 + k, prose(k, 20 + 37 * k % 900)) for k in range(80)]
    texts += [(200, "It's <|endoftext|> they'll  say: a,b 12 'S x.\x85y\u3000z e\u0301 \u0301a ΣΑΣ. THE, don't-'t"), (201, "'s'S''s ..,' A' b'd")]
    tokenizer = Tokenizer.from_file(path)
    want = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.SEPARATOR_ID] for k, t in texts}
    rows = packing.pack_documents(documents(spark, texts).repartition(3), path, sequence_tokens=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        part = want[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and r.doc_tokens == len(want[r.doc_id])
    for key, ids in want.items():
        at = 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == len(ids)
    sizes = Counter()
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        sizes[at] += 1
    assert all(n <= 512 and n & (n - 1) == 0 for n in sizes) and sum(sizes.values()) - sizes[512] <= 3 * 9
    assert packing.pack_documents(documents(spark, texts).limit(0), path).count() == 0
    doubled = packing.pack_documents(documents(spark, odd_texts()), path)
    assert doubled.where("start = 0").count() == len(odd_texts())


def test_packer_fills_gaps_before_opening_sequences():
    packer = packing.Packer(size=10, open_limit=50)
    for k, n in enumerate([7, 3, 6, 4, 5, 5] * 200):
        packer.place(packing.Piece(k, 0, bytes(4 * n), n))
    assert len(packer.closed) >= 590 and all(sum(p.length for p in s) == 10 for s in packer.closed)


def test_terms_skipped_for_their_late_arrival_never_win(spark):
    texts = ["", "one", "a a a b", " ".join(f"w{k % 70}" for k in range(200)), " ".join(f"v{k}" for k in range(900))]
    terms = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", F.explode_outer(weighted_sampling.word_terms(F.col("text"))).alias("t")).select("id", "t.*")
    whole, quick = ({r.id: r.signature for r in weighted_sampling.signatures(terms, ["id"], 200, total).collect()}
                    for total in (None, "total"))
    assert whole == quick and set(whole[0]) == {0.0}


def test_mixture_meets_given_targets_or_shows_what_it_can_reach(spark):
    docs = spark.createDataFrame([(k, "ten words " * 5, "small" if k % 10 == 0 else "large") for k in range(2000)],
                                 "doc_id long, text string, source string")

    def shares(**options):
        plan = source_mixing.sampling_plan(docs, **options)
        return {r.source: round(r.share, 3) for r in source_mixing.expected_shares(plan, "source").collect()}

    even = {"source": {"small": 1, "large": 1}}
    assert shares(targets=even, sampled_share=0.15) == {"small": 0.5, "large": 0.5}
    assert shares(targets=even, sampled_share=0.4) == {"small": 0.25, "large": 0.75}  # all of the small source
    assert shares(targets={"source": {"large": 3}}, sampled_share=0.4) == {"small": 0.0, "large": 1.0}
