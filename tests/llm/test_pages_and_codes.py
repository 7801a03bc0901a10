"""Code search, page texts, archives and token counts against plain Python."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortwise.llm import hamming_search, html_text, queries, token_counts, warc


def test_code_search_matches_brute_force(spark):
    dice = random.Random(5)
    centres = [dice.getrandbits(64) for _ in range(12)]
    codes = {i: dice.choice(centres) ^ (dice.getrandbits(64) & dice.getrandbits(64) & dice.getrandbits(64)) for i in range(900)}
    codes |= {i: codes[3] for i in range(900, 930)}  # a group of copies, and so many ties
    rows = [(i, int(np.uint64(c).astype(np.int64))) for i, c in codes.items()] + [(None, 1), (5000, None)]
    frame = spark.createDataFrame(rows, "id bigint, code bigint")
    found = hamming_search.nearest_codes(frame, frame.filter("id % 20 = 0"), k=7, shard_rows=300, block_rows=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    asked = [i for i in codes if i % 20 == 0]
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:7] for q in asked}


def test_code_search_with_few_rows(spark):
    two = spark.createDataFrame([(0, 5), (1, -1)], "id bigint, code bigint")
    assert [tuple(r)[1:3] for r in hamming_search.nearest_codes(two, two.filter("id = 0")).collect()] == [(1, 1)]
    assert hamming_search.nearest_codes(two.limit(0), two).count() == 0


def test_sign_codes(spark):
    vectors = [(0, [1.0] * 64), (1, [-1.0] * 63 + [2.0]), (2, None), (3, [0.5, -1.0, 3.0])]
    frame = spark.createDataFrame(vectors, "id int, v array<float>")
    found = {r.id: r.c for r in frame.select("id", hamming_search.sign_code(F.col("v")).alias("c")).collect()}
    assert found == {0: -1, 1: -(1 << 63), 2: None, 3: 5}


TEXT = "This is the first paragraph of the story, and it has more than enough of the usual words in it to count."
PAGES = {  # made up for the tests
    None: "",
    "": "",
    "<p>" + TEXT: TEXT,
    f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><header><h1>Head &amp; line</h1></header>"
    f"<p>{TEXT}<p>Short.<br>Next &lt;b&gt;</p><aside>Buy this</aside><div class='comments'><p>{TEXT}</p></div></article>"
    f"<footer>{TEXT}</footer></body></html>": f"Head & line\n{TEXT}\nShort. Next <b>",
    f"<body><div id=sidebar>{TEXT}</div><h2>Title</h2><div>{TEXT}\n\n <i>more</i></div><form>{TEXT}</form>"
    f"<script>var a='</p>';</script><!-- {TEXT} --><p><a href=y>{TEXT}</a></p>": f"Title\n{TEXT} more",
    f"<article><p><b>Open<br><p>{TEXT}</p><p>End": f"Open\n{TEXT}\nEnd",
    f"<article><p>a < b & c &copy; &#233;&nbsp;d</p><p>{TEXT}</p></article>": f"a < b & c © é d\n{TEXT}",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert html_text.main_text(html) == PAGES[html]


PROSE = "This is the story of a river and of the people who live by it, as they told it to us in the spring."
REPLY = "<p>I was there and it is all true, but the river was higher than you say and the people were not so many.</p>"


@pytest.mark.parametrize("html", [
    f'<div class="content-sidebar-wrap"><article><p>{PROSE}</p></article></div><div class="sidebar">{REPLY}</div>',
    f'<div class="site no-sidebar"><main><p>{PROSE}</p><div id="comments"><article>{REPLY * 3}</article></div></main></div>',
    f'<div class="site no-sidebar"><article><p>{PROSE}</p></article><div class="related"><article>{REPLY * 3}</article></div></div>',
    f'<div class="header-wide"><div><p>{PROSE}</p></div></div><div class="footer"><p>All rights reserved</p></div>',
    f'<article><p>{PROSE}</p><div class="ad">{REPLY * 3}</div></article>',
    f'<div><p>{PROSE}</p></div><div class="comments">{REPLY * 3}</div>',
])
def test_names_of_layouts_do_not_hide_the_article(html):
    assert html_text.main_text(f"<html><body>{html}</body></html>") == PROSE


@pytest.mark.parametrize("before, between", [
    ("<body><article><p title=it's>", "<p>"),
    ('<body><article><p class="a"">', "<p class='b' '>"),
    ("<head><title>T</title><meta charset=utf-8><article><p>", "<p>"),
    ("<head><link rel=x><script>var a = '<p>';</script><p>", "<p>"),
    ('<article><p>', '</p><svg class="i"/><p>'),
    ('<article><p>', '</p><svg viewBox="0 0 1 1"><path d="M0"/><title>Icon</title></svg><p>'),
    ('<article><p>', '</p><object data=x><p>'),
    ('<article><p data-a = "x > y" data-b= z>', "<p a==b c=>"),
    ("<article><p a='1'b=\"2\">", "<p a=/x/y/>"),
])
def test_careless_markup_loses_no_paragraph(before, between):
    assert html_text.main_text(f"<html>{before}{PROSE}{between}{PROSE} Again.</p>") == f"{PROSE}\n{PROSE} Again."


def test_page_texts_keep_every_row(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    found = queries.page_texts(spark, sf0001).collect()
    assert len(found) == pages.count() and all(r.n_chars == len(r.text) for r in found)


def test_archives_round_trip(spark, scratch_dir):
    long = "é<p>" * 600_000
    rows = [(5, "http://a.example/ x\n", "same"), (3, None, "same"), (9, "u", None), (8, "u", ""), (7, "u", long), (2, "u", "once"),
            (10, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("id", F.lit(0)).coalesce(2)
    folder = os.path.join(scratch_dir, "archives")
    found = {int(r.record_id.rsplit(":")[-1]): r for r in warc.archive_pages(pages, folder=folder).collect()}
    assert sorted(found) == sorted(r[0] for r in rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: "urn:page:3", 9: "urn:page:8"}
    streams, records = (f"{folder}/{part}" for part in ("streams", "records"))
    wholes = sorted(b"".join(sorted(warc.split_records(iter([gzip.open(f"{streams}/{n}").read()])))) for n in os.listdir(streams))
    again = sorted(b"".join(sorted(warc.split_records(iter([gzip.open(f"{records}/{n}").read()]))))
                   for n in os.listdir(records) if n.endswith(".gz"))
    assert wholes == again
    assert len(found) == sum(len(open(f"{records}/{n}").readlines()) for n in os.listdir(records) if n.endswith(".index"))


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id int, url string, html string")
    found = warc.archive_pages(pages, least_revisit=3).filter("record_type = 'revisit'").collect()
    assert [(r.record_id, r.refers_to) for r in found] == [("urn:page:4", "urn:page:3")]
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_broken_archive_is_an_error():
    record = warc.record_bytes("urn:page:1", "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert list(warc.split_records(iter([record[:9], record[9:] + record]))) == [record, record]
    with pytest.raises(ValueError):
        list(warc.split_records(iter([record[:-9]])))


def test_token_counts_equal_the_library(spark, sf0001):
    path = queries.tokenizer_file(queries.WORD_VOCABULARY)
    odd = [None, "", "It's DON'T we'll 'Sabc --'s", "<|endoftext|> x<|endoftext|>y <|x", "É é ÿ ß İ ǅ ı µ ª º × ÷", "a b \x1cq\x1d \x85",
           "１２ 12 ½²", "日本 🙂", "́x y​ é", "word " * 30_000, "x" * 50_000]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], docs.schema)).withColumn("N_TOKENS", F.lit(1))
    counted = token_counts.count_tokens(docs, path)
    assert counted.columns[-1] == "n_tokens_"
    library = Tokenizer.from_file(path)
    for row in counted.collect():
        assert row.n_tokens_ == len(library.encode(row.text or "", add_special_tokens=False).ids), row.doc_id


def test_an_id_asked_twice_is_answered_once(spark):
    rows = [(i, i) for i in range(30)] + [(0, 0), (20, 20)]
    frame = spark.createDataFrame(rows, "id bigint, code bigint")
    found = hamming_search.nearest_codes(frame, frame.filter("id % 20 = 0"), k=5).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, rank) for q in (0, 20) for rank in range(1, 6)]


def test_a_repeated_id_keeps_each_payload(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (2, "u", "other")], "page_id int, url string, html string")
    found = sorted((r.record_id, r.payload_bytes, r.record_type) for r in warc.archive_pages(pages).collect())
    assert found == [("urn:page:1", 4, "response"), ("urn:page:2", 4, "revisit"), ("urn:page:2", 5, "response")]


def test_addresses_of_shared_folders():
    assert warc.plain_address("s3a://bucket/x") == "s3://bucket/x" and warc.plain_address("file:/a/b") == "file:///a/b"
