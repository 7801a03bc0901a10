"""Quality rules, near-duplicates, secret scans, source mixing and pieces against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortwise.llm import mixing, near_duplicates, pieces, quality, queries, secrets
from cohortwise.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string"


def word_counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for these tests, from none to very long."""
    return [None, "", " \n\t ", "word", "a b c a b c\n\na b c\n", "é ü  x #|# y", "x " * 60_000,
            "one two three four " * 40, "\u0085 \x1c odd \x0b spaces \x0c", "\n".join(["same line here"] * 30)]


def test_quality_statistics_match_plain_python(spark, odd_texts):
    rows = [(i, text, None, None) for i, text in enumerate(odd_texts)]
    found = quality.judge_quality(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        expected = word_counts(row.text or "")
        assert tuple(row.quality)[:5] == expected, row.doc_id
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert row.quality.base_failed == failed and (not failed or not row.quality.kept)


def test_quality_rejects_marked_up_texts_and_keeps_prose(spark):
    dice = random.Random(3)
    words = ["".join(dice.choices("aeiourstnl", k=dice.randint(2, 9))) for _ in range(900)]
    prose = [" ".join(dice.choices(words, k=60 + i)) for i in range(120)]
    junk = [text.replace(" ", "### ") for text in prose[:12]]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(prose + junk)], SCHEMA)
    docs = docs.withColumn("QUALITY", F.lit(1)).withColumn("n_words", F.lit("x"))
    judged = quality.judge_quality(docs)
    assert judged.columns == [*docs.columns, "quality_"]
    kept = {r.doc_id for r in judged.filter("quality_.kept").select("doc_id").collect()}
    assert kept == set(range(120))


def test_quality_of_an_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(label[j] for j, b in prints.items() if (a ^ b).bit_count() <= bits)
            changed |= low != label[i]
            label[i] = low
    return label


def test_near_duplicates_match_brute_force(spark, sf0001, odd_texts):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(odd_texts)], "doc_id bigint, text string")
    docs = docs.union(odd)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = plain_components(prints)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(prints)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4])
def test_no_link_is_missed_at_any_distance(spark, bits):
    base = [0, 2**64 - 1, 0x0123456789ABCDEF, 1 << 63]
    flips = [0, 1, 3, 1 << 63, 3 << 62, 7 << 30, 0b10101, 1 | 1 << 32 | 1 << 63, 1 << 5 | 1 << 40 | 1 << 41 | 1 << 63]
    prints = sorted({b ^ f for b in base for f in flips})
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    found = near_duplicates.linked_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"), bits).collect()
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= bits}
    assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in found} == expected and len(found) == len(expected)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (5, 6), (6, 5), (70, 70)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "x int, y int")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 60)}}
    assert connected_components(spark.createDataFrame([], "x int, y int")).count() == 0


ASSIGN = re.compile(r"""(?a:(?i:(password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


# Credentials made up for the tests; none of them opens anything.
CREDENTIALS = ["password=token=abcdefgh", "secret=token:abcdefgh", "TOKEN\" : 'é", "😀 api_key: " + "ab12" * 8, "AKIA" + "X" * 16,
               "AKIA" + "X" * 15 + " " + "f" * 24 + "g", "apikey==abcde", "passwd = ab password = abcdef", None, "",
               "secret:" + "a1" * 5000 + " é " + "token=123456 " * 300, "Password = " + "0" * 30]


def test_secret_spans_match_plain_python(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(CREDENTIALS)], docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = secrets.scan_secrets(docs.union(docs.limit(5))).collect()
    assert len(found) == len(texts) + 5
    for row in found:
        own = [(s.start, s.end, secrets.RULES[s.rule].kind) for s in row.spans if s.rule < 3]
        assert own == plain_spans(texts[row.doc_id]), row.doc_id


def test_secret_findings_digest(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in queries.secret_findings(spark, sf0001).collect():
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            sum(kind == k for _, _, kind in spans) for k in ("assign", "access", "hex"))


def test_ledger_scans_only_unseen_pairs(spark, scratch_dir):
    ledger = os.path.join(scratch_dir, "ledger")
    first = spark.createDataFrame([(1, "token=abcdef"), (2, "token=abcdef"), (3, "plain")], "doc_id bigint, text string")
    second = first.union(spark.createDataFrame([(4, "token=abcdef"), (5, "f" * 24)], first.schema))
    assert secrets.scan_secrets(first, ledger=ledger).filter("size(spans) > 0").count() == 2
    seen = spark.read.parquet(f"{ledger}/scanned").count()
    assert seen == 2 * len(secrets.RULES)
    again = {r.doc_id: len(r.spans) for r in secrets.scan_secrets(second, ledger=ledger).collect()}
    assert again == {1: 1, 2: 1, 3: 0, 4: 1, 5: 1}
    assert spark.read.parquet(f"{ledger}/scanned").count() == seen + len(secrets.RULES)
    newer = tuple(secrets.Rule(r.kind, r.pattern, r.group, 7, 2) if r.kind == "assign" else r for r in secrets.RULES)
    assert secrets.scan_secrets(second, ledger=ledger, rules=newer).filter("size(spans) > 0").count() == 1
    assert spark.read.parquet(f"{ledger}/scanned").count() == seen + len(secrets.RULES) + 3


def test_redaction_leaves_the_rest(spark):
    rows = [(1, "a token=abcdef b " + "f" * 24 + " c", 9), (2, "é secret: " + "0" * 24, 9), (3, None, 9), (4, "clean", 9)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, spans int")
    found = secrets.redact_secrets(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in found.collect()) == sorted(
        [(1, "a [secret] b [secret] c")] * 2 + [(2, "é [secret]"), (3, None), (4, "clean")], key=lambda r: r[0])


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in over}
        free -= over
    return target


def test_private_keys_are_hidden_whole(spark):
    # All keys here are made up for the test.
    line, begin, end = "MIIEvQ+/" * 8, "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    texts = {
        f"a\n{begin}\n{line}\n{line}\nQUJD==\n{end}\nb": "a\n[secret]\nb",
        f"a\n{begin}\r\n{head}\n{line}\r\n{end} b": "a\n[secret] b",
        f'k = "{begin}\\n{line}\\nQUJD\\n{end}\\n"': 'k = "[secret]\\n"',
        f"a {begin}\n{head}\n{line}\n{line}\nQUJD\n\nSome prose": "a [secret]\n\nSome prose",
        f"{begin}\n{line}\nSome prose\n{begin}\n{line}\n{end}": "[secret]\nSome prose\n[secret]",
        f"{begin}\n" + f"{line}\n" * 20_000 + end: "[secret]",
        f"The line {begin} opens a key.": "The line [secret] opens a key.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_mix_meets_its_targets(spark):
    rows = [(i, None if i % 9 == 0 else f"s{i % 5 * (i % 3)}", (i * 37) % 400 if i % 11 else 0, 1.0 if i % 4 else 0.1)
            for i in range(3000)] + [(1, "s2", 50, 1.0)] * 3 + [(9000, "no words", 0, 1.0)]
    frame = spark.createDataFrame(rows, "id bigint, source string, size bigint, quality double")
    mix = mixing.mix_sources(frame).collect()
    assert len(mix) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    for r in mix:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert r.taken >= r.size * math.floor(r.target / max(1, r.source_size))
    expected = plain_targets(sizes)
    for r in mix:
        assert r.target == pytest.approx(expected[r.source])
    assert {s: round(t) for s, t in expected.items()} == pytest.approx(dict(taken), abs=1)
    assert sorted(mix) == sorted(mixing.mix_sources(frame.repartition(7)).collect())


def test_mix_prefers_better_documents(spark):
    frame = spark.range(4000).selectExpr("id", "concat('s', id % 3) source", "10L size", "if(id % 2 = 0, 1D, 0.1D) quality")
    good, bad = (mixing.mix_sources(frame, most=1.0, share=0.5).filter(f"id % 2 = {k}").agg(F.sum("taken")).first()[0] for k in (0, 1))
    assert good > 2 * bad


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "id bigint, source string, size bigint, quality double")
    assert mixing.mix_sources(empty).count() == 0



def test_pieces_equal_the_reference_library_and_decode(spark, odd_texts):
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    texts = odd_texts + ["▁marker ▁ in text", "  two  spaces ", "日本語 🙂", "\u0000 nul", "<s> </s> <0x41>", "a" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "pieces int, text string")
    encoded = pieces.encode_pieces(docs, model)
    assert encoded.columns == ["pieces", "text", "pieces_"]
    library = SentencePieceProcessor(model_file=model)
    for row in pieces.decode_pieces(encoded, F.col("pieces_.ids"), model, into="back").collect():
        assert row.pieces_.ids == library.encode(row.text or "") and row.pieces_.verified
        assert row.back == library.decode(row.pieces_.ids)


def test_bins_stay_small_whatever_the_qualities(spark):
    keys = spark.range(40_000).selectExpr("id", "-ln((pmod(xxhash64(id), 999983) + 0.5) / 999983) / if(id % 10 = 0, 1D, 0.05D) key")
    borders = keys.agg(F.percentile_approx("key", [i / 64 for i in range(65)], 1000).alias("borders"))
    binned = keys.crossJoin(F.broadcast(borders)).select("key", mixing._bin(F.col("key"), F.col("borders"), F.lit(200)).alias("bin"))
    found = binned.orderBy("key").toPandas()
    assert found["bin"].is_monotonic_increasing and found["bin"].value_counts().max() < 1000
    rows = [(i, "s", 10, None) for i in range(20)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "id bigint, source string, size bigint, quality double")).collect()
    assert len(mixed) == 20 and sum(r.taken for r in mixed) == 300
