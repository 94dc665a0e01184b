"""Packing, secrets, licences, benchmark passages and WARC records: round trips and plain-Python versions."""

import gzip
import json
import math
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from mgtables.llm import decontamination, license_scan, packing, secret_scan, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, window):
    """Best-fit decreasing without counts: the number of windows."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fit = [r for r in rooms if r >= n]
        if fit:
            rooms.remove(min(fit))
        rooms.append((min(fit) if fit else window) - n)
    return len(rooms)


def test_plan_equals_placing_one_by_one():
    rng = random.Random(1)
    for _ in range(60):
        lengths = [rng.randint(1, 64) for _ in range(rng.randint(1, 200))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        used = defaultdict(set)
        plan = packing.best_fit_plan(counts, 64)
        for k, (length, rank, first, each, offset) in enumerate(plan):
            end = next((p[1] for p in plan[k + 1 :] if p[0] == length), counts[length])
            for j in range(end - rank):
                place = range(offset + j % each * length, offset + (j % each + 1) * length)
                assert place.stop <= 64 and not used[first + j // each] & set(place)
                used[first + j // each] |= set(place)
        assert sum(map(len, used.values())) == sum(lengths)
        assert len(used) == one_by_one(lengths, 64)


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    words = ["The", "cat,", "don't", "ÉTÉ", "naïve", "x1", "...", "á", "ά", "ΣΑΣ", "K", "<|endoftext|>", "tab\there", "nb sp", "Ünï.", "it's!", "\x1c", "İ"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 40, 3000]))) for _ in range(30)] + [None, "", "\n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    pieces = packing.pack(docs, TOKENIZER, with_ids=True).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    found = defaultdict(dict)
    for p in pieces:
        found[p.doc_id][p.start] = p
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
    for i, text in enumerate(texts):
        ids = [x for _, p in sorted(found[i].items()) for x in p.ids]
        assert ids == encode(text or "", add_special_tokens=False).ids + [1]
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    rows = packing.sequences(packing.pack(docs, TOKENIZER, with_ids=True)).collect()
    assert sum(len(r.ids) for r in rows) == sum(p.length for p in pieces)
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def plain_spans(text):
    found = []
    for m in re.finditer(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.A):
        if len(m[1]) >= 8:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_pattern_spans_equal_a_plain_version(spark):
    rng = random.Random(7)
    # Made-up credentials and near misses.
    parts = ["password: hunter2hunter2", "TOKEN='abc", "secret:token: longvalue1", "api_key=password=12345678", "AKIAABCDEFGH1234", "AKIAABC", "ApiKey = \"x.y-z=/+_9\"",
             "0123456789abcdef" * 2, "0123456789abcdef", "é😀", " ", "\n", "passwd", "=", "token=", "deadbeef" * 5]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secret_scan.scan(docs).select("row.doc_id", secret_scan.as_text(F.col("base")).alias("b")).collect()
    assert {r.doc_id: r.b for r in got} == {i: plain_spans(t) for i, t in enumerate(texts)}


def plain_entropy(text, window):
    parts = [text[i : i + window] for i in range(len(text) - window + 1)]
    return max((-sum(p.count(c) / window * math.log2(p.count(c) / window) for c in set(p)) for p in parts), default=0)


def test_sliding_entropy_and_allow_list(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefgh01"[: rng.randint(1, 10)]) for _ in range(rng.randint(1, 50))) for _ in range(80)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.top_entropy(F.col("t"), 20).alias("e")).collect()
    assert all(abs(r.e - plain_entropy(r.t, 20)) < 1e-9 for r in got)
    # A made-up key, a UUID, a plain number and a long word.
    rows = [(1, "key kJ8s0dLq2Zx7Vb4NmT9wYc3R end"), (2, "0f8fad5b-d9cb-469f-a165-70867728950e"), (3, "1" * 30), (4, "donaudampfschifffahrtsgesellschaft2")]
    spans = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", secret_scan.as_text(F.col("spans")).alias("s")).collect()
    assert {r.doc_id: r.s for r in spans} == {1: "entropy:4:28", 2: "", 3: "", 4: ""}


def test_licence_notices(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    rows, want = [], set()
    for i, (name, text) in enumerate(license_scan.NOTICES * 12):
        before = rng.randint(0, 150)
        rows.append((i, f"{filler(before)} {text.upper()} {filler(rng.randint(0, 90))}"))
        want.add((i, name, before))
    rows += [(9000, None), (9001, ""), (9002, filler(400)), (9003, "Released under the law of the land.")]
    got = {(r.doc_id, r.license, r.first_word) for r in license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want


def test_short_notices_are_found_among_any_words():
    rng = random.Random(15)
    filler = lambda n: " ".join(f"w{rng.randrange(50000)}" for _ in range(n))
    before = [rng.randint(0, 40) for _ in range(3000)]
    texts = [f"{filler(n)} Released under the MIT License. {filler(40)}" for n in before]
    found = license_scan.Templates(license_scan.NOTICES).matches(texts)
    assert sorted(found) == [(i, "MIT", n, 5, 1.0) for i, n in enumerate(before)]


def test_each_text_is_searched_on_its_own():
    rng = random.Random(16)
    filler = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    known = license_scan.NOTICES + license_scan.LICENSES
    templates = license_scan.Templates(known)
    apache, mit = known[1][1].split(), known[3][1].split()
    texts = [" ".join(apache)] * 6 + [" ".join(mit[:14]), " ".join(mit[14:]), None, "", f"{' '.join(mit)} {filler(3)} {' '.join(mit)}"]
    texts += [" ".join(apache[-9:] + apache), *(f"{filler(rng.randrange(300))} {text} {filler(9)}" for _, text in known * 3)]
    alone = [(n, *m[1:]) for n, text in enumerate(texts) for m in templates.matches([text])]
    assert list(templates.matches(texts)) == alone
    words = lambda text: len(license_scan.tokens(text))
    assert [m[:4] for m in alone if m[0] < 12] == [
        *((n, "Apache-2.0", 0, words(texts[0])) for n in range(6)), (10, "MIT", 0, len(mit)), (10, "MIT", len(mit) + 3, len(mit)), (11, "Apache-2.0", 9, len(apache))]
    assert [(m[1], m[3]) for m in alone if m[0] >= 12] == [(name, words(text)) for name, text in known * 3]


def test_benchmark_passages_also_when_reordered(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(30) for _ in range(20)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "w1 w2"), (92, "")], "item_id long, text string")
    text = lambda *parts: " ".join(" ".join(p) for p in parts)
    rows = [(i, text(words(50), w, words(9)).title()) for i, w in enumerate(items)]
    rows += [(100 + i, text(w[15:], words(40), w[:15])) for i, w in enumerate(items)]
    rows += [(200 + i, text(words(40), w[:12], words(40))) for i, w in enumerate(items)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find(docs, benchmark).collect()}
    assert got == {(k + i, i) for i in range(20) for k in (0, 100)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {*range(200, 220), 300, 301}
    assert decontamination.find(docs, benchmark.limit(0)).count() == 0


def test_tiles_are_common_and_apart():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ([rng.randint(1, 3) for _ in range(rng.randint(3, 25))] for _ in range(2))
        tiles = decontamination.tile(item, text, 3)
        for side in (0, 1):
            places = [p for t in tiles for p in range(t[side], t[side] + t[2])]
            assert len(places) == len(set(places))
        assert all(item[i : i + n] == text[j : j + n] and n >= 3 for i, j, n in tiles)


def test_warc_records_refer_to_their_source(spark):
    page = b"<html lang=fr><head><title>A &amp; B</title></head><body><p>Caf\xe9<script>x()</script></p><a href='/x'>link</a></body></html>"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.org/b", "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:GIVEN"}
    rows = [(1, source, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page), (2, {"WARC-Type": "request"}, b""), (3, {"WARC-Type": "response"}, None)]
    responses = spark.createDataFrame(rows, "page_id long, headers map<string,string>, block binary")
    got = {(r.page_id, r.headers["WARC-Type"]): r for r in warc.derivatives(responses).collect()}
    assert set(got) == {(1, "metadata"), (1, "conversion"), (3, "metadata"), (3, "conversion")}
    text = got[1, "conversion"]
    assert bytes(text.block).decode() == "Café\nlink"
    assert text.headers["WARC-Refers-To"] == "<urn:uuid:1>" and text.headers["WARC-Block-Digest"] == warc.digest(bytes(text.block))
    data = json.loads(bytes(got[1, "metadata"].block))
    assert data["source"] == source and data["payload_digest"] == "sha1:GIVEN" and data["links"] == ["http://a.org/x"]
    assert (data["title"], data["language"], data["http"]) == ("A & B", "fr", [["Content-Type", "text/html; charset=latin-1"]])
    head, block = bytes(warc.derivatives(responses).where("page_id = 1").select(warc.serialised(F.col("headers"), F.col("block")).alias("x")).collect()[1].x).split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.0\r\n") and block == bytes(text.block) + b"\r\n\r\n"


def test_encoded_bodies_and_repeated_headers():
    page = "<p>Hello</p><p>wörld</p>".encode()
    chunked = lambda body, n: b"".join(b"%x;x=1\r\n%s\r\n" % (len(body[i : i + n]), body[i : i + n]) for i in range(0, len(body), n)) + b"0\r\n\r\n"
    deflated = zlib.compress(page)
    cases = [
        ("Transfer-Encoding: chunked", chunked(page, 5)), ("Transfer-Encoding: chunked", page), ("Content-Encoding: gzip", gzip.compress(page)),
        ("Content-Encoding: gzip", page), ("Content-Encoding: gzip", gzip.compress(page[:12]) + gzip.compress(page[12:])), ("content-encoding: deflate", deflated),
        ("Content-Encoding: deflate", deflated[2:-4]), ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(page), 7)),
        ("Content-Encoding: gzip", gzip.compress(page)[:-6]),
    ]
    for headers, body in cases:
        (_, metadata), (_, text) = warc.derive({}, f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n{headers}\r\n\r\n".encode() + body)
        assert text.decode() == "Hello\nwörld"
        data = json.loads(metadata)
        assert data["http"][:2] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]] and data["payload_digest"] == warc.digest(body)
    ids = {headers["WARC-Record-ID"] for text in (b"a", b"b", b"b") for headers, _ in warc.derive({}, text)}
    assert len(ids) == 4


def test_unclosed_tags_take_no_longer_than_others():
    start = time.monotonic()
    for tag in ("<script>x", "<!-- ", "<p ", "<a href", "<title>", "<html ", "<head>", "<head><style>", "<head></head><script>", "<a href='"):
        for end in ("", ">"):
            warc.read_page(tag * (2_000_000 // len(tag)) + end)
    assert time.monotonic() - start < 60
    # What stands after a script that never ends is shown.
    page = warc.read_page("<head><title>A</title><script>'</head>'</script><link></head>one<script>two<b>three</b><!--x--><pre>four</pre>")
    assert (page.title, page.text) == ("A", "onetwothree\nfour")
