"""Token files, packing, the web archive and the source mix: round trips and exact counts."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import mixing, packing, token_files, warc
from riskframe.llm.common import read
from riskframe.llm.queries import tokenizer_file

# made up for the test: special tokens, odd spaces, capitals with rules of their own
ODD_TEXTS = ["it's We'll ÉTÉ <|endoftext|> x<|endoftext|>y", "ΣΑΣ İx ﬁ é b \x1c z 12³ ½", "", None, "word " * 5000, " \n\t "]


@pytest.fixture(scope="module")
def docs(spark, odd):
    extra = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return read(spark, odd, "documents").select("doc_id", "text").union(extra).repartition(5)


@pytest.fixture(scope="module")
def ids(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1] for r in docs.collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_numbers_survive_the_coding():
    for top, wide in ((300, 2), (60_000, 2), (1 << 31, 4)):
        for n in (0, 1, 7, 8, 9, 1000):
            ranks = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
            assert (token_files.decode_ranks(*token_files.encode_ranks(ranks, wide), n, wide) == ranks).all()


def test_token_files_give_back_all_ids_in_order(spark, docs, ids):
    path = token_files.write_token_files(docs, tokenizer_file())
    rows = token_files.stored_documents(spark, path).orderBy("doc_id").collect()
    start = 0
    assert [r["doc_id"] for r in rows] == sorted(ids)
    for r in rows:
        want = ids[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want), crc(want))
        start += len(want)


def test_packing_holds_each_token_once(docs, ids):
    packed = packing.pack(docs, tokenizer_file(), width=256).cache()
    sequences = sorted(packed.select("sequence_id", "length", "padded_length").collect())
    total = sum(map(len, ids.values()))
    assert [s for s, _, _ in sequences] == list(range(-(-total // 256)))
    assert all(n == 256 for _, n, _ in sequences[:-1]) and sum(n for _, n, _ in sequences) == total
    last = sequences[-1]
    assert last[2] == (last[1] if last[1].bit_count() == 1 else 256)
    found, ends = {}, {}
    for p in sorted(packing.piece_digests(packed).collect(), key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
        assert p["start"] == found.get(p["doc_id"], 0) and p["doc_tokens"] == len(ids[p["doc_id"]])
        found[p["doc_id"]] = p["start"] + p["length"]
        assert p["ids_crc32"] == crc(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]])
    assert found == {d: len(x) for d, x in ids.items()}


def test_empty_table_has_no_tokens(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.stored_documents(spark, token_files.write_token_files(none, tokenizer_file())).count() == 0
    assert packing.pack(none, tokenizer_file()).count() == 0


def test_archive_gives_back_the_records(spark):
    # made-up pages: copies, an empty and a null page, an address with a line break
    pages = [(5, "http://a/1", "<p>é</p>"), (3, "http://a/2", "<p>é</p>"), (9, "http://a\nWARC-Type: x", "<p>é</p>"), (4, None, ""), (2, "u", None), (7, "u", "<b>")]
    first = {"<p>é</p>": 3, "": 2, "<b>": 7}
    for limit in (0, 4):
        path = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), limit, broadcast_ids=limit)
        got = {r["page_id"]: r for r in warc.read_index(spark, path).collect()}
        records = {r["page_id"]: bytes(r["record"]) for r in warc.read_records(spark, path).collect()}
        assert spark.read.parquet(f"{path}/payloads").count() == (3 if limit == 0 else 4)
        for page_id, _, html in pages:
            body, r = (html or "").encode(), got[page_id]
            holder = first[html or ""] if len(body) >= limit else page_id
            digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert tuple(r) == (page_id, len(body), digest, "response" if holder == page_id else "revisit", None if holder == page_id else holder)
            head, _, rest = records[page_id].partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n") and f"sha1:{digest}".encode() in head
            assert rest == (body if holder == page_id else b"") + b"\r\n\r\n"
    empty = warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_index(spark, empty).count() == 0 and os.path.basename(empty)


def test_archive_has_one_record_for_each_row(spark):
    # made-up pages: a row twice, one id with two contents, one of them a copy, and a page without an id
    pages = [(3, "u", "<p>a"), (3, "u", "<p>a"), (4, "u", "<p>a"), (4, "u", "<p>b"), (None, "u", "<p>c")]
    path = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = sorted(warc.read_index(spark, path).select("page_id", "record_type", "refers_to").collect(), key=str)
    assert [tuple(r) for r in got] == [
        (3, "response", None), (3, "response", None), (4, "response", None), (4, "revisit", 3), (None, "response", None)]
    records = [bytes(r["record"]) for r in warc.read_records(spark, path).collect()]
    fields = [dict(line.split(b": ", 1) for line in r.partition(b"\r\n\r\n")[0].split(b"\r\n")[1:]) for r in records]
    ids = {f[b"WARC-Record-ID"]: f for f in fields}
    assert len(ids) == 5 and all({b"WARC-Type", b"WARC-Date", b"Content-Length"} <= set(f) for f in fields)
    assert all(ids[f[b"WARC-Refers-To"]][b"WARC-Payload-Digest"] == f[b"WARC-Payload-Digest"] for f in fields if b"WARC-Refers-To" in f)
    bodies = [r.partition(b"\r\n\r\n")[2].strip() for r in records]
    assert sorted(bodies) == [b"", b"<p>a", b"<p>a", b"<p>b", b"<p>c"]


def test_targets_share_everything_and_respect_the_limit():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert targets == {"a": 30, "b": 300, "c": 0, None: 780}
    assert mixing.source_targets({}) == {}


def test_mix_takes_what_it_should(spark, odd):
    docs = read(spark, odd, "documents")
    sized = mixing.measured(docs)
    rows = mixing.mix(sized).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    assert abs(sum(x[0]["target"] for x in by_source.values()) - sum(r["size"] for r in rows)) < 1
    for group in by_source.values():
        taken = sum(r["size"] * r["times"] for r in group)
        assert abs(taken - group[0]["target"]) <= max(r["size"] for r in group) / 2 + 1
        assert max(r["times"] for r in group) <= 3 and max(r["times"] for r in group) - min(r["times"] for r in group if r["size"]) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(sized.repartition(7)).collect()))
    assert mixing.mix(mixing.measured(docs.limit(0))).count() == 0


def test_quality_weights_raise_the_chance(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'s' source", "10L size", "if(id % 2 = 0, 1.0D, 0.25D) quality")
    # a heavy second source takes most of the words, so that this one is drawn in part
    docs = docs.union(spark.range(4000, 8000).selectExpr("id", "'a'", "10L", "1.0D"))
    taken = [r["doc_id"] % 2 for r in mixing.mix(docs).where("source = 's' and times > 0").collect()]
    assert 0.6 < taken.count(0) / len(taken) < 0.9
