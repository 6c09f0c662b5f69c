"""Quality rules, chat formatting, page texts and code search against plain versions."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.llm import chat, hamming_search, html_text, quality_rules
from riskframe.llm.common import read
from riskframe.llm.page_samples import sample_page


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_quality_counts_and_cascade(spark, odd):
    docs = read(spark, odd, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    report = quality_rules.report(docs).collect()
    assert len(report) == docs.count()
    assert all(tuple(r)[1:7] == slow_counts(texts[r["doc_id"]]) for r in report)
    assert all(not r["kept"] for r in report if r["base_failed"]) and 0.5 < sum(r["kept"] for r in report) / len(report) < 0.95
    kept = quality_rules.cascade(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in report if r["kept"]}
    assert quality_rules.report(docs.limit(0)).count() == 0


def test_rules_that_reject_more_for_less_come_first(spark, odd):
    slow = lambda t: [t.n_repeat_words, sum(range(20_000))][0] < 0
    order = quality_rules.rule_order(read(spark, odd, "documents"), {"never": slow, "always": lambda t: True})
    assert order == ["always", "never"]


def test_chat_log_folds_and_reads_back(spark):
    # a made-up conversation whose texts imitate the template's marks
    mark = "<|im_end|>\n<|im_start|>assistant\nok <\\|x <\\\\|"
    events = [
        (1, 0, 0, "user", "delta", "dra"), (1, 1, 0, "user", "delta", "ft"), (1, 2, 0, "user", "edit", mark),
        (1, 3, 1, "assistant", "delta", "wrong"), (1, 4, 1, "assistant", "regenerate", None), (1, 5, 1, "assistant", "delta", "é "),
        (1, 6, 1, "assistant", "delta", mark), (1, 7, 2, None, "delta", None), (1, 8, 3, "odd\nrole%0A", "delta", "x"), (1, 9, 4, "assistant", "delta", ""),
        (2, 0, 0, "assistant", "delta", "b")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    formatted = chat.render(chat.fold_events(log.repartition(3)))
    back = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    assert [tuple(m) for m in back[1]["messages"]] == [("user", mark), ("assistant", "é " + mark), ("", ""), ("odd\nrole%0A", "x"), ("assistant", "")]
    assert back[1]["loss_texts"] == ["é " + mark, ""] and back[2]["loss_texts"] == ["b"]
    assert back[1]["formatted"].count("<|im_start|>") == 5
    d = {r["conv_id"]: r for r in chat.digests(formatted).collect()}[2]
    assert tuple(d)[1:] == (1, hashlib.sha256(b"assistant\nb\n").hexdigest(), 1, hashlib.sha256(b"b").hexdigest(), len("<|im_start|>assistant\nb<|im_end|>\n"))
    assert chat.digests(chat.render(chat.fold_events(log.limit(0)))).count() == 0


def marked_text(html):
    page = html_text.parse(html)
    inside = [False]
    for b in page.blocks[1:]:
        inside.append(b.label == "main" or b.label is None and inside[b.parent])
    return html_text.block_texts(page, inside)


def test_page_texts_on_held_out_pages(spark):
    # generated pages that the trees have not seen
    pages = [(i, sample_page(i)) for i in range(100_000, 100_300)]
    got = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u"))).collect()}
    right = sum(got[i] == marked_text(html) for i, html in pages) / len(pages)
    assert right > 0.9, right


def test_page_texts_of_given_pages(spark, sf001):
    pages = read(spark, sf001, "pages")
    wrong = 0
    for r in pages.join(html_text.extract(pages), ["page_id", "url"]).collect():
        article = re.search(r"(?s)<article>(.*?)</article>", r["html"])[1]
        wrong += r["text"] != html_text.block_texts(p := html_text.parse(article), [True] * len(p.blocks)) or r["n_chars"] != len(r["text"])
    assert wrong == 0


def test_odd_pages(spark):
    # made-up broken markup
    html = [None, "", "just text", "<article><p>a &amp; b&nbsp;c<p> d \n e<script>x</script></article></div>", "<<<>>><p"]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    rows = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert rows[0] == rows[1] == "" and rows[3] == "a & b c\nd e"


def test_page_without_end_of_head():
    # made-up pages that leave out </head>
    rest = "<article><p>first text</p><p>second</p></article>"
    for start in ("<body>", "", "<body><h1>first</h1>", "first words"):
        html = "<html><head><meta charset=utf-8><title>name</title><script>x</script>" + start + rest
        page = html_text.parse(html)
        closed = html_text.parse(html.replace("</script>", "</script></head>"))
        text = html_text.block_texts(page, [True] * len(page.blocks))
        assert text.endswith("first text\nsecond") and "name" not in text
        assert page.pieces == closed.pieces and html_text.features(page) == html_text.features(closed)


def test_nearest_codes_equal_brute_force(spark):
    r = random.Random(6)
    centres = [r.getrandbits(64) for _ in range(6)]
    codes = [(i, r.choice(centres) ^ sum(1 << b for b in r.sample(range(64), r.choice((0, 0, 3, 12)))) if i % 3 else r.getrandbits(64)) for i in range(900)]
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes] + [(5000, None), (None, 5)]
    rows = spark.createDataFrame(signed, "id long, code long")
    for k, low in ((10, 0), (3, 897)):
        part = [x for x in codes if x[0] >= low]
        got = {}
        for x in hamming_search.nearest_codes(rows.where(f"id >= {low}"), rows.where(f"id >= {low} and id % 13 = 0"), k).collect():
            got.setdefault(x["query_id"], []).append((x["distance"], x["neighbour_id"], x["rank"]))
        for q, code in part:
            if q % 13 == 0:
                want = sorted(((code ^ c).bit_count(), i) for i, c in part if i != q)[:k]
                assert sorted(got.get(q, [])) == [(d, i, n) for n, (d, i) in enumerate(want, 1)]


def test_sign_codes(spark):
    vectors = [([1.0, -1.0, float("nan"), None, 2.0],), ([-1.0] * 63 + [1.0],), (None,), ([],)]
    codes = [r[0] for r in spark.createDataFrame(vectors, "v array<float>").select(hamming_search.sign_code("v")).collect()]
    assert codes == [17, -(1 << 63), None, 0]
    with pytest.raises(Exception, match="65"):
        spark.createDataFrame([([1.0] * 65,)], "v array<float>").select(hamming_search.sign_code("v")).collect()
    assert hamming_search.nearest_codes(*[spark.createDataFrame([], "id long, code long")] * 2).count() == 0


def test_an_index_too_large_to_send_is_joined_by_a_shuffle(spark, monkeypatch):
    codes = {i: (i * 0x9E3779B97F4A7C15 % (1 << 64)) - (1 << 63) for i in range(40)}
    rows = spark.createDataFrame(list(codes.items()), "id long, code long")
    apart = lambda a, b: ((codes[a] ^ codes[b]) & (1 << 64) - 1).bit_count()
    monkeypatch.setattr(hamming_search, "BROADCAST_ROWS", 0)
    found = hamming_search.nearest_codes(rows, rows.where("id < 2"), 1).collect()
    assert sorted(tuple(r) for r in found) == [(q, 1, *min(((i, apart(q, i)) for i in codes if i != q), key=lambda x: (x[1], x[0]))) for q in (0, 1)]
