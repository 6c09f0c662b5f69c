"""Best-fit packing: whole documents in few sequences, and lower bounds that hold."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import best_fit, packing
from riskframe.llm.common import read
from riskframe.llm.queries import tokenizer_file

# made up for the test: control strings, odd spaces and letters, very short and very long texts
ODD_TEXTS = ["it's  We'll<|endoftext|>  x　y", "日本 語 “a” \x1c\x85 z", "", None, "word " * 9000, " \n\t ", "a" * 30_000]


def fewest_by_trial(lengths: list[int], width: int) -> int:
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best and i < len(lengths):
            return
        if i == len(lengths):
            best = min(best, len(rooms))
            return
        for j, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, rooms[:j] + [room - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [width - lengths[i]])

    place(0, [])
    return best


def test_bounds_never_exceed_the_best_packing():
    draw = np.random.default_rng(5)
    tight = 0
    for _ in range(300):
        lengths = np.sort(draw.integers(1, 13, draw.integers(1, 8)))[::-1]
        best = fewest_by_trial(lengths.tolist(), 12)
        bound, used = best_fit.fewest_sequences(lengths, 12), best_fit.best_fit_decreasing(lengths, 12)
        assert bound <= best <= used.max() + 1
        assert np.bincount(used, weights=lengths).max() <= 12
        tight += bound == best
    assert tight > 270


@pytest.mark.parametrize("per_partition", [1000, 100_000])
def test_exchange_between_partitions_saves_sequences(spark, per_partition):
    lengths = np.random.default_rng(7).lognormal(6, 1.2, 20_000).astype(int) % 2048 + 1
    pieces = spark.createDataFrame(list(enumerate(lengths.tolist())), "piece long, length int")
    rows = best_fit.arrange(pieces, per_partition=per_partition).orderBy("sequence_id", "offset").collect()
    assert sorted((r["piece"], r["length"]) for r in rows) == list(enumerate(lengths.tolist()))
    end, last = 0, None
    for r in rows:
        end = 0 if r["sequence_id"] != last else end
        assert r["offset"] == end and (end or r["piece"] == r["sequence_id"])
        end, last = end + r["length"], r["sequence_id"]
        assert end <= 2048
    used, alone = len({r["sequence_id"] for r in rows}), sum(map(best_fit.fewest_sequences, np.array_split(lengths, 20)))
    assert used <= best_fit.fewest_sequences(lengths) + 8 < alone  # 20 partitions on their own need at least ``alone``


def test_documents_stay_whole_unless_too_long(spark, odd):
    extra = spark.createDataFrame([(10_000 + i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, length string")
    docs = read(spark, odd, "documents").selectExpr("doc_id", "text", "'x' as length").union(extra).repartition(5)
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    found, ends = {}, {}
    for p in sorted(packing.piece_digests(best_fit.pack(docs, path, width=256, per_partition=300)).collect(),
                    key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
        found.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
        cut = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(np.array(cut, dtype="<u4").tobytes())
    assert max(ends.values()) <= 256
    for doc_id, all_ids in ids.items():
        first = len(all_ids) % 256
        want = ([(0, first)] if first else []) + [(s, 256) for s in range(first, len(all_ids), 256)]
        assert sorted(found.pop(doc_id)) == want
    assert not found


def test_no_documents_give_no_sequences(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
