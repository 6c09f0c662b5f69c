"""SimHash groups, line removal and graph components against brute force."""

import random
import tracemalloc
from collections import Counter

import xxhash

from riskframe.llm import line_dedup, simhash
from riskframe.llm.common import read
from riskframe.llm.components import connected_components


def groups_of(nodes, linked):
    """Smallest member of each node's component, by plain search."""
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        queue = [start]
        out[start] = start
        while queue:
            x = queue.pop()
            for y in nodes:
                if y not in out and linked(x, y):
                    out[y] = start
                    queue.append(y)
    return out


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = [x for x in lowered.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if x]
    if not w:
        return 0
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_components_of_chains_and_stars(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200), (5, None)]
    r.shuffle(links)
    got = {x["node"]: x["component"] for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_covering_masks_hide_any_three_bits():
    r = random.Random(1)
    masks = simhash.covering_masks(3)
    for _ in range(2000):
        bits = sum(1 << b for b in r.sample(range(64), 3))
        assert any(m & bits == 0 for m in masks)


def test_groups_equal_brute_force(spark, odd):
    docs = read(spark, odd, "documents")
    rows = [(x["doc_id"], x["text"]) for x in docs.collect()]
    got = simhash.near_duplicates(docs).collect()
    prints = {d: slow_fingerprint(t) for d, t in rows}
    assert Counter((x["doc_id"], int(x["fingerprint"], 16)) for x in got) == Counter(((d, prints[d]) for d, _ in rows))
    want = groups_of(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    low = {}
    for d, p in prints.items():
        if d is not None:
            low[want[p]] = min(d, low.get(want[p], d))
    assert all(x["component_id"] == low[want[prints[x["doc_id"]]]] for x in got if x["doc_id"] is not None)


def test_crowded_cell_is_searched_exactly(spark):
    r = random.Random(5)
    base = r.getrandbits(63)
    spots = r.sample(range(63), 24)
    prints = sorted({base ^ sum(1 << spots[b] for b in r.sample(range(24), r.choice((2, 5, 9)))) for _ in range(7000)})
    links = simhash.near_links(spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, id long"), cell_rows=4096).collect()
    assert all((prints[x["a"]] ^ prints[x["b"]]).bit_count() <= 3 for x in links)
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x in links:
        parent[root(x["a"])] = root(x["b"])
    at = {p: i for i, p in enumerate(prints)}
    flips = [1 << a | 1 << b | 1 << c for i, a in enumerate(spots) for j, b in enumerate(spots[i:]) for c in spots[i + j:]]
    for p in prints[::50]:
        for f in flips:
            if p ^ f in at:
                assert root(at[p]) == root(at[p ^ f])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(r, text, n):
    for _ in range(n):
        i = r.randrange(len(text) + 1)
        text = r.choice((text[:i] + text[i + 1:], text[:i] + "é" + text[i:], text[:i] + "x" + text[i + 1:]))
    return text


def test_banded_distance_equals_full_table():
    r = random.Random(2)
    left = ["".join(r.choices("abc", k=r.randint(0, 12))) for _ in range(400)]
    right = [changed(r, x, r.randint(0, 4)) for x in left]
    for most in (1, 2, 3):
        assert line_dedup.within_edits(left, right, most).tolist() == [edits(a, b) <= most for a, b in zip(left, right)]


def test_very_long_lines_are_compared_in_little_memory():
    r = random.Random(6)
    long = "".join(r.choices("abcdefgh ", k=1_000_000))
    others = ["a short line " + str(i) for i in range(2000)]
    left = [long, long, long, long, *others]
    right = [long[:500_000] + "x" + long[500_001:], long[:400_000] + long[400_006:], long[3:], long[::-1], *[o + "12" for o in others]]
    tracemalloc.start()
    assert line_dedup.within_edits(left, right, 4).tolist() == [True, False, True, False] + [True] * 2000
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_columns_may_have_any_names(spark):
    docs = spark.createDataFrame([(1, "a line that is long enough to count", "x", 7), (2, "a line that is long enough to count", "y", 8)],
                                 "doc_id long, text string, drop string, near_links long")
    rows = line_dedup.deduplicate_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["drop"], r["lines_removed"]) for r in rows] == [("a line that is long enough to count", "x", 0), ("", "y", 1)]


def test_every_near_pair_shares_a_key():
    r = random.Random(8)
    for most in (1, 2, 3):
        for _ in range(600):
            a = "".join(r.choices("abcd", k=r.randint(8, 30)))
            b = changed(r, a, r.randint(1, most))
            short, long = sorted((a, b), key=len)
            assert set(line_dedup.segment_keys(short, True, most)) & set(line_dedup.segment_keys(long, False, most))


def slow_lines(docs, most, shortest):
    """Removal by comparing all lines with all earlier ones."""
    seen, beside, out = [], set(), {}
    for doc_id, text in sorted((d, t) for d, t in docs if d is not None and t is not None):
        kept, lines, again = [], text.split("\n"), set()
        solid = [i for i, line in enumerate(lines) if line.strip()]
        for i, j in zip(solid, solid[1:]):
            if (lines[i], lines[j]) in beside:
                again |= {i, j}
            beside.add((lines[i], lines[j]))
        for i, line in enumerate(lines):
            old = i in again if len(line) < shortest else any(abs(len(line) - len(s)) <= most and edits(line, s) <= most for s in seen)
            if not old:
                kept.append(line)
            if len(line) >= shortest:
                seen.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_removed_lines_equal_brute_force(spark):
    r = random.Random(4)
    base = ["".join(r.choices("abcdef gh", k=r.randint(22, 40))) for _ in range(12)]
    opening = "the same long opening of very many lines "
    docs = []
    for d in range(60):
        lines = [changed(r, r.choice(base), r.choice((0, 0, 1, 2, 5))) for _ in range(r.randint(0, 4))]
        lines += [opening + "".join(r.choices("ab", k=r.randint(3, 6))) for _ in range(2)] + ["short"] * r.randint(0, 2)
        docs.append((d, "\n".join(lines)))
    docs += [(60, None), (61, ""), (None, base[0]), (62, base[0] + "\n" + base[0])]
    for most, cell, shortest in ((1, 64, 20), (1, 4, 1), (2, 6, 20), (4, 6, 20), (0, 6, 1)):
        want = slow_lines(docs, most, shortest)
        got = line_dedup.deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string"), most, cell, shortest)
        rows = {x["doc_id"]: x["text"] for x in got.collect()}
        assert len(rows) == len(docs)
        assert rows.pop(60) is None and rows.pop(None) == base[0]
        assert rows == want


def test_a_changed_short_word_makes_a_near_copy(spark):
    line = "the committee met on the first day of the month"
    docs = [(1, line), (2, line.replace("met ", "")), (3, line.replace("first", "last")), (4, line.replace("committee", "people"))]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["lines_removed"] for x in got} == {1: 0, 2: 1, 3: 1, 4: 0}


def test_short_lines_go_only_with_a_repeated_passage(spark):
    docs = [(1, "Notes\na line that is long enough to count\n\nOf."), (2, "Notes\nsomething else that nobody wrote before\nOf."),
            (3, "a line that is long enough to count\nOf.\nEnd"), (4, "Yes\nNo"), (5, "Notes\n\nYes\nNo")]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["text"] for x in got} == {1: docs[0][1], 2: docs[1][1], 3: "End", 4: "Yes\nNo", 5: "Notes\n"}


def test_a_very_frequent_segment_keeps_all_its_lines(spark):
    # one indexed line and many that look for it, more than a task holds at once
    n = 260_000
    entries = spark.range(n).selectExpr("7L as key", "id", "id = 0 as own", "0L as marks")
    met = line_dedup._meet(entries, 64, 1)
    assert met.where("b is null").select("a").distinct().count() == n


def test_empty_table_has_no_groups_and_no_lines(spark):
    none = spark.createDataFrame([], "doc_id long, text string, id long, b string")
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.deduplicate_lines(none).count() == 0
