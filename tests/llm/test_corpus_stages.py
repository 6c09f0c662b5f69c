"""Stages of the corpus pipeline on rows without a doc_id and on repeated rows."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def texts(n, words=60):
    r = random.Random(9)
    return [" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(words)) for _ in range(n)]


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d, e = texts(5)
    rows = [(None, a, "s"), (None, b, "s"), (None, b, "s"), (7, c, "s"), (7, c, "s"), (3, d, "s"), (2, d, "s"), (None, d, "s"), (9, e, "s"), (9, a + " " + e, "s")]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a, "s"), (None, b, "s"), (7, c, "s"), (2, d, "s"), (9, e, "s"), (9, a + " " + e, "s")])


def test_mix_takes_every_row_by_itself(spark):
    t = texts(40)
    rows = [(None, x, "a") for x in t[:10]] + [(5, t[10], "a")] * 4 + [(100 + i, x, "b") for i, x in enumerate(t[11:])]
    taken = corpus_pipeline.mixture(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert taken.columns == ["doc_id", "text", "source"]
    times = Counter(map(tuple, taken.collect()))
    # source a has 14 of 43 equally long rows and a weight of 5 to 2, so it gives 43 * 5 / 7 = 30.7 rows: two epochs and 3 more
    assert sum(n for row, n in times.items() if row[2] == "a") == 31
    assert all(times[row] >= 2 for row in rows[:10]) and 8 <= times[rows[10]] <= 12
