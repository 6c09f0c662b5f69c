"""The Merkle manifest against trees that are built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskframe.llm import merkle
from riskframe.llm.common import read


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the other members of its runs up to there."""
    if len(nodes) <= 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = tree([digest("".join(run)) for run in runs])
    return root, [[x for j, x in enumerate(run) if j != i] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def whole_manifest(rows) -> list[tuple]:
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(by_source[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return [(d if known else None, name, x, subroot, root, digest("".join(proof + above[i])))
            for i, (name, (subroot, proofs)) in enumerate(zip(names, trees)) for (known, d, x), proof in zip(sorted(by_source[name]), proofs)]


def check(spark, docs) -> None:
    found = [tuple(r)[:6] + (r["folded_root"] == r["root"], r["verified"]) for r in merkle.manifest(docs).collect()]
    assert sorted(found, key=repr) == sorted([r + (True, True) for r in whole_manifest(docs.collect())], key=repr)


def test_manifest_of_large_and_many_sources(spark):
    """A source of several superblocks, more sources than a superblock holds, repeated rows and missing values."""
    large = spark.range(5000).selectExpr("id * 7 % 4999 as doc_id", "'hot' as source", "'en' as lang", "id % 3 as n_chars", "'é\n' as text", "'x' as place")
    small = spark.range(2300).selectExpr("id + 9000 as doc_id", "concat('host', id) as source", "null as lang", "null as n_chars", "'' as text", "'x' as place")
    odd = spark.createDataFrame([(None, None, None, None, None, None), (None, None, None, None, "a", None), (1, "", "de", 1, "b", None),
                                 (1, "", "de", 1, "b", None), (2, "é", "", 0, "", None)],
                                "doc_id long, source string, lang string, n_chars long, text string, place string")
    check(spark, large.union(small).union(odd))


@pytest.mark.parametrize("rows", [1, 2187, 2188])
def test_manifest_around_full_superblocks(spark, rows):
    check(spark, spark.range(rows).selectExpr("id as doc_id", "'a' as source", "'en' as lang", "id as n_chars", "'b' as text"))


def test_changed_documents_do_not_lead_to_the_root(spark, odd):
    docs = read(spark, odd, "documents")
    text = F.translate("text", "\n", " ")
    rows = merkle.manifest(docs.withColumn("now", merkle.leaf_hash("doc_id", "source", "lang", "n_chars", text)), "now", paths=True).collect()
    changed = {r["doc_id"] for r in docs.collect() if "\n" in (r["text"] or "")}
    assert changed and {r["doc_id"] for r in rows if not r["verified"]} == changed
    assert all(merkle.fold(r["leaf"], r["path"]) == r["root"] for r in rows)


def test_no_documents_have_no_manifest(spark, odd):
    assert merkle.manifest(read(spark, odd, "documents").where("false")).count() == 0
