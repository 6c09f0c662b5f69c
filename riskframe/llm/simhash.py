"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A 64-bit fingerprint takes, bit by bit, the majority over the hashes of a
document's word shingles. Two documents link if their fingerprints differ in
few bits. The candidate search is a covering family of bit masks: whatever the
positions of up to ``radius`` differing bits, at least one mask hides them all,
so every such pair meets in some table and no pair is missed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import run_starts, words, written
from riskframe.llm.components import connected_components

BITS = 64
#: Members of one table cell that are compared with each other; a larger cell is dealt out by further masks.
CELL_ROWS = 4096
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; zero if it has no word."""
    w = [x.translate(ASCII_LOWER) for x in words(text)]
    if not w:
        return 0
    if len(w) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(w)])
    else:
        shingles = map(b" ".join, zip(*(w[i:] for i in range(shingle_words))))
    n = max(1, len(w) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=np.uint64, count=n)
    counts = np.zeros(BITS, dtype=np.int64)
    for block in range(0, n, 1 << 16):
        part = hashes[block:block + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist()))


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """Masks over the bit positions, one of which hides any ``radius`` of them.

    Every position gets a non-zero vector of radius + 1 bits. A mask belongs to
    a non-zero vector v and keeps the positions whose vector has an odd overlap
    with v. The vectors of ``radius`` positions span less than the whole space,
    so some v is orthogonal to all of them and its mask hides them all.
    """
    positions = list(range(BITS)) if positions is None else positions
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << p for i, p in enumerate(positions) if ((i % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _spanning_links(prints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links (as positions) that connect what pairs within the radius connect, without listing all pairs."""
    left, right = [], []
    rest, queue = np.arange(1, len(prints)), [0]
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= radius
        found, rest = rest[near], rest[~near]
        left.append(np.full(len(found), at))
        right.append(found)
        queue.extend(found.tolist())
    return left, right


def _cell_links(batches: Iterator[pa.RecordBatch], radius: int, cell_rows: int) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by cell and yields links, and the rows of cells that are too large to compare."""

    def finish(cell: np.ndarray, mask: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = run_starts(cell)
        sizes = np.diff(np.append(starts, len(cell)))
        a, b, again = [], [], []
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        a.append(pairs)
        b.append(pairs + 1)
        for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if n > cell_rows:
                again.append(np.arange(s, s + n))
            else:
                left, right = _spanning_links(prints[s:s + n], radius)
                a += [x + s for x in left]
                b += [x + s for x in right]
        a, b = (np.concatenate(x).astype(np.int64) for x in (a, b))
        more = np.concatenate(again).astype(np.int64) if again else np.zeros(0, np.int64)
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([ids[a], ids[more]])),
            pa.concat_arrays([pa.array(ids[b]), pa.nulls(len(more), pa.int64())]),
            pa.concat_arrays([none, pa.array(prints[more].view(np.int64))]),
            pa.concat_arrays([none, pa.array(mask[more])])], names=["a", "b", "print", "mask"])

    held: list[np.ndarray] | None = None
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        new[2] = new[2].view(np.uint64)
        cols = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        if not len(cols[0]):
            continue
        last = int(np.searchsorted(cols[0], cols[0][-1]))
        if last == 0 and len(cols[0]) > 4 * cell_rows:
            # a cell far beyond the bound: pass on what is here and keep enough rows to recognise the rest
            cut = len(cols[0]) - cell_rows - 1
            yield finish(*(x[:cut] for x in cols))
            held = [x[cut:] for x in cols]
            continue
        if last:
            yield finish(*(x[:last] for x in cols))
        held = [x[last:] for x in cols]
    if held is not None and len(held[0]):
        yield finish(*held)


def near_links(prints: DataFrame, radius: int = 3, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints (``print``: long) and one id for each
    (``id``: long). Rows are dealt out by table cell and sorted, so Spark spills
    what exceeds memory; a task holds one cell at a time. The members of a cell
    with more than ``cell_rows`` rows agree in about half of the bits and are
    dealt out again by covering masks over the other half, and so on, until the
    few free bits that remain bound the size of every cell. ``cell_rows`` must
    therefore be at least ``CELL_ROWS``.
    """
    if cell_rows < CELL_ROWS:
        raise ValueError(f"cell_rows is below {CELL_ROWS}")
    level, found = prints.select(F.lit(0).cast("long").alias("mask"), "print", "id"), None
    kept_masks = [0]
    while kept_masks:
        cells = []
        for kept in kept_masks:
            free = [p for p in range(BITS) if not kept >> p & 1]
            cells.append((_signed(kept), [_signed(kept | m) for m in covering_masks(radius, free)]))
        # one array of masks for each mask that a row already agrees on
        choose = F.coalesce(*[F.when(F.col("mask") == k, F.array(*[F.lit(m).cast("long") for m in ms])) for k, ms in cells])
        dealt = level.select("print", "id", F.explode(choose).alias("mask"))
        dealt = dealt.select(F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("cell"), "mask", "print", "id")
        rows = written(dealt.repartition("cell").sortWithinPartitions("cell", "print").mapInArrow(
            lambda batches: _cell_links(batches, radius, cell_rows), "a long, b long, print long, mask long"), "near-links")
        links = rows.where("b is not null").select("a", "b")
        found = links if found is None else found.union(links)
        again = rows.where("b is null")
        kept_masks = [r[0] % (1 << BITS) for r in again.select("mask").distinct().collect()]
        level = again.select("mask", "print", F.col("a").alias("id")).distinct()
        kept_masks = [m for m in kept_masks if m.bit_count() < BITS]
    return found


def near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the document's own included. Documents without a word (null, empty or only
    white space) have fingerprint zero and link to each other like any others.
    Only distinct fingerprints are searched, so thousands of copies cost one
    row. Other columns of ``docs`` are ignored; an empty table gives an empty
    result.
    """

    @F.pandas_udf("long")
    def prints(text: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in text], dtype="int64")

    marked = written(docs.select("doc_id", prints(F.col("text").cast("string")).alias("print")), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("id"))
    groups = connected_components(near_links(distinct.where("id is not null"), radius))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left") \
        .select("print", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
