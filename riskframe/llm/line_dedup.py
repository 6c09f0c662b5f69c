"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

Near repeats are found by a segment-partition join for edit distance. A line is
cut into one segment more than the edits that are allowed, so one segment of it
must occur unchanged in any near repeat, at about the same place. Segments are
indexed with the line's length; each line looks up the substrings at which such
a segment could stand. A bit map of the indexed segments spares most of these
look-ups. What meets is verified with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import run_starts, written

#: A near copy of a line often differs in one short word, which takes up to four edits.
MAX_EDITS = 4
#: Shorter lines (headings, list marks, closings) repeat for good reasons; they go only as part of a repeated passage.
MIN_CHARS = 20
#: Lines under one key that are paired at once; the lines of a larger key are compared where they meet, in blocks of BLOCK_CELLS times as many.
CELL_ROWS, BLOCK_CELLS = 64, 8
#: Lines that a task remembers in order not to index them twice.
REMEMBERED = 500_000
#: Characters whose lines are indexed at once.
BATCH_CHARS = 500_000
#: Characters that are compared at once. Each step costs about the same for few pairs as for many.
COMPARED_CHARS = 4_000_000
#: Bits of the map of indexed segments, and the parts in which it is made. A full map spares nothing, but loses nothing either.
MAP_BITS, MAP_PARTS = 28, 64
#: Rows that may be sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(size, x, dtype=np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=8)
def _places(own: bool, max_edits: int) -> np.ndarray:
    """Columns (gap, segment, shift): how much shorter the other text is, which segment of it is meant, and how far it is displaced."""
    if own:
        return np.array([(0, i, 0) for i in range(max_edits + 1)]).T[:, :, None]
    # at most i edits lie before the segment that is found first, and at most max_edits - i behind it
    return np.array([(gap, i, shift) for gap in range(max_edits + 1) for i in range(max_edits + 1)
                     for shift in range(max(-i, gap - (max_edits - i)), min(i, gap + (max_edits - i)) + 1)
                     if gap or shift] or [(0, 0, 0)]).T[:, :, None]


class LineKeys:
    """Index keys of many texts at once, from sums over all their characters."""

    def __init__(self, texts: list[str], max_edits: int):
        self.max_edits = max_edits
        self.length = np.array([len(t) for t in texts], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        power, self.inverse = _powers(1 << max(16, len(chars).bit_length()))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((chars + np.uint64(1)) * power[:len(chars)])))
        self.chars = chars

    def keys(self, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """(text, key) pairs.

        ``own``: the keys under which a text is indexed, one for each segment.
        Else the further keys under which it looks for texts of its own length
        or shorter: the i-th segment of the shorter text can be displaced in
        the longer one by a few edits only, which leaves few start positions.
        """
        gap, i, shift = _places(own, self.max_edits)
        parts, length = self.max_edits + 1, self.length - gap
        first = length * i // parts
        size, start = length * (i + 1) // parts - first, first + shift
        place, text = np.nonzero((length >= 0) & (start >= 0) & (start + size <= self.length))
        at, size = self.start[text] + start[place, text], size[place, text]
        piece = (self.sums[at + size] - self.sums[at]) * self.inverse[at]
        return text, _mixed(piece ^ _mixed((length[place, text] * parts + i[place, 0]).astype(np.uint64)))

    def marks(self) -> np.ndarray:
        """64 bits for each (not empty) text: whether characters of a class occur an odd number of times. An edit changes at most two bits."""
        return np.bitwise_xor.reduceat(np.uint64(1) << (_mixed(self.chars) >> np.uint64(58)), self.start)


def segment_keys(text: str, own: bool, max_edits: int = MAX_EDITS) -> set[int]:
    """Keys under which one text is indexed, or (not ``own``) all under which it meets others."""
    keys = LineKeys([text], max_edits)
    return {k for o in {True, own} for k in keys.keys(o)[1].tolist()}


def within_edits(left: list[str], right: list[str], max_edits: int) -> np.ndarray:
    """Whether the edit distance of each pair is at most ``max_edits``.

    What a pair has in common at its start and end does not count, so only the
    middle parts are compared. They are taken in order of length, in batches of
    at most ``COMPARED_CHARS`` characters.
    """
    if 2 * max_edits + 1 > 63:
        raise ValueError("the band does not fit into a machine word")
    result, middles = np.zeros(len(left), dtype=bool), []
    for i, (x, y) in enumerate(zip(left, right)):
        x, y = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in (x, y))
        shorter = min(len(x), len(y))
        differ = x[:shorter] != y[:shorter]
        start = int(differ.argmax()) if differ.any() else shorter
        differ = x[len(x) - shorter + start:][::-1] != y[len(y) - shorter + start:][::-1]
        end = int(differ.argmax()) if differ.any() else shorter - start
        x, y = x[start:len(x) - end], y[start:len(y) - end]
        if not len(x) or not len(y):
            result[i] = max(len(x), len(y)) <= max_edits
        elif abs(len(x) - len(y)) <= max_edits:
            middles.append((max(len(x), len(y)), i, x, y))
    middles.sort(key=lambda m: m[:2])
    while middles:
        size = max(1, min(len(middles), COMPARED_CHARS // middles[0][0]))
        while size > 1 and size * middles[size - 1][0] > COMPARED_CHARS:
            size //= 2
        some, middles = middles[:size], middles[size:]
        result[[i for _, i, _, _ in some]] = _banded([x for *_, x, _ in some], [y for *_, y in some], max_edits)
    return result


def _banded(left: list[np.ndarray], right: list[np.ndarray], max_edits: int) -> np.ndarray:
    """The comparison itself, for texts as arrays of code points; all pairs advance together.

    The band around the diagonal is held as bits: ``reach[e]`` has a bit for
    each diagonal on which e edits have consumed the characters so far. A step
    shifts and combines these words for all pairs at once.
    """
    n, band = len(left), 2 * max_edits + 1
    a_len, b_len = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    result = np.zeros(n, dtype=bool)
    width = int(max(a_len.max(), b_len.max())) + band
    a, b = np.zeros((n, width), dtype=np.uint32), np.full((n, width + 2 * max_edits), 0xFFFFFFFF, dtype=np.uint32)
    for i, (x, y) in enumerate(zip(left, right)):
        a[i, :len(x)] = x
        b[i, max_edits:max_edits + len(y)] = y
    one, full = np.uint64(1), np.uint64((1 << band) - 1)
    # bit d of reach[e] after i characters of the left text: i + d - max_edits characters of the right one are matched with e edits
    reach = [np.full(n, 1 << max_edits, dtype=np.uint64)]
    for e in range(max_edits):
        reach.append(reach[e] | (reach[e] << one) & full)
    alive = np.arange(n)
    for i in range(int(a_len.max()) + 1):
        ended = a_len[alive] == i
        if ended.any():
            at = alive[ended]
            final = b_len[at] - i + max_edits
            fits = (final >= 0) & (final < band)
            result[at[fits]] = (reach[max_edits][ended][fits] >> final[fits].astype(np.uint64) & one).astype(bool)
        keep = ~ended & (reach[max_edits] != 0)
        if not keep.all():
            alive, reach = alive[keep], [r[keep] for r in reach]
        if not len(alive):
            break
        equal = np.zeros(len(alive), dtype=np.uint64)
        for d in range(band):
            equal |= (a[alive, i] == b[alive, i + d]).astype(np.uint64) << np.uint64(d)
        new = [reach[0] & equal]
        for e in range(1, max_edits + 1):
            # match, substitution, a character of the left text too many, one of the right text too many
            step = reach[e] & equal | reach[e - 1] | reach[e - 1] >> one
            new.append((step | new[e - 1] << one) & full)
        reach = new
    return result


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line, text, id) of the lines that are long enough to be compared; ``id`` is a hash of the text."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "text"))
    return lines.where(F.length("text") >= min_chars).withColumn("id", F.xxhash64("text"))


def _bounded_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a written table) marked for broadcast if it is small; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def _new_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts of the lines of a task, each (almost always) once."""
    seen: set[int] = set()
    names, lines, chars = [], [], 0
    for batch in batches:
        for text in batch.column(0):
            for line in (text.as_py() or "").split("\n"):
                if len(line) < min_chars:
                    continue
                name = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), 42)
                if name in seen:
                    continue
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(name)
                names.append(name)
                lines.append(line)
                chars += len(line)
                if chars > BATCH_CHARS:
                    yield np.array(names, dtype=np.uint64).view(np.int64), lines
                    names, lines, chars = [], [], 0
    if lines:
        yield np.array(names, dtype=np.uint64).view(np.int64), lines


def _segment_map(texts: DataFrame, max_edits: int, min_chars: int) -> np.ndarray:
    """A bit map of the first ``MAP_BITS`` bits of all keys under which lines are indexed; its size does not depend on the data."""
    low = MAP_BITS - (MAP_PARTS - 1).bit_length()

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in _new_lines(batches, min_chars):
            found = np.unique(LineKeys(lines, max_edits).keys(True)[1] >> np.uint64(64 - MAP_BITS)).astype(np.uint32)
            pieces = np.split(found, np.searchsorted(found, np.arange(1, MAP_PARTS) << low))
            yield pa.RecordBatch.from_arrays([pa.array(range(MAP_PARTS), pa.int32()), pa.array([x.tobytes() for x in pieces], pa.binary())], names=["part", "slots"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts.setdefault(part, np.zeros(1 << low, dtype=bool))[np.frombuffer(found, dtype=np.uint32) & np.uint32((1 << low) - 1)] = True
        for part, found in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())], names=["part", "slots"])

    schema, whole = "part int, slots binary", np.zeros((MAP_PARTS, 1 << low - 3), dtype=np.uint8)
    for part, found in texts.mapInArrow(slots, schema).repartition("part").mapInArrow(bits, schema).collect():
        whole[part] = np.frombuffer(found, dtype=np.uint8)
    return whole.reshape(-1)


def _index_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Index entries (key, id, own, marks) of all lines; a look-up is left out if no line is indexed under its key."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    indexed = docs.sparkSession.sparkContext.broadcast(_segment_map(texts, max_edits, min_chars))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, lines in _new_lines(batches, min_chars):
            keys = LineKeys(lines, max_edits)
            (mine, own), (theirs, other) = keys.keys(True), keys.keys(False)
            slot = other >> np.uint64(64 - MAP_BITS)
            hit = (indexed.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            text, key = np.concatenate((mine, theirs[hit])), np.concatenate((own, other[hit]))
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), pa.array(names[text]), pa.array(np.arange(len(text)) < len(mine)),
                pa.array(keys.marks().view(np.int64)[text])], names=["key", "id", "own", "marks"])

    return texts.mapInArrow(index, "key long, id long, own boolean, marks long")


def _cell_pairs(ids: np.ndarray, own: np.ndarray, marks: np.ndarray, max_edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an indexed line and any other line of the same key whose characters can be within the edits."""
    names, at = np.unique(ids, return_index=True)
    marks, indexed = marks[at], np.unique(np.searchsorted(names, ids[own]))
    step = max(1, 2_000_000 // len(names))
    for i in range(0, len(indexed), step):
        some = indexed[i:i + step]
        a, b = np.nonzero(np.bitwise_count(marks[some, None] ^ marks) <= 2 * max_edits)
        a = some[a]
        once = (a < b) | (a != b) & ~np.isin(b, indexed)
        yield names[a[once]], names[b[once]]


def _meet(entries: DataFrame, cell_rows: int, max_edits: int) -> DataFrame:
    """What meets under a key: pairs (a, b), or the entries themselves (b is null) if a key has more than ``cell_rows``.

    Entries are sorted by key, so Spark spills what exceeds memory and a task
    holds the entries of one key up to the bound.
    """
    names = ["a", "b", "key", "own", "marks"]

    def finish(key: np.ndarray, ids: np.ndarray, own: np.ndarray, marks: np.ndarray, parted: int | None) -> Iterator[pa.RecordBatch]:
        starts = run_starts(key)
        if not len(starts):
            return
        sizes = np.diff(np.append(starts, len(key)))
        # a key that is seen in parts is passed on whole: what one part lacks can stand in another
        part = key[starts] == parted if parted is not None else np.zeros(len(starts), dtype=bool)
        several = np.logical_or.reduceat(ids != np.repeat(ids[starts], sizes), starts) & np.logical_or.reduceat(own, starts)
        large = part | several & (sizes > cell_rows)
        more = np.flatnonzero(np.repeat(large, sizes))
        if len(more):
            yield pa.RecordBatch.from_arrays([pa.array(ids[more]), pa.nulls(len(more), pa.int64()), pa.array(key[more]), pa.array(own[more]), pa.array(marks[more])], names=names)
        found, count = [], 0
        rest = several & ~large
        for s, n in [*zip(starts[rest].tolist(), sizes[rest].tolist()), (0, 0)]:
            for pair in _cell_pairs(ids[s:s + n], own[s:s + n], marks[s:s + n], max_edits) if n else ():
                found.append(pair)
                count += len(pair[0])
            if count and (count > 100_000 or not n):
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.nulls(count, t) for t in (pa.int64(), pa.bool_(), pa.int64()))], names=names)
                found, count = [], 0

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parted = None, None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cols = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if not len(cols[0]):
                continue
            last = int(np.searchsorted(cols[0], cols[0][-1]))
            if last == 0 and len(cols[0]) > 2 * cell_rows + 100_000:
                parted, last = int(cols[0][0]), len(cols[0])
            if last:
                yield from finish(*(x[:last] for x in cols), parted)
            held = [x[last:] for x in cols]
        if held is not None:
            yield from finish(*held, parted)

    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long, key long, own boolean, marks long")


def _compare_cell(cell: pd.DataFrame, max_edits: int) -> pd.DataFrame:
    """Links between the lines of two blocks (or of one) that share a key."""
    lines = cell.drop_duplicates("id").sort_values("id")
    ids, texts, block = lines["id"].to_numpy(), lines["text"].to_numpy(), lines["block"].to_numpy()
    own, key = LineKeys(texts.tolist(), max_edits).keys(True)[1].reshape(max_edits + 1, -1), np.uint64(int(cell["key"].iloc[0]) % (1 << 64))
    links = []
    for pair in _cell_pairs(cell["id"].to_numpy(), cell["own"].to_numpy(dtype=bool), cell["marks"].to_numpy(), max_edits):
        a, b = (np.searchsorted(ids, x) for x in pair)
        crossing = (block[a] != block[b]) == (cell["block"].iloc[0] != cell["other"].iloc[0])
        a, b = a[crossing], b[crossing]
        for at in range(0, len(a), 2000):
            x, y = a[at:at + 2000], b[at:at + 2000]
            # lines that share several segments are compared under the first of them
            shared = own[:, x] == own[:, y]
            here = ~shared.any(axis=0) | (own[shared.argmax(axis=0), x] == key)
            x, y = x[here], y[here]
            near = within_edits(texts[x].tolist(), texts[y].tolist(), max_edits)
            links.append(pd.DataFrame({"a": ids[np.minimum(x, y)[near]], "b": ids[np.maximum(x, y)[near]]}))
    return pd.concat(links) if links else pd.DataFrame({"a": ids[:0], "b": ids[:0]})


def near_line_links(docs: DataFrame, max_edits: int = MAX_EDITS, cell_rows: int = CELL_ROWS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links (a, b) between the ids of all different lines that are at most ``max_edits`` edits apart.

    Many different lines can share a segment, such as a common opening. They
    are dealt out in blocks with their texts, and every two blocks are compared
    in a cell of their own, so no task has to hold or compare all of them and
    only true links leave the cell.
    """
    met = written(_meet(_index_lines(docs, max_edits, min_chars), cell_rows, max_edits), "line-pairs")
    pairs = written(met.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-candidates")
    crowded = written(met.where("b is null").select("key", F.col("a").alias("id"), "own", "marks").distinct(), "line-crowds")
    named = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowded.select("id")).distinct(), "line-ids")
    texts = written(_lines(docs, min_chars).select("id", "text").join(_bounded_broadcast(named), "id").dropDuplicates(["id"]), "line-texts")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[within_edits(batch["left"].tolist(), batch["right"].tolist(), max_edits), ["a", "b"]]

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    links = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(verify, "a long, b long")
    if crowded.head(1):
        sizes = written(crowded.groupBy("key").agg(F.ceil(F.count("id") / (BLOCK_CELLS * cell_rows)).alias("blocks")), "line-blocks")
        dealt = crowded.join(_bounded_broadcast(sizes), "key").withColumn("block", F.expr("pmod(xxhash64(id), blocks)")) \
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(texts, "id")
        cells = dealt.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        links = links.union(cells.applyInPandas(lambda cell: _compare_cell(cell, max_edits), "a long, b long")).distinct()
    return written(links, "line-links")


def _repeated_short_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line) of short lines that stand beside the same line as somewhere earlier; blank lines between them do not count."""
    solid = F.filter(F.transform(F.split(F.col("text").cast("string"), "\n"), lambda x, i: F.struct(x.alias("x"), i.alias("i"))), lambda s: s["x"].rlike("\\S"))
    lines = docs.where("text is not null").select("doc_id", solid.alias("lines"))
    beside = F.filter(F.expr("zip_with(lines, slice(lines, 2, size(lines)), (a, b) -> struct(a, b))"),
                      lambda p: p["b"].isNotNull() & (F.least(F.length(p["a"]["x"]), F.length(p["b"]["x"])) < min_chars))
    pairs = written(lines.select("doc_id", F.explode(beside).alias("p")).select(
        "doc_id", F.col("p.b.i").alias("at"), F.xxhash64("p.a.x", "p.b.x").alias("pair"), F.hash("p.a.x", "p.b.x").alias("check"),
        F.filter(F.array("p.a", "p.b"), lambda s: F.length(s["x"]) < min_chars)["i"].alias("short")), "line-neighbours")
    place = F.struct("doc_id", "at")
    first = pairs.groupBy("pair", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    return pairs.join(first, ["pair", "check"]).where(place != F.col("first")).select("doc_id", F.explode("short").alias("line"))


def deduplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS, cell_rows: int = CELL_ROWS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every line removed that repeats or nearly repeats an earlier one, and two more columns.

    Lines come in the order of doc_id and their place. The first of equal lines
    stays, unless a line within ``max_edits`` edits of it came earlier still.
    A line below ``min_chars`` characters stays, unless it continues a repeated
    passage: it and the line before or after it stood together earlier. With
    ``min_chars=1`` lines of any length are compared; then ``max_edits`` should
    be small, since very short lines are all within a few edits. Empty lines
    stay. ``lines_removed`` counts the
    removed lines and ``near_links`` the different line texts near the
    document's own lines. Null texts stay null; a document all of whose lines
    came earlier gets an empty text. Rows with a null doc_id stay as they are;
    rows that repeat a doc_id count as one document. An empty table stays empty.
    """
    docs_with_id = docs.where("doc_id is not null")
    links = near_line_links(docs_with_id, max_edits, cell_rows, min_chars)
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lines = written(_lines(docs_with_id, min_chars).select("doc_id", "line", "id", F.hash("text").alias("check")), "lines")
    at = F.struct("doc_id", "line")
    first = lines.groupBy("id", "check").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    linked = first.join(both.select(F.col("a").alias("id"), "b"), "id") \
        .join(first.select(F.col("id").alias("b"), F.col("first").alias("other")), "b") \
        .groupBy("id").agg(F.count("b").alias("links"), F.min("other").alias("other"))
    marks = written(first.join(linked, "id", "left").where("first <> last or links is not null").select(
        "id", "check", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce(F.col("other") < F.col("first"), F.lit(False)).alias("near")), "line-marks")
    removed = F.col("near") | (F.struct("doc_id", "line") != F.col("first"))
    found = lines.join(marks, ["id", "check"]).select("doc_id", F.when(removed, F.col("line")).alias("line"), "links") \
        .union(_repeated_short_lines(docs_with_id, min_chars).select("doc_id", "line", F.lit(0).cast("long")))
    by_doc = written(found.groupBy("doc_id").agg(F.collect_set("line").alias("__drop"), F.sum("links").alias("__links")), "line-drops")

    kept = F.array_join(F.transform(F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(x.alias("x"), i.alias("i"))),
        lambda s: ~F.array_contains("__drop", s["i"])), lambda s: s["x"]), "\n")
    joined = docs.join(_bounded_broadcast(by_doc.withColumnRenamed("doc_id", "__doc")), F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    cut = F.when(F.size("__drop") > 0, kept).otherwise(F.col("text"))
    return joined.withColumns({"text": cut, "lines_removed": F.greatest(F.size("__drop"), F.lit(0)).cast("long"),
                               "near_links": F.coalesce("__links", F.lit(0)).cast("long")}).drop("__drop", "__links")
