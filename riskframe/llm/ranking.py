"""Positions of rows within their groups, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import written


def group_key(column: str | Column) -> Column:
    """A text that is never null, equal for equal values only, and ordered as texts are, null first."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def key_value(key: str, data_type: str) -> Column:
    """The value that ``group_key`` was made from."""
    return F.when(F.col(key) != "", F.substr(key, F.lit(2)).cast(data_type))


def ranked(rows: DataFrame, group: str, order: list[str], purpose: str) -> DataFrame:
    """``rows`` with ``place``, the position from 0 within the group, as a table in the shared folder.

    ``group`` is a text column without nulls. Rows are dealt by ranges of group
    and ``order`` (nulls first), so that a very large group is spread over many
    tasks. Only the first group of a task can have begun earlier: the driver
    adds up one row for each task to learn how far it had come.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, count = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0)
            row = np.arange(batch.num_rows)
            new = np.ones(batch.num_rows, dtype=bool)
            new[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            new[0] = keys[0].as_py() != last
            place = row - np.maximum.accumulate(np.where(new, row, -count))
            last, count = keys[-1].as_py(), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(place), pa.array(np.full(len(row), part, dtype=np.int32))],
                names=[*batch.schema.names, "place", "part"])

    columns = [group] + [c for c in rows.columns if c != group]
    dealt = rows.select(columns).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    table = written(dealt.mapInArrow(number, f"{schema}, place long, part int"), purpose)
    ends = table.groupBy("part").agg(F.min(group), F.max(F.struct(group, "place"))).collect()  # one row for each task
    before, last, reached = [], None, 0
    for part, first, (end, place) in sorted(ends):
        earlier = reached if first == last else 0
        if earlier:
            before.append((part, first, earlier))
        last, reached = end, place + 1 + (earlier if first == end else 0)
    if not before:
        return table.drop("part")
    earlier = F.broadcast(table.sparkSession.createDataFrame(before, f"part int, `{group}` string, earlier long"))
    return table.join(earlier, ["part", group], "left").withColumn("place", F.col("place") + F.coalesce("earlier", F.lit(0))) \
        .select(*columns, "place")
