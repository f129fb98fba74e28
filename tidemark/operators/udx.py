"""Hooks for callers' own Python logic.

All of them move data in Arrow batches (pandas), never row by row, and keep
the shuffle and grouping in Spark:

* ``apply_scalar``: a one-row-in, one-row-out function over columns
  (a scalar pandas UDF);
* ``map_with_resource``: a row function with a resource opened once per task
  and closed at its end, even on failure (``mapInPandas``);
* ``window_aggregate``: an incremental aggregate (create, add, merge, result)
  per key and window; partial accumulators are folded inside each task and
  only they are shuffled and merged (``mapInPandas`` then ``applyInPandas``);
* ``window_apply``: a function over each key's whole window of rows
  (``applyInPandas``; a window is bounded by its size);
* ``explode_rows``: a function that emits zero or more rows per input row
  (a Python UDTF in a lateral join).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import Duration, floor_to, micros


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], out: str,
                 return_type: T.DataType | str) -> DataFrame:
    """Add ``out`` = ``fn(*input_series)`` computed batch by batch."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def map_with_resource(df: DataFrame, open_fn: Callable[[int], Any],
                      map_fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                      close_fn: Callable[[Any], None], schema: T.StructType | str) -> DataFrame:
    """Run ``map_fn(resource, batch)`` over every batch of a task, with the
    resource from ``open_fn(partition_id)`` closed by ``close_fn`` at the end."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        resource = open_fn(ctx.partitionId() if ctx else -1)
        try:
            for batch in batches:
                yield map_fn(resource, batch)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)


class Aggregator(Protocol):
    """create, add, merge, result; an optional ``add_many(acc, values)`` folds a
    whole pandas Series at once."""

    def create(self) -> Any: ...
    def add(self, acc: Any, value: Any) -> Any: ...
    def merge(self, a: Any, b: Any) -> Any: ...
    def result(self, acc: Any) -> Any: ...


def _fold(agg: Aggregator, acc: Any, values: pd.Series) -> Any:
    many = getattr(agg, "add_many", None)
    if many is not None:
        return many(acc, values)
    for v in values:
        acc = agg.add(acc, v)
    return acc


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: Duration, value: str,
                     agg: Aggregator, result_type: str, result: str = "result",
                     open_groups: int = 100_000) -> DataFrame:
    """``agg`` over ``value`` per key and tumbling event-time window of ``size``;
    returns keys, window_start, window_end and ``result``.

    Each task folds its rows into one accumulator per group (map-side
    combine); only the serialized accumulators are shuffled, hash-partitioned
    by group. A task passes on what it has once ``open_groups`` groups are
    open, and merges sorted groups one at a time, so its memory is bounded
    however many groups there are.
    """
    size_us = micros(size)
    keys = list(keys)
    rows = df.select(*keys, floor_to(F.unix_micros(F.col(ts)), size_us).alias("_ws"), F.col(value).alias("_v"))
    group_cols = [*keys, "_ws"]
    key_fields = [f for f in rows.schema.fields if f.name in group_cols]
    partial_schema = T.StructType(key_fields + [T.StructField("_acc", T.BinaryType())])

    def packed(accs: dict[tuple, Any]) -> pd.DataFrame:
        return pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=[*group_cols, "_acc"])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for b in batches:
            for k, vals in b.groupby(group_cols, dropna=False, sort=False)["_v"]:
                k = k if isinstance(k, tuple) else (k,)
                acc = accs.get(k)
                accs[k] = _fold(agg, agg.create() if acc is None else acc, vals)
            if len(accs) >= open_groups:
                yield packed(accs)
                accs = {}
        if accs:
            yield packed(accs)

    out_schema = T.StructType(key_fields + [T.StructField(result, T._parse_datatype_string(result_type))])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, acc = None, None
        for b in batches:
            ended = []
            for row in b.itertuples(index=False):
                k, a = tuple(None if pd.isna(v) else v for v in row[:-1]), pickle.loads(row[-1])
                if k == group:
                    acc = agg.merge(acc, a)
                    continue
                if group is not None:
                    ended.append((*group, agg.result(acc)))
                group, acc = k, a
            if ended:
                yield pd.DataFrame(ended, columns=[*group_cols, result])
        if group is not None:
            yield pd.DataFrame([(*group, agg.result(acc))], columns=[*group_cols, result])

    partials = rows.mapInPandas(fold, partial_schema)
    merged = partials.repartition(*group_cols).sortWithinPartitions(*group_cols).mapInPandas(merge, out_schema)
    return merged.select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                         F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"), result)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: Duration,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                 windows_per_call: int = 60) -> DataFrame:
    """``fn`` over each key's rows of each tumbling window; the rows carry
    ``window_start`` and ``window_end`` columns. ``fn`` returns a pandas
    DataFrame, or any number of rows as tuples in the order of ``schema``.

    Spark groups rows by key and a run of ``windows_per_call`` consecutive
    windows, so one Python call serves many small windows (a busy key is
    still split over time); inside, ``fn`` sees one window at a time.
    """
    size_us = micros(size)
    ws = floor_to(F.unix_micros(F.col(ts)), size_us)
    framed = (df.withColumn("window_start", F.timestamp_micros(ws))
              .withColumn("window_end", F.timestamp_micros(ws + F.lit(size_us)))
              .withColumn("_run", F.floor(ws / F.lit(size_us * windows_per_call)).cast("long")))
    cols = [c for c in framed.columns if c != "_run"]

    names = (schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)).names

    def per_run(pdf: pd.DataFrame) -> pd.DataFrame:
        frames, rows = [], []
        pdf = pdf.sort_values("window_start", kind="stable")[cols].reset_index(drop=True)
        starts = pdf["window_start"].to_numpy()
        cuts = [0, *(np.flatnonzero(starts[1:] != starts[:-1]) + 1).tolist(), len(pdf)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            res = fn(pdf.iloc[a:b])
            if isinstance(res, pd.DataFrame):
                frames.append(res)
            else:
                rows.extend(res)
        if rows:
            frames.append(pd.DataFrame(rows, columns=names))
        return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=names)

    return framed.groupBy(*keys, "_run").applyInPandas(per_run, schema)


def explode_rows(df: DataFrame, handler: type, args: Sequence[Column | str]) -> DataFrame:
    """Lateral join of ``df`` with a Python UDTF class (``eval`` yields zero or
    more rows per input row, ``returnType`` declared with ``@udtf``)."""
    cols = [F.col(a) if isinstance(a, str) else a for a in args]
    return df.lateralJoin(handler(*[c.outer() for c in cols]))
