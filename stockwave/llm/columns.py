"""Small helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 512


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Results of ``step`` from 0 through each value of an array<bigint>, as an array of the same length.

    An accumulator is copied whenever it grows, so results are gathered in
    chunks first, which keeps long arrays from costing their length squared.
    """
    def whole(array: Column) -> Column:
        def of_chunk(done: Column, start: Column) -> Column:
            state = lambda last, ends: F.struct(last.alias("last"), ends.alias("ends"))
            add = lambda a, x: state(step(a["last"], x), F.concat(a["ends"], F.array(step(a["last"], x))))
            close = lambda a: F.struct(a["last"].alias("last"), F.concat(done["chunks"], F.array(a["ends"])).alias("chunks"))
            return F.aggregate(F.slice(array, start, F.lit(CHUNK)), state(done["last"], F.array().cast("array<bigint>")), add, close)

        zero = F.struct(F.lit(0).cast("bigint").alias("last"), F.array().cast("array<array<bigint>>").alias("chunks"))
        starts = F.when(F.size(array) > 0, F.sequence(F.lit(1), F.size(array), F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.aggregate(starts, zero, of_chunk, lambda a: a["chunks"]))

    return let(values, whole)


def running_totals(lengths: Column) -> Column:
    """Running totals of an array<bigint>."""
    return running(lengths, lambda total, x: total + x)


def cutter(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column], size: int = 4096) -> Column:
    """``use(cut)``, where ``cut(start, stop)`` is a part of ``text`` in code points.

    Spark looks for a code point from the string's start, so parts are taken
    from segments of ``size``, which keeps many cuts in a long text cheap.
    """
    segments = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / size).cast("int")),
                           lambda i: F.substring(text, i * size + 1, F.lit(size)))

    def with_segments(found: Column) -> Column:
        def cut(start: Column, stop: Column) -> Column:
            first = F.floor(start / size).cast("int")
            near = F.array_join(F.slice(found, first + 1, F.floor(stop / size).cast("int") - first + 1), "")
            return F.substring(near, (start - first * size + 1).cast("int"), (stop - start).cast("int"))
        return use(cut)
    return let(segments, with_segments)
