"""Resolution of a packet's dictionary-coded tags and timers.

A packet carries its strings once, in a dictionary, and refers to them by
0-based position.  These expressions turn the id arrays of one row into
nested string records, entirely with higher-order array functions: no
explode, no shuffle, no Python.  They assume rows that passed validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _word(dictionary: Column, ident: Column) -> Column:
    return F.get(dictionary, ident.cast("int"))


def resolve_tags(dictionary: Column, tag_name: Column, tag_value: Column) -> Column:
    """``array<struct<name, value>>`` in sent order; repeated names are kept."""
    return F.transform(
        tag_name,
        lambda n, i: F.struct(
            _word(dictionary, n).alias("name"),
            _word(dictionary, F.get(tag_value, i)).alias("value"),
        ),
    )


def _timer_run(dictionary: Column, counts: Column, ids: Column, i: Column) -> Column:
    """Strings of timer ``i``'s ids: the next ``counts[i]`` ids after earlier timers'."""
    offset = F.aggregate(F.slice(counts, 1, i), F.lit(0).cast("bigint"), lambda acc, c: acc + c)
    run = F.slice(ids, (offset + 1).cast("int"), F.get(counts, i).cast("int"))
    return F.transform(run, lambda n: _word(dictionary, n))


def resolve_timers(
    dictionary: Column,
    hit_count: Column,
    value: Column,
    tag_count: Column,
    tag_name: Column,
    tag_value: Column,
) -> Column:
    """One timer per hit count, with its value and its resolved tag lists."""
    return F.transform(
        hit_count,
        lambda h, i: F.struct(
            h.alias("hit_count"),
            F.get(value, i).alias("value"),
            _timer_run(dictionary, tag_count, tag_name, i).alias("tag_name"),
            _timer_run(dictionary, tag_count, tag_value, i).alias("tag_value"),
        ),
    )


def tag_lookup(tags: Column, name: str) -> Column:
    """Value of the first tag with exactly this name, or '' when there is none."""
    position = F.array_position(tags.getField("name"), F.lit(name)).cast("int")
    return F.coalesce(F.get(tags.getField("value"), position - 1), F.lit(""))
