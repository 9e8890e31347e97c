"""How the wording of each source departs from that of others in its language.

Only terms that occur in enough documents of a language count.  They are found
by refining byte prefixes: of all prefixes of eight bytes, those in too few
documents are dropped, the others are extended to sixteen, and so on, until
every term that is left is complete.  So the long tail of rare words is never
counted or moved as a whole, only by its short beginnings.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqscope.llm.common import mix, stage

SCALE = 1_000_000_000
FILTER_BITS = 1 << 27
MATRIX_CELLS = 4_000_000

# Letters a to z and all bytes above ASCII belong to terms; everything else parts them.
TERM_BYTES = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
LEVEL = pa.schema([("lang", pa.binary()), ("source", pa.binary()), ("term", pa.binary()), ("documents", pa.int64()), ("times", pa.int64())])


def terms_of(texts: pa.Array, longer: int = 0) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Terms of more than ``longer`` bytes, with the position in ``texts`` of the one that each is from.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in lower case.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    values = texts.buffers()[2]
    data = TERM_BYTES[np.frombuffer(values, np.uint8)[edges[0] : edges[-1]]] if values else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    inside = np.append(data != 0, False)
    # A term ends with its text, even where the next one goes on with a letter.
    apart = np.zeros(len(inside), bool)
    apart[edges] = True
    starts = np.flatnonzero(inside & (apart | np.append(True, ~inside[:-1])))
    lengths = np.flatnonzero(inside[:-1] & (apart | ~inside)[1:]) + 1 - starts
    kept = lengths > longer
    letters = data[inside[:-1]]
    if longer:
        letters = letters[np.repeat(kept, lengths)]
    offsets = np.append(0, np.cumsum(lengths[kept])).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.searchsorted(edges, starts[kept], "right") - 1


def _totals(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each key once, and the sums of its values."""
    found, at = np.unique(keys, return_inverse=True)
    return found, *(np.bincount(at, v, len(found)).astype(np.int64) for v in values)


def count_terms(langs: pa.Array, sources: pa.Array, texts: pa.Array, last: int, length: int) -> pa.Table:
    """Documents and occurrences of each term of over ``last`` bytes, by language and source.

    Longer terms than ``length`` are cut to that length and counted by language
    alone, without a source and without occurrences.
    """
    terms, owners = terms_of(texts, last)
    codes, words = terms.indices.to_numpy().astype(np.int64), terms.dictionary
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    lang_of, source_of = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources))
    begun = pc.binary_length(words).to_numpy() > length
    cut = pc.binary_slice(words, 0, length).dictionary_encode()

    pairs, times = np.unique(owners * len(words) + codes, return_counts=True)
    owner, code = np.divmod(pairs, max(1, len(words)))
    whole = ~begun[code]
    group = (lang_of[owner] * len(sources.dictionary) + source_of[owner]) * len(words) + code
    group, documents, times = _totals(group[whole], np.ones(whole.sum()), times[whole])
    group, code = np.divmod(group, max(1, len(words)))
    lang, source = np.divmod(group, max(1, len(sources.dictionary)))
    rows = pa.table([langs.dictionary.take(lang), sources.dictionary.take(source), words.take(code), documents, times], schema=LEVEL)

    short = cut.indices.to_numpy().astype(np.int64)[codes[begun[codes]]]
    pairs = np.unique(owners[begun[codes]] * len(cut.dictionary) + short)
    owner, short = np.divmod(pairs, max(1, len(cut.dictionary)))
    group, documents = _totals(lang_of[owner] * len(cut.dictionary) + short, np.ones(len(short)))
    lang, short = np.divmod(group, max(1, len(cut.dictionary)))
    begun_rows = [langs.dictionary.take(lang), pa.nulls(len(lang), pa.binary()), cut.dictionary.take(short), documents, np.zeros(len(lang), np.int64)]
    return pa.concat_tables([rows, pa.table(begun_rows, schema=LEVEL)])


def filter_slots(langs: pa.ChunkedArray, terms: pa.ChunkedArray, length: int) -> np.ndarray:
    """A slot of the filter for each language and first ``length`` bytes of a term, which has at least as many."""
    langs, terms = langs.combine_chunks().dictionary_encode(), terms.combine_chunks()
    if not len(terms):
        return np.zeros(0, np.int64)
    seeds = np.array([zlib.crc32(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
    starts = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset :][: len(terms)]
    data = np.frombuffer(terms.buffers()[2], np.uint8)
    out = seeds[langs.indices.to_numpy()]
    for i in range(length):
        out = out * np.uint64(0x100000001B3) + data[starts + i]
    return (mix(out) % np.uint64(FILTER_BITS)).astype(np.int64)


def count_level(groups: DataFrame, last: int, length: int, passed: np.ndarray | None, chunk: int = 1 << 21, most: int = 1_000_000) -> DataFrame:
    """``count_terms`` over all of ``groups`` (lang, source, text as binary), less the terms whose beginning was dropped.

    Terms go on if their first ``last`` bytes are in the filter ``passed``.  A
    task takes texts of about ``chunk`` bytes at a time, and adds up its counts
    until there are ``most``, however many texts come in one batch.
    """
    shared = groups.sparkSession.sparkContext.broadcast(passed)

    def merged(tables: list[pa.Table]) -> pa.Table:
        if len(tables) == 1:
            return tables[0]
        keys = LEVEL.names[:3]
        return pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("documents", "sum"), ("times", "sum")]).rename_columns(LEVEL.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy())
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + chunk, "right")))
                counts = count_terms(*batch.slice(start, stop - start).columns, last, length)
                if last:
                    slots = filter_slots(counts["lang"], counts["term"], last)
                    counts = counts.filter(pa.array(shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1))
                tables.append(counts)
                start = stop
                if sum(t.num_rows for t in tables) > most:
                    yield from merged(tables).to_batches(100_000)
                    tables = []
                pa.default_memory_pool().release_unused()  # a worker outlives its task, and keeps what it has
        if tables:
            yield from merged(tables).to_batches(100_000)

    return groups.mapInArrow(run, "lang binary, source binary, term binary, documents long, times long")


def filter_of(beginnings: DataFrame, length: int) -> np.ndarray | None:
    """A bit for the slot of each beginning, in a filter of fixed size; None if there are no beginnings.

    Others may share a slot: they are counted once more, and then dropped by their counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(lambda batch: pa.Table.from_batches([batch]), batches):
            yield pa.RecordBatch.from_arrays([pa.array(filter_slots(table["lang"], table["term"], length))], names=["slot"])

    slots = beginnings.select("lang", "term").mapInArrow(run, "slot long")
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    if not words.num_rows:
        return None
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint8)


def frequent_terms(docs: DataFrame, least: int = 3, first_length: int = 8) -> DataFrame:
    """Terms in at least ``least`` documents of their language: (lang, source, term, times, everywhere, leads).

    ``times`` counts a term in a source, ``everywhere`` in the language, and
    ``leads`` is true in one of its rows.  Every row of ``docs`` is a document.
    """
    groups = docs.select(*(F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")))
    last, length, passed, kept = 0, first_length, None, []
    while not kept or passed is not None:
        level = count_level(groups, last, length, passed).repartition("lang", "term")
        merged = level.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("times").alias("times"))
        same = Window.partitionBy("term", "lang", F.col("source").isNull())  # rows are sorted by the start of their term first
        merged = merged.withColumn("_in", F.sum("documents").over(same)).where(F.col("_in") >= least)
        merged = merged.withColumn("everywhere", F.sum("times").over(same)).withColumn("leads", F.min("source").over(same) == F.col("source"))
        level = stage(merged.drop("_in", "documents"), f"terms-of-{length}-bytes")
        kept.append(level.where("source is not null"))
        passed = filter_of(level.where("source is null"), length)
        last, length = length, 2 * length
    terms = kept[0]
    for more in kept[1:]:
        terms = terms.union(more)
    return terms.select("lang", "source", "term", "times", "everywhere", "leads")


def _weight(times: str, total: str) -> Column:
    """The smoothed share of a term, in billionths from 1 on; decimals hold what a long could not."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({times} + 1 as decimal(20,0))) div cast({total} + kept as decimal(20,0))")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def source_weights(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (lang, source) of ``docs`` with the sizes that weights rest on, its number in the language, and its weight of an absent term."""
    found = docs.select(*(F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("lang", "source"))).distinct()
    own = terms.groupBy("lang", "source").agg(F.sum("times").alias("size"), F.sum(F.col("leads").cast("long")).alias("led"))
    of_lang = Window.partitionBy("lang")
    sized = found.join(own, ["lang", "source"], "left").fillna(0, ["size", "led"])
    sized = sized.withColumn("lang_size", F.sum("size").over(of_lang)).withColumn("kept", F.sum("led").over(of_lang))
    sized = sized.withColumn("at", F.row_number().over(of_lang.orderBy("source")) - 1).withColumn("sources", F.count("*").over(of_lang))
    return sized.drop("led").withColumn("absent", F.when(F.col("kept") > 0, _weight("0", "size")).otherwise(1))


def pair_excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def add_terms(total: np.ndarray, absent: np.ndarray, low: int, owners: np.ndarray, at: np.ndarray, p: np.ndarray) -> None:
    """Add to ``total`` what terms change against a term that no source has.

    ``total[i, j]`` compares source ``low + i`` with source ``j``; ``absent`` has
    the weight of an absent term in each source.  Entry k says that term
    ``owners[k]``, counted from 0, has weight ``p[k]`` in source ``at[k]``.
    """
    high = low + len(total)
    weights = np.tile(absent, (owners[-1] + 1, 1))
    weights[owners, at] = p
    present = np.zeros(weights.shape, bool)
    present[owners, at] = True
    own = (at >= low) & (at < high)
    rows = at[own]
    np.add.at(total, rows - low, pair_excess(p[own, None], weights[owners[own]]) - pair_excess(absent[rows, None], absent))
    # Sources without a term, compared with one that has it.
    mine = absent[low:high]
    change = pair_excess(mine, p[:, None]) - pair_excess(mine, absent[at, None])
    np.add.at(total.T, at, np.where(present[owners, low:high], 0, change))


def compare_sources(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """(lang, source, item, value): the excess of each source over each other one of its language, summed over all kept terms.

    The result has a row for each pair of sources, so one number per source is
    small enough for every task.  Tasks get whole terms and add up matrices;
    where a language has so many sources that a matrix would not fit, each task
    sums a band of it.
    """
    absent: dict[bytes, np.ndarray] = {}
    for r in weights.where("kept > 0").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "absent"))).alias("a")).toLocalIterator():
        absent[bytes(r.lang)] = np.array([x.absent for x in r.a], np.int64)
    shared = terms.sparkSession.sparkContext.broadcast(absent)
    band = F.greatest(F.lit(1), F.floor(F.lit(MATRIX_CELLS) / F.col("sources")))
    entries = terms.join(weights, ["lang", "source"]).select("lang", "term", "at", _weight("times", "size").alias("p"), band.alias("band"), "sources")
    whole = entries.groupBy("lang", "term", "band", "sources").agg(F.collect_list("at").alias("at"), F.collect_list("p").alias("p"))
    bands = F.explode(F.expr("sequence(0L, sources - 1, band)")).alias("low")
    dealt = whole.select("lang", bands, "band", "at", "p").sortWithinPartitions("lang", "low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None

        def result() -> Iterator[pa.RecordBatch]:
            if key:
                for i, row in enumerate(total):
                    found = np.flatnonzero(row)
                    columns = [pa.array([key[0]] * len(found), pa.binary()), np.full(len(found), key[1] + i, np.int32), found.astype(np.int32), row[found]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "at", "other", "value"])

        for batch in batches:
            langs, lows, widths = (batch.column(i).to_pylist() for i in range(3))
            edges = batch.column(3).offsets.to_numpy()
            at, p = (batch.column(i).values.to_numpy() for i in (3, 4))
            start = 0
            while start < len(langs):
                now = (langs[start], lows[start])
                zeros = shared.value[now[0]]
                if now != key:
                    yield from result()
                    key, total = now, np.zeros((min(widths[start], len(zeros) - now[1]), len(zeros)), np.int64)
                stop = start + 1
                while stop < len(langs) and (langs[stop], lows[stop]) == now and (edges[stop + 1] - edges[start]) * len(zeros) < MATRIX_CELLS // 4:
                    stop += 1
                part = slice(edges[start], edges[stop])
                owners = np.repeat(np.arange(stop - start), np.diff(edges[start : stop + 1]))
                add_terms(total, zeros, now[1], owners, at[part], p[part])
                start = stop
        yield from result()

    changes = dealt.mapInArrow(run, "lang binary, at int, other int, value long")
    others = weights.select("lang", F.col("source").alias("item"), F.col("at").alias("other"), F.col("absent").alias("q"))
    pairs = weights.join(others, "lang").where("at != other")
    # What the sum would be if no source had any of the terms; the changes come on top.
    summed = changes.where("at != other").groupBy("lang", "at", "other").agg(F.sum("value").alias("change"))
    value = F.col("kept") * _excess("absent", "q") + F.coalesce("change", F.lit(0))
    return pairs.join(summed, ["lang", "at", "other"], "left").select("lang", "source", "item", value.alias("value"))


def telling_terms(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """(lang, source, item, value) of each term that a source uses more than its language does."""
    own = terms.join(weights, ["lang", "source"])
    own = own.withColumn("p", _weight("times", "size")).withColumn("q", _weight("everywhere", "lang_size")).where("p > q")
    return own.select("lang", "source", F.col("term").alias("item"), _excess("p", "q").alias("value"))


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """What sets each source of a language apart: (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with each other source, part ``term`` names
    the ``top`` terms that it uses more than its language does.  With p and q
    the smoothed shares of a term in billionths, a term counts (p - q)^2 / q,
    rounded down.  Ranks fall by value, equal values by item in byte order.

    A null lang, source or text is an empty one.  A source without terms is
    compared too; a language with one source has no pairs, and one without
    frequent terms has pairs of value 0.
    """
    terms = frequent_terms(docs, least)
    weights = stage(source_weights(docs, terms), "source-weights")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compare_sources(terms, weights).withColumn("rank", F.row_number().over(order))
    telling = telling_terms(terms, weights).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    both = pairs.withColumn("part", F.lit("pair")).unionByName(telling.withColumn("part", F.lit("term")))
    text = [F.col(c).cast("string").alias(c) for c in ("lang", "source")]
    return both.select(*text, "part", F.col("item").cast("string").alias("item"), "value", "rank")
