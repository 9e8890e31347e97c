"""Fill-in-the-middle rewriting of texts by regular expressions with counted quantifiers.

``regexp_count`` gives the number of units of a text.  Two draws from a hash
of its id say after how many of them the prefix and the middle end, and a
pattern made for the row, such as ``(unit{40}+)(unit{17}+)(.*+)``, captures all
three parts in one match.  Possessive quantifiers never go back, so a pattern
needs neither a deep stack nor more than one walk through the text.  All of it
runs in Spark's own functions, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY_CHARACTER = "(?s:.)"
BLOCK = 256
MARKS = ("<P>", "<S>", "<M>")


def count_units(text: Column, unit: str = ANY_CHARACTER) -> Column:
    """How many units follow each other from the start of ``text``.

    ``regexp_count`` holds all matches of a text in memory, so whole blocks of
    units are counted first and single ones only in what is left.
    """
    whole = f"(?:{unit}){{{BLOCK}}}+"
    rest = F.regexp_replace(text, F.lit(rf"\A(?:{whole})++"), F.lit(""))
    return (F.regexp_count(text, F.lit(rf"\G{whole}")) * BLOCK + F.regexp_count(rest, F.lit(rf"\G(?:{unit})"))).cast("long")


def _draw(number: int, seed: int, doc_id: str) -> Column:
    """The ``number``-th 32-bit draw of a document: eight hexadecimal digits of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str = ANY_CHARACTER, seed: int = 1, rewritten: int = 90, suffix_first: int = 20,
                   marks: tuple[str, str, str] = MARKS, doc_id: str = "doc_id", source: str = "text") -> DataFrame:
    """``docs`` with units, form, output, prefix_chars and middle_chars.

    Of 100 texts about ``rewritten`` are cut; of 100 of these about
    ``suffix_first`` get the form ``spm`` (suffix, prefix, middle), the rest
    ``psm`` (prefix, suffix, middle).  The marks stand before the prefix, the
    suffix and the middle; the first character of each may occur in none of them
    again.  ``unit`` is a pattern that matches one unit
    wherever a unit begins; cuts fall between units only, and what no unit
    matches belongs to the suffix.

    A text that is null or empty, or that holds a mark, is kept as it is in the
    form ``plain``, with null prefix_chars and middle_chars.  Rows with equal
    ids are cut by the same draws, and so are all rows without an id.  Columns
    of ``docs`` with the names of the new ones are replaced.
    """
    new = ("units", "form", "output", "prefix_chars", "middle_chars")
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c.lower() not in new))
    text = F.coalesce(F.col(source), F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    units = F.col("units")
    ends = [_draw(i, seed, doc_id) % (units + 1) for i in (1, 2)]
    plain = (text == "") | marked | (_draw(3, seed, doc_id) % 100 >= rewritten)
    form = F.when(plain, "plain").when(_draw(4, seed, doc_id) % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.withColumn("units", count_units(text, unit)).withColumn("form", form)
    cut = cut.withColumn("_first", F.least(*ends)).withColumn("_second", F.greatest(*ends))
    first, second = F.col("_first"), F.col("_second") - F.col("_first")
    pattern = F.concat(F.lit(rf"\A((?:{unit}){{"), first, F.lit(rf"}}+)((?:{unit}){{"), second, F.lit(r"}+)((?s:.)*+)\z"))
    prefix, suffix, middle = (mark.replace("\\", r"\\").replace("$", r"\$") for mark in marks)
    order = F.when(F.col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    cut = cut.withColumn("output", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, order)))
    parts = _parts(F.col("output"), F.col("form"), marks)
    lengths = [F.when(F.col("form") != "plain", F.length(part).cast("long")).alias(name) for part, name in zip(parts, new[3:])]
    return cut.select(*(f"`{c}`" for c in docs.columns), *new[:3], *lengths)


def _parts(output: Column, form: Column, marks: tuple[str, str, str]) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rewritten text."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    psm = form == "psm"
    return F.when(psm, parts[1]).otherwise(parts[2]), parts[3], F.when(psm, parts[2]).otherwise(parts[1])


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` rewrote, from its output and form alone."""
    return F.when(form == "plain", output).otherwise(F.concat(*_parts(output, form, marks)))
