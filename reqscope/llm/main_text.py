"""Main text of web pages: the best-scoring contiguous stretch of the markup.

Every word scores one, every tag scores below zero, and one linear scan finds
the stretch with the largest sum.  Tag weights come from pages that label
their own content with an ``article`` or ``main`` element: tags that stand
outside of it, or bound it, cost most.  Elements that are never content, by
their HTML meaning or by common class names, are left out first.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import annotate

# A comment or declaration, or a tag with its attributes; quoted values may hold ">".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S
)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_NEVER = _RAW | {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Start tags that end an open paragraph, and those that end open elements like their own.
_ENDS_P = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_UNCLOSED = {"p", *_ENDS}  # elements whose end tag may be missing
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Classes, ids and roles that mark boilerplate: whole names, made up of these words alone.
_WORDS = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|nav(?:igation|bar)?|menu|breadcrumbs?|"
    r"sidebar|side-?bar|header|masthead|footer|comments?|commentlist|disqus|replies|respond|cookies?|consent|notice|notification|popup|modal|"
    r"newsletter|subscribe|subscription|share|sharing|social|related|recommended|widget|toolbar|pagination|pager|complementary|contentinfo|search)"
)
_BOILERPLATE = re.compile(rf"{_WORDS}(?:[-_]+{_WORDS})*")
_HIDDEN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)

_IDEOGRAPH = re.compile("[\u2e80-\ud7ff\U00020000-\U0003ffff]")  # scripts without blanks between words
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_FORM_END = re.compile(r"</form\b", re.I)
_CONTENT = re.compile(r"<(?:article|main|h1)\b", re.I)
_PARAGRAPH = re.compile(r"<p\b", re.I)

GONE = "removed"  # stands for an element that was left out; it only ends a block
UNKNOWN_TAG = -0.2
Token = tuple[str, str]  # (tag name with "/" before an end tag, "") or ("", text)


def _is_boilerplate(name: str, attributes: str, titled: bool) -> bool:
    """Whether to leave an element out; ``titled`` ones are headings, or headers and forms that hold content."""
    if name in _NEVER and not titled:
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    values = {key.lower(): a or b or c for key, a, b, c in reversed(_ATTRIBUTE.findall(attributes))}
    if values.get("hidden", "until-found").lower() != "until-found" or _HIDDEN.search(values.get("style", "")):
        return True
    if titled:
        return False
    marks = " ".join(values.get(key, "") for key in ("class", "id", "role")).lower().split()
    return any(map(_BOILERPLATE.fullmatch, marks))


def _close(inside: list[str], names: set[str], across: set[str] | None = None) -> bool:
    """End the innermost open element with one of the names, unless one outside of ``across`` is open within it."""
    for i in range(len(inside) - 1, -1, -1):
        if inside[i] in names:
            del inside[i:]
            return True
        if across is not None and inside[i] not in across:
            break
    return False


def _follow(inside: list[str], name: str, ends: bool, empty: bool) -> bool:
    """Update the open elements of one that is left out; False if the tag stands after it."""
    if ends:
        outermost = inside[0]
        if _close(inside, {name}, _INLINE if name in _INLINE else None):
            return True
        # The end of an element around it also ends one without an end tag of its own.
        return name in _INLINE or name == "p" or outermost not in _UNCLOSED
    if name in _ENDS_P:
        _close(inside, {"p"}, _INLINE)
    while name in _ENDS and _close(inside, _ENDS[name], _INLINE | {"address", "div", "p"}):
        pass
    if not inside:
        return False
    if not empty:
        inside.append(name)
    return True


def _holds_content(page: str, at: int) -> bool:
    """Whether the form that begins at ``at`` has an article, a main heading or three paragraphs in it."""
    end = _FORM_END.search(page, at)
    inner = page[at : end.start() if end else len(page)]
    return bool(_CONTENT.search(inner)) or len(_PARAGRAPH.findall(inner)) >= 3


def tokens(page: str) -> list[Token]:
    """Tags and stretches of text in page order, without elements that are never content."""
    found: list[Token] = []
    at, inside = 0, []  # the open elements from the one that is left out
    within = 0  # articles and main elements that are open
    for m in _MARKUP.finditer(page):
        if m.start() < at:
            continue
        if not inside and m.start() > at:
            found.append(("", page[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        empty = name in _VOID or m[3].endswith("/")
        if not m[1] and not empty and name in _RAW:  # whatever is inside is not markup
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            if not inside:
                found.append((GONE, ""))
            continue
        if inside:
            if _follow(inside, name, bool(m[1]), empty):
                continue
            inside = []
        # The header of an article holds its title, and some pages are one form from top to bottom.
        titled = name in _HEADINGS or name == "header" and within > 0 or name == "form" and not m[1] and _holds_content(page, at)
        if not m[1] and not empty and _is_boilerplate(name, m[3], titled):
            if name in _UNCLOSED or re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at):
                inside = [name]
            found.append((GONE, ""))
            continue
        if name in ("article", "main"):
            within = max(0, within + (-1 if m[1] else 1))
        found.append((m[1] + name, ""))
    if not inside and at < len(page):
        found.append(("", page[at:]))
    return found


def tag_counts(page: str) -> Counter:
    """(tag, inside) counts of a page that labels its content; empty for other pages."""
    found = tokens(page)
    for name in ("article", "main"):
        starts = [i for i, t in enumerate(found) if t[0] == name]
        ends = [i for i, t in enumerate(found) if t[0] == "/" + name]
        if len(starts) == 1 and len(ends) == 1:
            return Counter((t[0], starts[0] < i < ends[0]) for i, t in enumerate(found) if t[0] not in ("", GONE))
    return Counter()


def learn_tag_weights(pages: DataFrame, sample_rows: int = 2000, words: float = 6.0) -> dict[str, float]:
    """Weight of each tag, from up to ``sample_rows`` pages picked by hash.

    The weight is the log of how much rarer the tag is inside content than
    outside, worth ``words`` words a unit, and never above -0.05.
    """
    picked = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total += tag_counts(page or "")
        rows = [(tag, inside, n) for (tag, inside), n in total.items()]
        columns = list(zip(*rows)) or [(), (), ()]
        types = [pa.string(), pa.bool_(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["tag", "inside", "n"])

    # The picked ids are a bounded sample, so every executor can hold them.
    sample = pages.select("page_id", "html").join(F.broadcast(picked), "page_id").select("html")
    counted = sample.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"),
    )
    rows = counted.collect()
    return {r.tag: min(-0.05, words * math.log((r.inside + 0.5) / (r.outside + 0.5))) for r in rows}


def text_score(text: str) -> float:
    """The number of words; where hardly any blanks part them, a fifth of the characters."""
    return max(len(text.split()), 0 if text.isascii() or not _IDEOGRAPH.search(text) else len(text.strip()) / 5)


def best_stretch(found: list[Token], weights: dict[str, float]) -> tuple[int, int]:
    """First and last token (exclusive) of the stretch with the largest sum of scores."""
    best, start, stop, total, begin = 0.0, 0, 0, 0.0, 0
    for i, (tag, text) in enumerate(found):
        if tag == GONE:
            continue
        # A tag that no labelled page has says little, so even short items of a list or table outweigh theirs.
        total += weights.get(tag, UNKNOWN_TAG if tag.lstrip("/") not in _INLINE else -0.05) if tag else text_score(text)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, start, stop = total, begin, i + 1
    return start, stop


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the best stretch, one per line, with character references decoded."""
    found = tokens(page or "")
    start, stop = best_stretch(found, weights)
    blocks, block = [], []
    for tag, text in [*found[start:stop], (GONE, "")]:
        name = tag.lstrip("/")
        if not tag:
            block.append(text)
        elif name == "br":
            block.append(" ")
        elif name not in _INLINE:
            line = " ".join(html.unescape("".join(block)).split())
            blocks += [line] if line else []
            block = []
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` with ``text``, the main text of each page's ``html`` ("" for null, empty or wordless pages)."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def start():
        return lambda pages: [[main_text(page, shared.value) for page in pages]]

    return annotate(pages, "text string", start, rows=100, source="html")
