"""The main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive, tags negative; a
linear scan finds the contiguous stretch with the highest sum, which is the
article.  The scores come from labelled pages: pages whose authors marked the
article with an element of its own show which tags, and words below which
elements, lie inside or outside of it.
"""

from __future__ import annotations

import html
import math
import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.llm.storage import stored

#: Elements that mark the main text on labelled pages.
MARKS = {"article", "main"}
#: Elements that never hold main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript", "svg", "iframe",
         "template", "object", "canvas", "audio", "video", "head"}
#: Names (whole classes, ids or roles) of parts that aren't main text, unless labelled pages show them within it.
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|nav|navbar|"
    r"navigation|menu|sidebar|breadcrumbs?|header|footer|masthead|comments?|respond|replies|disqus|related|share|sharing|"
    r"social|newsletter|subscribe|signup|login|search|widget|toolbar|pagination|complementary|contentinfo|"
    r"(?!with|has|no)[a-z]+[_-](?:ads?|adverts?|cookies?|sidebar|breadcrumbs?|comments?|replies|newsletter|pagination))(?=$|\s)", re.I)
#: Elements that end a line of text; all others stand within one.
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "legend", "li",
          "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold at least this share of all tags or words go to every task, so their number is bounded.  The
#: weights of all others are joined to the pages that have them.
COMMON_SHARE = 1e-4


def tokens(page: str, weights: Mapping[str, float] | None = None) -> Iterator[tuple[str, str, str, bool]]:
    """(tag, element, text, aside) for every tag and text in page order; ``tag`` is empty for texts.

    ``element`` is the tag with its first class, for a text that of the block around
    it; ``aside`` is true inside elements that never hold main text.  A name alone
    doesn't make an element one of those if its learned weight speaks against it.
    """
    around: list[tuple[str, str]] = [("", "")]
    unclosed: Counter[str] = Counter()
    weights = weights or {}
    aside, depth, at = "", 0, 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            yield "", around[-1][1], page[at:match.start()], bool(aside)
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        end = bool(match["end"])
        named = {} if end or "=" not in match["rest"] else {
            k.lower(): a or b or c for k, a, b, c in _NAMED.findall(match["rest"])}
        key = name + "." + named["class"].split()[0].lower() if named.get("class", "").split() else name
        if aside:
            if name == aside:
                depth += -1 if end else 1
            if not depth or name in MARKS and not end:
                aside = ""
        elif not end and name not in VOID and name not in MARKS | {"html", "body"} and (
                name in ASIDE or weights.get("<" + key, 0.0) <= 0 and any(ASIDE_NAMES.search(v) for v in named.values())):
            aside, depth = name, 1
        if name in BLOCKS and name not in VOID:
            if not end:
                around.append((name, key))
                unclosed[name] += 1
            elif unclosed[name]:
                last = None
                while last != name:
                    last = around.pop()[0]
                    unclosed[last] -= 1
        yield ("/" if end else "") + name, ("/" if end else "") + key, "", bool(aside)
    if at < len(page):
        yield "", around[-1][1], page[at:], bool(aside)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for low in range(0, batch.num_rows, 64):
            for page in batch.column(0).slice(low, 64).to_pylist():
                depth = 0
                for tag, key, text, _ in tokens(page):
                    if tag in MARKS:
                        depth += 1
                    elif tag[1:] in MARKS:
                        depth -= 1
                    elif tag:
                        counts["<" + key, depth > 0] += 1
                    else:
                        counts[key, depth > 0] += len(text.split())
    yield pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in counts], pa.string()), pa.array([i for _, i in counts], pa.bool_()),
         pa.array(list(counts.values()), pa.int64())], names=["element", "inside", "n"])


def learn_weights(labelled: DataFrame) -> tuple[dict[str, float], DataFrame]:
    """Log odds of lying inside the marked article, per tag (``<name``) and per element around words.

    ``labelled`` holds pages (html); those without a marked article are left out.
    All pages count.  The common elements come as a dictionary, all others as a table
    (element, weight).
    """
    marked = labelled.select(F.col("html").cast("string").alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    counts = stored(marked.mapInArrow(_count, "element string, inside boolean, n long").groupBy("element").agg(
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("n"))), F.lit(0)).alias("inside"),
        F.coalesce(F.sum(F.when(~F.col("inside"), F.col("n"))), F.lit(0)).alias("outside")), "elements")
    least = COMMON_SHARE * (counts.agg(F.sum(F.col("inside") + F.col("outside"))).first()[0] or 0)
    weights = counts.select("element", F.log((F.col("inside") + 1) / (F.col("outside") + 1)).alias("weight"),
                            (F.col("inside") + F.col("outside") >= least).alias("common"))
    return {r.element: r.weight for r in weights.where("common").collect()}, weights.where("not common").select("element", "weight")


def _rare_weights(pages: DataFrame, common: dict[str, float], rare: DataFrame) -> DataFrame:
    """(page, rare): the weights of all elements of a page that aren't common, by the hash of its html."""
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = [(key, x) for key, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                         for x in {x for tag, k, _, _ in tokens(page or "") for x in (("<" + k, "<" + tag) if tag else (k,))} if x not in common]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([x for _, x in found], pa.string())],
                                                 names=["page", "element"])

    found = pages.select("page", "html").mapInArrow(elements, "page long, element string").distinct()
    return stored(found.join(rare, "element").groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("element", "weight"))).alias("rare")),
                  "rare-weights")


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """The contiguous stretch [a, b) with the highest sum; the first one on ties, empty if no score is positive."""
    best, a, b, total, start = 0.0, 0, 0, 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, a, b = total, start, at + 1
    return a, b


def extract(page: str, weights: Mapping[str, float]) -> str:
    """The main text of one page: its blocks, joined by line ends."""
    items, scores = [], []
    for tag, key, text, aside in tokens(page, weights):
        if aside:
            score = -0.001  # left out of the text wherever it stands, so it must not cut an article in two
        elif tag:
            odds = weights.get("<" + key, weights.get("<" + tag, 0.0))
            score = -20.0 if tag.lstrip("/") in MARKS else -0.01 - max(0.0, min(5.0, -odds))
        else:
            words = html.unescape(text).split()
            value = max(-1.0, min(1.0, weights.get(key, 1.0)))
            score = len(words) * (value if abs(value) > 0.1 else 0.1)
        items.append((tag.lstrip("/"), text, aside))
        scores.append(score)
    low, high = best_stretch(scores)
    lines, line = [], []
    for tag, text, aside in items[low:high]:
        if tag in BLOCKS:
            lines.append("".join(line))
            line = []
        elif tag in ("br", "td", "th"):
            line.append(" ")
        elif not tag and not aside:
            line.append(html.unescape(text))
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(x.split()) for x in lines)))


def extract_main_text(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Weights are learned from ``labelled``, by default from those of ``pages`` whose
    article is marked.  ``text`` is the article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles, markup and comments; white
    space in a block is one space, blocks are joined by a line end.  A null or empty
    page, or one without words, gives an empty text.
    """
    weights, rare = learn_weights(pages if labelled is None else labelled)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    if rare.isEmpty():
        pages = pages.withColumn("rare", F.lit(None).cast("map<string,double>"))
    else:
        pages = pages.withColumn("page", F.xxhash64("html"))
        pages = pages.join(_rare_weights(pages, weights, rare), "page", "left").drop("page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, max(batch.num_rows, 1), 256):
                part = batch.slice(low, 256)
                texts = [extract(p, ChainMap(dict(own), weights) if own else weights) if p else ""
                         for p, own in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract_main_text_query(spark, tables_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
