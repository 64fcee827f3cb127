"""Main text of web pages by comparing each page with its nearest neighbour on the site.

Pages of one host that are next to each other by URL path mostly share their frame.
Their lines outside the article are aligned by longest common subsequence, and
shared ones are deleted.  Markup settles the rest: lines in navigation, adverts,
forms and the like go even if no neighbour has them, and lines inside a marked
article stay even if a neighbour repeats them, since copied articles are still text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.storage import saved

#: Elements whose text is never part of an article.
FRAME_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "label",
              "iframe", "object", "head", "title", "figure"}
MAIN_TAGS = {"article", "main"}
#: Words in a class, id or role that mark such an element.
FRAME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|modal|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that are closed by their end tag only, so they nest.
NESTING = FRAME_TAGS | MAIN_TAGS | {"div", "section", "ul", "ol", "table", "span", "body"}
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<![^>]*>", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""")


def page_lines(source: str) -> list[tuple[str, bool, bool]]:
    """The text blocks of a page in order: text, whether it is inside an article, whether markup marks it as frame.

    A form or an element with a frame word that holds the article is a layout, not frame.  Of several articles the ones
    inside the fewest such elements count, so teasers and comments that are articles too stay frame.
    """
    source = UNSEEN.sub(" ", source)
    lines, text, at = [], [], 0
    opened: list[tuple[str, bool, frozenset]] = []  # tag, inside an article, frame elements around (0: a certain one)
    around: list[frozenset] = []  # those of each article

    def close_line():
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            _, main, frame = opened[-1] if opened else ("", False, frozenset())
            lines.append((line, main, frame))

    for tag in TAG.finditer(source):
        text.append(source[at:tag.start()])
        at = tag.end()
        name = tag[2].lower()
        if name == "br":
            text.append(" ")
        elif name not in INLINE:
            close_line()
        if name not in NESTING:
            continue
        if tag[1]:
            while any(name == x[0] for x in opened):
                if opened[-1][0] != name and name in ("span", "div") and opened[-1][0] in MAIN_TAGS:
                    break
                if opened.pop()[0] == name:
                    break
        elif not tag[3].endswith("/"):
            _, main, frame = opened[-1] if opened else ("", False, frozenset())
            marked = name in FRAME_TAGS and not (name in ("header", "figure") and main) or name not in MAIN_TAGS | {"body"} and any(
                FRAME_WORDS.search("".join(filter(None, word))) for word in NAMED.findall(tag[3]))
            if marked and name == "span":
                close_line()
            if marked:
                frame |= {0 if name in FRAME_TAGS - {"form"} else at}
            if name in MAIN_TAGS and not main and 0 not in frame:
                around.append(frame)
            opened.append((name, main or name in MAIN_TAGS, frame))
    text.append(source[at:])
    close_line()
    fewest = min(map(len, around), default=0)
    layout = frozenset().union(*(frame for frame in around if len(frame) == fewest))
    return [(line, main, bool(frame - layout)) for line, main, frame in lines]


def shared_lines(ours: list, theirs: list) -> list[int]:
    """Places in ``ours`` of a longest common subsequence; the n-th copy of a line only meets the other's n-th."""
    def numbered(lines):
        seen = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    place = {line: k for k, line in enumerate(numbered(theirs))}
    ends, best, before = [], [], {}
    for k, line in enumerate(numbered(ours)):
        if line in place:
            at = bisect_left(ends, place[line])
            ends[at:at + 1], best[at:at + 1] = [place[line]], [k]
            before[k] = best[at - 1] if at else None
    out, k = [], best[-1] if best else None
    while k is not None:
        out.append(k)
        k = before[k]
    return out[::-1]


def site_and_path(url: str | None) -> tuple[str, str]:
    """Host without www, and path without its ending; empty if there is no URL that can be read."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return "", ""
    return parts.netloc.lower().removeprefix("www."), re.sub(r"(?:\.\w{2,5}|/)$", "", parts.path)


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to ``pages`` (url, html, ...), in place of html.

    Blocks are joined by line breaks in page order, with character references
    decoded and white space within a block turned into single spaces.  A page with an
    article or main element consists of that if it has no neighbour; otherwise what
    neither markup nor the neighbour rules out stays.  A null or empty page has an
    empty text; a page without a URL has no neighbour, nor has the only page of a
    host.  Pages of a host with the same lines are copies, not neighbours: they are
    compared as one page, at the first of their paths.  Rows that repeat are treated
    alike; a column ``text`` of ``pages`` is replaced.
    """
    pages = pages.drop("text").withColumn("_key", F.xxhash64(F.col("url").cast("string"), F.col("html").cast("string")))
    frames = saved(pages.select("_key", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        _frames, "_key long, copy long, host string, path string, lines binary").dropDuplicates(["_key"]))
    different = frames.filter("host != ''").groupBy("copy").agg(F.min(F.struct("path", "host", "lines")).alias("page"))
    shared = _with_neighbours(different.select("copy", "page.*")).mapInArrow(_shared, "copy long, shared binary")
    shared = frames.select("_key", "copy").join(shared, "copy").drop("copy")
    columns = [c for c in pages.columns if c not in ("_key", "html")]
    schema = pages.select(*columns).withColumn("text", F.lit(None).cast("string")).schema
    return pages.join(shared, "_key", "left").mapInArrow(lambda b: _texts(b, columns), schema)


def _with_neighbours(different: DataFrame) -> DataFrame:
    """Add the lines of the pages before and after each page of a host, by path.

    Pages are sorted by ranges; where a range begins or ends, the neighbour is the
    last or first page of the next range, of which there is one row each.
    """
    ordered = saved(different.repartitionByRange("host", "path", "copy").sortWithinPartitions(
        "host", "path", "copy").withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    page = F.struct("host", "path", "lines")
    edges = ordered.groupBy("part").agg(F.min_by(page, "place").alias("first"), F.max_by(page, "place").alias("last"))
    parts = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(parts).alias("_before"), F.lead("first").over(parts).alias("_after"))
    within = Window.partitionBy("part").orderBy("place")
    return ordered.withColumns({"before": F.lag(page).over(within), "after": F.lead(page).over(within)}).join(
        edges, "part").select("copy", "host", "path", "lines", F.coalesce("before", "_before").alias("before"),
                              F.coalesce("after", "_after").alias("after"))


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [site_and_path(url) for url in batch.column("url").to_pylist()]
        lines, copies = [], []
        for (host, _), source in zip(places, batch.column("html").to_pylist()):
            page = page_lines(source or "")
            lines.append(np.array([xxhash.xxh64_intdigest(line) for line, main, _ in page if not main], np.uint64).tobytes())
            copies.append(xxhash.xxh64_intdigest("\n".join([host, *(line for line, _, _ in page)])))
        yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(np.array(copies, np.uint64).view(np.int64)),
                                          pa.array([h for h, _ in places], pa.string()),
                                          pa.array([p for _, p in places], pa.string()), pa.array(lines, pa.binary())],
                                         names=["_key", "copy", "host", "path", "lines"])


def _common(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            near = [page for page in (row["before"], row["after"]) if page and page["host"] == row["host"]]
            nearest = max(near, key=lambda page: _common(page["path"], row["path"]), default=None)
            if nearest is None:
                out.append(None)
                continue
            ours, theirs = (np.frombuffer(x["lines"], np.uint64).tolist() for x in (row, nearest))
            out.append(np.array(shared_lines(ours, theirs), dtype=np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("copy"), pa.array(out, pa.binary())], names=["copy", "shared"])


def _texts(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, shared in zip(batch.column("html").to_pylist(), batch.column("shared").to_pylist()):
            lines = page_lines(source or "")
            gone = set(np.frombuffer(shared or b"", np.int32).tolist())
            outside = [k for k, line in enumerate(lines) if not line[1]]
            deleted = {k for place, k in enumerate(outside) if place in gone}
            marked = shared is None and any(main and not frame for _, main, frame in lines)
            texts.append("\n".join(line for k, (line, main, frame) in enumerate(lines)
                                   if not frame and k not in deleted and (main or not marked)))
        yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(texts, pa.string())], names=[*columns, "text"])
