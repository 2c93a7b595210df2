"""Main text of web pages, found where the pages of a host agree that it lies.

Pages of one host share a layout. Every page scores its containers by the text
that is not links; votes for the containers' generalised paths (tags and
classes without digits) are summed per host in Spark; then each page's text is
taken from the containers on its host's winning path, or from the container
around them that holds the rest of the article. A page without that path uses
its own best one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casematch.llm.text_arrays import small_batches
from casematch.session import ship_package
from casematch.sources.sinks import store

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|select|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = frozenset("html body main article section div table tbody tr td ul ol dl center".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption figure hr th caption".split())
ASIDE = frozenset("nav header footer aside form button dialog noscript iframe menu".split())
ASIDE_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|popup|modal|"
                        r"nav\w*|menu|breadcrumbs?|side-?bar|footer|header|comments?|replies|respond|related|share|"
                        r"social|newsletter|subscribe|login|search)(?:$|[\s_-])", re.I)
LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+|[\w-]+[-_]open\b", re.I)   # say what a page has, not what a container is
LEAD = re.compile(r"<(article|main)\b([^>]*)>", re.I)
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())


def container_names(attributes: str) -> str:
    """Class, id and role of a tag."""
    return " ".join(next(filter(None, x), "") for x in ATTRIBUTE.findall(attributes)) if attributes else ""


def named_aside(names: str) -> bool:
    return bool(ASIDE_NAME.search(names)) and bool(ASIDE_NAME.search(LAYOUT_NAME.sub("", names)))


def lead_places(source: str) -> list[int]:
    """Where the first main and the first article element start that are not comments or the like."""
    first: dict[str, int] = {}
    for m in LEAD.finditer(source):
        if m[1].lower() not in first and not named_aside(container_names(m[2])):
            first[m[1].lower()] = m.start()
    return list(first.values())


def still_open(source: str, tag: str, start: int, place: int) -> bool:
    """Whether an element whose content begins at ``start`` holds ``place``."""
    depth = 1
    for m in re.compile(rf"<(/?){tag}\b", re.I).finditer(source, start, max(start, place)):
        depth += -1 if m[1] else 1
        if not depth:
            return False
    return place >= start


def page_blocks(source: str) -> Iterator[tuple[str, bool, str]]:
    """(path of the container, whether inside a link, text) for the text pieces of a page; "" marks a block's end."""
    stack: list[tuple[str, str, bool]] = []   # tag, path up to it, whether it lies aside
    path, aside, links, at = "", False, 0, 0
    leads = lead_places(source)
    for m in MARKUP.finditer(source):
        if m.start() > at and not aside:
            yield path, links > 0, source[at:m.start()]
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            yield path, links > 0, " "
        elif tag == "a":
            links = max(0, links + (-1 if m[2] else 1))
        elif tag in CONTAINERS or tag in ASIDE:
            yield path, False, ""
            if m[2]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
            else:
                names = container_names(m[4])
                apart = aside or ((tag in ASIDE or (tag not in ("html", "body") and named_aside(names)))
                                  and not any(still_open(source, tag, at, x) for x in leads))
                general = ".".join([tag, *sorted(set(re.sub(r"\d+", "", names).lower().split()))])
                stack.append((tag, f"{path}/{general}", apart))
            path, aside = stack[-1][1:] if stack else ("", False)
            links = 0
        elif tag in BLOCKS:
            yield path, False, ""
    if at < len(source) and not aside:
        yield path, links > 0, source[at:]


def container_scores(source: str) -> Counter:
    """Text outside links per container path; a container also gets half of what its child containers have."""
    scores: Counter = Counter()
    for path, link, text in page_blocks(source):
        size = len(text.strip()) * (-1 if link else 1)
        while size and path:
            scores[path] += size
            path, size = path.rpartition("/")[0], int(size / 2)
    return scores


def best_path(scores: Counter) -> str:
    """The path with the highest score, the longer and then the smaller one on ties; "" without text."""
    return max(scores, key=lambda p: (scores[p], len(p), p), default="")


def whole_article(blocks: list[tuple[str, bool, str]], path: str) -> str:
    """The container at or above ``path`` that holds the whole article.

    That is the outermost article element. Without one, it is the highest
    container below the body that has text of its own, or other parts with at
    least a quarter of the text found so far.
    """
    parts = path.split("/")
    for i, part in enumerate(parts):
        if part.split(".")[0] == "article":
            return "/".join(parts[:i + 1])
    own: Counter = Counter()
    for where, link, text in blocks:
        own[where] += len(text.strip()) * (-1 if link else 1)

    def under(top: str) -> int:
        return sum(n for p, n in own.items() if p == top or p.startswith(top + "/"))

    found, size = path, under(path)
    for i in range(len(parts) - 1, 1, -1):
        if parts[i - 1].split(".")[0] in ("html", "body"):
            break
        top = "/".join(parts[:i])
        more = under(top) - size
        if size > 0 and more > 0 and (own[top] > 0 or 4 * more >= size):
            found, size = top, size + more
    return found


def main_text(source: str, path: str) -> str:
    """Blocks of the article around the containers on ``path``, white space reduced, joined by empty lines."""
    pieces = list(page_blocks(source))
    path = whole_article(pieces, path)
    blocks, open_block = [], []
    for where, _, text in pieces:
        if text and (where == path or where.startswith(path + "/")):
            open_block.append(text)
        elif not text and open_block:
            blocks.append(" ".join(html.unescape("".join(open_block)).split()))
            open_block = []
    if open_block:
        blocks.append(" ".join(html.unescape("".join(open_block)).split()))
    return "\n\n".join(filter(None, blocks))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in small_batches(batches, "html"):
        votes: Counter = Counter()
        for host, source in zip(b.column("host").to_pylist(), b.column("html").to_pylist()):
            scores = container_scores(source or "")
            total = sum(max(0, s) for s in scores.values())
            for path, s in scores.items():
                if s > 0:
                    votes[host, path] += s / total
        yield pa.RecordBatch.from_pydict({"host": pa.array([k[0] for k in votes], pa.string()),
                                          "path": pa.array([k[1] for k in votes], pa.string()),
                                          "votes": pa.array(votes.values(), pa.float64())})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in small_batches(batches, "html"):
        texts = []
        for source, path in zip(b.column("html").to_pylist(), b.column("path").to_pylist()):
            text = main_text(source or "", path) if path else ""
            texts.append(text or main_text(source or "", best_path(container_scores(source or ""))))
        yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty when there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, text.

    A null or empty page, or one without main text, gives the empty text. Pages
    without a URL vote together as one host.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, votes double")
    best = (votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host")
            .agg(F.max_by("path", F.struct(F.round("votes", 6), "path")).alias("path")))
    chosen = rows.join(store(best, "host_paths"), "host", "left").select("page_id", "url", "html", "path")
    return (chosen.mapInArrow(_extract, "page_id long, url string, text string")
            .select(F.col("page_id").alias(id_col), F.col("url").alias(url_col), "text"))
