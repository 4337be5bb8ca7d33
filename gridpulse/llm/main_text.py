"""The main text of web pages, found by agreement among a host's pages.

Pages of one host share a layout. On each page the container that holds the
article gets the page's vote, as a path of tags and classes in which
numbers are left out. The path with the most votes on a host then says where
the article stands on all of its pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.urls import url_host

MARKUP = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|select|textarea)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|$)|</?[a-zA-Z][^>]*>?""", re.S | re.I)
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th", "ul", "ol", "dl", "figure", "blockquote", "header", "footer", "nav", "aside", "form", "head", "menu", "dialog"}
BREAKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "title", "figcaption", "address", "caption", "option"}
CONTENT_TAGS = {"table", "tbody", "tr", "td", "th", "ul", "ol", "dl", "figure", "blockquote"}  # parts of an article rather than of a page
NEARLY_ALL = 0.9
DEEPEST = 64  # levels of containers that a path tells apart; what lies deeper belongs to the last of them
ASIDE_TAGS = {"head", "header", "footer", "nav", "aside", "form", "menu", "dialog"}
# Class or id words of what isn't the article.
ASIDE_NAMES = re.compile(r"(?:^|[-_ ])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|widget\w*|footer|header|masthead|comments?|respond|replies|share|social|related|newsletter|subscribe|cookies?|consent|notice|alert|popup|modal|login|search)(?:$|[-_ ])", re.I)
NAME = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Classes that say how a container looks beside such a part, not that it is one.
STATES = re.compile(r"^(?:has|have|with|without|no|is|show|hide)[-_]|[-_](?:open|opened|closed|enabled|disabled|on|off|visible|hidden)$", re.I)
SPACE = re.compile(r"\s+")


def page_blocks(html: str) -> list[tuple[str, str, int]]:
    """The page's blocks of text in order, each with its container's path and how many characters are links.

    Menus, headers, footers, forms, adverts, comments and the like are left out.
    A container whose class only contains such a word, as in ``right-sidebar``,
    stays if it holds most of the page's text outside links. Time grows with
    the page's length, however deep its containers are nested.
    """
    blocks: list[tuple[str, str, int, tuple[int, ...]]] = []
    open_: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, left out, where containers began that may be
    inside = Counter()  # open containers by tag
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text and not open_[-1][2]:
            blocks.append((open_[-1][1], text, min(linked, len(text)), open_[-1][3]))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        text = html[at : m.start()]
        at = m.end()
        parts.append(text)
        linked += len(text) if in_link else 0
        closing, tag = m[2], (m[3] or "").lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            flush()
            if tag in CONTAINERS and closing:
                before = inside[tag]
                while before and inside[tag] == before:
                    inside[open_.pop()[0]] -= 1
            elif tag in CONTAINERS and not m[4].endswith("/"):
                names = " ".join(a or b or c for _, a, b, c in NAME.findall(m[4]))
                classes = ".".join(sorted(re.sub(r"[\d/]+", "", names).split()))
                aside = [] if tag in ("html", "body") else [n for n in names.split() if not STATES.search(n) and ASIDE_NAMES.search(n)]
                out = open_[-1][2] or tag in ASIDE_TAGS and not (tag == "header" and "article" in open_[-1][1]) or any(ASIDE_NAMES.fullmatch(n) for n in aside)
                path, doubtful = open_[-1][1], open_[-1][3]
                if len(open_) <= DEEPEST:
                    path, doubtful = f"{path}/{tag}" + ("." + classes if classes else ""), doubtful + ((at,) if aside else ())
                open_.append((tag, path, out, doubtful))
                inside[tag] += 1
    parts.append(html[at:])
    flush()
    held: dict[int, int] = {}
    for _, text, linked, doubtful in blocks:
        for begin in doubtful:
            held[begin] = held.get(begin, 0) + len(text) - linked
    half = sum(len(text) - linked for _, text, linked, _ in blocks) / 2
    return [(path, text, linked) for path, text, linked, doubtful in blocks if all(held[begin] > half for begin in doubtful)]


def article_path(blocks: list[tuple[str, str, int]]) -> tuple[str | None, int]:
    """Path of the container that holds a page's article, and how much text outside links it holds.

    That is the deepest one with nearly all of the page's text or, where other
    text is spread over the page, the one with the most text directly in it.
    An outer container takes its place if it is an ``article``, or if text
    directly in it, such as a headline, outweighs its other divisions.
    """
    direct: dict[str, int] = {}
    for path, text, linked in blocks:
        direct[path] = direct.get(path, 0) + len(text) - 2 * linked
    if not direct:
        return None, 0
    total: dict[str, int] = {}
    content: dict[str, int] = {}  # text directly in a container or in its lists, tables and quotes
    for path, score in direct.items():
        outer, plain = path, True
        while True:
            total[outer] = total.get(outer, 0) + max(0, score)
            if plain:
                content[outer] = content.get(outer, 0) + max(0, score)
            if not outer:
                break
            outer, _, name = outer.rpartition("/")
            plain = plain and name.partition(".")[0] in CONTENT_TAGS
    whole = [p for p in total if p.rpartition("/")[2].partition(".")[0] not in ("", "html", "body") and total[p] >= NEARLY_ALL * total[""] > 0]
    best = max(whole, key=lambda p: p.count("/")) if whole else max(direct, key=lambda p: (direct[p], p))
    outer = best
    while outer := outer.rpartition("/")[0]:
        inside = content[best] if best in content and all(n.partition(".")[0] in CONTENT_TAGS for n in best[len(outer) + 1 :].split("/")) else 0
        own = content.get(outer, 0) - inside
        if outer.rpartition("/")[2].partition(".")[0] == "article" or direct.get(outer, 0) > 0 and own >= total[outer] - total[best] - own:
            best = outer
    return best, total[best]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each page, and the path that gets its vote."""
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            pages = [page_blocks(html or "") for html in part.column("html").to_pylist()]
            votes, weights = zip(*map(article_path, pages))
            rows = [[{"path": p, "text": t} for p, t, _ in blocks] for blocks in pages]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"), pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))), pa.array(votes, pa.string()), pa.array(weights, pa.int64())],
                ["page_id", "url", "host", "blocks", "vote", "weight"])


def extract_main_text(pages: DataFrame, keep) -> DataFrame:
    """``page_id, url, text`` of pages given as ``page_id, url, html`` (null html: empty).

    ``text`` has one line per block, white space within a block being one
    space; it is empty where a page has no article. A page whose layout lacks
    its host's path gives the container it voted for itself. ``keep`` stores a
    DataFrame under a name and rereads it: the parsed pages, which are read
    twice, and each host's path. Spark knows the size of the stored paths, so
    it sends them to every task if they are small and else sorts both sides.
    """
    read = keep(pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).mapInArrow(
        _read, "page_id long, url string, host string, blocks array<struct<path:string,text:string>>, vote string, weight long"), "pages")
    votes = read.filter("vote is not null").groupBy("host", "vote").agg(F.sum(F.log1p("weight")).alias("votes"))
    winners = votes.groupBy(F.col("host").alias("of")).agg(F.max_by("vote", F.struct("votes", "vote")).alias("winner"))
    chosen = read.join(keep(winners, "layouts"), F.col("host") == F.col("of"), "left")
    of = lambda path: F.filter("blocks", lambda b: (b["path"] == path) | b["path"].startswith(F.concat(path, F.lit("/"))))
    own, shared = of(F.col("vote")), of(F.col("winner"))
    blocks = F.when(F.size(shared) > 0, shared).otherwise(own)
    return chosen.select("page_id", "url", F.coalesce(F.array_join(F.transform(blocks, lambda b: b["text"]), "\n"), F.lit("")).alias("text"))
