"""Extract the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree, whose nodes are the containers that its pages
share (tag, class and id along the path). Where a container's text is the same on most of
the site's pages, its entropy over the pages is high and its importance low; such branches
are templates, and are removed from every page of the host.

HTML itself declares some importances, which need no statistics: navigation, footers, forms,
adverts and comments have none, and where a page marks its article, nothing else belongs to
it. A name alone removes no part that holds most of a page's text outside links, such as a
form around the whole page; the tree decides on those. Plain paragraphs are not containers of their own; they share their parent's importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 8

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe svg math object".split())
UNIMPORTANT = set("nav footer aside form button select option dialog menu audio video canvas map".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = set("div section ul ol dl table main article header details figure center".split())
#: Words in a class, id or role that name a part of a page which isn't its text.
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|notification|pagination|pager|popup|promo|promoted|related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_PARTS = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_CLOSES_P = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 pre blockquote hr nav footer aside form address fieldset".split())
_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def blocks_of(html: str | None) -> list[tuple[str, str, bool]]:
    """(path, text, important) of each block of text, in page order.

    ``path`` names the containers around the block. White space in a block is one space.
    """
    found: list[tuple[str, str, int, bool]] = []
    held: list[str] = []
    stack: list[tuple[str, str, int, bool, bool]] = [("", "", 0, False, False)]  # tag, path, part, in article, in link
    around, sizes = [0], [0]  # of each part with an unimportant name: the part around it, and its characters outside links

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((stack[-1][1], text, stack[-1][2], stack[-1][3]))

    html, at = html or "", 0
    while at < len(html):
        part = _PARTS.search(html, at)
        held.append(html[at : part.start() if part else len(html)])
        if not stack[-1][4]:
            sizes[stack[-1][2]] += len(held[-1].strip())
        if not part:
            break
        at = part.end()
        if not part[2]:
            continue
        tag = part[2].lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            held.append(" ")
        if part[1]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID or part[3].endswith("/") and tag in RAW:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _CLOSES_P or tag in _SAME:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in CONTAINERS and not (tag in _SAME and stack[depth][0] in _SAME[tag]):
                    break
                if tag in _CLOSES_P and stack[depth][0] == "p" or stack[depth][0] in _SAME.get(tag, ()):
                    del stack[depth:]
                    break
        _, path, place, inside, linked = stack[-1]
        names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(part[3])} if part[3] else {}
        marked = " ".join(names.get(k, "") for k in ("class", "id", "role"))
        article = tag in ("article", "main") or names.get("role", "").lower() == "main"
        page_header = tag == "header" and not inside
        if tag not in ("html", "body") and (tag in UNIMPORTANT or page_header or "hidden" in names or marked.strip() and ROLES.search(marked)):
            around.append(place)
            sizes.append(0)
            place = len(around) - 1
        if tag in CONTAINERS or marked.strip():
            path = f"{path}/{tag}.{marked.strip()}"
        stack.append((tag, path, place, inside or article, linked or tag == "a"))
    close()
    for place in range(len(around) - 1, 0, -1):
        sizes[around[place]] += sizes[place]
    important = [True]
    for place in range(1, len(around)):
        important.append(important[around[place]] and 2 * sizes[place] > sizes[0])
    marked_article = any(inside and important[place] for _, _, place, inside in found)
    return [(path, text, important[place] and (inside or not marked_article)) for path, text, place, inside in found]


def host_of(url: str | None) -> str:
    """The host that ``url`` names, in small letters; empty if it names none."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.I)
    return found[1].lower() if found else ""


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def style_trees(pages: DataFrame) -> DataFrame:
    """(branch, pages, importance) of every node in the tree of its host.

    ``branch`` is a hash of host and path. Importance is 1 less the share of
    agreement between the pages that have the node: 1 if no two share a text there, 0 if all
    do. Each text counts by its pages, so a few odd pages hardly change a template's.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for url, html in zip(*(c.to_pylist() for c in batch.columns)):
                host, blocks = host_of(url), blocks_of(html)
                seen += {(_hash(host, path), _hash(text)) for path, text, _ in blocks} | {(_hash(host, path), None) for path, *_ in blocks}
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*seen)] or [pa.array([], pa.int64())] * 2, ["branch", "text"])

    counts = pages.select("url", "html").mapInArrow(texts, "branch long, text long").groupBy("branch", "text").agg(F.count("*").alias("n"))
    node = counts.groupBy("branch").agg(
        F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("pages"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("n") * F.log("n"))).alias("agreed"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("n"))).alias("texts"),
    )
    return node.select("branch", "pages", F.when(F.col("pages") > 1, 1 - F.col("agreed") / F.col("texts") / F.log("pages")).otherwise(1.0).alias("importance"))


def main_texts(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars, branches_removed) of every page.

    Blocks of text are joined by an empty line. Branches on at least ``least_pages`` of their
    host's pages and below ``least_importance`` are removed. A NULL or empty page has an
    empty text, and so has one without any article. Pages whose url names no host share one
    tree. Repeated pages are returned each.
    """
    ship_package(pages.sparkSession)
    templates = style_trees(pages).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance)).select("branch")
    columns = ["page_id", "url", "place", "branch", "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                host, runs = host_of(url), []
                for path, text, important in blocks_of(html):
                    if not important:
                        continue
                    if runs and runs[-1][0] == path:
                        runs[-1][1].append(text)
                    else:
                        runs.append((path, [text]))
                rows.append((page_id, url, [_hash(host, p) for p, _ in runs], ["\n\n".join(t) for _, t in runs]))
            kinds = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], ["page_id", "url", "branches", "texts"])

    found = stored(pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, branches array<long>, texts array<string>").withColumn("place", F.monotonically_increasing_id()), "page-texts")
    branches = found.select("place", F.explode(F.array_distinct("branches")).alias("branch"))
    removed = branches.join(templates, "branch").groupBy("place").agg(F.collect_set("branch").alias("removed"))
    removed = stored(removed, "page-templates")  # if it turns out small, the texts need no shuffle
    kept = F.filter("texts", lambda _, n: ~F.coalesce(F.array_contains("removed", F.get("branches", n)), F.lit(False)))
    return found.join(removed, "place", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text"), F.coalesce(F.size("removed"), F.lit(0)).alias("branches_removed")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "branches_removed"
    )
