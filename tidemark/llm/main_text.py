"""Main text of web pages: the contiguous region whose words outweigh its tags."""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import load

#: Pages with a marked-up article that the tag weights are learned from, at most (about).
SAMPLE_PAGES = 2000

#: Elements that hold no article text unless they wrap the article.
DROPPED = frozenset("head nav footer aside form menu dialog button select".split())
#: Elements that hold the whole article and are never dropped for their class names.
FRAMES = frozenset("html body main article".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
JUNK_WORDS = (
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|widget"
)
JUNK_NAME = re.compile(rf"(?<![a-z])(?:{JUNK_WORDS})(?![a-z])")
#: Names made of such words and of words for a box alone.  Within an article only these count: "related-posts" is junk there, "related-work" a chapter.
JUNK_BOX = re.compile(
    rf"(?:^|(?<=\s))(?:(?:{JUNK_WORDS}|area|articles|bar|block|box|buttons?|container|content|inner|items?|left|links|list|outer|posts|right|section|top|wrap|wrapper|[0-9]+)(?:[_-]+|(?=\s|$)))+(?=\s|$)"
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|object|video|audio|canvas)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.I | re.S,
)


def is_junk(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element looks like one to leave out; within an article a header is its own, and names have to leave no doubt."""
    if name in FRAMES:
        return False
    if name in DROPPED or name == "header" and not in_article:
        return True
    if not attributes:
        return False
    names = [x.strip("\"' ").lower() for x in NAMES.findall(attributes)]
    if in_article:
        return bool(HIDDEN.search(attributes)) or any(JUNK_NAME.search(box.group()) for x in names for box in JUNK_BOX.finditer(x))
    return bool(HIDDEN.search(attributes)) or any(map(JUNK_NAME.search, names))


def parse(page: str) -> list[tuple[str, str, bool]]:
    """A page as ``(tag, text, inside an article element)`` in order: text with an empty tag, or a tag.

    Comments, scripts and styles are gone, and an element that ``is_junk``
    is a single tag, as is one that is never closed up to the next block.
    An element that wraps the article stays: one that holds a main element,
    an article (not a comment nested in an article) or most of the words.
    Words count inside articles; without these in main, or else anywhere.
    """
    parts: list[list] = []
    opened: dict[str, list[int]] = {}
    skips: dict[int, int] = {}
    articles: list[int] = []
    depths: dict[int, int] = {}
    at = inside = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            depths[len(parts)] = 2 if opened.get("article") else 1 if opened.get("main") else 0
            parts.append(["", page[at : m.start()], inside > 0])
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if m["end"]:
            if opened.get(name):
                first = opened[name].pop()
                if first in skips:
                    skips[first] = len(parts)
            if name in ("article", "main"):
                inside = max(0, inside - 1)
        elif name not in VOID and not m["more"].endswith("/"):
            if name == "main" or name == "article" and not opened.get(name):
                articles.append(len(parts))
            opened.setdefault(name, []).append(len(parts))
            if is_junk(name, m["more"], inside > 0):
                skips[len(parts)] = -1
        parts.append([name, "", inside > 0 and name not in ("article", "main")])
        if not m["end"] and name in ("article", "main"):
            inside += 1
    if at < len(page):
        depths[len(parts)] = 0
        parts.append(["", page[at:], inside > 0])

    words = {i: len(parts[i][1].split()) for i in depths} if skips else {}
    deepest = max((depths[i] for i, n in words.items() if n), default=0)
    held = [0, *accumulate(words.get(i, 0) if depths.get(i) == deepest else 0 for i in range(len(parts)))]

    def wraps_article(first: int, last: int) -> bool:
        return bisect(articles, last) > bisect(articles, first) or 2 * (held[last + 1] - held[first]) > held[-1]

    out, i = [], 0
    while i < len(parts):
        out.append(tuple(parts[i]))
        if i in skips:
            stop = skips[i]
            if stop < 0:
                stop = next((j for j in range(i + 1, len(parts)) if parts[j][0] and parts[j][0] not in INLINE), len(parts)) - 1
            if not wraps_article(i, stop):
                i = stop
        i += 1
    return out


def tag_counts(pages: DataFrame) -> DataFrame:
    """``tag``, ``inside``, ``outside``: how often tags, and words under the tag '', stand in and out of articles."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for frame in frames:
            for page in frame["html"]:
                parts = parse(page)
                if any(tag in ("article", "main") for tag, _, _ in parts):
                    for tag, text, inside in parts:
                        found[inside][tag] += 1 if tag else len(text.split())
        tags = sorted(found[True] | found[False])
        if tags:  # a frame without rows has no string type
            yield pd.DataFrame({"tag": tags, "inside": [found[True][t] for t in tags], "outside": [found[False][t] for t in tags]})

    each = pages.where("html is not null").select("html").mapInPandas(count, "tag string, inside bigint, outside bigint")
    return each.groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Scores of a word (tag '') and of each tag, from about ``sample_pages`` pages that mark their article.

    A word scores positive and a tag negative; the more often a tag stands
    outside articles, the more it costs.  Without marked pages every word
    scores 1 and every tag the default.
    """
    share = max(1, pages.count() // sample_pages)
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0)
    counts = tag_counts(sample).where("inside + outside >= 5").orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(500).collect()
    odds = {r["tag"]: math.log((r["outside"] + 1) / (r["inside"] + 1)) for r in counts}
    word = min(3.0, max(1.0, -odds.pop("", -1.0)))
    return {"": word} | {tag: -min(8.0, max(0.1, x)) for tag, x in odds.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the region with the greatest sum of word and tag scores, one line for each block; '' if there is none.

    Tags with no words between them cost as much as the costliest of them,
    so a gallery or an empty table does not cut an article in two.  A region
    that reaches into a marked article takes all of it.
    """
    parts = parse(page or "")
    best = total = run = 0.0
    start, region = 0, (0, 0)
    for i, (tag, text, _) in enumerate(parts):
        if tag:
            cost = min(run, weights.get(tag, -0.5))
            total, run = total + cost - run, cost
        elif words := len(text.split()):
            total, run = total + weights[""] * words, 0.0
        if total <= 0:
            total, start, run = 0.0, i + 1, 0.0
        elif total > best:
            best, region = total, (start, i + 1)
    first, last = region
    while 0 < first < last and parts[first][2] and parts[first - 1][2]:
        first -= 1
    while first < last < len(parts) and parts[last - 1][2] and parts[last][2]:
        last += 1
    blocks = [[]]
    for tag, text, _ in parts[first:last]:
        if not tag:
            blocks[-1].append(text)
        elif tag == "br":
            blocks[-1].append(" ")
        elif tag not in INLINE:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` for every row of ``pages``; null and empty pages have empty text."""

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            text = [main_text(page, weights) for page in frame.pop("html")]
            yield frame.assign(text=text, n_chars=[len(t) for t in text])

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {ids}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = load(spark, folder, "pages")
    return extract_main_text(pages, learn_weights(pages))
