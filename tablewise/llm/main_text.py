"""Main text of web pages by consensus within each host.

Every page proposes the containers that hold most of its text, as paths of tags and classes.
The pages of a host vote on these paths, since they are made from the same templates, and all
pages are then read again with the paths that won.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from tablewise.llm.words import slices
from tablewise.session import workspace

# Paths that a page may propose, and that are kept of each host.
PROPOSALS, PATHS_PER_HOST = 3, 5

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""",
    re.I | re.S,
)
# A name and its value, if any: quoted values are read as a whole, so that nothing in them is taken for a name.
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b")
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
    "li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("article body div main section td".split())
# An opening tag ends these open elements.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SIDE_TAGS = frozenset("aside button dialog footer form head header menu nav".split())
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "disqus footer header login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that go with these in the name of an element.  A name with any other word, like
# comment-on-method or has-sidebar, says something about the text or about the rest of the page.
_PART_WORDS = frozenset(
    "area article author bar block body bottom box button buttons container content entry field global group head heading icons inner item items left "
    "link links list main meta more new news outer page panel post posts right row section site text title top user wrap wrapper".split()
)


class Block(NamedTuple):
    text: str
    link_characters: int
    containers: tuple[str, ...]


def _is_side_name(name: str) -> bool:
    words = set(re.split("[^a-z]+", name)) - {""}
    return not _SIDE_WORDS.isdisjoint(words) and words <= _SIDE_WORDS | _PART_WORDS


def _described(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The element's step in a path, with digits generalised, and whether it is beside the main text, for sure or by its names."""
    step, side, named = tag, tag in _SIDE_TAGS, False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _INVISIBLE.search(value):
            side = True
        elif name in ("class", "id", "role"):
            named |= tag not in ("html", "body") and any(map(_is_side_name, value.split()))
            if name == "class":
                step += "".join("." + x for x in sorted(set(re.sub(r"\d+", "#", value).split())))
    return step, side, named


def read_blocks(page: str, main: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of text of a page in order, without those of menus, notices and the like.

    An element that is beside the main text only by its class, id or role stays if it holds
    most of the text.  ``main`` has the places of such elements in the page once they are known.
    """
    blocks: list[Block] = []
    # Tag, path, whether it is beside the main text for sure, and the places of the elements around it that are so by name.
    open_tags: list[tuple[str, str, bool, tuple[int, ...]]] = []
    parts: list[str] = []
    held: dict[int, int] = defaultdict(int)
    links = in_link = at = total = 0

    def finish() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, links, tuple(path for tag, path, *_ in open_tags if tag in _CONTAINERS)))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links, total
        if not text or open_tags and open_tags[-1][2]:
            return
        size = 0 if in_link else len(text.strip())
        total += size
        if open_tags and open_tags[-1][3]:
            for place in open_tags[-1][3]:
                held[place] += size
            return
        parts.append(text)
        links += len(text) if in_link else 0

    for markup in _MARKUP.finditer(page):
        add(page[at : markup.start()])
        at = markup.end()
        _, closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            finish()
        if tag == "a":
            in_link = not closing
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in _EMPTY:
            if tag in _BLOCKS:
                ends = _ENDS.get(tag, set())
                # A block ends an open paragraph with all that is still open inside it.
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == "p" or open_tags[i][0] in ends:
                        del open_tags[i:]
                    elif open_tags[i][0] in _BLOCKS:
                        break
            step, side, named = _described(tag, attributes)
            _, path, beside, around = open_tags[-1] if open_tags else ("", "", False, ())
            if named and at not in main:
                around = (*around, at)
            if not attributes.rstrip().endswith("/") or tag in _BLOCKS:
                open_tags.append((tag, f"{path}>{step}" if tag in _CONTAINERS else path, side or beside, around))
    add(page[at:])
    finish()
    most = frozenset(place for place, size in held.items() if 2 * size > total)
    return read_blocks(page, main | most) if most else blocks


def score_containers(blocks: list[Block]) -> dict[str, float]:
    """Each container path's share of the page's text: all of what stands directly in it, half of what is one level deeper."""
    scores: dict[str, float] = defaultdict(float)
    for text, links, containers in blocks:
        weight = float(max(len(text) - 2 * links, 0))
        for path in reversed(containers):
            last = path.rsplit(">", 1)[-1].split(".")[0]
            scores[path] += weight * (3 if last in ("article", "main") else 1)
            weight /= 2
    total = sum(len(b.text) for b in blocks)
    return {path: score / total for path, score in scores.items() if score}


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "html"):
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                scores = score_containers(read_blocks(page or ""))
                rows += [(host, path, scores[path]) for path in sorted(scores, key=lambda p: (-scores[p], p))[:PROPOSALS]]
            yield pa.RecordBatch.from_pylist([dict(zip(("host", "path", "score"), row)) for row in rows], pa.schema([("host", pa.string()), ("path", pa.string()), ("score", pa.float64())]))


def main_text(page: str, paths: list[str]) -> str:
    """The text within the first of ``paths`` that the page has, or else in its own best container.

    An article may be split over containers side by side, so what stands next to the container
    belongs to the text too, unless it is mostly links.  An article or main element is whole.
    """
    blocks = read_blocks(page)
    there = {path for block in blocks for path in block.containers}
    scores = score_containers(blocks)
    path = next((p for p in paths if p in there), None) or min(scores, key=lambda p: (-scores[p], p), default=None)
    if path is None:
        return " ".join(block.text for block in blocks)
    depth = next(block.containers.index(path) for block in blocks if path in block.containers)
    parent = next(block.containers[:depth] for block in blocks if path in block.containers)
    if not depth or path.rsplit(">", 1)[-1].split(".")[0] in ("article", "main"):
        return " ".join(block.text for block in blocks if path in block.containers)
    beside = [(block, block.containers[depth : depth + 1]) for block in blocks if block.containers[:depth] == parent]
    plain: dict[tuple[str, ...], int] = defaultdict(int)
    for block, part in beside:
        plain[part] += len(block.text) - 2 * block.link_characters
    return " ".join(block.text for block, part in beside if part == (path,) or plain[part] > 0)


@F.arrow_udf(StringType())
def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, paths in batches:
        yield pa.array([main_text(page.as_py() or "", own.as_py() or []) for page, own in zip(pages, paths)], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, ``text`` and ``n_chars``.

    White space within a block becomes one space, and blocks are joined by one space.  A page
    that is null, empty or has nothing but menus and the like has an empty text.  Pages without
    a host in their url vote together.  A page that has none of its host's paths is read by its
    own best container.  Ids may repeat or be null; other columns are ignored.
    """
    spark = pages.sparkSession
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_propose, "host string, path string, score double").groupBy("host", "path").agg(F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path"))
    best = votes.withColumn("rank", rank).where(F.col("rank") <= PATHS_PER_HOST).groupBy("host").agg(F.array_sort(F.collect_list(F.struct("rank", "path"))).alias("best"))
    path = f"{workspace(spark, 'main-text')}/paths"
    best.select("host", F.col("best.path").alias("paths")).write.parquet(path)
    # Read back from files, so that Spark knows the size and chooses the join by it.
    read = rows.join(spark.read.parquet(path), "host", "left").select("page_id", "url", _extract("html", "paths").alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the corpus."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
