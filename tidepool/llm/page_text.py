"""Main text of web pages, by the layout that a host's pages agree on.

Every page votes for the best container of its main text, named by its path of
tags and classes with digits left out.  A host prefers the paths that most pages
with such a container vote for, so each of its layouts has its own, and what
encloses several of them has none.  Each page is then read again through the
most preferred path on it, or its own best container if it has none of them.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.stages import Stages
from tidepool.session import table_path

#: Paths kept per host, most preferred first; pages with none of them decide for themselves.
PATHS_PER_HOST = 20

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HOST = re.compile(r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)")

#: Elements whose content is not markup; it runs to their end tag.
_RAW = frozenset("script style textarea title noscript template iframe svg math xmp".split())
#: Elements that are never part of the main text.
_ASIDE = frozenset("nav header footer aside form menu dialog button select head object".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("html body main article section div table tbody td th tr center blockquote ul ol dl details".split())
_BLOCKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre hr figure figcaption caption address summary hgroup thead tfoot fieldset".split()
)
#: Words in a class, id or role that mark what is not part of the main text.
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertisements adsbygoogle sponsor sponsored promo promoted promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar sidebars aside widget widgets "
    "notice notices cookie cookies consent gdpr popup modal overlay alert "
    "comment comments commentlist disqus respond reply replies discussion "
    "share sharing social related recommended newsletter subscribe subscription signup login search pagination pager "
    "complementary contentinfo dialog hidden".split()
)


def host_of(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _describe(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's part of a path, whether it is set aside, and whether it may be.

    A name such as ``sidebar`` says what the element is.  One such as
    ``with-sidebar`` may also say what is in or beside it.
    """
    if not attributes.strip():
        return tag, tag in _ASIDE, False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}"
    whole = {re.sub(r"[^a-z]+", "", n) for n in names.lower().split()}
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    unseen = (
        re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes) is not None
        or found.get("aria-hidden") == "true"
        or "display:none" in found.get("style", "").replace(" ", "")
    )
    label = ".".join([tag, *sorted(re.sub(r"\d+", "", c) for c in found.get("class", "").split())])
    named = tag not in ("html", "body")
    return label, tag in _ASIDE or unseen or (named and bool(whole & _ASIDE_WORDS)), named and bool(words & _ASIDE_WORDS)


def blocks_of(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks in page order: path of the containers, text, characters in links.

    An element that may be set aside is, unless it holds most of the page's
    text and no article stands beside it.  Headings in an article's own header
    belong to the article.
    """
    out: list[tuple[tuple[str, ...], str, int]] = []
    doubts: list[tuple[int, ...]] = []
    stack: list[tuple[str, str, int, int]] = []  # tag, label, what it adds to aside, number if in doubt
    pieces: list[str] = []
    aside = linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(entities.unescape("".join(pieces)).split())
            if text:
                out.append((tuple(s[1] for s in stack), text, min(linked, len(text))))
                doubts.append(tuple(s[3] for s in stack if s[3]))
            pieces.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if not aside and end > at:
            pieces.append(page[at:end])
            linked += in_link * (end - at)
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in _RAW:
            if not closing and not tag[3].endswith("/"):
                rest = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = rest.end() if rest else len(page)
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            pieces.append(" ")
        if name in _BLOCKS or name in _ASIDE:
            if not aside:
                close_block()
            in_link = False
            if not closing and stack and (stack[-1][0] == "p" or stack[-1][0] == name == "li"):
                aside -= stack.pop()[2]  # these end where the next one begins
        if closing:
            if any(s[0] == name for s in stack):
                while True:
                    popped = stack.pop()
                    aside -= popped[2]
                    if popped[0] == name:
                        break
        elif name in _CONTAINERS or name in _ASIDE:
            label, apart, doubtful = _describe(name, tag[3])
            stack.append((name, label, int(apart), at if doubtful and not apart else 0))
            aside += apart
        elif aside == 1 and name in _HEADINGS and stack[-1][0] == "header" and any(s[0] in ("article", "main") for s in stack):
            stack.append((name, name, -1, 0))
            aside = 0
        elif tag[3].strip() and name in _BLOCKS and name != "hr" and any(_describe(name, tag[3])[1:]):
            stack.append((name, name, 1, 0))
            aside += 1
    if not aside:
        close_block()
    return _without_doubtful(out, doubts) if any(doubts) else out


def _without_doubtful(
    blocks: list[tuple[tuple[str, ...], str, int]], doubts: list[tuple[int, ...]],
) -> list[tuple[tuple[str, ...], str, int]]:
    """Leave out elements in doubt, but for those that hold most of the text; doubts: the elements around each block."""
    sizes: dict[int, int] = defaultdict(int)
    for (_, text, _), around in zip(blocks, doubts, strict=True):
        for element in around:
            sizes[element] += len(text)
    half = sum(len(text) for _, text, _ in blocks) / 2
    article = any(not around and any(c.split(".")[0] in ("article", "main") for c in path)
                  for (path, _, _), around in zip(blocks, doubts, strict=True))
    kept = {element for element, size in sizes.items() if size > half and not article}
    return [block for block, around in zip(blocks, doubts, strict=True) if kept.issuperset(around)]


def container_scores(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[str, float]:
    """Score of every container as the home of the main text.

    Text counts in full for the innermost container and less for those
    further out; links count against it.
    """
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        worth = len(text) - 2 * linked
        for depth in range(len(path), 0, -1):
            boost = 1.5 if path[depth - 1].split(".")[0] in ("article", "main") else 1.0
            scores[">".join(path[:depth])] += boost * worth * 0.8 ** (len(path) - depth)
    return scores


def best_container(scores: dict[str, float]) -> str:
    return max(scores, key=lambda p: (scores[p], p), default="")


def main_text(page: str | None, preferred: list[str] | None = None) -> str:
    """Blocks of the first preferred container on the page, else of its best one."""
    blocks = blocks_of(page or "")
    named = [(">".join(path), text) for path, text, _ in blocks]
    scores = container_scores(blocks)
    chosen = next((p for p in preferred or () if scores.get(p, 0) > 0), None)
    if chosen is None:
        chosen = best_container(scores)
    return "\n\n".join(text for path, text in named if path == chosen or path.startswith(f"{chosen}>") or not chosen)


def extract_pages(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every whole page.

    Returns ``id_col``, ``url_col`` and ``text``.  A page that is null, empty
    or without main text gets an empty text.  Pages without a host in their
    address vote together.  Ids may be null or repeated; other columns are
    not read.
    """
    pages = df.select(id_col, url_col, F.col(html_col).cast("string").alias("_html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
            for url, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                scores = container_scores(blocks_of(page or ""))
                best = best_container(scores)
                for path, score in scores.items():
                    if score > 0:
                        count = votes[host_of(url), path]
                        count[0] += path == best
                        count[1] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 *(pa.array([v[i] for v in votes.values()], pa.int64()) for i in (0, 1))],
                ["_host", "path", "votes", "pages"],
            )

    rank = Window.partitionBy("_host").orderBy(F.desc("share"), "path")
    profiles = (
        pages.select(url_col, "_html").mapInArrow(vote, "_host string, path string, votes long, pages long")
        # One page more than there are, so that a container seen once doesn't outrank a layout.
        .groupBy("_host", "path").agg((F.sum("votes") / (F.sum("pages") + 1)).alias("share")).where("share >= 0.5")
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= PATHS_PER_HOST)
        .groupBy("_host").agg(F.sort_array(F.collect_list(F.struct("rank", "path"))).getField("path").alias("_paths"))
    )
    # Written first, so that Spark knows the size and can decide how to join.
    profiles = Stages(df.sparkSession, "page_text").keep(profiles)
    host = F.udf(host_of, "string", useArrow=True)
    fields = pages.schema
    joined = pages.withColumn("_host", host(F.col(url_col))).join(profiles, "_host", "left").select(*pages.columns, "_paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, paths) for page, paths in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], [id_col, url_col, "text"])

    key, address = (f.dataType.simpleString() for f in fields[:2])
    return joined.mapInArrow(extract, f"`{id_col}` {key}, `{url_col}` {address}, text string")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    texts = extract_pages(spark.read.parquet(table_path(root, "pages")))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
