"""Main text of web pages.

Pages that mark their article are read by their markup. Pages that mark none are compared with the
other such pages of their host: the suffixes of their texts are grouped by their first words, and
blocks covered by runs of words that several pages repeat are left out as boilerplate.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sketch import hash_filter, passing, unpack_filter
from tablewright.llm.words import mix, rolling_sums, text_blocks
from tablewright.session import cut_lineage

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that never hold main text.
_CHROME = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: An element is beside the main text if a class, its id or its role consists of these words ...
_CHROME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
    "footer menu nav navbar navigation newsletter notice notices popup promo related share sharing "
    "sidebar social sponsored subscribe widget".split()
)
#: ... and of these, which only say where it stands. "with-sidebar" or "social-history" mark nothing.
_PLACE_NAMES = set("area bar block bottom box container global left list page right section site top wrap wrapper".split())
_MAIN = {"article", "main"}
#: Elements whose names say what the page has, not what they are, as in <body class="has-sidebar">.
_NEVER_CHROME = _MAIN | {"html", "body"}
#: Elements inside a line of text; any other element ends the block.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr p li td tr th dt dd".split())


def _is_chrome(attributes: str) -> bool:
    """Whether one of an element's classes, its id or its role says that it is beside the main text."""
    for name in " ".join(_NAMES.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name)) - _PLACE_NAMES
        if words and words <= _CHROME_NAMES:
            return True
    return False


def page_blocks(page: str) -> tuple[list[str], bool]:
    """The blocks of text beside menus, adverts and the like, and whether the page marks its article.

    If it does, only blocks inside the article are returned. A page header counts as boilerplate,
    a header inside the article does not. An element that holds the article is never boilerplate,
    whatever its name; of several articles, such as teasers and comments, the longest is meant,
    and none if more text lies outside them.
    """
    blocks, marked, around = _read_page(page, frozenset())
    return _read_page(page, around)[:2] if around else (blocks, marked)


def _read_page(page: str, shown: frozenset[int]) -> tuple[list[str], bool, frozenset[int]]:
    """Like :func:`page_blocks`, but elements that start at the places ``shown`` hide nothing.

    Also returns where the elements start that hide the longest article, if any do.
    """
    blocks: dict[bool, list[str]] = {True: [], False: []}
    # Element, whether it hides its text, whether it is in the article, the article that owns its text, hiding elements
    stack: list[tuple[str, bool, bool, int, frozenset[int]]] = []
    outside = False, False, 0, frozenset()
    hidden, main, owner, around = outside
    marked = False
    lengths, hiders = [0, 0], [frozenset(), frozenset()]  # of text in no article, in hidden elements, and in each article
    line: list[str] = []
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks[main].append(text)
        line.clear()

    for tag in _MARKUP.finditer(page):
        text = page[at : tag.start()]
        lengths[owner] += len(text.strip())
        if not hidden:
            line.append(text)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _INLINE:
            if name in ("br", "img") and not hidden:
                line.append(" ")
            if name not in ("span", "label", "a"):
                continue
        else:
            close()
        if name in _VOID:
            continue
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        else:
            hides = name in _CHROME or (name == "header" and not main) or _is_chrome(tag[4])
            hides = hides and name not in _NEVER_CHROME and tag.start() not in shown
            inside = main or (name in _MAIN and not hidden)
            marked |= inside
            if hides:
                owner, around = 1, around | {tag.start()}
            elif name in _MAIN:
                owner = len(lengths)
                lengths.append(0)
                hiders.append(around)
            stack.append((name, hidden or hides, inside, owner, around))
        hidden, main, owner, around = stack[-1][1:] if stack else outside
    if not hidden:
        line.append(page[at:])
    close()
    lengths[1] = -1
    return blocks[marked], marked, hiders[lengths.index(max(lengths))]


def word_runs(texts: list[str], run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``run`` words of each text: the text's number, the place of the first word, and a hash.

    Words are parted by single spaces.
    """
    buf = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
    ends = np.flatnonzero((buf == ord(" ")) | (buf == ord("\n")))
    begins = np.append(0, ends + 1)
    text = np.searchsorted(np.flatnonzero(buf == ord("\n")), ends)
    first = np.arange(max(0, len(ends) - run + 1))
    first = first[text[first] == text[first + run - 1]]
    hashes = mix(rolling_sums(buf)(begins[first], ends[first + run - 1]))
    return text[first], first - np.searchsorted(text, text[first]), hashes


def _repeated_places(plain: DataFrame, run: int) -> DataFrame:
    """``row`` and ``places``: where runs of ``run`` words begin that another page of the host has as well."""

    def runs(known: bytes | None = None):
        def read(batches):
            table = None if known is None else unpack_filter(known)
            for batch in batches:
                for start, block in text_blocks(batch.column(2)):
                    page, place, hashes = word_runs(block, run)
                    host = batch.column(1).to_numpy()[start + page].view(np.uint64)
                    hashes = mix(hashes + host)  # equal runs of two hosts differ
                    if table is not None:
                        at = passing(table, hashes)
                        page, place, hashes = page[at], place[at], hashes[at]
                    rows = batch.column(0).take(pa.array(start + page))
                    yield pa.RecordBatch.from_arrays([rows, pa.array(place), pa.array(hashes.view(np.int64))], names=["row", "place", "run"])

        return plain.select("row", F.xxhash64("host"), F.array_join("blocks", " ")).mapInArrow(read, "row long, place long, run long")

    shared = runs().groupBy("run").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    shared = cut_lineage(shared.select("run"))
    found = runs(hash_filter(shared)).join(shared, "run", "left_semi")
    return found.groupBy("row").agg(F.collect_list("place").alias("places"))


def extract_text(
    pages: DataFrame, run: int = 8, key: str = "page_id", url: str = "url", page: str = "html"
) -> DataFrame:
    """``key``, ``url`` and ``text``: the main text of every page, blocks parted by an empty line.

    A null or empty page, and one without main text, gives an empty string. Pages of a host that
    mark no article lose blocks of which over half lies in runs of ``run`` words that other such pages
    of the host repeat.
    """

    def read(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column(2)):
                found = [page_blocks(p) for p in block]
                own = [batch.column(i).slice(first, len(block)) for i in (0, 1)]
                rest = [pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array([m for _, m in found])]
                yield pa.RecordBatch.from_arrays([*own, *rest], names=["key", "url", "blocks", "marked"])

    kind = pages.schema[key].dataType.simpleString()
    read_pages = pages.select(key, url, page).mapInArrow(read, f"key {kind}, url string, blocks array<string>, marked boolean")
    stored = cut_lineage(read_pages.withColumn("row", F.monotonically_increasing_id()))
    host = F.coalesce(F.regexp_extract("url", "//([^/?#]+)", 1), F.lit(""))
    plain = stored.where("not marked and size(blocks) > 0").withColumn("host", host)

    def cut(batches):
        for batch in batches:
            kept = []
            for blocks, places in zip(batch.column(2).to_pylist(), batch.column(3)):
                ends = np.cumsum([b.count(" ") + 1 for b in blocks])
                seen = np.zeros(ends[-1] + 1, np.int64)
                if places.is_valid:
                    begins = places.values.to_numpy()
                    np.add.at(seen, begins, 1)
                    np.add.at(seen, begins + run, -1)
                covered = np.append(0, np.cumsum(np.cumsum(seen) > 0))
                size = np.diff(ends, prepend=0)
                kept.append([b for b, n, end in zip(blocks, size, ends) if 2 * (covered[end] - covered[end - n]) <= n])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, pa.list_(pa.string()))], names=["key", "url", "blocks"])

    marked = plain.join(_repeated_places(plain, run), "row", "left").select("key", "url", "blocks", "places")
    unique = marked.mapInArrow(cut, f"key {kind}, url string, blocks array<string>")
    whole = stored.where("marked or size(blocks) = 0").select("key", "url", "blocks").union(unique)
    return whole.select(F.col("key").alias(key), F.col("url").alias(url), F.array_join("blocks", "\n\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
