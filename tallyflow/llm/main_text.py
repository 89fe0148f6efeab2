"""The main text of web pages, found by comparing the pages of each site.

The element trees of a site's pages are merged into one style tree. An element's importance is
the entropy of its texts plus that of its layouts over the site's pages, in bits: what looks
and reads the same everywhere has almost none. Unimportant branches are left out of each
page, and so are branches whose element or class says that they are no main text. Within a
marked article, only what is the same on nearly every page is left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

#: Branches of less importance are left out: in bits, so that the size of a site does not matter.
IMPORTANT = 0.7
IMPORTANT_IN_ARTICLE = 0.2
#: A site with more pages is dealt over several tasks, each with about so many.
PART_PAGES = 1_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|style|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var".split()
)
_APART = frozenset(
    "nav footer aside form head script style textarea title noscript template iframe svg button select dialog menu".split()
)
_MAIN = frozenset(["article", "main"])
_APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banners?|sponsor\w*|promo\w*|menus?|nav\w*|sidebars?|footers?|masthead|breadcrumbs?"
    r"|cookies?|consent|gdpr|notices?|alerts?|newsletter|subscribe|signup|login|share|sharing|social|related|recommended"
    r"|popup|modal|widgets?|pagination|pager|copyright|toolbar"
    r"|search|navigation|complementary|contentinfo)(?=$|[\s_-])",
    re.IGNORECASE,
)
_REPLY_NAMES = re.compile(
    r"(?:^|\s)(?!(?:category|tag)-)(?:[^\s_-]*[_-])*(?:comments?|commentlist|disqus|repl(?:y|ies)|respond)(?=$|[\s_-])", re.IGNORECASE
)
#: Classes that tell how a page is laid out, such as has-sidebar and nav-open, not what the element is.
_LAYOUT = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no)[_-]\S+|\S+[_-](?:open|opened|closed|enabled|disabled))(?!\S)", re.IGNORECASE
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])headers?(?=$|[\s_-])|(?:^|\s)banner(?=$|\s)", re.IGNORECASE)

Piece = tuple[tuple[int, ...], bool, str]


def pieces(page: str) -> list[Piece]:
    """The text of a page outside of menus and the like: ``(elements around it, in an article, text)``.

    An element is known by a hash of its path of tags and first classes from the root; those
    within a line of text count as text. A space stands wherever a block begins or ends.

    A class such as ``right-sidebar`` may name a sidebar or the page around one. Text inside
    elements so named is left out, unless the page's article or all its text is there.
    """
    found = list(_named_pieces(page))
    sizes: dict[tuple[bool, int], int] = {}
    for _, inside, named, text in found:
        if text != " " and not text.isspace():
            sizes[inside, named] = sizes.get((inside, named), 0) + len(text)
    level = 0
    if (True, 0) not in sizes:
        article = min((named for inside, named in sizes if inside), default=0)
        if article and sizes[True, article] > sizes.get((False, 0), 0):
            level = article
        elif (False, 0) not in sizes:
            level = min((named for _, named in sizes), default=0)
    return [(path, inside, text) for path, inside, named, text in found if named <= level]


def _named_pieces(page: str) -> Iterator[tuple[tuple[int, ...], bool, int, str]]:
    """All text that may be main text, with the number of elements around it whose names say that it is none."""
    stack: list[tuple[str, tuple[int, ...], bool, int, bool]] = [("", (), False, 0, False)]
    read = 0
    while True:
        token = _TOKEN.search(page, read)
        end = token.start() if token else len(page)
        _, path, apart, named, inside = stack[-1]
        if end > read and not apart:
            yield path, inside, named, page[read:end]
        if not token:
            return
        read = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if name not in _INLINE and not apart:
            yield path, inside, named, " "
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and not (name in _INLINE and any(s[0] not in _INLINE for s in stack[depth + 1 :])):
                del stack[depth:]
            continue
        if name in _VOID:
            continue
        if name not in _INLINE:
            # A new block ends an open paragraph; a new item ends the one before it.
            closes = {name} if name in ("li", "dd", "dt", "tr", "td", "th", "option") else {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in closes:
                    del stack[i:]
                    break
                if stack[i][0] not in _INLINE:
                    break
            _, path, apart, named, inside = stack[-1]
        given = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(token[3])} if len(token[3]) > 1 else {}
        # The id of a heading is made from its words.
        names = " ".join(given.get(key, "") for key in ("class", "id", "role") if key != "id" or name not in _HEADINGS)
        names = _LAYOUT.sub("", names) if names.strip() else ""
        replies = _REPLY_NAMES.search(names) if names else None
        if name in _MAIN:
            apart = apart or bool(replies and "comment" in replies[0].lower())
        elif name not in ("html", "body"):
            apart = apart or name in _APART or "hidden" in given or "display:none" in given.get("style", "").replace(" ", "")
            apart = apart or bool(replies) or not inside and name == "header"
            named += bool(names and (_APART_NAMES.search(names) or not inside and _HEADER_NAMES.search(names)))
        first = given.get("class", "").split(" ")[0]
        element = crc32(f"{name}.{first}".encode(), path[-1] if path else 0)
        if name in _RAW:
            closing = re.compile(rf"</{re.escape(name)}", re.IGNORECASE).search(page, read)
            read = closing.start() if closing else len(page)
        if not token[3].endswith("/>") or name not in _RAW:
            stack.append((name, path if name in _INLINE else (*path, element), apart, named, inside or name in _MAIN))


def _text(found: Iterable[Piece]) -> str:
    return " ".join("".join(html.unescape(text) if "&" in text else text for _, _, text in found).split())


def main_text(page: str, repeated: frozenset[int] = frozenset()) -> str:
    """The page's article, or all its text if it marks none, without ``repeated`` branches."""
    found = pieces(page)
    if any(inside and text != " " for _, inside, text in found):
        found = [piece for piece in found if piece[1]]
    kept = _text(piece for piece in found if repeated.isdisjoint(piece[0])) if repeated else ""
    # Where nothing is left, all pages of the site are alike, and comparing them tells nothing.
    return kept or _text(found)


def _elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's elements with a hash of their text and one of their layout, and whether an article's text is in them."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sites, rows = part.column("site").to_pylist(), []
            for site, page in zip(sites, part.column("html").to_pylist()):
                texts: dict[int, int] = {}
                layouts: dict[int, int] = {}
                before: tuple[int, ...] = ()
                articles: set[int] = set()
                for path, inside, text in pieces(page or ""):
                    if text != " ":
                        raw = text.encode()
                        for element in path:
                            texts[element] = crc32(raw, texts.get(element, 0))
                        if path != before:
                            for element, child in zip(path, path[1:]):
                                layouts[element] = crc32(child.to_bytes(4, "little"), layouts.get(element, 0))
                            before = path
                        if inside:
                            articles.update(path)
                for element, text in texts.items():
                    rows.append((site, element, text, True, element in articles))
                    rows.append((site, element, layouts.get(element, 0), False, element in articles))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2)),
                 *(pa.array([r[i] for r in rows], pa.bool_()) for i in (3, 4))],
                names=["site", "element", "form", "is_text", "article"],
            )


def style_tree(pages: DataFrame) -> DataFrame:
    """``(site, element, pages, importance, article)`` of every element of the sites' merged trees.

    ``article`` tells whether the element holds text of an article. The entropy of texts is
    taken with one more page, of another text: so a few pages alone prove little. Pages are
    counted by text and layout before anything is gathered, so that one site with a large
    share of all pages is no burden.
    """
    found = pages.mapInArrow(_elements, "site string, element long, form long, is_text boolean, article boolean")
    counts = found.groupBy("site", "element", "is_text", "form").agg(F.count("*").alias("n"), F.max("article").alias("article"))
    size = F.sum("n") + F.max("is_text").cast("int")
    bits = F.log2(size) - F.sum(F.col("n") * F.log2("n")) / size
    kinds = counts.groupBy("site", "element", "is_text").agg(F.sum("n").alias("pages"), bits.alias("bits"), F.max("article").alias("article"))
    return kinds.groupBy("site", "element").agg(
        F.max("pages").alias("pages"), F.sum("bits").alias("importance"), F.max("article").alias("article")
    )


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page.

    Character references are decoded and white space becomes single spaces. Null and empty
    pages get an empty text. Pages without a host in their address form one site. An
    existing column named ``text_col`` is replaced; all others are kept.
    """
    ship_library(pages.sparkSession)
    pages = pages.drop(text_col)
    site = F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://([^/:?#]+)", 1)), F.lit(""))
    tree = style_tree(pages.select(site.alias("site"), F.col(html_col).alias("html")))
    least = F.when(F.col("article"), IMPORTANT_IN_ARTICLE).otherwise(IMPORTANT)
    # Only elements that many pages share are listed, so a site's list stays small however large the site is.
    repeated = tree.where(F.col("importance") < least).groupBy("site").agg(F.collect_list("element").alias("repeated"))
    # The pages of a large site are dealt over many tasks, each with a copy of the site's list. There are fewer
    # such sites than one for each PART_PAGES pages, so their table can be sent everywhere.
    large = pages.groupBy(site.alias("site")).count().where(F.col("count") > PART_PAGES)
    large = F.broadcast(large.select("site", F.ceil(F.col("count") / PART_PAGES).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    repeated = repeated.join(large, "site", "left").select("site", "repeated", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = pages.select(F.struct("*").alias("page"), site.alias("site"), F.xxhash64(url_col, F.length(html_col)).alias("dealt"))
    dealt = dealt.join(large, "site", "left").select("page", "site", F.pmod("dealt", parts).cast("int").alias("part"))
    joined = dealt.join(repeated, ["site", "part"], "left").select("page", "repeated")
    schema = StructType([*pages.schema, StructField(text_col, StringType())])
    names = pages.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                kept = dict(zip(names, part.column("page").flatten()))
                lists = part.column("repeated")
                texts = [
                    main_text(page or "", frozenset(lists[i].as_py() or ())) for i, page in enumerate(kept[html_col].to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([*kept.values(), pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
