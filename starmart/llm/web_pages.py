"""Main text of web pages, by deducing the template that the pages of a host share.

Tokens are a page's elements, each named by its path from the root, and its text
blocks. A token's occurrence vector says how often it occurs on each different page of
the host; the sum of page hashes times occurrences identifies the vector, so it can be
gathered map-side however many pages a host has. Tokens with equal vectors form a class. Classes
whose tokens occur once on most pages are the template: nested by their paths, its
elements enclose the slots that each page fills, and its text blocks are boilerplate.
The main slot is the innermost template element that holds most of the text. Only pages
without that slot, or of hosts with too few different pages for a template, are taken at
their word if they have an `<article>` or `<main>` element.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import broadcast_if_small, stored

#: Elements without readable text, elements around the main text, and elements that begin a block.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "select", "textarea", "button"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", *ASIDE}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter",
         "notice", "notices", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social",
         "sponsored", "subscribe", "toolbar"}

#: Elements that end an open element of the key's kind.
_ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/][^>]*>|</?[a-z][^<>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def text_blocks(page: str) -> tuple[list[tuple[str, str]], list[str]]:
    """All readable (path, text) blocks of a page in order, and the paths of all its block elements.

    Blocks in elements around the main text are left out. Character references are
    decoded, white space is one blank. Markup may be broken: an end tag closes what is
    open inside its element, and one without a start is ignored.
    """
    blocks, paths, pieces = [], [], []
    stack = [("", "", False)]  # name, path, whether its text is left out

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not stack[-1][2]:
            blocks.append((stack[-1][1], text))

    at = 0
    for tag in _TAG.finditer(page):
        pieces.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in SILENT:
            flush()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                if any(s[2] != stack[depth - 1][2] for s in stack[depth:]):
                    flush()
                del stack[depth:]
            continue
        for i in range(len(stack) - 1, 0, -1):
            if name in _ENDS.get(stack[i][0], ()):
                del stack[i:]
            if i < len(stack) and stack[i][0] in BLOCKS:
                break
        if name in EMPTY:
            continue
        _, path, out = stack[-1]
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(tag[4])).lower()
        left_out = out or name in SILENT or name in ASIDE or (
            name not in ("html", "body", "article", "main") and not MARKS.isdisjoint(re.split(r"[^a-z]+", names)))
        if left_out and not out:
            flush()
        if name in BLOCKS:
            path = f"{path}/{name}" + (f".{names.split()[0]}" if names.split() else "")
            if not left_out:
                paths.append(path)
        stack.append((name, path, left_out))
    pieces.append(page[at:])
    flush()
    return blocks, paths


def _is_main(path: str) -> bool:
    return re.search(r"/(article|main)\b", path) is not None


def _tokens(pages: DataFrame) -> DataFrame:
    """(host, token, pages, times, vector, chars): every element path and text block of a host, over its different pages.

    Pages of a host with equal readable text count as one: what copies share is no template.
    """
    def run(batches):
        for batch in batches:
            hashes, found = [], []
            for page in batch.column(1).to_pylist():
                blocks, paths = text_blocks(page)
                here = {"": [1, 0]}
                for path in paths:
                    here.setdefault(path, [0, 0])[0] += 1
                for path, text in blocks:
                    here.setdefault("=" + xxhash.xxh64_hexdigest(text), [0, 0])[0] += 1
                    while path:
                        if path in here:
                            here[path][1] += len(text)
                        path = path.rpartition("/")[0]
                hashes.append(xxhash.xxh64_intdigest("\n".join(text for _, text in blocks)) >> 1)
                found.append([{"token": token, "times": times, "chars": chars} for token, (times, chars) in here.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hashes, pa.int64()), pa.array(found, kind)], ["host", "page", "tokens"])
    kind = pa.list_(pa.struct([("token", pa.string()), ("times", pa.int64()), ("chars", pa.int64())]))
    different = (pages.select("host", "html")
                      .mapInArrow(run, "host string, page long, tokens array<struct<token: string, times: long, chars: long>>")
                      .groupBy("host", "page").agg(F.min("tokens").alias("tokens")))
    return (different.select("host", "page", F.inline("tokens")).groupBy("host", "token")
                     .agg(F.count(F.lit(1)).alias("pages"), F.sum("times").alias("times"),
                          F.sum(F.col("times") * F.shiftright("page", 39)).alias("vector"), F.sum("chars").alias("chars")))


def deduce_templates(pages: DataFrame, least_pages: int = 4) -> DataFrame:
    """(host, main, boilerplate): the path of the main slot, or null, and hashes of the template's text blocks.

    `pages` has host and html. Hosts with fewer than `least_pages` different pages show no template.
    """
    tokens = stored(_tokens(pages), "page-tokens")
    whole = tokens.where("token = ''").select("host", F.col("pages").alias("all_pages"))
    once = (tokens.where("token <> '' AND pages = times").join(whole, "host")
                  .where((F.col("all_pages") >= least_pages) & (2 * F.col("pages") > F.col("all_pages"))))
    # A class is valid if an element belongs to it: text that follows no element's vector is content.
    valid = once.where("token LIKE '/%'").groupBy("host", "vector").agg(F.count(F.lit(1)).alias("elements"))
    template = once.join(valid, ["host", "vector"])
    text = template.where("token LIKE '/%'").groupBy("host").agg(F.max("chars").alias("all_chars"))
    depth = F.size(F.split("token", "/"))
    main = (template.join(text, "host").where("token LIKE '/%' AND 10 * chars >= 6 * all_chars")
                    .groupBy("host").agg(F.max_by("token", F.struct(depth, "chars", "token")).alias("main")))
    same = (template.where("token LIKE '=%'").groupBy("host")
                    .agg(F.collect_set(F.substring("token", 2, 16)).alias("boilerplate")))
    return whole.select("host").join(main, "host", "left").join(same, "host", "left")


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` with the main text instead of the html.

    Blocks are joined by two line feeds in page order, and nothing of the main slot is cut.
    Menus, headers, footers, side bars, notices, adverts, forms and comments are left
    out, and so are text blocks of the host's template. A column `text` of the pages is replaced. A null or empty page, or one
    without readable text, gives an empty text. Pages without a URL share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1)), F.lit(""))
    pages = pages.withColumn("_host", host).withColumn("_html", F.coalesce(F.col(html_col), F.lit(""))).drop(html_col, "text")
    templates = stored(deduce_templates(pages.select(F.col("_host").alias("host"), F.col("_html").alias("html"))), "templates")
    width = templates.agg(F.coalesce(F.avg(60 + F.coalesce(F.length("main"), F.lit(0)) + 20 * F.coalesce(F.size("boilerplate"), F.lit(0))), F.lit(1))).first()[0]
    joined = pages.join(broadcast_if_small(templates.withColumnRenamed("host", "_host"), int(width)), "_host", "left")
    others = [c for c in pages.columns if c not in ("_host", "_html")]

    def extract(page, main, boilerplate):
        blocks, _ = text_blocks(page)
        slot = [text for path, text in blocks if main and f"{path}/".startswith(f"{main}/")]
        slot = slot or [text for path, text in blocks if _is_main(path)] or [text for _, text in blocks]
        same = set(boilerplate or ())
        return "\n\n".join(t for t in slot if not same or xxhash.xxh64_hexdigest(t) not in same)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = [extract(*x) for x in zip(*(rows.column(i).to_pylist() for i in range(3)))]
                yield pa.RecordBatch.from_arrays([*rows.columns[3:], pa.array(texts, pa.string())], [*others, "text"])
    return joined.select("_html", "main", "boilerplate", *others).mapInArrow(run, pages.select(others).schema.add("text", "string"))
