"""The main text of web pages, by a vote of the pages of each host.

Pages of one site share a template, so the element that holds the article has the same path on all of
them. Each page scores its containers; the scores are summed per host and path. The winner may be only a
part of the article, so the smallest element around it that holds the headline and nearly all text is
taken. Then every page is read again with its host's path. A page that has no such element uses its own.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts, saved

#: Elements whose content is markup or code, and elements that hold what surrounds an article.
RAW = ("script", "style", "noscript", "template", "textarea", "iframe", "svg")
AROUND = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "table", "figure"} | AROUND
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "tr", "th", "tbody", "blockquote", "pre", "hr", "address", "figcaption", "caption", "title"}
FAVOURED = {"article": 3.0, "main": 2.0}
#: Share of the text, and of the pages' headlines, that the article's element holds at least.
NEARLY_ALL = 0.9
#: Words in a class or id that mark menus, notices, adverts, comments and the like.
MARKS = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|copyright|footer|header|masthead|"
    r"menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")
#: Parts of names that only say what a page has or lacks, as in `no-sidebar` and `comments-open`.
STATES = re.compile(r"(?i)(?<![^\s_-])(?:no|has|with|without|hide|show)[_-][\w-]+|(?<!\S)[\w-]+-(?:open|closed|enabled|disabled)(?!\S)")
#: Elements that hold an article whatever their names.
NEVER_AROUND = {"html", "body", "main", "article"}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>"
    r"|<[!?/][^>]*+>|<[a-zA-Z!?/][^>]*+\Z", re.S | re.I)  # quotes may be unbalanced, and the page cut off inside a tag
ATTRIBUTE = re.compile(r"""(?i)\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    name: str
    path: str
    around: bool
    parent: "Element | None"
    blocks: list[int] = field(default_factory=list)  # numbers of the blocks directly in it
    headline: bool = False  # whether the page's first h1 is directly in it


def parse(page: str) -> tuple[list[str], list[Element]]:
    """The text blocks of a page in order, and its containers, each with the blocks directly in it.

    Blocks in surrounding elements (menus, forms, adverts and so on) are left out.
    """
    root = Element("", "", False, None)
    top, elements, blocks, pieces, headed = root, [root], [], [], False

    def close_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(pieces))).strip() if pieces else ""
        pieces.clear()
        if text and not top.around:
            top.blocks.append(len(blocks))
            blocks.append(text)

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at and not top.around:
            pieces.append(page[at : token.start()])
        at, name = token.end(), (token["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name not in BLOCKS:
            continue
        before = len(blocks)
        close_block()
        if name == "h1" and token["end"] and len(blocks) > before and not headed:
            top.headline = headed = True
        if name not in CONTAINERS:
            continue
        if token["end"]:
            found = top
            while found is not root and found.name != name:
                found = found.parent
            if found is not root:
                top = found.parent
        else:
            if name == "body":
                while top.name not in ("", "html"):
                    top = top.parent
            marks = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(token["attributes"])}
            label = re.sub(r"\d+", "#", ".".join([name, *sorted(marks.get("class", "").split())])).replace("/", "|")
            around = top.around or name in AROUND or name not in NEVER_AROUND and any(MARKS.search(STATES.sub("", x)) for x in marks.values())
            if not token["attributes"].endswith("/"):
                top = Element(name, f"{top.path}/{label}", around, top)
                elements.append(top)
    if not top.around:
        pieces.append(page[at:])
    close_block()
    return blocks, elements


def container_scores(blocks: list[str], elements: list[Element]) -> dict[str, float]:
    """Score of each path: the text directly in its elements, and half of what their children hold directly."""
    scores: dict[str, float] = defaultdict(float)
    for element in elements:
        size = sum(len(blocks[i]) for i in element.blocks)
        if size:
            scores[element.path] += size * FAVOURED.get(element.name, 1.0)
            if element.parent is not None:
                scores[element.parent.path] += size / 2 * FAVOURED.get(element.parent.name, 1.0)
    return scores


def best_path(scores: dict[str, float]) -> str | None:
    return max(scores, key=lambda path: (scores[path], path), default=None)


def contents(blocks: list[str], elements: list[Element]) -> dict[str, tuple[int, int]]:
    """(characters, headlines) directly in the elements of each path that has any."""
    held: dict[str, tuple[int, int]] = {}
    for element in elements:
        if element.blocks:
            size, headlines = held.get(element.path, (0, 0))
            held[element.path] = size + sum(len(blocks[i]) for i in element.blocks), headlines + element.headline
    return held


def whole_article(path: str, held: dict[str, tuple[int, int]]) -> str:
    """The smallest path from this one upwards with the headline and nearly all text.

    Text outside the article or main element around the path is not asked for, a headline is.
    """
    def within(top: str) -> tuple[int, int]:
        inside = [x for p, x in held.items() if p == top or p.startswith(top + "/")]
        return sum(x[0] for x in inside), sum(x[1] for x in inside)

    names = path.split("/")
    upwards = ["/".join(names[:i]) for i in range(len(names), 0, -1)]
    marked = [p for p in upwards if re.split(r"[/.]", p.rpartition("/")[2])[0] in FAVOURED]
    size, headlines = within(marked[-1] if marked else "")[0], within("")[1]
    for top in upwards:
        found = within(top)
        if found[0] >= NEARLY_ALL * size and found[1] >= NEARLY_ALL * headlines:
            return top
    return ""


def text_at(page: str, path: str | None) -> str:
    """The blocks in the elements with this path, or in the page's own article if it has none."""
    blocks, elements = parse(page)
    if path is None or not any(e.path == path for e in elements):
        path = best_path(container_scores(blocks, elements))
        path = path if path is None else whole_article(path, contents(blocks, elements))
    if path is None:
        return ""
    inside: set[int] = set()
    kept: list[int] = []
    for element in elements:  # parents come before their children
        if element.path == path or id(element.parent) in inside:
            inside.add(id(element))
            kept += element.blocks
    return "\n".join(blocks[i] for i in sorted(kept))


def host(url):
    """The lower-case host of a url, or null."""
    found = F.lower(F.regexp_extract(url, r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """One row per page: its id, url and text, the blocks of the article joined by line breaks.

    White space inside a block becomes one space and character references are decoded. A null or empty
    page has an empty text. Pages whose url has no host use their own best container. Repeated rows
    each get their row; other columns are ignored.
    """
    read = pages.select(F.col(id_column), F.col(url_column), host(F.col(url_column)).alias("_host"), F.col(html_column).alias("_html"))

    def votes(texts: list[str | None]) -> list:
        rows = []
        for text in texts:
            parsed = parse(text or "")
            held = contents(*parsed)
            rows.append([{"path": p, "score": s, "size": held.get(p, (0, 0))[0], "headlines": held.get(p, (0, 0))[1]}
                         for p, s in sorted(container_scores(*parsed).items())])
        return [rows]

    scored = map_texts(read.where("_host is not null").select("_host", "_html"), votes,
                       "votes array<struct<path string, score double, size bigint, headlines bigint>>")
    paths = saved(scored.select("_host", F.inline("votes")).groupBy("_host", "path").agg(
        F.sum("score").alias("score"), F.sum("size").alias("size"), F.sum("headlines").alias("headlines")), "host-votes")
    best = paths.groupBy("_host").agg(F.max_by("path", F.struct("score", "path")).alias("best"))
    # What a host's paths hold is summed by the last element that they share with the best one, so few rows are left.
    names = F.split("best", "/")
    downwards = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, 1, i), "/"))
    shared = F.element_at(F.filter(downwards, lambda x: F.startswith(F.concat("path", F.lit("/")), F.concat(x, F.lit("/")))), -1)
    held = paths.join(best, "_host").groupBy("_host", "best", shared.alias("path")).agg(
        F.sum("size").alias("size"), F.sum("headlines").alias("headlines"))

    @F.udf("string")
    def article(best, found):
        return whole_article(best, {x.path: (x.size, x.headlines) for x in found})

    winners = saved(held.groupBy("_host", "best").agg(F.collect_list(F.struct("path", "size", "headlines")).alias("found")).select(
        "_host", article("best", "found").alias("_path")), "host-paths")
    joined = read.join(winners, "_host", "left").select(id_column, url_column, "_path", "_html")

    def texts(paths: list[str | None], found: list[str | None]) -> list:
        return [[text_at(page or "", path) for path, page in zip(paths, found)]]

    return map_texts(joined, texts, "text string", inputs=2)
