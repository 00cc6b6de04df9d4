"""Main text of web pages by the container paths that the pages of a host agree on.

Every page scores its containers by the text they hold outside menus, adverts and
the like. A container is named by its generalised path of tags and classes, with
digits left out. The paths with the most votes of a host are then used to extract all
its pages, so a page that would mislead on its own is read like its neighbours.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Elements that hold no text of the article, whatever they contain.
RAW = "script|style|noscript|template|title|textarea|iframe"
#: Elements of the same kind that end with their tag if it is self-closed, or has no end tag.
EMBEDDED = "svg|math|select|button|object|canvas|audio|video"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<(?:{EMBEDDED})(?=[\s/>])[^>]*/>|<(?P<embedded>{EMBEDDED})(?=[\s>])[^>]*>(?:.*?</(?P=embedded)\s*>)?"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z/!?][^<>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
CONTAINERS = frozenset("body main article section div td blockquote".split())
OMITTED = frozenset("nav footer aside form menu dialog header head".split())
BLOCKS = CONTAINERS | OMITTED | frozenset(
    "address br caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li ol option p pre search summary table tbody tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a sibling of the same kind ends.
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words of a class or id that mark menus, notices, adverts, forms and reader comments.
OMITTED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, words that also name the layout around an article and its sidebar or adverts.
LAYOUT_WORDS = frozenset("ad ads advert adverts banner masthead nav navbar navigation sidebar social widget".split())
#: Names that say what a page lacks or has elsewhere, and blocks of a page builder, mark nothing.
STATES = re.compile(r"(?:no|not|non|has|have|with|without|is|hide)[-_].*|.*[-_](?:free|open|closed|enabled|disabled|active)|.+[-_]widget(?:[-_].*)?")
NAMES = re.compile(r"\b(class|id|role|style)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
PREFERRED = frozenset(("article", "main"))
MIN_SHARE = 0.1


@dataclass
class Element:
    tag: str
    parent: int
    path: str
    #: Left out itself; ``omitted`` also holds for all that is inside.
    own: bool
    omitted: bool
    #: Left out for a name that may also stand for the layout around the article.
    layout: bool = False
    #: Holds a headline, or is an article or main part.
    headed: bool = False


def parse(html: str) -> tuple[list[Element], list[tuple[int, bool, str]]]:
    """The page's containers, and its texts as ``(container, inside a link, text)`` in page order.

    Tags that are never closed, or never opened, do no harm: a block ends the paragraph
    before it, and an end tag closes the nearest open element of its name.
    """
    elements = [Element("html", -1, "", False, False)]
    texts: list[tuple[int, bool, str]] = []
    stack: list[tuple[str, int]] = [("html", 0)]
    linked, at = False, 0
    for match in MARKUP.finditer(html):
        if match.start() > at:
            texts.append((stack[-1][1], linked, html[at : match.start()]))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in BLOCKS:
            if tag == "a":
                linked = not match["end"]
            continue
        texts.append((stack[-1][1], False, " "))  # a block's edge parts words
        linked = False
        if match["end"]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if place:
                del stack[place:]
            continue
        if tag in VOID:
            continue
        if stack[-1][0] == "p":
            stack.pop()
        if stack[-1][0] in CLOSED_BY_SIBLING.get(tag, ()):
            stack.pop()
        index = stack[-1][1]
        if tag in CONTAINERS or tag in OMITTED or match["attributes"]:
            index = _open(elements, index, tag, match["attributes"] or "")
        if tag == "h1":
            elements[index].headed = True
        stack.append((tag, index))
    if at < len(html):
        texts.append((stack[-1][1], linked, html[at:]))
    _readmit(elements, texts)
    return elements, texts


def _readmit(elements: list[Element], texts: list[tuple[int, bool, str]]) -> None:
    """Take back containers that a layout name left out, though they hold a headline and most of the page's text."""
    if not any(e.layout for e in elements):
        return
    sizes, headed = [0] * len(elements), [e.headed for e in elements]
    for index, linked, text in texts:
        sizes[index] += 0 if linked else len(text.strip())
    for index in range(len(elements) - 1, 0, -1):
        element = elements[index]
        if not element.own or element.layout:
            sizes[element.parent] += sizes[index]
            headed[element.parent] |= headed[index]
    for index, element in enumerate(elements[1:], 1):
        if element.layout and headed[index] and 2 * sizes[index] > sizes[0]:
            element.own = False
        element.omitted = element.own or elements[element.parent].omitted


def _open(elements: list[Element], parent: int, tag: str, attributes: str) -> int:
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMES.finditer(attributes)} if attributes else {}
    words = {w for key in ("class", "id", "role") for name in names.get(key, "").split() if not STATES.fullmatch(name) for w in WORDS.findall(name)}
    above = elements[parent]
    # The header of an article or main part holds its headline.
    own = tag in OMITTED and not (tag == "header" and ("/article" in above.path or "/main" in above.path))
    layout, marks = False, set()
    if tag not in PREFERRED and tag != "body":
        marks = OMITTED_WORDS & words
        layout = not own and bool(marks) and marks <= LAYOUT_WORDS
        own = own or bool(marks)
        hidden = bool(HIDDEN.search(names.get("style", ""))) or bool(re.search(r"(?<![\w-])hidden(?![\w-])", NAMES.sub("", attributes)))
        own, layout = own or hidden, layout and not hidden
        marks |= {"hidden"} if hidden else set()
    if tag not in CONTAINERS and not own:
        return parent
    # What is left out for its id or style never shares a path with what is not.
    label = ".".join([tag, *WORDS.findall(names.get("class", "")), *(f"!{m}" for m in sorted(marks))])
    elements.append(Element(tag, parent, f"{above.path}/{label}", own, own or above.omitted, layout, tag in PREFERRED))
    return len(elements) - 1


def best_path(html: str) -> str | None:
    """Path of the container that holds the main text; None if the page has no text.

    Text counts in full for its nearest container and half as much for each further
    one, so a container of several like parts wins over each part. Links do not count.
    The best container is then widened by the text around it, see :func:`_widened`.
    """
    elements, texts = parse(html)
    plain, links = [0] * len(elements), [0] * len(elements)
    for index, linked, text in texts:
        if not elements[index].omitted:
            (links if linked else plain)[index] += len(text.strip())
    held = [float(size) for size in plain]
    for index in range(len(elements) - 1, 0, -1):  # a child always follows its parent
        if not elements[index].omitted:
            parent = elements[index].parent
            held[parent] += held[index] / 2
            plain[parent] += plain[index]
            links[parent] += links[index]
    scores = [(size * (1.5 if e.tag in PREFERRED else 1.0), -i) for i, (e, size) in enumerate(zip(elements, held, strict=True))]
    score, index = max(scores)
    return elements[_widened(elements, plain, links, -index)].path if score else None


def _widened(elements: list[Element], plain: list[int], links: list[int], index: int) -> int:
    """The outermost container around ``index`` that adds more text than links, else ``index`` itself.

    So a headline, a lead or a second part beside the largest one is kept. Where the page
    marks its article or main part, the text outside that is no part of it.
    """
    around = [index]
    while elements[around[-1]].parent >= 0:
        around.append(elements[around[-1]].parent)
    marked = [i for i, above in enumerate(around) if elements[above].tag in PREFERRED]
    for above in around[1 : marked[-1] + 1 if marked else None]:
        if plain[above] - plain[index] > links[above] - links[index]:
            index = above
    return index


def extract(html: str, paths: list[str]) -> str:
    """Text of the containers at the first of ``paths`` that the page has, else at its own best path."""
    elements, texts = parse(html)
    present = {e.path for e in elements}
    path = next((p for p in paths if p in present), None)
    found = _text_at(elements, texts, path) if path is not None else ""
    if not found:
        path = best_path(html)
        found = _text_at(elements, texts, path) if path is not None else ""
    return found


def _text_at(elements: list[Element], texts: list[tuple[int, bool, str]], path: str) -> str:
    # The pages of a host have settled on the path, so only what is left out inside it counts.
    inside = []
    for element in elements:
        inside.append(element.path == path or (not element.own and element.parent >= 0 and inside[element.parent]))
    return " ".join(unescape("".join(text for index, _, text in texts if inside[index])).split())


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, paths)``: the container paths that at least a tenth of a host's pages vote for, most votes first."""

    @F.pandas_udf("string")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([best_path(html) if isinstance(html, str) else None for html in batch], dtype=object)

    votes = (
        pages.select(host_of(F.col("url")).alias("host"), vote.asNondeterministic()("html").alias("path"))
        .where(F.col("path").isNotNull() & (F.col("host") != ""))
        .groupBy("host", "path")
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    return (
        votes.withColumn("share", share).where(F.col("share") >= MIN_SHARE)
        .groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("less"), "path"))).alias("ranked"))
        .select("host", F.col("ranked.path").alias("paths"))
    )


def extract_pages(pages: DataFrame, max_broadcast_hosts: int = 50_000) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space becomes one space, and blocks are
    joined in page order. A page that is null, empty or without main text gives an
    empty text. The hosts' paths are broadcast up to ``max_broadcast_hosts`` hosts, and joined beyond.
    """
    paths = host_paths(pages).withColumnRenamed("host", "voting host").checkpoint()
    if paths.count() <= max_broadcast_hosts:
        paths = F.broadcast(paths)

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, ranked in batches:
            texts = [extract(html, [] if p is None else list(p)) if isinstance(html, str) else "" for html, p in zip(htmls, ranked, strict=True)]
            yield pd.Series(texts, dtype=object)

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return rows.join(paths, F.col("host") == F.col("voting host"), "left").select("page_id", "url", read.asNondeterministic()("html", "paths").alias("text"))
