"""Main text of web pages by the distribution of text over their line blocks.

Markup is stripped into lines, one for each block element. Text that belongs to
menus, footers, adverts and the like, and link text, gives a line no length.
The lengths are summed over a sliding window of lines; the text surges where a
sum rises from nothing and dives where it falls back. The article reaches from
the first surge to the last dive, and takes in all of the element that holds its
longest line. Where a page marks its article itself, every line inside the mark
belongs to it; of several articles side by side, the one with most text counts.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

WINDOW_LINES = 3

# One token: a comment, an element whose content is no text, or a tag. Quotes
# count only after an equals sign; values in them may hold angle brackets.
ATTRIBUTES = r"(?:[^<>=]+|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|button|iframe|object)\b"
    rf"{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>"
    r"|<[!?/][^<>]*>", re.S | re.I)

INLINE = frozenset("a abbr b bdi bdo cite code data dfn del em font i img ins kbd mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog head fieldset".split())
ARTICLE = frozenset(("article", "main"))
HIDDEN = re.compile(r"<(?:article|main)\b", re.I)
# Names count whole: "has-sidebar" says what a layout has, not what it is.
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
BOILERPLATE_NAME = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|cookie|social|user|post|readers?|article|story)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|discussion|disqus|footer|"
    r"header|masthead|menu|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo\w*|recommend\w*|"
    r"related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|banner|bar|box|buttons?|container|form|inner|items?|links?|list|menu|nav|posts?|respond|section|slot|thread|"
    r"unit|widget|wrapper|\d+))?", re.I)


def is_boilerplate(attributes: str) -> bool:
    """Whether a class, id or role of an element is the name of boilerplate."""
    return any(BOILERPLATE_NAME.fullmatch(name) for found in NAMES.findall(attributes) for name in "".join(found).split())


def page_lines(html: str, opened: bool = False) -> list[tuple[str, int, bool, int, int]]:
    """Lines of text in page order: ``(text, length without link text, inside an article mark, element, article)``.

    ``element`` numbers the innermost block element around the line, 0 being the
    page, and ``article`` the outermost article element, 0 being none. A linked main heading has its full length. With ``opened``, forms are
    text, and so are articles inside boilerplate.

    Boilerplate lines are there with empty text, so that they part what stands
    around them.
    """
    lines, parts, links = [], [], 0
    # open elements that matter: (tag, what closing it ends, its number, boilerplate suspended by it)
    stack: list[tuple[str, str, int, int]] = []
    elements, article, open_tags = 0, 0, Counter()
    depth = {"skip": 0, "article": 0, "link": 0}
    heading = False

    def close_line():
        nonlocal parts, links
        text = " ".join(unescape("".join(parts)).split())
        if text or parts:
            inner = stack[-1][2] if stack else 0
            lines.append((text, max(0, len(text) - links), depth["article"] > 0, inner, article))
        parts, links = [], 0

    def add(text):
        nonlocal links
        if depth["skip"]:
            return
        parts.append(text)
        if depth["link"] and not heading:
            links += len(text.strip())

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2), (token.group(3) or "").lower(), token.group(4) or ""
        if not tag:
            continue
        if tag not in INLINE:
            close_line()
            heading = tag == "h1" and not closing
        if closing:
            if open_tags[tag]:
                while stack:
                    open_tag, role, number, suspended = stack.pop()
                    open_tags[open_tag] -= 1
                    if role == "article" and number == article:
                        article = 0
                    depth["skip"] += suspended
                    if role:
                        depth[role] -= 1
                        if role == "skip" and not depth["skip"]:
                            lines.append(("", 0, depth["article"] > 0, -1, article))
                    if open_tag == tag:
                        break
            continue
        if tag in VOID or attributes.endswith("/"):
            continue
        role, suspended = "", 0
        named = "=" in attributes and is_boilerplate(attributes)
        if tag in ARTICLE and not named:
            role = "article"
            if opened:
                suspended, depth["skip"] = depth["skip"], 0
        elif (tag in BOILERPLATE and not (tag == "header" and depth["article"]) and not (tag == "form" and opened)
              or tag not in ("html", "body", "form" if opened else "") and named):
            role = "skip"
        elif tag == "a":
            role = "link"
        if role or tag in ("div", "section", "ul", "ol", "table"):
            if role == "skip":
                close_line()
            elements += 1
            number = elements if role != "link" else stack[-1][2] if stack else 0
            if tag == "article" and role == "article" and not article:
                article = number
            stack.append((tag, role, number, suspended))
            open_tags[tag] += 1
            if role:
                depth[role] += 1
    add(html[at:])
    close_line()
    return lines


def surges(lengths: list[int], window: int = WINDOW_LINES) -> list[tuple[int, int]]:
    """Stretches ``[surge, dive)`` of lines over which the window sums stay above zero.

    The sum at a line covers it and the ``window - 1`` lines after it. A stretch
    begins at the line that brings the first length into the sum and ends after
    the last line that kept it up.
    """
    sums = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    found, surge = [], None
    for i, total in enumerate(sums + [0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            inside = [j for j in range(surge, i) if lengths[j]]
            found.append((inside[0], inside[-1] + 1))
            surge = None
    return found


def main_text(html: str | None) -> str:
    """The article of a page: its lines in page order, joined by one space; empty if there is none."""
    lines = page_lines(html or "")
    if not any(length and inside for _, length, inside, _, _ in lines):
        # The article may lie in a form or in an element named like boilerplate.
        visible = sum(line[1] for line in lines)
        if not visible or HIDDEN.search(html or ""):
            more = page_lines(html or "", opened=True)
            if sum(length for _, length, inside, _, _ in more if inside or not visible) > visible:
                lines = more
    sizes = Counter()
    for _, length, inside, _, article in lines:
        if inside:
            sizes[article] += length
    if any(sizes.values()):
        # What a page marks beside its longest article are other stories, but for text in no article at all.
        main = max((article for article in sizes if article), key=lambda article: (sizes[article], -article), default=0)
        return " ".join(text for text, _, inside, _, article in lines if text and inside and article in (0, main))
    stretches = surges([line[1] for line in lines])
    if not stretches:
        return ""
    first, last = stretches[0][0], stretches[-1][1]
    element = max(lines[first:last], key=lambda line: line[1])[3]
    if element:
        own = [i for i, line in enumerate(lines) if line[3] == element]
        first, last = min(first, own[0]), max(last, own[-1] + 1)
    return " ".join(line[0] for line in lines[first:last] if line[0])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in the column ``text`` instead of its markup.

    A null or empty page, and one without text, gives an empty string. Other
    columns stay, except one named ``text``, which is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]

    def run(batches):
        for batch in batches:
            texts = pa.array((main_text(page.as_py()) for page in batch.column(len(kept))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return pages.select(*kept, html).mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
