"""Extract the main text of web pages by line-block distribution.

A page becomes a list of text blocks, one per paragraph, heading or table cell, without
scripts, markup and parts that name themselves as something else (menus, adverts, comments).
Sums of text length over a sliding window of blocks rise steeply where running text begins (the
surge) and fall where it ends (the dive). Text that is mostly links counts little here. The
article is the longest such run, together with the rest of the element that holds it, so that its
heading, linked references and short last paragraphs stay. Where the run lies in an article element, that
is the element; in a main or content element, it is the one around all running text there, so
that tables and lists between the parts of an article do not end it.

A class such as ``sidebar`` on an element with the page's title and most of its running text
speaks of the layout; such an element stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
#: Weighted characters that a window must hold to count as running text; the densest window
#: decides where a page has less.
DENSE = 80

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S
)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template")}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_OTHER = set("nav header footer aside form button select iframe object svg dialog menu head".split())
_OTHER_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|gdpr|header"
    r"|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Classes that say what a layout has or lacks, not what an element is, as in ``has-sidebar``.
_LAYOUT_NAME = re.compile(r"(?:^|(?<=\s))(?:has|hide|no|with|without)[-_]\S*", re.I)
_OTHER_ROLE = re.compile(r"role\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)\b", re.I)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)(?:$|[\s_-])", re.I)
_MAIN_ROLE = re.compile(r"role\s*=\s*[\"']?main\b", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: Elements that a new block ends if they are still open.
_LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))


def _is_other(tag: str, attributes: str) -> bool:
    if tag in _OTHER:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return bool(_OTHER_ROLE.search(attributes) or _HIDDEN.search(attributes))


def _is_named_other(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return bool(_OTHER_NAME.search(_LAYOUT_NAME.sub("", _names(attributes))))


def _is_content(tag: str, attributes: str) -> bool:
    if tag == "main" or not attributes or tag in ("html", "body"):
        return tag == "main"
    return bool(_CONTENT_NAME.search(_names(attributes)) or _MAIN_ROLE.search(attributes))


Block = tuple[str, int, tuple[int, ...]]


def _weight(block: Block) -> int:
    text, links, _ = block
    return max(0, len(text) - 2 * links)


def _without_others(found: list[Block], others: set[int], titled: set[int]) -> list[Block]:
    """Leave out what lies in elements named as something else, unless they hold the page's title
    and most of its running text."""
    if not others:
        return found
    held = dict.fromkeys(others, 0)
    for block in found:
        for n in others.intersection(block[2]):
            held[n] += _weight(block)
    half = sum(map(_weight, found)) / 2
    dropped = {n for n, weight in held.items() if n not in titled or weight <= half}
    return [block for block in found if dropped.isdisjoint(block[2])]


def blocks(page: str) -> tuple[list[Block], set[int], set[int]]:
    """The text blocks of a page: text, characters in links, and the elements around it; then
    which elements are articles, and which are main or content elements."""
    found: list[Block] = []
    others: set[int] = set()
    titled: set[int] = set()
    articles: set[int] = set()
    contents: set[int] = set()
    stack: list[tuple[str, int, bool]] = []  # tag, number, belongs to something else
    text: list[str] = []
    links = number = at = 0

    def close() -> None:
        nonlocal links
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((joined, links, tuple(n for t, n, _ in stack if t not in _INLINE)))
        text.clear()
        links = 0

    while token := _TOKEN.match(page, at):
        at = token.end()
        ends, tag, attributes, plain = token.groups()
        skipped = bool(stack) and stack[-1][2]
        if plain:
            if not skipped:
                text.append(plain)
                links += len(plain) * any(t == "a" for t, _, _ in stack[-4:])
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            close()
        if ends:
            # An end tag closes what it names, if that is open within the same part.
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag not in _INLINE:
                while stack and stack[-1][0] in _INLINE:
                    stack.pop()
                if stack and stack[-1][0] in _LOOSE and (stack[-1][0] == "p" or stack[-1][0] == tag):
                    stack.pop()
            number += 1
            if tag == "article":
                articles.add(number)
            elif tag not in _INLINE and _is_content(tag, attributes):
                contents.add(number)
            skipped = skipped or _is_other(tag, attributes)
            if not skipped and _is_named_other(tag, attributes):
                if tag in _INLINE:
                    skipped = True
                else:
                    others.add(number)
            if others and tag in ("h1", "main") and not skipped:
                titled.update(n for _, n, _ in stack)
            stack.append((tag, number, skipped))
    close()
    return _without_others(found, others, titled), articles, contents


def _runs(weights: list[int], sums: list[int], dense: float) -> list[tuple[int, int]]:
    """The surge and dive of every run of dense windows, without short blocks at its ends."""
    found = []
    at = 0
    while at < len(sums):
        surge = at
        while at < len(sums) and sums[at] >= dense:
            at += 1
        long = [i for i in range(surge, at) if weights[i] >= dense / 2]
        if at > surge:
            found.append((long[0], long[-1]) if long else (surge, at - 1))
        at += 1
    return found


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by spaces; empty where there is none."""
    found, articles, contents = blocks(page or "")
    if not found:
        return ""
    weights = list(map(_weight, found))
    if not any(weights):
        return ""
    sums = [sum(weights[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(weights))]
    dense = min(DENSE, max(weights))
    surge, dive = max(_runs(weights, sums, dense), key=lambda run: sum(weights[run[0] : run[1] + 1]))
    peak = max(range(surge, dive + 1), key=lambda i: weights[i])
    holder = next((n for n in reversed(found[peak][2]) if n in articles), None)
    if holder is None:
        chosen = set(range(surge, dive + 1))
        content = next((n for n in found[peak][2] if n in contents), None)
        if content is not None:
            # Further running text of the same content, whatever lies between.
            chosen |= {
                i
                for i, (_, _, path) in enumerate(found)
                if content in path and sums[i] >= dense and weights[i] >= dense / 2
            }
        # The smallest element around the article's blocks; a lone paragraph's own parent.
        shared = set.intersection(*[set(found[i][2]) for i in chosen])
        path = [n for n in found[peak][2] if n in shared]
        if len(chosen) == 1 and len(path) > 1:
            path.pop()
        holder = path[-1] if path else None
    return " ".join(t for t, _, path in found if holder is None or holder in path)


def extracted(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and ``n_chars`` (code points). Null and empty pages, and
    pages without an article, give an empty text; every row stays, with its other columns."""
    rest = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    kept = pages.select(*[f.name for f in rest], "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*batch.schema.names[:-1], "text", "n_chars"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    return kept.mapInArrow(read, ", ".join([*fields, "text string", "n_chars bigint"]))
