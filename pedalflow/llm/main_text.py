"""Main text of web pages from a tree-structured graphical model.

The block elements of a page form a tree.  Each is content or not; its tag,
names, length and links speak for one or the other, and parents and children
tend to agree.  Sum-product messages go once up and once down the tree and
give each block's marginal probability.  Weights are fitted on labelled
pages.  Pages are read one by one where they lie, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from math import exp

from pyspark.sql import DataFrame

from pedalflow.llm.batches import add_columns
from pedalflow.llm.labelled_pages import pages as labelled_pages

BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table"
    " tbody td tfoot th thead tr ul".split()
)
# Elements whose whole inside is never text of the page.  A formula's text is; its annotations are not shown.
HIDDEN = set("script style title textarea template iframe svg select noscript object canvas annotation annotation-xml".split())
VOID = {"hr"}
# Open elements that a start tag closes, and the element at which the search for them ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CONTENT = 0.5


@dataclass
class Page:
    """Block elements in page order (a parent comes before its children) and
    runs of text with the block that holds them."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[dict[str, str]] = field(default_factory=list)
    runs: list[tuple[int, str, int]] = field(default_factory=list)


def read_page(html: str) -> Page:
    page, open_blocks = Page([-1], ["root"], [{}]), [0]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            page.runs.append((open_blocks[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(tags: set[str], until: set[str]) -> None:
        for i in range(len(open_blocks) - 1, 0, -1):
            tag = page.tags[open_blocks[i]]
            if tag in tags:
                del open_blocks[i:]
                return
            if tag in until:
                return

    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            text = unescape(text)
            parts.append(text)
            linked += len(text) * in_link
        if tag is None:
            break
        at = tag.end()
        ending, name, rest = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not ending
        elif name == "br":
            parts.append(" ")
        elif name in HIDDEN:
            if not ending:
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html) if name in ("script", "style") else at
        elif name in BLOCKS:
            end_run()
            if ending:
                close({name}, set())
                continue
            close({"p"}, BLOCKS - {"p"})
            if name in CLOSES:
                close(*CLOSES[name])
            page.parents.append(open_blocks[-1])
            page.tags.append(name)
            page.attributes.append({a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(rest or "")})
            if name not in VOID:
                open_blocks.append(len(page.parents) - 1)
    end_run()
    return page


def evidence(page: Page) -> list[list[str]]:
    """What speaks for or against each block being content."""
    n = len(page.parents)
    own, size, linked = [0] * n, [0] * n, [0] * n
    for block, text, in_links in page.runs:
        own[block] += len(text)
        size[block] += len(text)
        linked[block] += in_links
    for i in range(n - 1, 0, -1):
        size[page.parents[i]] += size[i]
        linked[page.parents[i]] += linked[i]
    out = []
    for i in range(n):
        seen = {"any", f"tag {page.tags[i]}"}
        for key in ("class", "id", "role", "itemprop"):
            seen.update(f"name {name.lower()}" for name in NAME.findall(page.attributes[i].get(key, "")))
        if size[i]:
            seen.add(f"links {round(3 * linked[i] / size[i])}")
            seen.add(f"share {round(4 * size[i] / size[0])}")
        if own[i]:
            seen.add(f"length {min(own[i].bit_length(), 10) // 3}")
        out.append(sorted(seen))
    return out


@dataclass
class PageModel:
    """``weights``: for content, by evidence; ``agree``: odds of a child's
    state given its parent's, as a 2 x 2 table of potentials."""

    weights: dict[str, float]
    agree: list[list[float]]

    def marginals(self, parents: list[int], seen: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """Each block's probability of being content, and the expected number
        of parent-child pairs in each pair of states."""
        n = len(parents)
        (a, b), (c, d) = [[exp(v) for v in row] for row in self.agree]
        weight = self.weights.get
        up0, up1 = [1.0] * n, [0.0] * n
        for i, each in enumerate(seen):
            up1[i] = exp(max(-30.0, min(30.0, sum(weight(s, 0.0) for s in each))))
        to0, to1 = [1.0] * n, [1.0] * n
        for i in range(n - 1, -1, -1):  # children before parents
            total = up0[i] + up1[i]
            up0[i] /= total
            up1[i] /= total
            if i:
                to0[i], to1[i] = a * up0[i] + b * up1[i], c * up0[i] + d * up1[i]
                p = parents[i]
                up0[p], up1[p] = up0[p] * to0[i], up1[p] * to1[i]
                if up0[p] + up1[p] < 1e-100:
                    up0[p], up1[p] = up0[p] * 1e100, up1[p] * 1e100
        content, pairs = [up1[0]] + [0.0] * (n - 1), [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):  # parents before children
            p = content[parents[i]]
            from0, from1 = (1 - p) / to0[i], p / to1[i]
            joint = [from0 * a * up0[i], from0 * b * up1[i], from1 * c * up0[i], from1 * d * up1[i]]
            total = sum(joint)
            content[i] = (joint[1] + joint[3]) / total
            for k in range(4):
                pairs[k // 2][k % 2] += joint[k] / total
        return content, pairs


def labels_of(page: Page) -> list[int]:
    labels = [0] * len(page.parents)
    for i in range(1, len(labels)):
        labels[i] = int(page.attributes[i].get("data-main", labels[page.parents[i]]))
    return labels


def train(pages: Iterable[str] | None = None, epochs: int = 15, step: float = 0.3, decay: float = 1e-3) -> PageModel:
    """Raise the likelihood of labelled pages (see ``labelled_pages``)."""
    known = []
    for html in labelled_pages() if pages is None else pages:
        page = read_page(html)
        known.append((page.parents, evidence(page), labels_of(page)))
    model, sums = PageModel({}, [[0.5, -0.5], [-0.5, 0.5]]), {}
    for _ in range(epochs):
        for parents, seen, labels in known:
            content, pairs = model.marginals(parents, seen)
            change: dict[str, float] = {}
            for each, label, p in zip(seen, labels, content):
                for s in each:
                    change[s] = change.get(s, 0.0) + label - p
            for s, g in change.items():
                g -= decay * model.weights.get(s, 0.0)
                sums[s] = sums.get(s, 1e-2) + g * g
                model.weights[s] = model.weights.get(s, 0.0) + step * g / sums[s] ** 0.5
            for i in range(1, len(parents)):
                pairs[labels[parents[i]]][labels[i]] -= 1
            for j in (0, 1):
                for k in (0, 1):
                    sums[j, k] = sums.get((j, k), 1e-2) + pairs[j][k] ** 2
                    model.agree[j][k] -= step * pairs[j][k] / sums[j, k] ** 0.5
    return model


def main_text(html: str | None, model: PageModel) -> str:
    page = read_page(html or "")
    content, _ = model.marginals(page.parents, evidence(page))
    return "\n".join(text for block, text, _ in page.runs if content[block] >= CONTENT)


def extract(pages: DataFrame, model: PageModel | None = None, html_col: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as column ``name``.

    Blocks are joined by line breaks in page order; white space inside a block
    is one space.  A null or empty page, and a page without content, give an
    empty text.  Without ``model`` one is fitted on the labelled pages.
    """
    fitted = model or train()

    def prepare():
        return lambda values: [[main_text(v, fitted) for v in values]]

    return add_columns(pages, html_col, f"{name} string", prepare, __name__)
