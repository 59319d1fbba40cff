"""Main text of web pages: a linear-chain conditional random field over text blocks.

A page is cut into leaf blocks, the stretches of text between the tags of block
elements. Each block is described by the elements around it, their class and id
words, and by its text. The model scores every sequence of labels, article or
not, and the best one is found by Viterbi decoding. It is trained on labelled
pages; :func:`labelled_pages` writes such pages in many common layouts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that don't interrupt a text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next one of the group begins, if they have no end tag.
OPEN_ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# Elements whose text is not shown on the page or only labels a control.
SKIPPED = set("head noscript template svg select button".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^<>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    around: tuple[str, ...]
    text: str
    linked: float


@dataclass(frozen=True)
class BlockModel:
    """Weights of block features for "article", and of each pair of neighbouring labels."""

    weights: dict[str, float]
    follow: np.ndarray


def blocks(page: str) -> list[Block]:
    """The non-empty leaf blocks of a page in order; white space is one space, references are decoded.

    Names and features of the open elements are counted as elements open and close, so deep nesting
    costs no more than the features that differ.
    """
    found: list[Block] = []
    open_elements: list[tuple[str, tuple[str, ...]]] = []
    # How many open elements have a name or feature, in the order in which the outermost of them opened.
    names: dict[str, int] = {}
    around: dict[str, int] = {}
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        if not SKIPPED.isdisjoint(names):
            parts.clear()
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(tuple(around), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def close_element() -> str:
        name, features = open_elements.pop()
        for counts, keys in ((names, (name,)), (around, features)):
            for key in keys:
                counts[key] -= 1
                if not counts[key]:
                    del counts[key]
        return name

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if m[3] is None:
            continue
        name, closes = m[3].lower(), bool(m[2])
        if name in INLINE:
            if name == "a":
                in_link = not closes
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        if closes:
            while name in names and close_element() != name:
                pass
            continue
        last = open_elements[-1][0] if open_elements else ""
        if last in OPEN_ENDED and name in OPEN_ENDED[last] or (last, name) == ("head", "body") or last == "p" and name in ENDS_PARAGRAPH:
            close_element()
        if name not in VOID and not m[4].endswith("/"):
            words = [w for values in _NAMES.findall(m[4]) for w in _WORD.findall(" ".join(values).lower())]
            open_elements.append((name, (f"<{name}>", *(f".{w}" for w in words))))
            names[name] = names.get(name, 0) + 1
            for feature in open_elements[-1][1]:
                around[feature] = around.get(feature, 0) + 1
    parts.append(page[at:])
    close_block()
    return found


def _text_features(block: Block) -> list[str]:
    text = block.text
    return [
        f"length {min(len(text), 1000).bit_length()}",
        f"linked {round(4 * block.linked)}",
        "sentence" if text[-1] in ".!?…\"”»" else "no sentence",
        "rights" if "©" in text[:40] else "",
    ]


def _score(block: Block, weights: dict[str, float]) -> float:
    get = weights.get
    return sum([get(f, 0.0) for f in block.around]) + sum([get(f, 0.0) for f in _text_features(block)])


def article(page: str, model: BlockModel) -> str:
    """The text of the blocks that the model takes for the article, one line each."""
    found = blocks(page)
    return "\n".join([b.text for b, own in zip(found, best_labels(found, model)) if own])


def best_labels(found: list[Block], model: BlockModel) -> list[int]:
    """The most probable sequence of labels, 1 for the article, by Viterbi decoding."""
    if not found:
        return []
    (same_other, to_article), (to_other, same_article) = model.follow.tolist()
    other, own, back = 0.0, _score(found[0], model.weights), []
    for block in found[1:]:
        score = _score(block, model.weights)
        from_other, from_own = other + to_article > own + same_article, other + same_other >= own + to_other
        back.append((0 if from_own else 1, 0 if from_other else 1))
        other, own = (
            max(other + same_other, own + to_other),
            score + max(other + to_article, own + same_article),
        )
    label = int(own > other)
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return labels[::-1]


def main_text(page: Column | str, model: BlockModel) -> Column:
    """The article of each whole page, without any other text; empty for null pages and pages without one."""

    @F.pandas_udf("string")
    def extract(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in series:
            yield pd.Series([article(p, model) if p else "" for p in pages], dtype=object)

    return extract(F.col(page) if isinstance(page, str) else page)


def train(pages: list[list[tuple[Block, bool]]], passes: int = 6, rate: float = 0.3, decay: float = 1e-4) -> BlockModel:
    """Fit the model to pages whose blocks are marked as article or not, by gradient ascent on the likelihood."""
    weights: dict[str, float] = {}
    follow = np.zeros((2, 2))
    order = np.random.default_rng(1)
    for n in range(passes):
        step = rate / (1 + n)
        for i in order.permutation(len(pages)):
            page = pages[i]
            own = np.array([[0.0, _score(b, weights)] for b, _ in page])
            ahead, behind = own.copy(), np.zeros_like(own)
            for k in range(1, len(page)):
                ahead[k] += np.logaddexp(*(ahead[k - 1][:, None] + follow))
            for k in range(len(page) - 2, -1, -1):
                behind[k] = np.logaddexp(*(follow + own[k + 1] + behind[k + 1]).T)
            total = np.logaddexp(*ahead[-1])
            seen_less_expected = np.zeros((2, 2))
            for k, (block, label) in enumerate(page):
                missing = float(label - np.exp(ahead[k, 1] + behind[k, 1] - total))
                for f in (*block.around, *_text_features(block)):
                    weights[f] = weights.get(f, 0.0) * (1 - decay) + step * missing
                if k:
                    pair = np.exp(ahead[k - 1][:, None] + follow + own[k] + behind[k] - total)
                    seen_less_expected -= pair
                    seen_less_expected[int(page[k - 1][1]), int(label)] += 1
            follow += step * seen_less_expected
    return BlockModel(weights, follow)


# Layouts of the training pages: elements around articles, and around all else, with usual class names.
ARTICLE_PLACES = ["article", "main", "main|article", "div.content", "div.post", "div.entry content", "section.story", "div.article body", "div#main|article", "div.page|div.text"]
OTHER_PLACES = {
    "menu": ["nav", "header|nav", "div.menu", "ul.nav", "div.navbar", "div.breadcrumbs", "nav.breadcrumb"],
    "short": ["header", "div.header", "div.banner", "div.logo", "div.share", "div.social", "div.tags", "div.byline meta"],
    "prose": ["div.ad", "div.ads", "div.advert", "aside", "aside.sidebar", "div.sidebar", "div.promo", "div.sponsored", "div.widget",
              "div.cookie notice", "div.notice", "div.consent", "div.newsletter", "div.subscribe", "div.popup", "div.related", "div.recommended"],
    "form": ["form", "div.login|form", "div.search|form"],
    "comments": ["div.comments", "section.comments", "div#comments|div.comment", "ul.comment list|li.comment", "div.replies", "div.discussion"],
    "end": ["footer", "div.footer", "footer|div.legal", "div.copyright"],
}


def labelled_pages(n: int = 400, seed: int = 7) -> list[list[tuple[Block, bool]]]:
    """Made-up pages in common layouts, with every block marked as article or not."""
    rng = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        count = int(np.exp(rng.uniform(np.log(low), np.log(high))))
        return " ".join("".join(rng.choice(list("aeinorstlmdu"), rng.integers(2, 9))) for _ in range(count))

    def inside(places: str, content: str) -> str:
        for place in reversed(places.split("|")):
            name, mark, value = re.fullmatch(r"(\w+)([.#]?)(.*)", place).groups()
            attribute = {".": f' class="{value}"', "#": f' id="{value}"', "": ""}[mark]
            content = f"<{name}{attribute}>{content}</{name}>"
        return content

    def other(kind: str) -> str:
        place = str(rng.choice(OTHER_PLACES[kind]))
        if kind == "menu":
            items = "".join(f'<li><a href="/">~{words(1, 3)}</a></li>' for _ in range(rng.integers(2, 7)))
            return inside(place, items if place.startswith("ul") else f"<ul>{items}</ul>")
        if kind == "form":
            return inside(place, f"<p>~{words(2, 20)}</p><input><div>~{words(1, 3)}</div>")
        if kind == "comments":
            return inside(place, "".join(f"<p>~{words(2, 60)}.</p>" for _ in range(rng.integers(1, 6))))
        if kind == "prose":
            text = f"~{words(2, 60)}" + "." * int(rng.integers(0, 2))
            return inside(place, text if rng.random() < 0.5 else f"<h3>~{words(1, 5)}</h3><p>{text}</p>")
        return inside(place, ("~&copy; " if kind == "end" else "~") + words(1, 25))

    def around(kinds: list[str]) -> str:
        return "".join(other(k) for k in kinds if rng.random() < 0.6)

    pages = []
    for _ in range(n):
        body = [f"<h1>{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 9)):
            shape = rng.choice(["<p>{}.</p>", "<p>{}</p>", "{}.<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}.</blockquote>"], p=[0.6, 0.12, 0.08, 0.08, 0.06, 0.06])
            body.append(shape.format(words(1, 150)))
            if rng.random() < 0.08:
                body.append(other("prose"))
        page = "<body>" + around(["short", "menu", "prose", "form"]) + inside(str(rng.choice(ARTICLE_PLACES)), "".join(body))
        page += around(["prose", "comments", "menu", "form", "end"])
        # The mark before other texts tells the labels apart and is taken off again.
        pages.append([(Block(b.around, b.text.lstrip("~") or "-", b.linked), not b.text.startswith("~")) for b in blocks(page)])
    return pages


@lru_cache(maxsize=1)
def default_model() -> BlockModel:
    """The model for general web pages."""
    return train(labelled_pages())
