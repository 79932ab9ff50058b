"""Main text of web pages, found by a conditional random field.

A page is a chain of leaf blocks: stretches of text between block-level tags.
Each block has features of its ancestor tags, their class names and its text;
the field weighs these and how likely main text and the rest follow each other,
and a Viterbi search labels all blocks of a page together.

Pages that mark their article (``article``, ``main`` or the role ``main``) label
themselves.  A bounded sample of them trains the field, which then reads every
page, marked or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page: raw text up to their end tag or the end of the page,
RAW = "script|style"
#: any content up to their end tag, if there is one,
HIDDEN = "template|noscript|iframe|object"
#: and content without blocks, so that the next block ends them as well.
CONTROL = "svg|canvas|textarea|select|button"
BLOCKS = ("address|article|aside|blockquote|body|div|dl|fieldset|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|"
          "pre|section|table|ul")
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and class names that are no part of an article, even inside it.
ASIDE = frozenset(
    "nav header footer aside form menu dialog ad ads advert advertisement banner breadcrumb comment comments cookie "
    "disqus notice popup promo related share sidebar social sponsor subscribe newsletter widget".split())
ARTICLE = frozenset(["article", "main", "role=main"])
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b.*?(?:</\1\s*>|\Z)|<(?:{HIDDEN}|{CONTROL})\b[^<>]*/>|<({HIDDEN})\b.*?</\2\s*>"
    rf"|<({CONTROL})\b.*?(?:</\3\s*>|(?=</?(?:{BLOCKS})\b)|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)>""", re.I | re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    path: tuple[str, ...]   #: tags, class names and roles around the text
    text: str
    linked: int             #: characters inside links


def page_blocks(html: str) -> list[Block]:
    """Leaf blocks of a page in order.  Character references are decoded and
    white space is single; a ``br`` counts as white space."""
    out: list[Block] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split()) if held else ""
        if text:
            out.append(Block(tuple(x for _, names in opened for x in names), text, linked))
        held.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            held.append(html[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                held.append(" ")
            continue
        if not tag:
            continue
        close()
        if token["end"]:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == tag:
                    del opened[i:]
                    break
        elif tag not in VOID and not token["rest"].endswith("/"):
            if opened and opened[-1][0] in ("p", "li", "dt", "dd", "option") and (tag == opened[-1][0] or opened[-1][0] == "p"):
                opened.pop()  # closed by what follows
            names = [tag]
            for name in NAMES.finditer(token["rest"]) if "=" in token["rest"] else ():
                value = (name[2] or name[3] or name[4] or "").lower()
                names += ["role=" + value] if name[1].lower() == "role" else re.split(r"[\s_-]+", value)
            opened.append((tag, tuple(names)))
    held.append(html[at:])
    close()
    return out


def features(blocks: list[Block]) -> list[list[str]]:
    out = []
    for i, block in enumerate(blocks):
        length = len(block.text)
        out.append([*{"in " + name for name in block.path}, "tag " + (block.path[-1] if block.path else ""),
                    f"length {min(length.bit_length(), 11)}", f"links {4 * min(block.linked, length) // length}",
                    f"stops {min(sum(map(block.text.count, '.!?')), 3)}", "first" if not i else "later"])
    return out


class Field(NamedTuple):
    """Weights of features for main text, and of each pair of neighbouring labels."""
    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def _padded(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sizes), int(sizes.max(initial=1))))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)] = values
    return out


def train(pages: list[tuple[list[list[str]], list[bool]]], rounds: int = 150, rate: float = 0.3,
          decay: float = 1e-3) -> Field:
    """Fits the field to pages, given as features and labels of their blocks, by
    gradient ascent on the log likelihood (forward-backward sums)."""
    pages = [p for p in pages if p[0]]
    names = {name: i for i, name in enumerate(sorted({f for page, _ in pages for block in page for f in block}))}
    sizes = np.array([len(page) for page, _ in pages], int)
    block = np.repeat(np.arange(sizes.sum()), [len(b) for page, _ in pages for b in page]).astype(int)
    feature = np.array([names[f] for page, _ in pages for b in page for f in b], int)
    label = np.array([x for _, labels in pages for x in labels], int)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    if not len(sizes):
        return Field(names, weights, moves)
    steps = int(sizes.max())
    inside = np.arange(steps) < sizes[:, None]
    known = _padded(sizes, label).astype(int)
    pairs = inside[:, 1:]
    real = np.zeros((2, 2))
    np.add.at(real, (known[:, :-1][pairs], known[:, 1:][pairs]), 1)
    speed = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        score = np.zeros((len(sizes), steps, 2))
        score[..., 1] = _padded(sizes, np.bincount(block, weights[feature], len(label)))
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, steps):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(steps - 2, -1, -1):
            more = np.logaddexp.reduce(moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(inside[:, t + 1, None], more, 0)
        both = ahead + back
        total = np.logaddexp.reduce(both[:, 0], axis=1)
        chance = np.exp(both[..., 1] - total[:, None])[inside]
        pair = (ahead[:, :-1, :, None] + moves + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None])
        up = np.bincount(feature, (label - chance)[block], len(names)) / len(label) - decay * weights
        turn = (real - np.exp(pair[pairs]).sum(axis=0)) / len(label) - decay * moves
        speed[0][:] += up ** 2
        speed[1][:] += turn ** 2
        weights += rate * up / np.sqrt(speed[0])
        moves += rate * turn / np.sqrt(speed[1])
    return Field(names, weights, moves)


def decode(field: Field, pages: list[list[list[str]]]) -> list[np.ndarray]:
    """The most likely labels of each page's blocks, true for main text."""
    sizes = np.array([len(page) for page in pages], int)
    get, weights = field.names.get, np.r_[field.weights, 0.0]
    score = _padded(sizes, np.array([weights[[get(f, -1) for f in block]].sum() for page in pages for block in page]))
    steps, rows = score.shape[1], np.arange(len(sizes))
    came = np.zeros((len(sizes), steps, 2), int)
    total = np.stack([np.zeros(len(sizes)), score[:, 0]], axis=1)
    for t in range(1, steps):
        way = total[:, :, None] + field.moves
        came[:, t] = way.argmax(axis=1)
        after = way.max(axis=1)
        after[:, 1] += score[:, t]
        # Beyond a page's end its best state stays as it was.
        ended = t >= sizes
        came[ended, t] = [0, 1]
        total = np.where(ended[:, None], total, after)
    labels = np.zeros((len(sizes), steps), bool)
    state = total.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        labels[:, t] = state
        state = came[rows, t, state]
    return [row[:n] for row, n in zip(labels, sizes)]


def learn_field(pages: DataFrame, html_column: str = "html", sample_pages: int = 1000,
                sample_bytes: int = 100_000_000) -> Field:
    """A field trained on about ``sample_pages`` of the pages that mark their
    article, fewer if they hold more than ``sample_bytes``, picked by a hash of the page.

    On every second one the marks are shown as plain ``div`` elements, so the field
    also learns to tell an article by its other signs.
    """
    html = F.col(f"`{html_column}`")
    marked = pages.select(html.alias("html")).where(html.rlike(r"(?i)<(article|main)\b|role\s*=\s*.?main"))
    count, size = marked.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    share = min(sample_pages / max(count, 1), sample_bytes / max(size or 0, 1))
    held = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * sample_pages)
    examples = []
    for i, row in enumerate(sorted(r[0] for r in held.collect())):
        blocks = page_blocks(row)
        inside = [bool(ARTICLE & set(b.path)) and not ASIDE & set(b.path) for b in blocks]
        if i % 2:
            blocks = [b._replace(path=tuple("div" if name in ARTICLE else name for name in b.path)) for b in blocks]
        examples.append((features(blocks), inside))
    return train(examples)


def main_text(pages: DataFrame, field: Field, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each, in place of the page.

    Blocks follow each other in page order, one to a line.  A NULL or empty
    page, or one without main text, gives an empty text.  Pages are read one by
    one, so repeated rows and ids don't matter.  A column of ``pages`` that is
    called ``text`` already is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, "text")]
    packed = pages.select(F.struct(*kept).alias("row"), F.col(f"`{html_column}`").alias("html"))

    def task(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [page_blocks(html or "") for html in part.column("html").to_pylist()]
                labels = decode(shared.value, [features(blocks) for blocks in found])
                texts = ["\n".join(b.text for b, main in zip(blocks, own) if main) for blocks, own in zip(found, labels)]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return packed.mapInArrow(task, packed.selectExpr("row", "'' AS text").schema).select("row.*", "text")
