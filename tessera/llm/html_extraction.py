"""Main text of web pages: a conditional random field over leaf blocks.

A page becomes a sequence of leaf blocks, each the text between two block-level tags.
A linear-chain model labels them as main text or not, from the tags, classes and ids of all
elements around a block and from its text, and from the labels next to it.  It is trained on
labelled pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.crf import ChainModel, Sequence

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
MARK = re.compile(r"\bdata-main\b")
SPACE = re.compile(r"\s+")
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "textarea", "select", "svg", "iframe", "object"}
RAW = {"script", "style", "textarea", "title"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}


class Block:
    """A leaf block: its text, the elements around it, and how much of it is links."""
    __slots__ = ("text", "around", "linked", "main")

    def __init__(self, text: str, around: list[tuple], linked: int):
        self.text, self.linked = text, linked
        self.around = [name for element in around for name in element[1]]
        self.main = any(element[2] for element in around)


def leaf_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order; character references decoded, white space single."""
    blocks: list[Block] = []
    open_: list[tuple] = []  # tag, names, marked as main text
    parts: list[str] = []
    linked = hidden = at = 0

    def flush():
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, open_, linked))
        parts.clear()
        linked = 0

    def close(tag: str):
        nonlocal hidden
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] == tag:
                hidden -= sum(element[0] in HIDDEN for element in open_[i:])
                del open_[i:]
                return

    while at < len(page):
        m = TAG.search(page, at)
        text = page[at:m.start() if m else len(page)]
        if text and not hidden:
            parts.append(text)
            if any(element[0] == "a" for element in open_):
                linked += len(text)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            flush()
        elif tag in ("br", "img"):
            parts.append(" ")
        if m[1]:
            close(tag)
            continue
        if tag not in INLINE and any(element[0] == "p" for element in open_):
            close("p")
        if tag in CLOSED_BY_SAME and open_ and tag in (element[0] for element in open_[-3:]):
            close(tag)
        if tag in EMPTY or m[3].endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
            text_end = page.find(">", at)
            at = text_end + 1 if text_end >= 0 else len(page)
            continue
        names = {f"<{tag}>"} | {f".{word}" for value in NAMES.findall(m[3]) for word in re.findall("[a-z]+", value.lower())}
        open_.append((tag, names, bool(MARK.search(m[3]))))
        hidden += tag in HIDDEN
    flush()
    return blocks


def _features(blocks: list[Block]) -> Sequence:
    out = []
    for block in blocks:
        words = block.text.count(" ") + 1
        out.append(["bias", *{f"in {name}" for name in block.around}, f"words {min(words, 64).bit_length()}",
                    f"links {4 * block.linked // max(1, len(block.text))}", f"sentence {block.text[-1] in '.!?'}",
                    f"rights {'©' in block.text}"])
    return out


# Parts of labelled pages: elements that hold main text, and elements that never do.
MAIN = ["<article>", "<main>", "<div class=content>", "<div id=content>", "<div class=post>", "<div class='entry-content'>",
        "<section class='article-body'>", "<div class=story>", "<div class=text>", "<article class=post>", "<div role=main>", "<section>"]
OTHER = ["<nav>", "<header>", "<footer>", "<aside>", "<form>", "<div class=menu>", "<div class=sidebar>", "<div class=ad>", "<div class=ads>",
         "<div class=advert>", "<div class=banner>", "<div class='cookie-notice'>", "<div class=cookie>", "<div class=notice>",
         "<div class=consent>", "<div class=newsletter>", "<div class=subscribe>", "<div class='share social'>", "<div class=related>",
         "<section class=comments>", "<div id=comments>", "<div class=comment>", "<div class=breadcrumbs>", "<div class=pagination>",
         "<div class=promo>", "<div class=sponsored>", "<div class=popup>", "<div class=widget>", "<div class=login>", "<div class=header>",
         "<div class=footer>", "<div class=nav>", "<ul class=navigation>", "<div class=replies>", "<div class=advertisement>", "<div role=navigation>"]
PROSE = "The river ran high that spring, and the old mill stood empty for a year before anyone came back to it."
SHORT = "It was late."


def labelled_pages() -> list[str]:
    """Made-up pages on which the parts with main text carry the attribute data-main."""
    def end(opening: str) -> str:
        return f"</{re.findall('[a-z]+', opening)[0]}>"

    pages = []
    for i, (main, shift) in enumerate(product(MAIN, range(0, len(OTHER), 6))):
        other = [OTHER[(shift + i + k) % len(OTHER)] for k in range(6)]
        inner = ["<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>", PROSE, f"<p>{PROSE}</p><p>{SHORT}</p>", f"<p>{SHORT}</p>",
                 "&copy; 2020 Example. All rights reserved.", f"<h3>Ann says</h3><p>{PROSE}</p>"]
        side = [f"{o}{inner[(i + k) % 6]}{end(o)}" for k, o in enumerate(other)]
        text = [f"<h1 data-main>A mill by the river</h1><p data-main>{PROSE}</p>", f"<p data-main>{SHORT}</p>",
                f"<h2 data-main>Later</h2><ul><li data-main>{SHORT}</li><li data-main>One more thing</li></ul>",
                f"<blockquote data-main>{PROSE}</blockquote><table><tr><td data-main>River</td><td data-main>12</td></tr></table><p data-main>{PROSE} <a href=/x>There</a> it is.</p>"]
        within = side[4] if i % 2 else ""
        pages.append(f"<body>{side[0]}{side[1]}{main}{text[0]}{text[1]}{within}{text[2 + i % 2]}{side[5] if i % 3 == 0 else ''}{end(main)}"
                     f"{side[2]}{side[3]}</body>")
    return pages


def train_model(pages: list[str] | None = None) -> ChainModel:
    """Fit the model to pages whose main text is marked with data-main."""
    blocks = [leaf_blocks(page) for page in pages or labelled_pages()]
    return ChainModel.train([_features(page) for page in blocks], [[int(b.main) for b in page] for page in blocks], 2)


def extract_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add to pages the main text of ``html``: its blocks in order, one on each line.

    Keeps the other columns but ``html``; replaces a column named text or n_chars.  The
    text is empty for a null or empty page and where no block is main text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model or train_model())

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        blocks = [leaf_blocks(page or "") for page in column]
        labels = sent.value.decode([_features(page) for page in blocks])
        return pd.Series(["\n".join(b.text for b, main in zip(page, found) if main) for page, found in zip(blocks, labels)], dtype=object)

    return pages.withColumn("text", main_text(F.col("html").cast("string"))).withColumn("n_chars", F.length("text").cast("long")).drop("html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
