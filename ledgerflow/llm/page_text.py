"""Main text of web pages, by labelling every block with a recurrent network.

A page is cut into its leaf blocks: text between block-level tags. A block is described by
the tags, classes and ids on the path to it, its hashed words, its length, and how much of it
is links. A bidirectional LSTM reads the blocks of the whole page in order and tells for each
whether it belongs to the article, so a block is judged by what stands around it too.

The network is trained here, on pages that name their parts: a block inside ``article`` or
``main`` is text unless a menu, form, advert or comment section encloses it. On pages that name
no part, whole sentences outside such sections stand in for it. To learn other
layouts as well, the same blocks are set into pages with other common element names, with
side bars, notices and reader comments, and some path names are hidden.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerflow.llm.staging import fit_on_sample, table
from ledgerflow.llm.text_arrays import slices

SAMPLE_PAGES, FEWEST_EXAMPLES = 400, 800
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 512, 64, 16
#: The rest of a tag up to its end. A quote opens a value only after "=", elsewhere it is a stray character.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|iframe|object|title)(?=[\s/>]){_REST}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    rf"|<[!?/a-z]{_REST}>?|[^<]++|<",
    re.S | re.I,
)
_NAME = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Elements that don't break the text they stand in.
INLINE = set(
    "a abbr area b bdi bdo big cite code data del dfn em embed font i img input ins kbd label link mark meta meter "
    "output param picture progress q s samp small source span strike strong sub sup time track tt u var wbr".split()
)
EMPTY = set("base col hr".split())
#: Opening one of these ends an open one of the same kind in the same list, table or section.
REPEATED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = set("ul ol dl table div section article main aside nav header footer form body blockquote".split())

Block = tuple[tuple[str, ...], str, float]


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order: the names on the path, the text, and the part of it in links."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    pieces, linked, in_link = [], 0, 0
    around = None  # path and text around an open button, which is a block of its own; the text goes on after it

    def add(names: tuple[str, ...], pieces: list[str], linked: int) -> None:
        text = " ".join("".join(pieces).split())
        if text:
            out.append((names, text, min(1.0, linked / len(text))))

    def close() -> None:
        nonlocal pieces, linked, around
        if around:
            add(*around)
        add(path, pieces, linked)
        pieces, linked, around = [], 0, None

    for token in _TOKEN.finditer(html or ""):
        raw = token[0]
        name = _NAME.match(raw) if raw[0] == "<" else None
        if name is None:
            if raw[0] != "<" or raw == "<":
                text = unescape(raw)
                pieces.append(text)
                linked += len(text) * (in_link > 0)
            continue
        if token[1]:
            continue
        ends, tag = name[1], name[2].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = max(0, in_link + (-1 if ends else 1))
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag == "button" and ends and around:
            add(path, pieces, linked)
            (path, pieces, linked), around = around, None
            stack.pop()
            continue
        before = (path, pieces, linked)
        if tag == "button" and not ends and not around:
            pieces, linked = [], 0
        else:
            close()
            before = None
        if tag in EMPTY:
            continue
        in_link = 0
        if ends:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        else:
            if tag == "body":
                stack.clear()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in REPEATED.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i][0] in KEEPS_OPEN:
                    break
            marks = re.findall(r"[a-z]+", " ".join("".join(m) for m in _MARKS.findall(raw)).lower()) if " " in raw else []
            stack.append((tag, (tag, *marks)))
        path = tuple(n for _, names in stack for n in names)
        around = before
    close()
    return out


# -- features ---------------------------------------------------------------------------


def describe(pages: list[list[Block]]) -> np.ndarray:
    """One row of features per block of all pages."""
    flat = [b for page in pages for b in page]
    x = np.zeros((len(flat), PATH_BUCKETS + WORD_BUCKETS + 6), dtype=np.float32)
    rows, columns = [], []
    known: dict[tuple[str, ...], list[int]] = {}
    for i, (path, _, _) in enumerate(flat):
        if path not in known:
            known[path] = [crc32(n.encode()) % PATH_BUCKETS for n in path]
        rows += [i] * len(known[path])
        columns += known[path]
    x[rows, columns] = 1
    for first, part in slices([b[1].lower() for b in flat]):
        n = np.diff(part.first_words)
        owner = np.repeat(np.arange(part.n), n)
        cell = owner * WORD_BUCKETS + (part.word_hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        bag = np.bincount(cell, minlength=part.n * WORD_BUCKETS).reshape(part.n, WORD_BUCKETS)
        x[first : first + part.n, PATH_BUCKETS:-6] = bag / np.maximum(n, 1)[:, None]
        x[first : first + part.n, -6] = np.log1p(n) / 5
    if flat:
        x[:, -5] = [b[2] for b in flat]
        x[:, -4] = [b[1][-1] in ".!?…:;\"”»" for b in flat]
        place = np.concatenate([np.linspace(0, 1, len(p)) for p in pages if p])
        x[:, -3], x[:, -2] = place, place == 0
        x[:, -1] = 1
    return x


# -- network ------------------------------------------------------------------------------


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(x: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], side: str) -> tuple[np.ndarray, list]:
    """States of one direction for inputs ``x`` (pages, steps, 4 * HIDDEN); masked steps keep the state."""
    steps = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
    h = c = np.zeros((len(x), HIDDEN), dtype=np.float32)
    out, kept = np.zeros((len(x), x.shape[1], HIDDEN), dtype=np.float32), []
    for t in steps:
        z = x[:, t] + h @ w["u" + side]
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        m = mask[:, t, None]
        c_new = np.where(m, f * c + i * new, c)
        squashed = np.tanh(c_new)
        h_new = np.where(m, o * squashed, h)
        kept.append((t, i, f, o, new, c, squashed, h, m))
        h, c = h_new, c_new
        out[:, t] = h
    return out, kept


def back_lstm(d_out: np.ndarray, kept: list, w: dict, side: str, grads: dict) -> np.ndarray:
    """Gradient at the inputs; adds the one of the recurrent weights to ``grads``."""
    d_x = np.zeros((*d_out.shape[:2], 4 * HIDDEN), dtype=np.float32)
    dh = dc = np.zeros((len(d_out), HIDDEN), dtype=np.float32)
    for t, i, f, o, new, c, squashed, h, m in reversed(kept):
        dh = dh + d_out[:, t]
        inner = np.where(m, dc + dh * o * (1 - squashed**2), 0)
        dz = np.concatenate(
            [inner * new * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * squashed * o * (1 - o), 0), inner * i * (1 - new**2)],
            axis=1,
        )
        d_x[:, t] = dz
        grads["u" + side] += h.T @ dz
        dh, dc = np.where(m, dz @ w["u" + side].T, dh), np.where(m, inner * f, dc)
    return d_x


@dataclass
class BlockLabeller:
    w: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores of the blocks ``x`` of pages with the given numbers of blocks."""
        page = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        mask = np.arange(sizes.max())[None, :] < sizes[:, None]
        states, kept = [], []
        for side in "fb":
            inputs = np.zeros((*mask.shape, 4 * HIDDEN), dtype=np.float32)
            inputs[page, step] = x @ self.w["w" + side]
            out, steps = run_lstm(inputs, mask, self.w, side)
            states.append(out[page, step])
            kept.append(steps)
        both = np.concatenate(states, axis=1)
        return both @ self.w["v"] + x @ self.w["direct"], (page, step, mask, both, kept)

    def labels(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page which blocks are text. Pages of like length run together."""
        out = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            n = max(1, min(256, 8192 // len(pages[order[-1]])))
            part, order = order[-n:], order[:-n]
            sizes = np.array([len(pages[i]) for i in part])
            score, _ = self.forward(describe([pages[i] for i in part]), sizes)
            for i, own in zip(part, np.split(score > 0, np.cumsum(sizes)[:-1])):
                out[i] = own
        return out

    def texts(self, html: list[str | None]) -> list[str]:
        pages = [blocks(h) for h in html]
        return [" ".join(b[1] for b, keep in zip(p, own) if keep) for p, own in zip(pages, self.labels(pages))]


# -- training -------------------------------------------------------------------------------

TEXT_PARTS = {"article", "main"}
OTHER_PARTS = set(
    "nav aside footer form ad ads advert advertisement sponsored promo banner cookie cookies consent notice newsletter "
    "subscribe comment comments respond reply sidebar widget menu breadcrumb breadcrumbs related share social button".split()
)
#: Paths to the parts of common page layouts, below ``body``.
TEXT_PATHS = [
    "article", "main", "main article", "div content article", "div content", "div post body", "div entry content",
    "section article body", "", "div id main text", "div story", "div page div post", "div article", "td content",
]
OTHER_PATHS = {
    "top": ["header", "div header", "header div logo", "div top bar", "header nav ul li", "div masthead"],
    "menu": ["nav ul li", "ul menu li", "div nav", "div menu ul li", "nav breadcrumb", "div navigation ul li"],
    "notice": ["div cookie notice", "div banner consent", "div notice", "div alert", "section cookie banner p", "div popup p"],
    "advert": ["div ad", "div ads", "aside advert", "div sponsored", "div promo p", "ins advertisement", "section ad p"],
    "side": ["aside", "aside sidebar p", "div sidebar", "div widget ul li", "aside related ul li", "section related h", "div share"],
    "form": ["form", "form div", "form newsletter p", "form search button", "div subscribe form p", "form select option"],
    "comments": ["section comments p", "div comments div comment p", "ol comment list li p", "div id comments p", "ul comments li", "div comment", "section comments h"],
    "foot": ["footer", "footer p", "div footer", "footer ul li", "div copyright", "footer div"],
}


def named_label(path: tuple[str, ...]) -> bool:
    return bool(TEXT_PARTS & set(path)) and not OTHER_PARTS & set(path)


def weak_labels(page: list[Block]) -> list[bool]:
    """Which blocks are text: those in named parts or, if the page names none, whole sentences outside other parts."""
    named = [named_label(path) for path, _, _ in page]
    if any(named):
        return named
    return [
        not OTHER_PARTS & set(path) and linked < 0.5 and text[-1] in ".!?…" and text.count(" ") >= 7
        for path, text, linked in page
    ]


def other_layouts(
    examples: list[tuple[list[Block], list[bool]]], rng: np.random.Generator, copies: int
) -> Iterator[tuple[list[Block], list[bool]]]:
    """The blocks of labelled pages set into other layouts, with their labels."""
    texts = [b for page, labels in examples for b, label in zip(page, labels) if label]
    rest = [b for page, labels in examples for b, label in zip(page, labels) if not label] or texts

    def part(kind: str, most: int) -> list[Block]:
        path = tuple(rng.choice(OTHER_PATHS[kind]).split())
        prose = kind in ("comments", "notice", "advert", "side") and rng.random() < 0.6
        source = texts if prose else rest
        picked = [source[rng.integers(len(source))] for _ in range(rng.integers(1, most + 1))]
        return [(("html", "body", *path), b[1], b[2]) for b in picked]

    for page, labels in [e for e in examples for _ in range(copies)]:
        own = [b for b, label in zip(page, labels) if label]
        made: list[tuple[Block, bool]] = []
        before = [k for k in ("notice", "top", "menu", "advert", "side") if rng.random() < 0.5]
        after = [k for k in ("advert", "side", "comments", "form", "notice", "foot") if rng.random() < 0.5]
        for kind in before:
            made += [(b, False) for b in part(kind, 6)]
        path = tuple(rng.choice(TEXT_PATHS).split())
        for b in own:
            last = b[0][-1:] if b[0] and b[0][-1] in ("p", "h1", "h2", "h3", "li", "blockquote") else ("p",)
            made.append(((("html", "body", *path, *last), b[1], b[2]), True))
            if rng.random() < 0.05:
                kind = rng.choice(["advert", "side", "form"])
                made += [((("html", "body", *path, *x[0][2:]), *x[1:]), False) for x in part(kind, 1)]
        for kind in after:
            made += [(b, False) for b in part(kind, 6)]
        hidden = rng.random() < 0.3
        shown = [
            ((tuple(n for n in b[0] if not hidden or rng.random() > 0.2), *b[1:]), label) for b, label in made
        ]
        yield [b for b, _ in shown], [label for _, label in shown]


def fit_labeller(html: list[str], epochs: int = 6, rate: float = 0.01) -> BlockLabeller:
    """Train on the named parts of the pages and on other layouts of the same blocks."""
    rng = np.random.default_rng(3)
    parsed = [p for p in map(blocks, html) if p]
    examples = [(p, labels) for p in parsed if any(labels := weak_labels(p))]
    if examples:  # few pages are set into more layouts each
        examples += list(other_layouts(examples, rng, copies=max(3, FEWEST_EXAMPLES // len(examples))))
    width = PATH_BUCKETS + WORD_BUCKETS + 6
    w = {f"w{s}": rng.normal(0, 0.1, (width, 4 * HIDDEN)) for s in "fb"}
    w |= {f"u{s}": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)) for s in "fb"}
    w |= {"v": rng.normal(0, 0.2, 2 * HIDDEN), "direct": np.zeros(width)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    model, step = BlockLabeller(w), 0
    examples = [(describe([p]), np.array(y, dtype=np.float32)) for p, y in examples]
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), 32):
            part = sorted((examples[i] for i in order[at : at + 32]), key=lambda e: len(e[1]))
            x, y = np.concatenate([e[0] for e in part]), np.concatenate([e[1] for e in part])
            score, (page, place, mask, both, kept) = model.forward(x, np.array([len(e[1]) for e in part]))
            wrong = ((_sigmoid(score) - y) / len(y)).astype(np.float32)
            grads = {k: np.zeros_like(v) for k, v in w.items()}
            grads["v"], grads["direct"] = both.T @ wrong, x.T @ wrong
            for n, side in enumerate("fb"):
                d_out = np.zeros((*mask.shape, HIDDEN), dtype=np.float32)
                d_out[page, place] = wrong[:, None] * w["v"][n * HIDDEN : (n + 1) * HIDDEN]
                grads["w" + side] = x.T @ back_lstm(d_out, kept[n], w, side, grads)[page, place]
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                w[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def train(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """A labeller fitted on ``sample`` pages, chosen by hash of their address."""
    chosen = pages.where("html is not null").select("url", "page_id").orderBy(F.xxhash64("url", "page_id"), "url", "page_id").limit(sample)
    # At most ``sample`` rows are broadcast.
    same = pages["url"].eqNullSafe(F.col("_url")) & pages["page_id"].eqNullSafe(F.col("_id"))
    picked = F.broadcast(chosen.distinct().toDF("_url", "_id"))
    rows = pages.join(picked, same).groupBy("_url", "_id").agg(F.min("html").alias("html"))
    return fit_on_sample(rows.select("html"), lambda x: fit_labeller([h for h in x["html"] if h]))


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, blocks joined by one space; empty if there is none.

    Null and empty pages, and pages of markup alone, give an empty text. All rows and columns stay.
    """

    @pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series(model.texts(html.tolist()), dtype=object)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, data_dir, "pages")
    return extract_text(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
