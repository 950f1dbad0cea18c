"""Main text of web pages: a linear-chain conditional random field over the page's text blocks.

A block is the text between two block-level tags, which is a leaf of the
document tree. Its features are the tags and the telling names of its
ancestors, its length, its share of link text and how it ends. The field
scores each block with the labels "main" and "rest" and each pair of
neighbouring labels; Viterbi decoding gives the best labels of a whole page.

The field is trained on labelled pages. Where nobody has labelled any, pages
label themselves: what stands in an article or main element is main text,
unless a navigation, notice, form or the like holds it. What stands around the
page's article does not count against it: many sites wrap whole pages in a form
or in an element named after its sidebar. To make the field
read other clues too, each page is also shown with its element names hidden,
and with the rest moved inside the article. If no page has labels of either
kind, the field keeps every block that no navigation, notice, form or the like
holds.

Null and empty pages have no blocks and give the empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_BITS = 12
SAMPLE_PAGES = 400
EPOCHS = 6
RATE = 0.3

# elements whose content is never text of the page
_SILENT = "script|style|title|template|noscript|svg|iframe|textarea|select|object|canvas"
# inline elements leave a block whole
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base col embed hr source track param".split())
# elements and name parts that announce something other than the article, and names that announce the article
_REST_TAGS = frozenset("nav aside footer form menu button dialog".split())
_REST_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login"
    " masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended related replies reply respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
_MAIN_TAGS = frozenset(("article", "main"))
_MAIN_NAMES = frozenset("article body content entry main post story text".split())

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """Text of a leaf, the elements around it as ``(tag, kind)``, and how many of its characters are link text."""

    text: str
    path: tuple[tuple[str, str], ...]
    linked: int


def _kind(tag: str, attributes: str) -> str:
    """What an element's tag or names announce: rest, main or nothing."""
    names = {part for m in _NAMES.finditer(attributes) for part in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    if tag in _REST_TAGS or names & _REST_NAMES:
        return "rest"
    return "main" if tag in _MAIN_TAGS or names & _MAIN_NAMES else ""


def _clear_wrappers(blocks: list[tuple[str, list[list[str]], int]]) -> None:
    """Take "rest" off the elements around the page's article, and off those around the whole page.

    The article is the article or main element with the most text. On pages
    without any it is an element with a telling name and half of the text.
    """
    sizes: dict[int, int] = {}
    tagged, named = [], []
    for text, path, _ in blocks:
        for element in path:
            sizes[id(element)] = sizes.get(id(element), 0) + len(text)
        for found, there in ((tagged, [tag in _MAIN_TAGS for tag, _ in path]), (named, [kind == "main" for _, kind in path])):
            if True in there:
                found.append(path[: there.index(True) + 1])
    whole = sum(len(text) for text, _, _ in blocks)
    articles = tagged or [path for path in named if 2 * sizes[id(path[-1])] >= whole]
    around = max(articles, key=lambda path: sizes[id(path[-1])], default=[])
    for element in [*around, *(e for e in (blocks[0][1] if blocks and not tagged else []) if sizes[id(e)] == whole)]:
        if element[1] == "rest":
            element[1] = "main" if element[0] in _MAIN_TAGS else ""


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space joined."""
    page = page or ""
    blocks: list[tuple[str, list[list[str]], int]] = []
    path: list[list[str]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def text(until: int) -> None:
        nonlocal linked
        if until > at:
            parts.append(page[at:until])
            linked += (until - at) * in_link

    def close() -> None:
        nonlocal linked, in_link
        joined = _SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if joined:
            blocks.append((joined, path[:], linked))
        parts.clear()
        linked, in_link = 0, False

    for tag in _TAG.finditer(page):
        text(tag.start())
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                in_link = not tag["close"]
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if tag["close"]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
        elif name not in _VOID and not tag["rest"].endswith("/"):
            if path and (path[-1][0] == "p" or path[-1][0] == name in ("li", "dt", "dd", "tr", "td", "th", "option")):
                path.pop()
            page_header = name == "header" and all(kind != "main" and element not in _MAIN_TAGS for element, kind in path)
            path.append([name, "rest" if page_header else _kind(name, tag["rest"])])
    text(len(page))
    close()
    _clear_wrappers(blocks)
    return [Block(joined, tuple(map(tuple, around)), linked) for joined, around, linked in blocks]


def _number(feature: str) -> int:
    return crc32(feature.encode()) & ((1 << FEATURE_BITS) - 1)


_NUMBERS: dict[str, int] = {}


def _features(block: Block, hidden: bool = False, inside: bool = False) -> list[int]:
    """Feature numbers of a block; ``hidden`` leaves out element names, ``inside`` adds an article around it."""
    kinds = {kind for _, kind in block.path}
    names = ["any", f"long{min(len(block.text), 2000).bit_length()}", f"links{4 * block.linked // max(len(block.text), 1)}"]
    names += ["sentence"] if block.text[-1] in ".!?\"'”»…" else []
    names += ["rights"] if block.text[0] in "©®" else []
    names += ["rest around"] if "rest" in kinds else []
    names += ["main around"] if "main" in kinds or inside else []
    names += ["rest in main"] if "rest" in kinds and ("main" in kinds or inside) else []
    if not hidden:
        names += {f"in {tag}" for tag, _ in block.path} | ({"in article"} if inside else set())
    for name in names:
        if name not in _NUMBERS:
            _NUMBERS[name] = _number(name)
    return [_NUMBERS[name] for name in names]


def own_labels(blocks: list[Block]) -> list[int] | None:
    """Labels a page gives its own blocks (1: main); nothing for pages without main text in an article or main element."""
    labels = [int(any(tag in _MAIN_TAGS for tag, _ in b.path) and all(kind != "rest" for _, kind in b.path)) for b in blocks]
    return labels if any(labels) else None


class Field(NamedTuple):
    """Weights for "main" over "rest": one for each feature, and one for each pair of neighbouring labels."""

    features: np.ndarray
    pairs: np.ndarray


def _train_page(field: Field, features: list[list[int]], labels: list[int], rate: float) -> None:
    """One gradient step on a page's log likelihood, with marginals from the forward-backward pass."""
    n = len(labels)
    unary = np.zeros((n, 2))
    unary[:, 1] = [field.features[f].sum() for f in features]
    ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = unary[0]
    for i in range(1, n):
        ahead[i] = unary[i] + np.logaddexp(ahead[i - 1, 0] + field.pairs[0], ahead[i - 1, 1] + field.pairs[1])
    for i in range(n - 2, -1, -1):
        onward = field.pairs + unary[i + 1] + back[i + 1]
        back[i] = np.logaddexp(onward[:, 0], onward[:, 1])
    whole = np.logaddexp(ahead[-1, 0], ahead[-1, 1])
    main = np.exp(ahead[:, 1] + back[:, 1] - whole)
    for f, label, p in zip(features, labels, main):
        field.features[f] += rate * (label - p)
    for i in range(1, n):
        expected = np.exp(ahead[i - 1][:, None] + field.pairs + unary[i] + back[i] - whole)
        field.pairs[:] -= rate * expected / n
        field.pairs[labels[i - 1], labels[i]] += rate / n


def fit_field(pages: list[tuple[str | None, list[int] | None]]) -> Field:
    """Train on pages with a label for each block (1: main text); null labels: those the page gives itself."""
    field = Field(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)))
    shown = []
    for page, labels in pages:
        blocks = page_blocks(page)
        labels = labels if labels is not None else own_labels(blocks)
        if not labels:
            continue
        shown.append(([_features(b) for b in blocks], labels))
        shown.append(([_features(b, hidden=True) for b in blocks], labels))
        shown.append(([_features(b, inside=not label) for b, label in zip(blocks, labels)], labels))
    if not shown:
        field.features[_number("any")] += 1
        field.features[_number("rest around")] -= 2
    order = np.random.default_rng(5)
    for epoch in range(EPOCHS):
        for i in order.permutation(len(shown)):
            _train_page(field, *shown[i], RATE / (1 + epoch))
    return field


def decode(field: Field, features: list[list[int]]) -> list[int]:
    """The best labels of a page's blocks (Viterbi)."""
    (stay0, to1), (to0, stay1) = field.pairs.tolist()
    best0, best1, came = 0.0, 0.0, []
    for i, f in enumerate(features):
        score = float(field.features[f].sum())
        if i == 0:
            best0, best1 = 0.0, score
            continue
        from0, from1 = best0 + stay0 >= best1 + to0, best0 + to1 >= best1 + stay1
        came.append((0 if from0 else 1, 0 if from1 else 1))
        best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1) + score
    labels = [int(best1 > best0)] if features else []
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1]


def fit_main_text(pages: DataFrame, max_pages: int = SAMPLE_PAGES) -> Field:
    """Train on at most ``max_pages`` pages of ``pages`` (``page_id, html``) that have labels, chosen by a hash of their id.

    A column ``labels`` (array, one number for each block) is used where it is there. Other pages must label themselves.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = [value.as_py() for value in batch.column("labels")]
            yield batch.filter(pa.array([bool(g if g is not None else own_labels(page_blocks(h.as_py()))) for g, h in zip(given, batch.column("html"))], pa.bool_()))

    labels = F.col("labels") if "labels" in pages.columns else F.lit(None).cast("array<int>")
    able = pages.where("html != ''").select(F.xxhash64("page_id").alias("place"), F.col("page_id").cast("string").alias("page_id"), "html", labels.cast("array<int>").alias("labels"))
    able = able.where(F.col("labels").isNotNull() | F.col("html").rlike("(?i)<(article|main)"))
    chosen = able.mapInArrow(labelled, able.schema).orderBy("place", "page_id").select("html", "labels").limit(max_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        field = fit_field([(row["html"], row["labels"]) for row in rows])
        yield pa.record_batch([pa.array([np.concatenate([field.pairs.ravel(), field.features]).tobytes()], pa.binary())], ["field"])

    row = chosen.coalesce(1).mapInArrow(run, "field binary").first()
    if row is None:  # no such pages, no task
        return fit_field([])
    stored = np.frombuffer(row["field"])
    return Field(stored[4:], stored[:4].reshape(2, 2))


def extract_main_text(pages: DataFrame, field: Field, name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page, one line for each block; a column called ``name`` is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(field)
    kept = pages.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                blocks = page_blocks(page.as_py())
                labels = decode(shared.value, [_features(b) for b in blocks])
                texts.append("\n".join(b.text for b, label in zip(blocks, labels) if label))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, T.StringType())]))
