"""Extract the main text of web pages with a graphical model over their element trees.

Every block element and every run of text in it is a node that is either content or not.
A node's own features (its tag, the role its names suggest, its length and share of links)
speak for one or the other, and so does the state of its parent. Sum-product messages, first
from the leaves up and then from the root down, combine all of it to exact marginals; text
whose marginal favours content is the main text. The potentials are counted on pages whose own
markup labels their parts.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|iframe|title|textarea)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"
    r"|<(template|svg|select|button)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>(?:(?!<\2\b).)*?</\2\s*>"  # without an end tag, only the tag goes
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br button select svg template".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the key ends an open element of the value.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Tags and words in class, id and role that name a page's parts.
_MAIN = frozenset("article main articlebody maincontent entrycontent postcontent".split())
_SIDE = frozenset(
    "nav navigation navbar menu header masthead footer aside sidebar banner ad ads advert advertisement sponsored promo notice cookie cookies consent popup modal"
    " newsletter subscribe form search login comment comments disqus reply replies related recommended share social breadcrumb breadcrumbs pagination pager head".split()
)
#: Words that say nothing of what a part holds: "comment-list" is about comments, "related-work" is no list of links.
_LAYOUT = frozenset(
    "area bar block bottom box button buttons col column container content entry group icons inner item items left links list main outer page panel post posts articles"
    " primary right row section site slot top unit widget widgets wrap wrapper".split()
)
#: Counts that every model starts from, so that pages without named parts, or no pages at all, still give sensible odds.
_PRIOR = Counter(
    [("role side", 0), ("role main", 1), ("part side", 0), ("part main", 1), ("links 0", 1), ("links 4", 0)]
    + [(f"length {n}", int(n > 4)) for n in range(1, 9)]
)


@dataclass
class Page:
    """Nodes of a page, parents before children."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    roles: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)  # role of the nearest named part around a node
    texts: list[str | None] = field(default_factory=list)
    links: list[int] = field(default_factory=list)  # characters of a text inside links

    def add(self, parent: int, tag: str, role: str, text: str | None = None, links: int = 0) -> int:
        self.parts.append(role if role != "none" or parent < 0 else self.parts[parent])
        for values, value in zip((self.parents, self.tags, self.roles, self.texts, self.links), (parent, tag, role, text, links)):
            values.append(value)
        return len(self.parents) - 1


def _role(tag: str, attributes: str) -> str:
    """``side`` or ``main`` if the tag or a name in class, id or role says so, else ``none``."""
    found = {tag}
    if "=" in attributes:
        for name in (n for names in _NAMES.findall(attributes) for n in "".join(names).lower().split()):
            words = [w for w in re.split(r"[-_\d]+", name) if w]
            telling = [w for w in words if w not in _LAYOUT] or words
            found |= {"".join(words), *(telling if _SIDE.issuperset(telling) or len(telling) == 1 else ())}
    return "side" if found & _SIDE and tag not in ("body", "html") else "main" if found & _MAIN else "none"


def read_page(source: str) -> Page:
    """The tree of block elements of an HTML page, with its runs of text as leaves."""
    page = Page()
    open_ = [(page.add(-1, "html", "none"), "html")]
    run: list[str] = []
    links = in_link = 0

    def close_run() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            page.add(open_[-1][0], "#text", "none", text, links)
        run.clear()
        links = 0

    for _, _, end, name, attributes, text in _TOKEN.findall(source):
        if text:
            run.append(text)
            links += len(text) * in_link
            continue
        tag = name.lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if end else 1
            elif tag == "br":
                run.append(" ")
            continue
        close_run()
        if end:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][1] == tag), 0)
            if depth:
                del open_[depth:]
                in_link = 0
            continue
        closes = _ENDS.get(tag, ())
        while len(open_) > 1 and (open_[-1][1] in closes or open_[-1][1] == "p"):
            open_.pop()
        if tag not in _VOID and tag != "html":
            open_.append((page.add(open_[-1][0], tag, _role(tag, attributes)), tag))
    close_run()
    return page


def _features(page: Page, node: int) -> tuple[str, ...]:
    text = page.texts[node]
    if text is None:
        return "tag " + page.tags[node], "role " + page.roles[node]
    return f"length {min(8, len(text).bit_length())}", f"links {4 * min(page.links[node], len(text)) // len(text)}", "in " + page.tags[page.parents[node]], "part " + page.parts[node]


def label_page(page: Page) -> list[int] | None:
    """1 for nodes in a part that the markup names as main and not in one that it names as aside; None without a main part."""
    if "main" not in page.roles:
        return None
    labels: list[int] = []
    for parent, role in zip(page.parents, page.roles):
        labels.append(0 if role == "side" else 1 if role == "main" else labels[parent] if parent >= 0 else 0)
    return labels


def count_page(page: Page, counts: Counter) -> None:
    """Add a labelled page's features and parent-child pairs to ``counts``."""
    if labels := label_page(page):
        for node, label in enumerate(labels):
            for feature in _features(page, node):
                counts[feature, label] += 1
            if node:
                counts[f"under {labels[page.parents[node]]}", label] += 1


class Model:
    """Potentials from counts of (feature, label)."""

    def __init__(self, counts: dict[tuple[str, int], int]):
        counts = _PRIOR + Counter(counts)
        totals = Counter()
        for (feature, label), n in counts.items():
            totals[feature.split()[0], label] += n
        self.odds = {}
        for feature in {f for f, _ in counts}:
            kind = feature.split()[0]
            share = [(counts.get((feature, x), 0) + 0.01) / (totals[kind, x] + 0.02) for x in (0, 1)]
            most = 12.0 if kind in ("role", "part") else 2.0  # names say more than looks
            self.odds[feature] = max(-most, min(most, math.log(share[1] / share[0])))
        # How likely a child is content, by its parent's state.
        child = [(counts.get((f"under {x}", 1), 0) + 1) / (sum(counts.get((f"under {x}", y), 0) for y in (0, 1)) + 2) for x in (0, 1)]
        self.child = [max(0.02, min(0.98, c)) for c in child]  # no parent decides alone

    def marginals(self, page: Page) -> list[float]:
        """Chance of each node to be content, given the whole page."""
        size, parents = len(page.parents), page.parents
        own = [math.exp(sum(self.odds.get(f, 0.0) for f in _features(page, i))) for i in range(size)]  # content against not
        (c0, c1), up = self.child, own[:]
        sent = [1.0] * size
        for i in range(size - 1, 0, -1):  # from the leaves: what a subtree says of its parent
            u = up[i] = min(max(up[i], 1e-30), 1e30)
            sent[i] = (c1 * u + 1 - c1) / (c0 * u + 1 - c0)
            up[parents[i]] *= sent[i]
        out = [0.0] * size
        out[0] = up[0] * c0 / (up[0] * c0 + 1 - c0)
        for i in range(1, size):  # from the root: the parent without what this subtree told it
            odds = out[parents[i]] / max(1 - out[parents[i]], 1e-300) / sent[i]
            p = odds / (1 + odds) if odds < 1e300 else 1.0
            prior = p * c1 + (1 - p) * c0
            out[i] = up[i] * prior / (up[i] * prior + 1 - prior)
        return out

    def text(self, source: str) -> str:
        """Main text: blocks in page order, one per line."""
        page = read_page(source)
        return "\n".join(t for t, p in zip(page.texts, self.marginals(page)) if t is not None and p > 0.5)


def train(pages: DataFrame, html_col: str = "html", most_pages: int = 2000) -> Model:
    """A model counted on at most ``most_pages`` different pages that may name a main part, chosen by a hash of their text."""
    able = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(main|article)|=[^>]*(main|article|content)")).withColumn("hash", F.xxhash64("html"))
    last = able.select("hash").distinct().orderBy("hash").limit(most_pages).agg(F.max("hash")).first()[0]
    sample = able.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for source in batch.column(0).to_pylist():
                count_page(read_page(source), counts)
        if counts:
            yield pa.RecordBatch.from_pylist([{"feature": f, "label": x, "n": n} for (f, x), n in counts.items()])

    found = sample.mapInArrow(count, "feature string, label bigint, n bigint").groupBy("feature", "label").agg(F.sum("n").alias("n"))
    return Model({(r["feature"], r["label"]): r["n"] for r in found.collect()})  # features are few: tags, roles, size classes


def extract_main_text(pages: DataFrame, model: Model, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the page source replaced by its main text, in ``text_col``.

    Null and empty pages have an empty text. An input column named like the result is replaced.
    """
    rest = [c for c in pages.columns if c.lower() not in (html_col.lower(), text_col.lower())]
    rows = pages.select(*rest, F.col(html_col).alias("source"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.text(x.as_py() or "") for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*rest, text_col])

    kinds = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in rest), f"`{text_col}` string"])
    return rows.mapInArrow(extract, kinds)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its address, its main text, and how many characters that has."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
