"""Extract the main text of web pages with wrappers inferred for each host.

A page becomes a stream of tokens: its block elements and text slots. A slot
carries its path, so that texts of different elements never align. Repeated
neighbouring groups of tokens fold into one repeated group. The streams of a
host are then aligned one after another; what one of them lacks turns into an
optional group. The result is a regular expression without unions that covers
every page of the host: its wrapper. Slots of the wrapper inside the article
hold main text, unless an element in between is a menu, notice, advert, form,
comment section or the like. The pages are read by the slots so chosen.

Only different streams are gathered for a host, a bounded number at a time, so a
host may have any number of pages and of page structures.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.session import materialize

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that set text within a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# An element of the left kind ends an open one of the right kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# Elements and words in class names, ids and roles that mark what surrounds an article.
ASIDE = frozenset("nav header footer aside form button dialog menu head".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored subscribe".split())
# What may stand beside such a word in a name ("ad-box", "site-footer" but not "has-sidebar", "share-price").
LAYOUT = frozenset("area bar block box buttons container content form inner item items left link links list main outer page post right section site slot text title top unit widget wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
SLOT = "#"
GATHERED = 64  # streams or wrappers that one task aligns


def aside_names(tag: str, attributes: str) -> list[str]:
    """The words in an element's names that mark it as no part of the main text.

    The page as a whole and articles are never marked.
    """
    found = set()
    if tag in ARTICLE or tag in ("html", "body"):
        return []
    for value in NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            words = re.findall("[a-z]+", name)
            asides = ASIDE_NAMES.intersection(words)
            if asides and LAYOUT.union(asides).issuperset(words):
                found |= asides
    return sorted(found)


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """The page's block tags and texts: (tag or slot, path or text)."""
    path: list[str] = []
    text: list[str] = []
    at = 0
    for found in [*TOKEN.finditer(page), None]:
        text.append(page[at : found.start() if found else len(page)])
        if found is None or (found[3] and found[3].lower() not in INLINE):
            if words := " ".join(html.unescape("".join(text)).split()):
                yield SLOT, words
            text = []
        elif found[3] and found[3].lower() == "br":
            text.append(" ")
        if found is None:
            return
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in INLINE or name in EMPTY:
            continue
        if found[2]:
            own = [x.partition(".")[0] for x in path]
            if name in own:
                del path[len(own) - 1 - own[::-1].index(name) :]
                yield "/" + name, "/".join(path)
        else:
            while path and path[-1].partition(".")[0] in ENDS.get(name, {"p"}):
                yield "/" + path.pop().partition(".")[0], "/".join(path)
            path.append(".".join([name, *aside_names(name, found[4])]))
            yield path[-1], "/".join(path)


def is_closed(group: list) -> bool:
    """Whether a group closes what it opens."""
    tags = [t for t in group if isinstance(t, str) and t[0] != SLOT]
    return not tags or (tags[0][0] != "/" and 2 * sum(t[0] == "/" for t in tags) == len(tags))


def repeating(tokens: list, size: int) -> bool:
    """Whether some group of ``size`` tokens is followed by an equal one."""
    run = 0
    for a, b in zip(tokens, tokens[size:], strict=False):
        run = run + 1 if a == b else 0
        if run == size:
            return True
    return False


def fold(tokens: list) -> list:
    """Turn neighbouring equal groups into one repeated group, short ones first."""
    size = 0
    while 2 * (size := size + 1) <= len(tokens):
        if not repeating(tokens, size):
            continue
        done, i = [], 0
        while i < len(tokens):
            group = tokens[i : i + size]
            j = i + size
            while len(group) == size and tokens[j : j + size] == group:
                j += size
            if j > i + size and (size > 1 or group[0][0] != SLOT) and is_closed(group):
                done.append(("+", *(group[0][1:] if size == 1 and group[0][0] == "+" else group)))
                i = j
            else:
                done.append(tokens[i])
                i += 1
        tokens = done
    return tokens


def repeat_alike(tokens: list, groups: Iterable[tuple]) -> list:
    """Write single occurrences of groups that repeat elsewhere as repeated."""
    for group in groups:
        body, i = list(group[1:]), 0
        while i < len(tokens):
            if tokens[i : i + len(body)] == body:
                tokens = [*tokens[:i], group, *tokens[i + len(body) :]]
            i += 1
    return tokens


def align(wrapper: list, tokens: list) -> list:
    """Widen a wrapper so that it also covers ``tokens``."""
    repeated = lambda x: {t for t in x if t[0] == "+"}
    wrapper, tokens = repeat_alike(wrapper, repeated(tokens)), repeat_alike(tokens, repeated(wrapper))
    bare = [t[1] if t[0] == "?" and len(t) == 2 else t for t in wrapper]
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, bare, tokens, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += wrapper[a:b]
        else:
            merged += [t if t[0] == "?" else ("?", t) for t in wrapper[a:b]]
            merged += [t if t[0] == "?" else ("?", t) for t in tokens[c:d]]
    return merged


def slots(wrapper: Iterable) -> set[tuple]:
    """The element paths of a wrapper's text slots."""
    found: set[tuple] = set()
    for token in wrapper:
        if isinstance(token, tuple):
            found |= slots(token[1:])
        elif token[0] == SLOT:
            found.add(tuple(token[1:].split("/")))
    return found


def is_main(path: Iterable[str]) -> bool:
    """Whether nothing on the way from the article (or else the page) to a slot is an aside."""
    path = list(path)
    start = next((i for i, x in enumerate(path) if x.partition(".")[0] in ARTICLE), 0)
    return not any(x.partition(".")[0] in ASIDE or "." in x for x in path[start:])


def main_slots(wrapper: list) -> list[str]:
    """Paths of the slots that can hold main text."""
    return sorted("/".join(p) for p in slots(wrapper) if is_main(p))


def _stream(page: str) -> list[str]:
    """The page's block tags and slots, each slot with its path."""
    tokens, path = [], ""
    for kind, value in blocks(page):
        if kind != SLOT:
            path = value
        tokens.append(SLOT + path if kind == SLOT else kind)
    return tokens


def infer(pages: DataFrame, page: str = "html") -> DataFrame:
    """The wrapper of every ``host``: ``wrapper`` (its expression) and ``main``."""
    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [repr(fold(_stream(x or ""))) for x in batch["page"]]
            yield pd.DataFrame({"host": batch["host"], "wrapper": found}).drop_duplicates()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        import ast

        wrapper = None
        for stream in sorted(group["wrapper"], key=lambda x: (len(x), x)):
            tokens = ast.literal_eval(stream)
            wrapper = tokens if wrapper is None else align(wrapper, tokens)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [repr(wrapper)], "main": [main_slots(wrapper)]})

    kinds = "host string, wrapper string, main array<string>"
    found = pages.select("host", F.col(page).alias("page")).mapInPandas(streams, "host string, wrapper string").distinct()
    while True:
        found = materialize(found, "page-structures")
        counts = found.groupBy("host").agg(F.count("*").alias("n"))
        if (counts.agg(F.max("n")).first()[0] or 0) <= GATHERED:
            return found.groupBy("host").applyInPandas(merge, kinds)
        # About half as many to a part as a task may get, since hashes deal them out unevenly.
        part = F.pmod(F.xxhash64("wrapper"), F.ceil(2 * F.col("n") / GATHERED))
        found = found.join(counts, "host").groupBy("host", part.alias("part")).applyInPandas(merge, kinds).select("host", "wrapper")


def main_text(page: str, main: set[str]) -> str:
    """The texts in the given slots, a line for each block; only those inside
    articles if the page has any there."""
    lines, path = [], ""
    for kind, value in blocks(page):
        if kind != SLOT:
            path = value
        elif path in main:
            lines.append((any(x.partition(".")[0] in ARTICLE for x in path.split("/")), value))
    inside = any(x for x, _ in lines)
    return "\n".join(value for x, value in lines if x or not inside)


def extract(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text``: the main text of every page.

    Missing and empty pages have an empty text. Pages without a host in their
    address form a group of their own; repeated rows are extracted each. An
    earlier column called ``text`` is replaced.
    """
    pages = pages.drop(text)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    wrappers = materialize(infer(pages.select(host.alias("host"), page), page), "wrappers").select(F.col("host").alias("__host"), F.col("main").alias("__main"))
    columns, schema = pages.columns, T.StructType([*pages.schema, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main = batch.column("__main").to_pylist()
            found = [main_text(x or "", set(m)) for x, m in zip(batch.column(page).to_pylist(), main, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, pa.string())], names=[*columns, text])

    return pages.withColumn("__host", host).join(wrappers, "__host").mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
