"""The main text of web pages, without what a host repeats around it.

A host prints the same menus, notices and footers on its pages. A suffix array of
all words of its pages brings equal passages side by side. Those that stand
outside the marked article of distinct pages are boilerplate, and blocks covered
by them go, unless a marked article of the host holds the passage too: then it is
a text that was copied. In a table, each task sorts the suffixes of its own pages,
and equal beginnings of all tasks are then merged, however large the host is.
Markup settles the rest: it protects the article, and names the menus and notices
of pages that have no sibling to compare with.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.joins import small_side

#: Words of the shortest passage that counts as repeated.
REPEAT_WORDS = 6
#: Share of a block's words in repeated passages from which it is boilerplate.
COVERED_SHARE = 0.5
#: Words whose suffixes a task sorts at once.
SORTED_WORDS = 500_000

ARTICLE, OPEN, LABELLED = "article", "open", "labelled"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_HINT = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody tfoot "
    "thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TEMPLATE_TAGS = frozenset(
    "nav footer aside form button dialog menu search select noscript template svg math object canvas audio video".split())
#: Words in a class, id or role that name page furniture, and those that name the article.
_TEMPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promoted promotion related replies reply respond share sharing sidebar "
    "skip social sponsor sponsored subscribe subscription toolbar widget widgets".split())
_ARTICLE_WORDS = frozenset("articlebody main".split())
_COMMENT_WORDS = frozenset("comment comments reply".split())
#: Elements whose end tag may be left out: each ends where one of these opens in the same list or table.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
_LISTS = frozenset("ul ol dl table".split())


def _zone(tag: str, attributes: str, inside: str) -> str | None:
    """The zone that an element opens, or None if it stays in that around it."""
    if inside == LABELLED or tag in ("html", "body"):
        return None
    hints = ["".join(m).lower() for m in _HINT.findall(attributes)] if attributes and "=" in attributes else []
    words = {w for hint in hints for w in re.split(r"[^a-z0-9]+", hint)}
    if tag in ("article", "main") or words & _ARTICLE_WORDS:
        # Readers' comments are often articles within the article's own; elsewhere, only a name of its own tells one.
        names = words if inside == ARTICLE else {name for hint in hints for name in hint.split()}
        return LABELLED if names & _COMMENT_WORDS else ARTICLE
    if tag in _TEMPLATE_TAGS or words & _TEMPLATE_WORDS:
        return LABELLED
    if inside == OPEN and (tag == "header" or "header" in words):
        return LABELLED
    return None


def page_blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its zone.

    A block is what stands between block-level tags. Character references are
    decoded, white space becomes one space, and blocks without text are left out.
    """
    blocks: list[tuple[str, str]] = []
    opened: list[list] = []  # tag, how often it is open, zone, lists and tables around it
    zone, text, links, in_link, at, lists = OPEN, [], 0, False, 0, 0

    def close_block() -> None:
        nonlocal links
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            # Unmarked text that is mostly links is a menu.
            blocks.append((words, LABELLED if zone == OPEN and 2 * links > len(words) else zone))
        text.clear()
        links = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at:token.start()]
            text.append(piece)
            links += len(piece) if in_link else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            close_block()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        elif tag == "a":
            in_link = not token[2]
        if token[2]:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == tag and (tag not in _ENDED_BY or opened[k][3] == lists):
                    opened[k][1] -= 1
                    if not opened[k][1]:
                        del opened[k:]
                    break
            if tag in _LISTS:
                lists = max(lists - 1, 0)
                while opened and opened[-1][3] > lists:
                    opened.pop()
            zone = opened[-1][2] if opened else OPEN
        elif tag not in _VOID:
            if tag in _ENDED_BY:
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k][3] < lists:
                        break
                    if tag in _ENDED_BY.get(opened[k][0], ()):
                        del opened[k:]
                        zone = opened[-1][2] if opened else OPEN
                        break
            if tag in _BLOCKS and opened and opened[-1][0] == "p":
                opened.pop()
                zone = opened[-1][2] if opened else OPEN
            new = _zone(tag, token[4], zone)
            if new and new != zone:
                opened.append([tag, 1, new, lists])
                zone = new
            else:
                for entry in reversed(opened):
                    if entry[0] == tag:
                        entry[1] += tag not in _ENDED_BY
                        break
            lists += tag in _LISTS
    text.append(page[at:])
    close_block()
    return blocks


def suffix_ranks(stream: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each suffix of ``stream`` by its first ``depth`` items; equal beginnings have equal ranks.

    Ranks of a length follow from those of half of it, so the work is a few sorts.
    """
    rank = np.unique(stream, return_inverse=True)[1].astype(np.int64) + 1
    length = 1
    while length < depth:
        step = min(length, depth - length)
        later = np.zeros_like(rank)
        later[:len(rank) - step] = rank[step:]
        rank = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)[1].astype(np.int64) + 1
        length += step
    return rank


def text_hashes(texts: list[str]) -> np.ndarray:
    """64-bit hashes of texts, the same in every task."""
    return pd.util.hash_array(np.array(texts, dtype=object), categorize=False)


class WordStream:
    """The words of some pages as numbers in one ``stream``, where each page's end is a number of its own.

    ``page`` and ``at`` say of each item which page it is on and where there, and ``names`` has the numbered words.
    """

    def __init__(self, pages: pa.ListArray):
        self.lengths = pc.list_value_length(pages).to_numpy(zero_copy_only=False).astype(np.int64)
        self.page = np.repeat(np.arange(len(pages)), self.lengths + 1)
        self.at = np.arange(len(self.page)) - np.repeat(np.cumsum(self.lengths + 1) - self.lengths - 1, self.lengths + 1)
        words = pages.flatten().dictionary_encode()
        self.names = words.dictionary
        self.stream = -1 - self.page
        self.stream[self.at < self.lengths[self.page]] = words.indices.to_numpy()

    def sorted_suffixes(self, hosts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix array, and where its runs of suffixes with equal host and first ``depth`` words start."""
        host = np.unique(hosts, return_inverse=True)[1][self.page]
        rank = suffix_ranks(self.stream, depth) * len(hosts) + host
        order = np.argsort(rank)
        return order, np.flatnonzero(np.diff(rank[order], prepend=-1))

    def passages(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``depth`` words of a page follow, and a 64-bit hash of those words, for each item of the stream."""
        hashes = np.append(text_hashes(self.names.to_pylist()), np.uint64(0))
        word = np.append(hashes[np.maximum(self.stream, -1)], np.zeros(depth, dtype=np.uint64))
        passage = np.zeros(len(self.stream), dtype=np.uint64)
        for k in range(depth):
            passage = passage * np.uint64(0x9E3779B97F4A7C15) + word[k:k + len(passage)]
        return self.at + depth <= self.lengths[self.page], passage.view(np.int64)


def repeated_words(pages: list[list[str]], depth: int = REPEAT_WORDS, articles: list[list[str]] | None = None) -> list[np.ndarray]:
    """For each page, which of its words lie in passages of ``depth`` words or more that a distinct page has too.

    Pages with equal words are one page in this. Passages that ``articles`` hold don't count.
    """
    texts = [*pages, *(articles or [])]
    words = WordStream(pa.array(texts, pa.list_(pa.string())))
    same: dict[tuple[str, ...], int] = {}
    order, starts = words.sorted_suffixes(np.zeros(len(texts)), depth)
    owner = np.array([same.setdefault(tuple(text), len(same)) for text in texts])[words.page[order]]
    template = (np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts)) \
        & (np.maximum.reduceat(words.page[order], starts) < len(pages))
    hits = order[np.repeat(template, np.diff(starts, append=len(order)))]
    steps = np.zeros(len(order) + depth + 1, dtype=np.int64)
    np.add.at(steps, hits, 1)
    np.add.at(steps, hits + depth, -1)
    covered = np.cumsum(steps)[:len(order)] > 0
    return [c[:-1] for c in np.split(covered, np.cumsum(words.lengths + 1)[:-1])][:len(pages)]


def page_words(blocks: list[tuple[str, str]]) -> tuple[str, str]:
    """All words of a page, with one space between them: those around its article, and those of the article."""
    return (" ".join(text for text, zone in blocks if zone != ARTICLE),
            " ".join(text for text, zone in blocks if zone == ARTICLE))


def main_text(blocks: list[tuple[str, str]], repeated: np.ndarray) -> str:
    """The main text of a page, where ``repeated`` marks which of the words around its article its host repeats."""
    article = [text for text, zone in blocks if zone == ARTICLE]
    if article:
        return "\n".join(article)
    unique, at = [], 0
    for text, zone in blocks:
        size = text.count(" ") + 1
        if zone == OPEN and repeated[at:at + size].mean() < COVERED_SHARE:
            unique.append(text)
        at += size
    return "\n".join(unique)


def main_texts(pages: list[str | None]) -> list[tuple[str, int]]:
    """For all pages of a host, in memory: the main text, and how many words were found to be boilerplate by repetition."""
    parsed = [page_blocks(p or "") for p in pages]
    around, articles = ([text.split() for text in texts] for texts in zip(*map(page_words, parsed))) if pages else ([], [])
    covered = repeated_words(around, articles=articles) if pages else []
    return [(main_text(blocks, repeated), int(repeated.sum())) for blocks, repeated in zip(parsed, covered)]


def _word_streams(batches: Iterator[pa.RecordBatch],
                  in_article: bool) -> Iterator[tuple[np.ndarray, np.ndarray, list[str], WordStream]]:
    """Hosts, hashes, texts and words of pages, in or around their articles, in parts of about ``SORTED_WORDS`` words."""
    def stream() -> tuple[np.ndarray, np.ndarray, list[str], WordStream]:
        return np.array(hosts), np.array(hashes), texts, WordStream(pc.split_pattern(pa.array(texts, pa.string()), " "))

    hosts, hashes, texts, size = [], [], [], 0
    for batch in batches:
        for host, page_hash, page in zip(*batch.columns):
            text = page_words(page_blocks(page.as_py() or ""))[in_article]
            hosts.append(host.as_py())
            hashes.append(page_hash.as_py())
            texts.append(text)
            size += text.count(" ") + 1
            if size >= SORTED_WORDS:
                yield stream()
                hosts, hashes, texts, size = [], [], [], 0
    if hosts:
        yield stream()


def _sorted_passages(hosted: DataFrame, in_article: bool) -> DataFrame:
    """``_host``, ``_passage``, ``least`` and ``most``: passages in or around the articles, and the range of pages with each.

    Every task sorts the suffixes of its pages and gives each passage once, so a
    passage can come from several tasks.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hosts, _, texts, words in _word_streams(batches, in_article):
            order, starts = words.sorted_suffixes(hosts, REPEAT_WORDS)
            pages, first = text_hashes(texts).view(np.int64)[words.page[order]], order[starts]
            whole, passage = words.passages(REPEAT_WORDS)
            columns = (hosts[words.page[first]], passage[first],
                       np.minimum.reduceat(pages, starts), np.maximum.reduceat(pages, starts))
            yield pa.RecordBatch.from_arrays([pa.array(c[whole[first]]) for c in columns],
                                             names=["_host", "_passage", "least", "most"])

    return hosted.select("_host", "_hash", "_page").mapInArrow(sort, "_host bigint, _passage bigint, least bigint, most bigint")


def _repeated_runs(hosted: DataFrame) -> DataFrame:
    """``_host``, ``_hash``, ``_begins`` and ``_ends``: where repeated passages begin around a distinct page's article, as runs.

    Every passage from the first of a run to its last is on a page of the host with
    other words too, and in no article of the host.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hosts, hashes, _, words in _word_streams(batches, False):
            whole, passage = words.passages(REPEAT_WORDS)
            columns = hosts[words.page], hashes[words.page], words.at, passage
            yield pa.RecordBatch.from_arrays([pa.array(c[whole]) for c in columns], names=["_host", "_hash", "_at", "_passage"])

    key = ["_host", "_passage"]
    around = _sorted_passages(hosted, False).groupBy(*key).agg(F.min("least").alias("least"), F.max("most").alias("most"))
    repeated = small_side(around.where("least < most").select(*key))
    copied = _sorted_passages(hosted, True).join(repeated, key, "left_semi").select(*key).distinct()
    shared = small_side(repeated.join(copied, key, "left_anti"))
    found = hosted.select("_host", "_hash", "_page") \
        .mapInArrow(places, "_host bigint, _hash bigint, _at bigint, _passage bigint")
    starts = found.join(shared, key, "left_semi").groupBy("_host", "_hash") \
        .agg(F.sort_array(F.collect_set("_at")).alias("_starts"))
    apart = lambda step: F.filter("_starts", lambda s, i: F.coalesce(F.get("_starts", i + step) != s + step, F.lit(True)))
    return starts.select("_host", "_hash", apart(-1).alias("_begins"), apart(1).alias("_ends"))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` without column ``page`` and with ``text`` and ``repeated_words``.

    ``text`` has the page's blocks in order, one a line. Where a page marks its
    article, that is all of it but the furniture inside; otherwise it is every
    block that neither repeats on the host nor is marked as furniture.
    ``repeated_words`` counts words outside the article that the host repeats and
    that no article of the host holds.
    A null or empty page has an empty text, rows without ``url`` form one host,
    repeated rows get equal texts, and no rows give no rows. Columns of
    ``pages`` that are named like the new ones are replaced.

    Pages are read again once it is known what repeats. No task holds a host's
    pages or a page's copies together.
    """
    names = [c for c in pages.columns if c not in (page, "text", "repeated_words")]
    own = [f"_c{i}" for i in range(len(names))]
    host = F.coalesce(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select(*[F.col(f"`{c}`").alias(a) for c, a in zip(names, own)],
                          F.col(page).alias("_page"), F.xxhash64(host).alias("_host"), F.xxhash64(page).alias("_hash"))
    joined = hosted.join(_repeated_runs(hosted), ["_host", "_hash"], "left").select(*own, "_page", "_begins", "_ends")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for html_page, begins, ends in zip(*batch.columns[-3:]):
                blocks = page_blocks(html_page.as_py() or "")
                repeated = np.zeros(len(page_words(blocks)[0].split()), dtype=bool)
                for begin, end in zip(begins.as_py() or (), ends.as_py() or ()):
                    repeated[begin:end + REPEAT_WORDS] = True
                texts.append(main_text(blocks, repeated))
                counts.append(int(repeated.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=[*own, "text", "repeated_words"])

    fields = "".join(f"{a} {hosted.schema[a].dataType.simpleString()}, " for a in own)
    out = joined.mapInArrow(extract, f"{fields}text string, repeated_words bigint")
    return out.select(*[F.col(a).alias(c) for a, c in zip(own, names)], "text", "repeated_words")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_words")
