"""Main text of web pages: the article's blocks, without what surrounds it.

Markup tells the first part: elements for navigation, forms, notices, adverts and comments are
left out, and a page with an article or main element gives only what stands inside. What is
left of every page is then compared with the other pages of its host: a suffix array over their
words finds long runs that most of the host's pages hold, which are boilerplate and are cut.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored, with_id
from cakeledger.llm.substrings import join_one_side, kept_words, starts_of
from cakeledger.llm.urls import host_of
from cakeledger.llm.words import Words, run_hashes, split_words

#: Pages of one host that are compared at once, about; a larger host is compared in pieces first.
PIECE_PAGES = 1000
#: Elements left out with all they hold.
LEFT_OUT = frozenset("""aside button canvas dialog footer head header iframe menu nav noscript object
    script select style svg template textarea title""".split())
#: Elements whose content is plain text up to their end tag.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("iframe", "script", "style", "textarea", "title")}
#: Elements that a slash at the end of their tag closes; on others it means nothing.
DRAWN = frozenset(("math", "svg"))
#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block, shown or not; all others start and end one.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp script small span strike strong style sub sup template time tt u var wbr""".split())
#: Class names, ids and roles of what surrounds an article.
_SURROUNDING = (
    r"(?:ads?|advert(?:s|isement|isements|ising)?|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|"
    r"search|share|sharing|sidebar|site-header|page-header|social|sponsored|subscribe|toolbar|widget)")
WHOLE_NAME = re.compile(rf"(?:^|\s){_SURROUNDING}(?:$|\s)", re.I)
NAME_PART = re.compile(rf"(?:^|[\s_-]){_SURROUNDING}(?:$|[\s_-])", re.I)
#: Of these, the names that tell of an addition even on an article's own paragraphs and headings.
ADDED_NAME = re.compile(r"(?:^|\s)(?:ads?|advert(?:s|isement|isements|ising)?|comments?|promo|share|sharing|sponsored)(?:$|\s)", re.I)
TEXTUAL = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: Elements whose ids are often made from a heading's words.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())

# An attribute as browsers read it: quotes only count right behind the equals sign, and one that is
# never closed is part of the text around it. Nothing is tried twice, so a page takes linear time.
_ATTRIBUTE = r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
#: A comment, a tag, another declaration, or a tag that the page ends in.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:" + _ATTRIBUTE.replace("([^", "(?:[^").replace('("', '(?:"')
    + r")*+)([\s/]*+)>|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|</?[a-zA-Z].*\Z", re.S)


def attributes_of(tag: str) -> dict[str, str]:
    """Names and values of a tag's attributes; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTES.findall(tag):
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return found


@dataclass
class _Surrounding:
    """An element that looks like what surrounds an article, by a whole name or only part of one."""

    whole: bool
    holds_article: bool = False


def _surrounding(name: str, attributes: dict[str, str], within: bool) -> _Surrounding | None:
    """What the names of an element tell; ``within`` an article, only whole ones count."""
    if name == "form":
        return _Surrounding(True)
    if name in ("html", "body", "article", "main"):
        return None
    kinds = ("class", "role") if within and name in TITLED else ("class", "id", "role")
    names = [attributes[kind] for kind in kinds if kind in attributes]
    if any((ADDED_NAME if within and name in TEXTUAL else WHOLE_NAME).search(value) for value in names):
        return _Surrounding(True)
    return _Surrounding(False) if not within and any(NAME_PART.search(value) for value in names) else None


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks in page order, and whether they come from an article or main element.

    An element that only part of a name marks as surrounding stays if it holds an article. One
    that a whole name marks, such as a list of comments, stays if no other article has text.
    """
    # Element, whether it is left out, whether it is in an article, and the surrounding elements that it is in.
    open_: list[tuple[str, bool, bool, tuple[_Surrounding, ...]]] = []
    names: Counter[str] = Counter()  # of the open elements
    blocks: list[tuple[str, bool, tuple[_Surrounding, ...]]] = []
    text: list[str] = []
    inside, around = False, ()

    def end_block() -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            blocks.append((line, inside, around))
        text.clear()

    place = 0
    while place < len(page):
        mark = _MARKUP.search(page, place)
        skipped = bool(open_) and open_[-1][1]
        if not skipped:
            text.append(page[place:mark.start() if mark else len(page)])
        if not mark:
            break
        place = mark.end()
        closing, name = mark[1], (mark[2] or "").lower()
        if not name:
            continue
        if name == "br":
            if not skipped:
                text.append(" ")
            continue
        if name not in INLINE and not skipped:
            end_block()
        if closing:
            while names[name]:
                names[last := open_.pop()[0]] -= 1
                if last == name:
                    break
        elif name not in VOID and not (name in DRAWN and mark[4].endswith("/")):
            if name in ("p", "li") and open_ and open_[-1][0] == name:
                open_.pop()  # the end tag may be left out
                names[name] -= 1
            attributes = attributes_of(mark[3]) if mark[3] else {}
            hidden = "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            skipped = bool(open_) and open_[-1][1] or name in LEFT_OUT or hidden
            within, outer = open_[-1][2:] if open_ else (False, ())
            if name in ("article", "main"):
                within = True
                for element in () if skipped else outer:
                    element.holds_article = True
            element = None if skipped else _surrounding(name, attributes, within)
            if element and name in INLINE:  # part of a block, so it holds no article
                skipped, element = True, None
            open_.append((name, skipped, within, (*outer, element) if element else outer))
            names[name] += 1
            if name in RAW:
                end = RAW[name].search(page, place)
                place = end.start() if end else len(page)
        inside, around = open_[-1][2:] if open_ else (False, ())
    end_block()
    blocks = [b for b in blocks if all(e.holds_article for e in b[2])]
    article = [b for b in blocks if b[1]]
    article = [b for b in article if not any(e.whole for e in b[2])] or article
    return [b[0] for b in article or blocks], bool(article)


def _likely_runs(texts: DataFrame, sizes: DataFrame, size: int, least_share: float, least_pages: int) -> DataFrame:
    """``(host, run)``: openings that may be boilerplate, from ``texts(host, hash, text)``.

    A host's pages are brought together, those of a large one in several pieces, and joined into
    streams of words whose suffixes are sorted by host and opening words. Neighbours with one
    opening show how many pages hold it. What ``least_share`` of all pages hold, as large a share
    holds in one stream at least, so no opening is missed.
    """
    def found(batches):
        last = None
        for batch in batches:
            hosts, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            keys = list(zip(hosts.tolist(), hashes.tolist()))
            fresh = [key != before for key, before in zip(keys, [last, *keys])]  # equal texts are neighbours
            last = keys[-1] if keys else last
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            hosts, whole = batch.column(0).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(2)):
                here = slice(words.first, words.first + len(words))
                names, first, own, total = np.unique(hosts[here], return_index=True, return_inverse=True, return_counts=True)
                complete = whole[here][first] & (names != hosts[here][0]) & (names != hosts[here][-1])
                least = np.maximum(least_share * total, np.where(complete, least_pages, 1))
                starts = starts_of(words, size)
                page = np.searchsorted(words.bounds, starts, side="right") - 1
                runs, host = run_hashes(words.hashes, starts, size).view(np.int64), own[page]
                order = np.lexsort((page, runs, host))
                runs, page, host = runs[order], page[order], host[order]
                new = np.append(True, (runs[1:] != runs[:-1]) | (host[1:] != host[:-1]))[:len(runs)]
                other = np.append(True, page[1:] != page[:-1])[:len(runs)] | new
                heads = np.flatnonzero(new)
                held = np.add.reduceat(other.astype(np.int64), heads) if len(heads) else np.zeros(0, np.int64)
                heads = heads[held >= least[host[heads]]]
                yield pa.RecordBatch.from_arrays([pa.array(names[host[heads]]), pa.array(runs[heads])], ["host", "run"])

    large = sizes.filter(F.col("n") > PIECE_PAGES).select("host", F.ceil(F.col("n") / PIECE_PAGES).alias("pieces"))
    dealt = texts.join(F.broadcast(large), "host", "left").select(
        "host", "hash", "text", F.col("pieces").isNull().alias("whole"),
        F.pmod("hash", F.coalesce("pieces", F.lit(1))).alias("piece"))
    return (dealt.repartition("host", "piece").sortWithinPartitions("host", "piece", "hash")
            .select("host", "hash", "text", "whole").mapInArrow(found, "host long, run long").distinct())


def _places(batch: pa.RecordBatch, size: int) -> Iterator[tuple[Words, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """For the texts in a batch's first column: number, places and hashes of the runs listed in its second."""
    for words in split_words(batch.column(0)):
        found = []
        for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            runs = batch.column(1)[words.first + text]
            if runs.is_valid and b - a >= size:
                own = run_hashes(words.hashes[a:b], np.arange(b - a - size + 1), size).view(np.int64)
                at = np.flatnonzero(np.isin(own, runs.values.to_numpy()))
                if len(at):
                    found.append((text, a + at, own[at]))
        yield words, found


def _host_runs(texts: DataFrame, likely: DataFrame, sizes: DataFrame, size: int, least_share: float,
               least_pages: int) -> DataFrame:
    """``(host, n, runs)``: each host's rows and the openings of its boilerplate; pages of equal text count once."""
    def held(batches):
        for batch in batches:
            for words, found in _places(batch, size):
                rows = [np.zeros(0, np.int64), *(np.full(len(np.unique(runs)), words.first + text) for text, _, runs in found)]
                runs = [np.zeros(0, np.int64), *(np.unique(runs) for _, _, runs in found)]
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([batch.column(2).take(rows), batch.column(3).take(rows),
                                                  pa.array(np.concatenate(runs))], ["host", "hash", "run"])

    lists = stored(likely.groupBy("host").agg(F.collect_list("run").alias("runs")).join(sizes, "host"), "main_text")
    totals = texts.groupBy("host").agg(F.count_distinct("hash").alias("total"))
    shared = (join_one_side(texts.filter("fresh").select("host", "hash", "text"), lists, ["host"])
              .select("text", "runs", "host", "hash").mapInArrow(held, "host long, hash long, run long")
              .groupBy("host", "run").agg(F.count_distinct("hash").alias("pages")).filter(F.col("pages") >= least_pages)
              .join(totals, "host").filter(F.col("pages") >= least_share * F.col("total"))
              .groupBy("host").agg(F.collect_list("run").alias("runs")))
    return sizes.join(shared, "host", "left")


def _without_runs(texts: DataFrame, hosts: DataFrame, size: int) -> DataFrame:
    """``(id, url, text)`` without the runs of ``size`` words or more that are boilerplate of the page's host.

    Where they make up more than half of a marked article, its copies hold them, and it stays whole.
    """
    def cut(batches):
        for batch in batches:
            out, marked = [], batch.column(4).to_numpy(zero_copy_only=False)
            plain = batch.column(0).cast(pa.large_string())
            for words, found in _places(batch, size):
                if not found:
                    out.append(plain.slice(words.first, len(words)))
                    continue
                marks = np.zeros(len(words.hashes) + 1, np.int64)
                for text, at, _ in found:
                    a, b = words.bounds[text:text + 2]
                    own = np.zeros(b - a + 1, np.int64)
                    own[at - a] += 1
                    own[at - a + size] -= 1
                    if not marked[words.first + text] or 2 * np.count_nonzero(np.cumsum(own)) <= b - a:
                        marks[a:b + 1] += own
                out.append(kept_words(words, np.cumsum(marks)[:-1] == 0))
            text = pa.chunked_array(out, pa.large_string()).cast(pa.string()).combine_chunks()
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), text], ["id", "url", "text"])

    return (join_one_side(texts, hosts, ["host"]).select("text", "runs", "id", "url", "marked")
            .mapInArrow(cut, with_id(texts.schema["id"], "url string, text string")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_words: int = 10, least_share: float = 0.5, least_pages: int = 3) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (characters) for every row of ``pages``.

    White space inside a block is one space; blocks are joined by one. Runs of ``least_words`` or
    more words are cut if at least ``least_share`` of the host's different pages hold them, and
    ``least_pages`` or more; an article element that would lose more than half of its words stays
    whole. A null or empty page, or one without main text, has an empty text. Repeated rows
    give repeated results, an empty table an empty one; other columns are not read.
    """
    def parsed(batches):
        given = set()
        for batch in batches:
            found = [page_blocks(page or "") for page in batch.column(3).to_pylist()]
            texts = [" ".join(blocks) for blocks, _ in found]
            fresh = []  # whether this task has not given the text for this host before
            for key in zip(batch.column(2).to_pylist(), map(hash, texts)):
                fresh.append(key not in given)
                given.add(key)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()), pa.array([marked for _, marked in found], pa.bool_()),
                 pa.array(fresh, pa.bool_())], ["id", "url", "host", "text", "marked", "fresh"])

    url = F.col(url_col).cast("string")
    source = pages.select(F.col(id_col).alias("id"), url.alias("url"), F.xxhash64(host_of(url)).alias("host"),
                          F.col(html_col).cast("string").alias("html"))
    schema = with_id(source.schema["id"], "url string, host long, text string, marked boolean, fresh boolean")
    texts = source.mapInArrow(parsed, schema).withColumn("hash", F.xxhash64("text"))
    sizes = stored(source.groupBy("host").agg(F.count("*").alias("n")), "main_text")
    # Parsed twice, so that the texts are not on disk a second time while they are sorted.
    likely = stored(_likely_runs(texts.filter("fresh"), sizes, least_words, least_share, least_pages), "main_text")
    texts = stored(texts, "main_text")
    hosts = stored(_host_runs(texts, likely, sizes, least_words, least_share, least_pages), "main_text")
    return _without_runs(texts, hosts, least_words).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
