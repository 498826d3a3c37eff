"""Exact Jaccard similarity join of texts on word shingles.

Two texts link when the shared part of their shingle sets reaches a given percentage of
the union. The join indexes prefixes of the sets under one global order:

1. Texts with equal sets form one class; only classes are compared.
2. Shingles found in a large share of all texts sort last, the rest by hash. Linked sets
   must then share shingles within short prefixes. Extending the prefixes by ``e`` raises
   the number they must share to ``e + 1``.
3. A shingle with few classes in its list is indexed alone: pairs are counted, and one
   that shares enough rare shingles is a candidate. A shingle with many is indexed in
   combinations of two frequent shingles of one hash bucket; with more shared frequent
   shingles than buckets, some bucket must hold a shared combination.
4. Candidates form families. A family of bounded size is verified exactly in one go. A
   larger one, mostly texts chained by chance, is taken apart: a text is compared with its
   own candidates only, and members of long lists with each other, in blocks.
5. Connected components of the links give the result.

Step 3 never lists all pairs of a long list: its members join one family instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored, with_id
from cakeledger.llm.words import mix, split_words, windows
from cakeledger.operators.components import connected_components

#: A shingle is in the last part of the order if more than one text in so many holds it.
COMMON_SHARE = 1000
#: Lists of at most so many classes are compared pair by pair.
SHORT_LIST = 12
#: Rare shingles that make a pair a candidate. Different sets that link share three or more.
RARE_SHARED = 3
#: Texts that are compared in one go: all of a small family, or two such blocks of a long list.
BLOCK = 512


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for words in split_words(column, lower=True):
        runs = windows(words.hashes, size)
        for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            if b - a >= size:
                yield words.first + text, np.unique(runs[a:b - size + 1])
            elif b > a:  # fewer words than a shingle: the whole sequence is one
                whole = words.hashes[a:b]
                yield words.first + text, windows(np.append(whole, np.uint64(b - a)), b - a + 1)
            else:
                yield words.first + text, np.zeros(0, np.uint64)


def _class_key(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _level(size: int) -> int:
    """Sets of sizes within a factor of four are on the same or on neighbouring levels."""
    return max(0, (size.bit_length() - 1) // 2)


def _buckets(level: int) -> int:
    """Hash buckets for frequent shingles of a level; small sets use single shingles."""
    return (4 ** level) // 16


def _extension(size: int, percent: int) -> int:
    """Shingles by which a prefix is extended, as far as the smallest partner allows."""
    return RARE_SHARED - 1 + _buckets(_level(size * 100 // percent + 1))


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles in more than one of ``COMMON_SHARE`` texts, as sorted hashes.

    At most ``COMMON_SHARE`` times the mean set size can exist, whatever the number of
    texts. Copies within a partition count once.
    """
    def counted(batches):
        seen, parts, rows = set(), [], 0
        for batch in batches:
            for _, shingles in _sets(batch.column(0), size):
                rows += 1
                if (key := _class_key(shingles)) not in seen:
                    seen.add(key)
                    parts.append(shingles)
        if parts:
            found = np.sort(np.concatenate(parts))
            heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
            counts = np.diff(np.append(heads, len(found)))
            keep = counts >= max(3, rows // COMMON_SHARE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[heads[keep]].view(np.int64)), pa.array(counts[keep].astype(np.int64))],
                ["shingle", "texts"])

    total = texts.count()
    found = (texts.select("text").mapInArrow(counted, "shingle long, texts long")
             .groupBy("shingle").agg(F.sum("texts").alias("texts"))
             .filter(F.col("texts") * COMMON_SHARE > total).select("shingle").toArrow())
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _prefix_rows(texts: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """``(shingle, key, n)`` for the extended prefix of every class, once per partition."""
    def rows(batches):
        seen = set()
        for batch in batches:
            shingles_out, keys, sizes, lengths = [], [], [], []
            for _, shingles in _sets(batch.column(0), size):
                n = len(shingles)
                key = _class_key(shingles)
                if not n or key in seen:
                    continue
                seen.add(key)
                length = min(n, n - (percent * n + 99) // 100 + 1 + _extension(n, percent))
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    last = common[at] == shingles
                    if last[:length].any():
                        shingles = np.concatenate([shingles[~last], shingles[last]])
                shingles_out.append(shingles[:length])
                keys.append(key)
                sizes.append(n)
                lengths.append(length)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles_out).view(np.int64)),
                     pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths))], ["entry", "key", "n"])

    return texts.select("text").mapInArrow(rows, "entry long, key long, n int")


def _lists(batches, limit: int, short, long):
    """Walk rows sorted by (entry, key) and hand on each entry's list.

    ``short`` gets many lists of 2 to ``limit`` rows at once, ``long`` the rows of longer
    lists with the list's first key. Only the open list's first rows are held over.
    """
    held, first_key, is_long, last = None, None, False, None
    for batch in batches:
        entry, key, n = (batch.column(i).to_numpy() for i in range(3))
        if not len(entry):
            continue
        if held is not None:
            entry, key, n = (np.concatenate(x) for x in zip(held, (entry, key, n)))
        if last is not None:  # copies of one class from several partitions
            same = np.append((entry[0], key[0]) == last, (entry[1:] == entry[:-1]) & (key[1:] == key[:-1]))
        else:
            same = np.append(False, (entry[1:] == entry[:-1]) & (key[1:] == key[:-1]))
        entry, key, n = entry[~same], key[~same], n[~same]
        if not len(entry):
            held = None
            continue
        heads = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
        counts = np.diff(np.append(heads, len(entry)))
        firsts = key[heads]
        if is_long and entry[0] == last[0]:
            firsts[0] = first_key
            big = counts > limit
            big[0] = True
        else:
            big = counts > limit
        tail = heads[-1]
        if big[-1]:
            held, is_long, first_key, last = None, True, firsts[-1], (entry[-1], key[-1])
            done = len(entry)
        else:
            held, is_long, last = (entry[tail:], key[tail:], n[tail:]), False, None
            done = tail
        row_big, row_first = np.repeat(big, counts), np.repeat(firsts, counts)
        row_count = np.repeat(counts, counts)
        pick = np.flatnonzero(row_big[:done])
        if len(pick):
            yield from long(entry[pick], key[pick], n[pick], row_first[pick])
        pick = np.flatnonzero(~row_big[:done] & (row_count[:done] > 1))
        if len(pick):
            yield from short(entry[pick], key[pick], n[pick])
    if held is not None and len(held[0]) > 1:
        yield from short(*held)


def _near_pairs(entry, key, n, percent: int):
    """All pairs of short lists whose sizes allow a link; keys ascend within a list."""
    for step in range(1, SHORT_LIST):
        if len(entry) <= step:
            break
        low, high = np.minimum(n[:-step], n[step:]), np.maximum(n[:-step], n[step:])
        pick = np.flatnonzero((entry[:-step] == entry[step:]) & (100 * low.astype(np.int64) >= percent * high))
        if len(pick):
            yield key[:-step][pick], key[step:][pick]


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b, listed)`` that put every two linked classes into one family.

    An edge is a pair to compare, or, if ``listed``, leads from a member of a long list to
    the list's first one: then all members may be linked with each other.
    """
    def by_shingle(batches):
        def short(entry, key, n):
            for a, b in _near_pairs(entry, key, n, percent):
                yield _batch("a b n rare", a, b, np.zeros(len(a), np.int32), np.ones(len(a), bool))

        def long(entry, key, n, first):
            yield _batch("a b n rare", key, entry, n.astype(np.int32), np.zeros(len(key), bool))

        yield from _lists(batches, SHORT_LIST, short, long)

    def combinations(batches):
        for batch in batches:
            out_entry, out_key, out_n = [], [], []
            frequent, ends = batch.column(2).flatten().to_numpy(), np.cumsum(batch.column(2).value_lengths().to_numpy())
            for key, n, start, end in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          np.append(0, ends[:-1]).tolist(), ends.tolist()):
                own = np.sort(frequent[start:end].view(np.uint64))
                low, high = _level(max(1, n * percent // 100)), _level(n * 100 // percent + 1)
                for level in range(low, high + 1):
                    count = _buckets(level)
                    if not count:
                        entries = mix(own + np.uint64(level))
                    else:
                        bucket = mix(own) % np.uint64(count)
                        order = np.argsort(bucket, kind="stable")
                        sorted_own, bucket = own[order], bucket[order]
                        parts = []
                        for step in range(1, len(own)):
                            same = bucket[:-step] == bucket[step:]
                            if not same.any():
                                break
                            with np.errstate(over="ignore"):
                                parts.append(mix(mix(sorted_own[:-step][same]) + sorted_own[step:][same] + np.uint64(level)))
                        entries = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
                    out_entry.append(entries)
                    out_key.append(np.full(len(entries), key, np.int64))
                    out_n.append(np.full(len(entries), n, np.int32))
            if out_entry:
                yield _batch("entry key n", np.concatenate(out_entry).view(np.int64),
                             np.concatenate(out_key), np.concatenate(out_n))

    def by_combination(batches):
        def short(entry, key, n):
            for a, b in _near_pairs(entry, key, n, percent):
                yield _batch("a b listed", a, b, np.zeros(len(a), bool))

        def long(entry, key, n, first):
            yield _batch("a b listed", key, first, np.ones(len(key), bool))

        yield from _lists(batches, SHORT_LIST, short, long)

    def dealt(rows):
        return rows.repartition("entry").sortWithinPartitions("entry", "key")

    found = stored(dealt(postings).mapInArrow(by_shingle, "a long, b long, n int, rare boolean"), "jaccard")
    rare = (found.filter("rare").groupBy("a", "b").agg(F.count("*").alias("shared"))
            .filter(F.col("shared") >= RARE_SHARED).select("a", "b", F.lit(False).alias("listed")))
    combined = (found.filter("not rare").groupBy(F.col("a").alias("key"), "n")
                .agg(F.collect_list("b").alias("frequent")).mapInArrow(combinations, "entry long, key long, n int"))
    return rare.unionAll(dealt(combined).mapInArrow(by_combination, "a long, b long, listed boolean"))


def _in_blocks(groups: DataFrame) -> DataFrame:
    """Tasks that compare all members of each group of ``groups(node, component)``, by pairs of blocks."""
    sized = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return (groups.join(sized, "component")
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.col("node").alias("key"), F.col("component").alias("family"), "block",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _with_partners(pairs: DataFrame) -> DataFrame:
    """Tasks that compare each ``a`` of ``pairs(a, b)`` with its own partners, in parts of bounded size.

    Negative part numbers keep them apart from the blocks of a group.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", -1 - F.pmod(F.xxhash64("b"), "parts").cast("int"))
    one = dealt.select(F.col("a").alias("key"), F.col("a").alias("family"), F.lit(0).alias("block"), "part").distinct()
    return (one.unionAll(dealt.select("b", "a", F.lit(1), "part"))
            .select("key", "family", "block", F.col("part").alias("low"), F.lit(0).alias("high")))


def _tasks(edges: DataFrame) -> DataFrame:
    """``(key, family, block, low, high)``: which classes are compared in which task.

    A task is a family with two numbers. If they are equal, all its classes are compared,
    otherwise only those of different blocks.
    Every pair that the candidates allow is compared exactly once.
    """
    families = connected_components(edges)
    sized = families.groupBy("component").agg((F.count("*") > BLOCK).alias("wide"))
    families = families.join(sized, "component")
    wide = stored(edges.join(families.filter("wide").select(F.col("node").alias("a")), "a"), "jaccard")
    lists = connected_components(wide.filter("listed"))
    pairs = (wide.filter("not listed").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
             .join(lists.select(F.col("node").alias("a"), F.col("component").alias("list_a")), "a", "left")
             .join(lists.select(F.col("node").alias("b"), F.col("component").alias("list_b")), "b", "left")
             .filter(F.coalesce(F.col("list_a") != F.col("list_b"), F.lit(True))).select("a", "b"))
    return (_in_blocks(families.filter("not wide").select("node", "component"))
            .unionAll(_in_blocks(lists)).unionAll(_with_partners(pairs)))


def _block_links(keys: np.ndarray, sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray,
                 across: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact links within one block, or between two: each class's root and number of linked texts."""
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    heads = np.append(True, shingles[order][1:] != shingles[order][:-1])
    begins = np.flatnonzero(heads)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(heads) - 1
    lengths = np.diff(np.append(begins, len(order)))
    owners = owner[order]
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    for i in range(len(sets)):
        own = group[bounds[i]:bounds[i + 1]]
        own = own[lengths[own] > 1]
        counts = lengths[own]
        places = np.repeat(begins[own] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        linked[i] = False
        if across:
            linked &= side != side[i]
        if linked.any():
            links[i] = copies[linked].sum()
            joined = np.append(root[linked], root[i])
            root[np.isin(root, joined)] = joined.min()
    return keys[root], links


def _links(texts: DataFrame, tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """``(key, root, links)``: verified links of every class, one row for each of its tasks."""
    def keyed(batches):
        seen = set()
        for batch in batches:
            rows, keys = [], []
            for row, shingles in _sets(batch.column(0), size):
                if len(shingles) and (key := _class_key(shingles)) not in seen:
                    seen.add(key)
                    rows.append(row)
                    keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64()))], ["key", "text"])

    def verified(batches):
        def checked(table):
            keys, at = np.unique(table.column("key").to_numpy(), return_index=True)
            if len(keys) < 2:
                return None
            table = table.take(pa.array(at))
            sets = [s for _, s in _sets(table.column("text"), size)]
            return _batch("key root links", keys, *_block_links(
                keys, sets, table.column("copies").to_numpy(), table.column("block").to_numpy(),
                table.column("low")[0] != table.column("high")[0], percent))

        held, task = [], None
        for batch in batches:
            tasks = batch.select(["family", "low", "high"])
            columns = [c.to_numpy() for c in tasks.columns]
            heads = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))
            for start, end in zip(heads, np.append(heads[1:], batch.num_rows)):
                here = tuple(c[start] for c in columns)
                if here != task and held:
                    if (out := checked(pa.Table.from_batches(held).combine_chunks())) is not None:
                        yield out
                    held = []
                task = here
                held.append(batch.slice(start, end - start))
        if held and (out := checked(pa.Table.from_batches(held).combine_chunks())) is not None:
            yield out

    return (texts.select("text").mapInArrow(keyed, "key long, text string").join(tasks, "key")
            .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
            .mapInArrow(verified, "key long, root long, links long"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of texts connected by Jaccard links, one row per row of ``docs``.

    Returns ``id_col``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id
    reachable by links, its own included) and ``n_links`` (texts linked directly, copies
    included). A-Z counts as a-z. A text of fewer words than a shingle has one shingle; a
    text without words, or null, has none and links with nothing. Rows that repeat an id
    are kept. A null id joins its group, whose ``component_id`` is the smallest id that is
    not null. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def classed(batches):
        for batch in batches:
            found = [(len(s), _class_key(s)) for _, s in _sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([k for _, k in found], pa.int64())], ["id", "n_shingles", "key"])

    classes = stored(texts.mapInArrow(classed, with_id(texts.schema["id"], "n_shingles long, key long")), "jaccard")
    copies = classes.filter("n_shingles > 0").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    common = _common_shingles(texts, shingle_words)
    candidates = stored(_candidates(_prefix_rows(texts, shingle_words, percent, common), percent), "jaccard")
    tasks = _tasks(candidates).join(copies.select("key", "copies"), "key")
    links = stored(_links(texts, tasks, shingle_words, percent), "jaccard")
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    grouped = (copies.join(roots.withColumnRenamed("node", "key"), "key", "left")
               .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = grouped.join(least, "component").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return classes.join(grouped, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
