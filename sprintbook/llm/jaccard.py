"""Join documents whose sets of word n-grams are nearly the same.

The n-grams of a document are hashed into groups. If two sets differ in fewer n-grams than
there are groups, they agree in several whole groups; the contents of the groups are
therefore the keys under which similar documents meet. A document that meets others under
too few keys has no partner. For the rest, the numbers of n-grams per group are points in an
R-tree: the sum of the smaller coordinates bounds how many n-grams two documents share.
Each slice of texts sends the boxes of its own near copies as nodes of that tree, and nodes
that meet are linked only if they pass the bound, so a passage that many unlike documents
share does not bring them together. Linked documents are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.llm import matching
from sprintbook.llm.arrays import LOWER_CODES, SLICE_BYTES, WHITE_SPACE, mix, slices, window_hashes, window_rows, words
from sprintbook.llm.cluster import buckets, linked_groups, lookup, ship, staged

#: Coordinates of the points in the R-tree.
COORDINATES = 32
_LEAF = 16
#: Texts whose keys are made at once; their groups take many times the memory of the texts.
_KEYED_BYTES = 1 << 20


def shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as (row, hash), sorted by row.

    A text with fewer than ``width`` words has its whole sequence as the only one.
    """
    found = words(data, bounds, WHITE_SPACE, LOWER_CODES)
    row = window_rows(found.first, width)
    hashes = window_hashes(found.hashes, width)[row >= 0]
    row = row[row >= 0]
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < width))
    own = [mix(window_hashes(found.hashes[found.first[i]:found.first[i + 1]], int(count[i])) + np.uint64(count[i])) for i in short]
    row, hashes = np.concatenate([row, short]), np.concatenate([hashes, *own]) if own else hashes
    salted = mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(salted, return_index=True)
    first = first[np.argsort(row[first], kind="stable")]
    return row[first], hashes[first]


def size_classes(sizes: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Class of each set size, and the last size of every class; similar sets are at most one class apart."""
    ends, top = [0], int(sizes.max(initial=1))
    while ends[-1] < top:
        ends.append(int((ends[-1] + 1) / least))
    return np.searchsorted(ends, sizes), np.array(ends)


def group_keys(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every set such that sets with similarity ``least`` share some: (row, key, need).

    There are more groups than n-grams that two similar sets can differ in, so the sets agree
    in all the groups to spare. Empty groups would join unlike sets; they count only for the
    rare sets that have as many empty groups as groups to spare. ``need`` says for each row
    how many of its keys it shares with every similar set, at least.
    """
    own, ends = size_classes(sizes, least)
    out, need = [], np.full(len(sizes), np.iinfo(np.int32).max)
    spread = mix(hashes + np.uint64(77))
    for back in (0, 1):
        kind = own - back
        low = np.maximum(kind, 0)
        # Sets of sizes a <= b meet in a's class; they differ in (1 - least) / (1 + least) * (a + b) n-grams at most.
        most = np.array([int((1 - least) / (1 + least) * (int(e) + int(e / least))) for e in ends.tolist()])
        spare = 2 + most[low] // 8
        groups = np.where((kind > 0) & (sizes > 0) & ((back == 0) | (sizes <= (ends[low] / least.numerator * least.denominator + 1))), most[low] + spare, 0)
        base = np.concatenate([[0], np.cumsum(groups)])
        used = groups[row] > 0
        slot = base[row[used]] + (spread[used] % groups[row[used]].astype(np.uint64)).astype(np.int64)
        content = np.zeros(base[-1], np.uint64)
        np.add.at(content, slot, mix(hashes[used]))
        owner = np.repeat(np.arange(len(sizes)), groups)
        place = np.arange(base[-1]) - base[owner]
        keys = mix(content + mix((place + (kind[owner] << 32)).astype(np.uint64)))
        empty = np.bincount(slot, minlength=base[-1]) == 0
        hollow = np.bincount(owner[empty], minlength=len(sizes))
        need = np.where(groups > 0, np.minimum(need, np.maximum(spare - hollow, 1)), need)
        use = ~empty | (hollow >= spare)[owner]
        out.append((owner[use], keys[use]))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out]), need


def digests(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit digest of each set; equal sets have equal digests."""
    total = np.zeros(rows, np.uint64)
    np.add.at(total, row, mix(hashes ^ np.uint64(0x5DEECE66D)))
    return mix(total + np.bincount(row, minlength=rows).astype(np.uint64)).view(np.int64)


class Tree:
    """A packed R-tree over count vectors, sorted by set size; a node's box is its largest counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.boxes, self.least = [points], [sizes]
        while len(self.boxes[-1]) > _LEAF:
            cuts = np.arange(0, len(self.boxes[-1]), _LEAF)
            self.boxes.append(np.maximum.reduceat(self.boxes[-1], cuts))
            self.least.append(np.minimum.reduceat(self.least[-1], cuts))

    def near(self, point: np.ndarray, size: int, share: float, after: int) -> np.ndarray:
        """Points behind ``after`` that may share ``share`` of the two sets' total size."""
        nodes = np.arange(len(self.boxes[-1]))
        for level in range(len(self.boxes) - 1, -1, -1):
            nodes = nodes[nodes >= (after + 1) // _LEAF**level]
            bound = np.minimum(self.boxes[level][nodes], point).sum(axis=1)
            nodes = nodes[bound >= share * (size + self.least[level][nodes]) - 1e-6]
            if level:
                nodes = (nodes[:, None] * _LEAF + np.arange(_LEAF)).ravel()
                nodes = nodes[nodes < len(self.boxes[level - 1])]
        return nodes


def count_points(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """The numbers of n-grams per group of each set, as points."""
    return np.bincount(row * COORDINATES + (mix(hashes) % np.uint64(COORDINATES)).astype(np.int64),
                       minlength=rows * COORDINATES).reshape(rows, COORDINATES)


def linked_nodes(node: np.ndarray, keys: np.ndarray, boxes: np.ndarray, least_sizes: np.ndarray, share: float) -> np.ndarray:
    """Join nodes that have a key in common and may hold similar sets: the first node each is joined to.

    A node stands for one or more sets: its box holds their largest counts, and its size is
    that of the smallest one, so the bound holds for every set in it.
    """
    forest = matching.Forest(len(boxes))
    order = np.lexsort((node, keys))
    node, keys = node[order], keys[order]
    once = np.concatenate([[True], (keys[1:] != keys[:-1]) | (node[1:] != node[:-1])]) if len(keys) else np.zeros(0, bool)
    node, keys = node[once], keys[once]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    pairs = np.unique(np.repeat(node[first], count) * len(boxes) + node)
    for at in range(0, len(pairs), 1 << 16):
        a, b = pairs[at:at + (1 << 16)] // len(boxes), pairs[at:at + (1 << 16)] % len(boxes)
        near = (a != b) & (np.minimum(boxes[a], boxes[b]).sum(axis=1) >= share * (least_sizes[a] + least_sizes[b]) - 1e-6)
        for i, j in zip(a[near].tolist(), b[near].tolist()):
            forest.join(i, j)
    if len(first):
        roots = forest.roots()[node]
        apart = np.flatnonzero((count > 2) & (np.minimum.reduceat(roots, first) != np.maximum.reduceat(roots, first)))
        for k in apart.tolist():
            group = node[first[k]:first[k] + count[k]]
            group = group[np.argsort(least_sizes[group], kind="stable")]
            roots = forest.roots()[group]
            names, members = np.unique(roots, return_counts=True)
            if len(names) == 1:
                continue
            tree = Tree(boxes[group], least_sizes[group])
            for i in group[roots != names[members.argmax()]].tolist():  # any other pair is joined already
                for j in group[tree.near(boxes[i], int(least_sizes[i]), share, -1)].tolist():
                    forest.join(i, j)
    return forest.roots()


def linked_sets(row: np.ndarray, hashes: np.ndarray, rows: int, least: Fraction) -> np.ndarray:
    """Pairs of rows with similarity of at least ``least`` that connect all rows so connected."""
    sizes = np.bincount(row, minlength=rows)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    points = count_points(row, hashes, rows)[order]
    sizes = sizes[order]
    names, tokens = np.unique(hashes, return_inverse=True)
    at = np.searchsorted(row, np.arange(rows + 1))
    sets = [tokens[at[i]:at[i + 1]] for i in order]
    tree, forest, mark = Tree(points, sizes), matching.Forest(len(order)), np.zeros(len(names), np.int64)
    share, out = float(least / (1 + least)), []
    for i, own in enumerate(sets):
        near = tree.near(points[i], int(sizes[i]), share, i)
        if not len(near):
            continue
        near = near[forest.roots()[near] != forest.root(i)]
        if not len(near):
            continue
        mark[own] = 1
        both = np.add.reduceat(mark[np.concatenate([sets[j] for j in near])], np.cumsum([0, *sizes[near[:-1]]]))
        mark[own] = 0
        alike = least.denominator * both >= least.numerator * (sizes[i] + sizes[near] - both)
        out += [(order[i], order[j]) for j in near[alike].tolist() if forest.join(i, j)]
    return np.array(out, np.int64).reshape(-1, 2)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    least: Fraction = Fraction(8, 10)) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``least``.

    A document's set holds its distinct runs of ``width`` words, A-Z lower-cased, split at
    ASCII white space. Returns (key, n_shingles bigint, component_id) for every row: the size
    of the set and the smallest key in the row's group. A text that is null or has no words
    is linked with nothing and forms a group of its own. Rows that repeat a key and its text
    get the same result. Other columns are not read.
    """
    ship()
    spark = docs.sparkSession
    parts = buckets(spark)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    share = float(least / (1 + least))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1)):
                row, hashes = shingles(data, bounds, width)
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(np.bincount(row, minlength=end - start)),
                                       pa.array(digests(row, hashes, end - start))], names=["key", "n", "digest"])

    def distinct_sets(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
        """The different sets of each slice: row and hash of their n-grams, sizes, digests."""
        for start, end, data, bounds in slices(column, most):
            row, hashes = shingles(data, bounds, width)
            name = digests(row, hashes, end - start)
            _, first = np.unique(name, return_index=True)
            place = np.full(end - start, -1)
            place[first] = np.arange(len(first))
            once = place[row] >= 0
            row, hashes = place[row[once]], hashes[once]
            order = np.argsort(row, kind="stable")
            yield row[order], hashes[order], np.bincount(row, minlength=len(first)), name[first]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, sizes, name in distinct_sets(batch.column(0), _KEYED_BYTES):
                owner, values, need = group_keys(row, hashes, sizes, least)
                yield from matching.keyed_once(values, name[owner], name, need, parts)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Near copies of a slice as one node each, with the keys of all its sets."""
        for batch in batches:
            for row, hashes, sizes, name in distinct_sets(batch.column(0)):
                owner, values, _ = group_keys(row, hashes, sizes, least)
                points = count_points(row, hashes, len(sizes))
                root = linked_nodes(owner, values, points, sizes, share)
                hubs, node = np.unique(root, return_inverse=True)
                boxes, smallest = np.zeros((len(hubs), COORDINATES), np.int32), np.full(len(hubs), np.iinfo(np.int32).max, np.int32)
                np.maximum.at(boxes, node, points)
                np.minimum.at(smallest, node, sizes)
                pairs = np.unique(np.stack([values, node[owner].astype(np.uint64)], 1), axis=0)
                part = matching.part_of(pairs[:, 0], parts)
                at = np.searchsorted(part, np.arange(parts + 1))
                rows = []
                for k in np.flatnonzero(np.diff(at)).tolist():
                    here, place = np.unique(pairs[at[k]:at[k + 1], 1].astype(np.int64), return_inverse=True)
                    rows.append((k, pairs[at[k]:at[k + 1], 0].tobytes(), place.astype(np.int32).tobytes(), name[hubs[here]].tobytes(),
                                 boxes[here].tobytes(), smallest[here].tobytes(), b""))
                joined = np.flatnonzero(root != np.arange(len(root)))
                if len(joined):
                    rows.append((int(joined[0]) % parts, *[b""] * 5, np.stack([name[joined], name[root[joined]]], 1).tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(list(x), pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows))],
                                          names=["part", "keys", "places", "names", "boxes", "sizes", "links"])

    def meet(table: pa.Table) -> pa.Table:
        """Links between the nodes of all slices that have a key in common and pass the bound."""
        held = [np.frombuffer(x, np.int64) for x in table.column("names").to_pylist()]
        base = np.cumsum([0, *(len(x) for x in held)])
        place = [np.frombuffer(x, np.int32) + b for x, b in zip(table.column("places").to_pylist(), base.tolist())]
        name = np.concatenate(held)
        root = linked_nodes(np.concatenate(place), matching.joined(table, "keys", np.uint64),
                            matching.joined(table, "boxes", np.int32).reshape(-1, COORDINATES), matching.joined(table, "sizes", np.int32), share)
        found = np.concatenate([np.stack([name, name[root]], 1), matching.joined(table, "links", np.int64).reshape(-1, 2)])
        found = np.unique(found[found[:, 0] != found[:, 1]], axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in matching.cells(batches):
            found = [(start, end, *shingles(data, bounds, width)) for start, end, data, bounds in slices(cell.column(1).combine_chunks())]
            row = np.concatenate([start + row for start, _, row, _ in found])
            hashes = np.concatenate([hashes for *_, hashes in found])
            name = digests(row, hashes, cell.num_rows)
            _, first = np.unique(name, return_index=True)
            once = np.isin(row, first)
            pairs = linked_sets(row[once], hashes[once], cell.num_rows, least)
            yield pa.record_batch([pa.array(name[pairs[:, 0]]), pa.array(name[pairs[:, 1]])], names=["a", "b"])

    sets = staged(docs.mapInArrow(describe, f"key {kind}, n bigint, digest bigint"), "sets")
    first = sets.where("n > 0").groupBy("digest").agg(F.min(F.struct("key")).alias("first"))

    def texts(chosen: DataFrame, *more: str) -> DataFrame:
        """One text for each of the chosen digests."""
        found = lookup(chosen.join(first, "digest").select(F.col("first.key").alias("chosen"), *more), "chosen", 2)
        return docs.join(found, F.col("key").eqNullSafe(F.col("chosen")))

    partnered = matching.often_shared(docs.select("text").mapInArrow(keys, matching.COUNTED))
    met = linked_groups(texts(partnered).select("text").mapInArrow(nodes, "part int, keys binary, places binary, names binary, boxes binary, sizes binary, links binary")
                        .groupBy("part").applyInArrow(meet, "a bigint, b bigint"))
    members = texts(met.withColumnRenamed("member", "digest"), "smallest").withColumn("bytes", F.octet_length("text"))
    dealt = matching.by_cell(matching.in_blocks(members, "smallest", "key", size="bytes").select("cell", "text"))
    linked = linked_groups(dealt.mapInArrow(verify, "a bigint, b bigint"))
    rooted = sets.join(linked, F.col("digest") == F.col("member"), "left").select(
        "key", "n", F.when(F.col("n") == 0, F.xxhash64("key")).otherwise(F.coalesce("smallest", "digest")).alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("key").alias("low"))
    return rooted.join(lowest, "root").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("low")).alias("component_id"))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                        least: Fraction = Fraction(8, 10)) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group only the smallest key stays.

    Rows that share a key are kept or removed together; rows without a key stay.
    """
    groups = near_duplicates(docs, key, text, width, least)
    gone = lookup(groups.where(F.col("component_id") != F.col(key)).select(F.col(key).alias("gone")).distinct(), "gone")
    return docs.alias("docs").join(gone.alias("found"), F.col(f"docs.{key}") == F.col("found.gone"), "left_anti")
