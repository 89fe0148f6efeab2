"""Documents that share most of their word n-grams: a similarity join by chosen paths.

Each text is a set of five-word shingles. Texts with equal sets form a class and are joined
once. The classes are then split into buckets on sampled shared tokens of their sketches
(here a token is one minimum hash); two sets of similarity ``t`` meet in a bucket with a
known chance, and the split is repeated in as many independent runs as the wanted recall
takes. A bucket that is still large is linked through a few members that all its parts hold,
and split again on further tokens; small ones are compared pair by pair. What meets and looks
alike forms a candidate cluster, which is then checked exactly with the full sets, in blocks
that any number of tasks can share. To count every link takes all pairs of a cluster. To know
only which texts belong together takes far fewer: about as many as the cluster has texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import mixed, span_hashes, text_bytes, text_slices, word_spans
from tallyflow.llm.components import components
from tallyflow.session import durable, ship_library, work_dir
from tallyflow.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TOKENS = 64
SMALL_BUCKET = 128
TASK_BUCKET = 20_000
BLOCK = 512
SHARED = 128

_RNG = np.random.default_rng(20_240_131)
_MULTIPLY = _RNG.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    data, rows = text_bytes(texts)
    starts, ends, first = word_spans(data, rows)
    hashes = span_hashes(data, starts, ends)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = sum(padded[k : k + len(hashes)] * _PLACE[k] for k in range(words)) if len(hashes) else hashes
    rolled = mixed(rolled) if len(hashes) else hashes
    for start, end in zip(first, first[1:]):
        if end - start >= words:
            yield np.unique(rolled[start : end - words + 1])
        elif end > start:
            yield mixed(np.array([np.sum(hashes[start:end] * _PLACE[: end - start]) + np.uint64(end - start)]))
        else:
            yield hashes[:0]


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """One 32-bit token per hash function: the least hash of the set under it."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _MULTIPLY
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def runs_for(recall: float, similarity: float, depth: int = 3) -> int:
    """Independent runs so that a pair just at ``similarity`` meets with probability ``recall``.

    A pair shares one sampled token on average at every split, so it survives one split with
    probability ``1 - exp(-survival of the next)``; ``depth`` splits are allowed for.
    """
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys, sizes, sketches = [], [], []
                for shingles in shingle_sets(part.column("text"), words):
                    key = mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
                    keys.append(int(key.view(np.int64)[0]))
                    sizes.append(len(shingles))
                    sketches.append(minimum_hashes(shingles).tobytes() if len(shingles) else b"")
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(keys, pa.int64()),
                     pa.array(sizes, pa.int32()), pa.array(sketches, pa.binary())],
                    names=["id", "text_hash", "key", "size", "sketch"],
                )

    return run


def _paths(runs: int, similarity: float):
    """First split: a row for each token that a run samples; with probability 1/(similarity * tokens) each."""
    limit = np.uint64(int(2**32 / (similarity * TOKENS)))
    places = np.arange(TOKENS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, TOKENS)
            short = np.ascontiguousarray((tokens & np.uint32(255)).astype(np.uint8))
            rows, paths = [], []
            for r in range(runs):
                path = mixed(tokens.astype(np.uint64) + places + np.uint64((r + 1) << 33))
                row, column = np.nonzero((path >> np.uint64(32)) < limit)
                rows.append(row)
                paths.append(mixed(path[row, column] + np.uint64(r)))
            row = np.concatenate(rows)
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            whole = pa.array([x.tobytes() for x in short], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(paths).view(np.int64)), pa.array(keys[row]), whole.take(pa.array(row))],
                names=["path", "key", "sketch"],
            )

    return run


def _split(level: int, similarity: float):
    """A further split of buckets too large for one task, on other tokens than before."""
    limit = np.uint64(int(2**32 / (similarity * TOKENS)))
    places = np.arange(TOKENS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            before = batch.column("path").to_numpy(zero_copy_only=False).view(np.uint64)
            path = mixed(tokens.astype(np.uint64) + places + mixed(before + np.uint64(level))[:, None])
            row, column = np.nonzero((path >> np.uint64(32)) < limit)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mixed(path[row, column]).view(np.int64)), batch.column("key").take(pa.array(row)),
                 batch.column("sketch").take(pa.array(row))],
                names=["path", "key", "sketch"],
            )

    return run


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.count_nonzero(a == b, axis=-1)


def _bucket_links(keys: np.ndarray, tokens: np.ndarray, near: int, rng, depth: int = 0) -> Iterator[np.ndarray]:
    """Candidate links of one bucket as (key, key) rows: enough to connect all that look alike.

    Groups of near copies cannot be split on shared tokens. They are linked through a leader:
    whatever is close to it leaves the bucket; whatever could be a partner of something that
    left is linked to the leader too (distances obey the triangle inequality) but stays.
    """
    while len(keys) > SMALL_BUCKET:
        same = _alike(tokens, tokens[rng.integers(len(keys))])
        leader = int(np.argmax(same))
        linked, close = same >= TOKENS * 0.45, same >= TOKENS * 0.82
        yield np.stack([keys[linked], np.full(int(linked.sum()), keys[leader])], axis=1)
        few = int(close.sum()) * 20 < len(keys)
        keys, tokens = keys[~close], tokens[~close]
        if few:
            break
    if len(keys) <= SMALL_BUCKET or depth == 6:
        for i in range(0, len(keys), 64):
            a, b = np.nonzero(_alike(tokens[i : i + 64, None, :], tokens[None, i:, :]) >= near)
            yield np.stack([keys[i + a[b > a]], keys[i + b[b > a]]], axis=1)
        return
    for column in np.flatnonzero(rng.random(TOKENS) < 1 / (SIMILARITY * TOKENS)).tolist():
        order = np.argsort(tokens[:, column], kind="stable")
        cuts = np.flatnonzero(np.diff(tokens[order, column])) + 1
        for group in np.split(order, cuts):
            if len(group) > 1:
                yield from _bucket_links(keys[group], tokens[group], near, rng, depth + 1)


def _stars(links: np.ndarray) -> np.ndarray:
    """The same components with one link for each key, to the member that comes first by hash.

    Large groups meet in many buckets; by this order they are linked to the same few members in most.
    """
    nodes, place = np.unique(links, return_inverse=True)
    order = np.argsort(mixed(nodes.view(np.uint64)))
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    a, b = rank[place.reshape(-1, 2)].T
    label = np.arange(len(nodes))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            break
        label = least
    stars = np.stack([nodes[order], nodes[order[label]]], axis=1)
    return stars[stars[:, 0] != stars[:, 1]]


def _groups(batches: Iterable[pa.RecordBatch], names: list[str], max_rows: int) -> Iterator[pa.Table]:
    """Sorted rows as tables that end where a group ends, of about ``max_rows`` rows or one group."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < max_rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = table.num_rows
        changes = np.zeros(last - 1, dtype=bool)
        for name in names:
            changes |= np.diff(table.column(name).to_numpy()) != 0
        cut = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        if cut:
            yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), last - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _links(similarity: float):
    near = int(TOKENS * (similarity - 2.5 * math.sqrt(similarity * (1 - similarity) / TOKENS)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, ["path"], 50_000):
            paths, keys = table.column("path").to_numpy(), table.column("key").to_numpy()
            tokens = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            starts = np.concatenate([[0], np.flatnonzero(np.diff(paths)) + 1])
            sizes = np.diff(np.append(starts, len(paths)))
            small = np.repeat(sizes <= 16, sizes)
            found = [np.zeros((0, 2), np.int64)]
            for gap in range(1, 16):
                left = np.flatnonzero((paths[:-gap] == paths[gap:]) & small[:-gap]) if gap < len(paths) else []
                for i in range(0, len(left), 100_000):
                    at = left[i : i + 100_000]
                    at = at[_alike(tokens[at], tokens[at + gap]) >= near]
                    found.append(np.stack([keys[at], keys[at + gap]], axis=1))
            for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
                rng = np.random.default_rng(int(paths[start]) & (2**62 - 1))
                found += _bucket_links(keys[start : start + size], tokens[start : start + size], near, rng)
            links = _stars(np.concatenate(found))
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return run


def _dealt(rows: DataFrame, sizes: DataFrame, task_bucket: int) -> DataFrame:
    """Large buckets dealt over shards that all hold the same few members, through which near copies are linked."""
    shards = F.ceil(F.col("count") / task_bucket)
    dealt = F.pmod(F.xxhash64("key"), shards)
    shared = F.pmod(F.xxhash64("key", F.lit(1)), shards * task_bucket) < 256
    held = F.when(shared, F.sequence(F.lit(0).cast("long"), shards - 1)).otherwise(F.array(dealt))
    rows = rows.join(sizes, "path").select("path", "key", "sketch", F.explode(held).alias("shard"))
    return rows.select(F.xxhash64("path", "shard").alias("path"), "key", "sketch")


def _candidate_links(classes: DataFrame, similarity: float, recall: float, task_bucket: int) -> DataFrame:
    """Links between classes that look alike, from buckets none of which is larger than a task can take."""
    schema = "path long, key long, sketch binary"
    rows = classes.select("key", "sketch").mapInArrow(_paths(runs_for(recall, similarity), similarity), schema)
    parts = []
    for level in range(1, 10):
        rows = durable(rows)
        large = rows.groupBy("path").count().where(F.col("count") > task_bucket)
        if large.isEmpty():
            break
        parts.append(rows.join(large, "path", "left_anti"))
        # A row may share no token with the others in the next split, so near copies are linked before it.
        rows = rows.join(large, "path", "left_semi")
        parts.append(_dealt(rows, large, task_bucket))
        if level < 9:
            rows = rows.mapInArrow(_split(level, similarity), schema)
    else:
        rows = parts.pop()
    for part in parts:
        rows = rows.unionByName(part)
    return (
        rows.repartition("path").sortWithinPartitions("path").mapInArrow(_links(similarity), "a long, b long").distinct()
    )


def _exact_sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [x.tobytes() for x in shingle_sets(part.column("text"), words)]
                columns = [part.column(n) for n in ("cluster", "key", "copies", "blocks")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sets, pa.large_binary()).cast(pa.binary())],
                    names=["cluster", "key", "copies", "blocks", "shingles"],
                )

    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, from products of blocks of their 0/1 matrix."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], (np.diff(values) != 0).astype(np.int64)]))
    repeated = np.bincount(column)[column] > 1
    owner, column = owner[repeated], column[repeated]
    shared = np.diag(sizes).astype(np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], (np.diff(column) != 0).astype(np.int64)]))
        shared[:] = 0
        for start in range(0, int(column[-1]) + 1, 4096):
            low, high = np.searchsorted(column, [start, start + 4096])
            matrix = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
            matrix[owner[low:high], column[low:high] - start] = 1
            shared += matrix @ matrix.T
    return shared


def _counted(similarity: float):
    """For each set of a block pair: its component within it, and how many documents it is linked to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["cluster", "low", "high"]
        for table in _groups(batches, names, 2 * BLOCK):
            at = np.stack([table.column(n).to_numpy() for n in names], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(at, axis=0) != 0).any(axis=1)) + 1).tolist(), len(at)]
            keys, copies = table.column("key").to_numpy(), table.column("copies").to_numpy()
            block, sets = table.column("block").to_numpy(), table.column("shingles")
            out: list[np.ndarray] = [np.zeros((0, 3), np.int64)]
            for start, end in zip(cuts, cuts[1:]):
                _, once = np.unique(keys[start:end], return_index=True)
                once = once + start
                if len(once) < 2:
                    continue
                whole = [np.frombuffer(sets[i].as_buffer(), np.uint64) for i in once.tolist()]
                size = np.array([len(x) for x in whole], np.float64)
                shared = _shared_counts(whole).astype(np.float64)
                linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6
                np.fill_diagonal(linked, False)
                if at[start, 1] != at[start, 2]:
                    linked &= block[once][:, None] != block[once][None, :]
                label = np.arange(len(once))
                while True:
                    least = np.minimum(label, np.where(linked, label[None, :], len(once)).min(axis=1))
                    least = least[least]
                    if (least == label).all():
                        break
                    label = least
                out.append(np.stack([keys[once], keys[once][label], linked @ copies[once]], axis=1))
            rows = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(3)], names=["a", "b", "links"])

    return run


def _compared(members: DataFrame, similarity: float) -> DataFrame:
    """Links and link counts of the sets that share ``(cluster, low, high)``, each group compared in one piece."""
    return durable(
        members.select("cluster", "low", "high", "key", "copies", "block", "shingles")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(_counted(similarity), "a long, b long, links long")
    )


def _all_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Every pair of a cluster compared once, so that all links count; a set is copied once for each block."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = members.withColumn("other", other)
    return _compared(
        pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}), similarity
    )


def _connecting_pairs(members: DataFrame, similarity: float, block: int, shared: int) -> DataFrame:
    """Links that connect the same sets as all links of a cluster would, from far fewer comparisons.

    First each block is compared within itself and with about ``shared`` sets that all blocks
    of its cluster hold, which connects nearly all of a group of near copies. Then whatever is
    still apart from the largest part of its cluster is compared with the whole cluster.
    """
    members = durable(members)
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    everywhere = F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks") * block) < shared
    held = F.explode(F.when(everywhere, blocks).otherwise(F.array("block")))
    first = _compared(members.withColumn("low", held).withColumn("high", F.col("low")), similarity)

    parts = components(first).select(F.col("node").alias("key"), "root")
    parts = (
        members.where("blocks > 1").select("cluster", "key").distinct().join(parts, "key", "left")
        .select("cluster", "key", F.coalesce("root", "key").alias("part"))
    )
    sizes = parts.groupBy("cluster", "part").count().groupBy("cluster")
    sizes = sizes.agg(F.max(F.struct("count", "part")).alias("largest"), F.sum("count").alias("all"))
    apart = F.col("all") - F.col("largest.count")
    sizes = sizes.where(apart > 0).select("cluster", "largest.part", F.ceil(apart / block).alias("groups"))
    outside = parts.join(sizes.withColumnRenamed("part", "main"), "cluster").where("part <> main")
    outside = outside.select("key", F.pmod(F.xxhash64("key", F.lit(2)), "groups").alias("group"))

    # Group g of those apart meets block b at place b * groups + g.
    inside = F.transform(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1), lambda g: F.col("block") * F.col("groups") + g)
    across = F.transform(blocks, lambda b: b * F.col("groups") + F.col("group"))
    places = F.when(F.col("group").isNull(), inside).otherwise(F.array_union(inside, across))
    second = members.join(sizes.drop("part"), "cluster").join(outside, "key", "left").withColumn("low", F.explode(places))
    return first.unionByName(_compared(second.withColumn("high", F.col("low")), similarity))


def _matched(
    docs: DataFrame, id_col: str, text_col: str, similarity: float, recall: float, words: int, task_bucket: int,
    count: bool = True, block: int = BLOCK, shared: int = SHARED,
) -> DataFrame:
    """Class of each row, the hash of its lower-case text, whether it stands for its class, and its links if they count."""
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    folder = work_dir(spark, "shingle-sets")
    schema = f"id {docs.schema['id'].dataType.simpleString()}, text_hash long, key long, size int, sketch binary"
    docs.mapInArrow(_sets(words), schema).write.parquet(folder)
    sets = spark.read.parquet(folder)

    classes = sets.where("size > 0").groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("one"),
        F.any_value("sketch").alias("sketch"),
    )
    clusters = durable(components(_candidate_links(classes, similarity, recall, task_bucket)))
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    chosen = (
        classes.select("key", "copies", "one.id", "one.text_hash")
        .join(clusters.select(F.col("node").alias("key"), "root"), "key")
        .join(sizes, "root")
        .select(F.col("root").alias("cluster"), "key", "copies", "blocks", "id", "text_hash")
    )
    same = docs["id"].eqNullSafe(chosen["id"]) & (docs["text_hash"] == chosen["text_hash"])
    members = docs.join(chosen, same).select("cluster", "key", "copies", "blocks", "text")
    members = members.mapInArrow(
        _exact_sets(words), "cluster long, key long, copies long, blocks int, shingles binary"
    ).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    counted = _all_pairs(members, similarity) if count else _connecting_pairs(members, similarity, block, shared)
    roots = components(counted.select("a", "b"))
    found = (
        classes.select("key", "copies", "one")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    least = found.groupBy("root").agg(F.min("one").alias("least"))
    found = found.join(least, "root").select("key", "least", "copies")
    if count:
        links = counted.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        found = found.join(links, "key", "left").select("key", "least", n_links.alias("n_links"))
    empty = F.col("size") == 0
    return sets.join(found, "key", "left").select(
        "id", "text_hash",
        F.when(empty, F.col("id")).otherwise(F.col("least.id")).alias("class_id"),
        (empty | F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_hash") == F.col("least.text_hash"))).alias("first"),
        *([F.when(empty, 0).otherwise(F.col("n_links")).cast("long").alias("n_links")] if count else []),
    )


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    words: int = WORDS,
    task_bucket: int = TASK_BUCKET,
) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles (lower case, cut at white space) is at least ``similarity``. ``n_links`` counts
    the documents linked to this one, exact copies included; ``class_id`` is the least id
    among all that links connect with it, so unlinked documents have their own id. A pair at
    the threshold is found with probability ``recall``; no false link is reported.

    Null and empty texts are linked to nothing. Repeated rows are copies of each other. Rows
    with a null id take part; their class has the least id that is not null, else null.
    Other columns are ignored. An empty table gives an empty result.
    """
    found = _matched(docs, id_col, text_col, similarity, recall, words, task_bucket)
    return found.select(F.col("id").alias(id_col), "class_id", "n_links")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, the one with the least id stays.

    Rows that repeat that id and text stay once. A row with a null id stays if its text has no
    near duplicate, or only ones with null ids, of which one stays. All columns are kept.
    """
    classes = _matched(docs, id_col, text_col, SIMILARITY, RECALL, WORDS, TASK_BUCKET, count=False)
    drop = classes.where(~F.col("first")).select("id", "text_hash").distinct()
    text_hash = F.xxhash64(F.lower(docs[text_col]))
    kept = docs.join(drop, docs[id_col].eqNullSafe(drop["id"]) & (text_hash == drop["text_hash"]), "left_anti")
    rows = kept.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.lower(text_col)).alias("text_hash"))
    return rows.dropDuplicates(["id", "text_hash"]).select("row.*")
