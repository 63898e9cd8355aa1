"""Near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

Two documents link when the shingles they share are at least ``percent`` of all shingles they hold.
The join is size-aware (Deng, Tao and Li, 2018): for small sets it enumerates fixed-size subsets, for
large ones it scans inverted lists, and the boundary between them is the one of least estimated cost.

* Documents with equal sets form one class and take part once.
* Shingles are ordered by corpus frequency, rare ones first. Similar sets must then share an entry near
  the start of that order, so only those entries (or pairs of them) become keys, and a passage that
  thousands of otherwise different documents quote joins nothing.
* Each class is first compared with the least edited member of its lists. Within the components this
  gives nothing more needs comparing; only pairs across components that pass exact bounds on size,
  position and symmetric difference do. The components of n near copies cost about n comparisons, not n * n.
* Links are then counted inside each component, where all of them lie. Its sets meet in blocks of bounded
  size, and a matrix product tells how much each pair shares, so pairs never become rows.

No bound drops a link: components and link counts are those of the full similarity graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.words import BLANKS, hashed_words, mix, shingles, small_batches, text_buffers
from reelrank.session import drop_folder, run_dir, ship_with_tasks, table_path
from reelrank.sources.store import write_and_read

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
PERCENT = 80
#: A broadcast id list holds at most this many rows (about 32 MB); longer ones are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: Frequencies steer only the order of shingles, so the driver hands out the most frequent ones: 8 MB.
FREQUENT = 500_000
#: Shingles that a task counts at a time, and those in a range of hashes: with more of them, Python workers keep more memory.
RUN_SHINGLES, RANGE_SHINGLES = 1 << 19, 1 << 20
#: Sets are incompressible and long: small row groups without a dictionary keep little of them in a writer's memory.
SMALL_FILES = {"parquet.block.size": str(16 << 20), "parquet.enable.dictionary": "false"}
#: Sets above this size always use inverted lists.
LARGEST_SMALL_SET = 64
SKETCH_LONGS = 8
#: Shingles in a block of sets that are compared with each other: a sixteenth of the component, within these bounds.
BLOCK_SHINGLES = (1 << 14, 1 << 20)
#: Sets and shingles on a side of one matrix product.
TILE_SETS, TILE_SHINGLES = 512, 8192


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id``, the smallest id reachable by links, and ``n_links``.

    ``n_links`` is how many other texts link with the row's; rows equal in id and shingles count as one text. Null
    and wordless texts have no shingles and link with nothing, not even each other. Texts of fewer than ``size``
    words are one shingle. Rows that repeat an id count as one document. A null id is returned with its size, a null
    component and null links. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks, classes, unique, components = _components(docs, size, percent)
    counts = _link_counts(unique, marks, classes, components, size, percent)
    return (marks.join(components, marks["id"] == components["node"], "left").join(counts, ["n", "a", "b"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).cast("long").alias("n_links")))


def _components(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The marks of all rows, the classes of equal sets, a document for each class, and the component of linked ids.

    ``class, body`` of a class are the id and text hash of the document that stands for it.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.withColumn("body", F.xxhash64("text"))
    marks = write_and_read(docs.mapInArrow(_mark(size), "id long, body long, n long, a long, b long, bits array<long>"),
                           f"{folder}/marks")
    classes = write_and_read(marks.where("n > 0 and id is not null").groupBy("n", "a", "b")
                             .agg(F.min(F.struct("id", "body")).alias("one"), F.first("bits").alias("bits"),
                                  F.count("*").alias("rows"))
                             .select("n", "a", "b", F.col("one.id").alias("class"), "one.body", "bits", "rows"),
                             f"{folder}/classes")
    members = marks.where("n > 0 and id is not null").join(
        classes.where("rows > 1").select("n", "a", "b", "class", F.col("body").alias("class_body")), ["n", "a", "b"])
    copies = members.where("id != class or body != class_body").select("id", "body").distinct()
    unique = _with_ids(docs.where("id is not null and text is not null"), copies, "left_anti", ["id", "body"])

    frequent, met = _frequent_shingles(unique, classes, size)
    boundary = _boundary(classes, met, percent)
    order = docs.sparkSession.sparkContext.broadcast(frequent)
    keys = unique.mapInArrow(_keys(order, boundary, size, percent), "key long, class long, n int, at int")
    key = Window.partitionBy("key")
    lists = write_and_read(
        keys.withColumn("first", F.min(F.struct("at", "class")).over(key)).withColumn("len", F.count("*").over(key))
        .where("len > 1").drop("len"), f"{folder}/lists")

    nearest = (lists.where("class != first.class").groupBy("class").agg(F.min("first").alias("first"))
               .select(F.col("class").alias("x"), F.col("first.class").alias("y")))
    links = _verified(unique, nearest, size, percent)
    across = write_and_read(_across(lists, classes, connected_components(links, "x", "y"), percent), f"{folder}/across")
    drop_folder(docs.sparkSession, f"{folder}/lists")
    links = links.union(_verified(unique, across, size, percent))

    # Rows of one id, and ids of one class, belong together too.
    same = members.where("id != class").select(F.col("id").alias("x"), F.col("class").alias("y"))
    return marks, classes, unique, connected_components(links.union(same), "x", "y")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, with its columns unchanged: a row of the smallest id.

    Repeated rows of that id leave one row too. A row without an id stays unless another row has the same shingles.
    Texts without words are never copies, so all of them stay.
    """
    folder, row = run_dir(docs.sparkSession, "near-copies"), ["id", "body"]
    marks, _, _, components = _components(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), SHINGLE_WORDS, PERCENT)
    texts = marks.where("n > 0").groupBy("n", "a", "b", *row).agg(F.count("*").alias("rows"))
    named = texts.where("id is not null").join(components, texts["id"] == components["node"], "left").select(
        "n", "a", "b", *row, "rows", F.coalesce("component", "id").alias("component"))
    first = named.where("id = component").groupBy("component").agg(F.min("body").alias("kept"))
    others = named.join(first, "component").where("id != component or body != kept").select(*row)
    loose = (texts.groupBy("n", "a", "b").agg(F.max("id").alias("known"), F.min("body").alias("kept")).join(
        texts.where("id is null"), ["n", "a", "b"]).where("known is not null or body != kept").select(*row))
    others = write_and_read(others.union(loose), f"{folder}/others")
    again = write_and_read(texts.where("rows > 1").select(*row).join(others, row, "left_anti"), f"{folder}/again")

    names = docs.columns
    left = docs.select(F.struct(*names).alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("body"))
    left = _with_rows(left, others, "left_anti")
    once = _with_rows(left, again, "left_anti")
    if not again.isEmpty():
        order = Window.partitionBy(*row).orderBy(F.xxhash64("row"))
        repeated = _with_rows(left, again, "left_semi").withColumn("k", F.row_number().over(order)).where("k = 1")
        once = once.unionByName(repeated.drop("k"))
    return once.select(*[F.col(f"row.`{c}`") for c in names])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every stored document: 5-word shingles, similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def _with_ids(docs: DataFrame, ids: DataFrame, how: str, id_col: str | list[str] = "id") -> DataFrame:
    """Semi or anti join of ``docs`` with ``ids``; short id lists are broadcast, so texts stay where they are."""
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, id_col, how).select(*docs.columns)


def _with_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``_with_ids`` by id and text hash, where a null id equals a null id."""
    known = [F.coalesce("id", F.lit(0)).alias("known"), F.col("id").isNull().alias("loose")]
    return _with_ids(docs.select("*", *known), rows.select("body", *known), how, ["known", "loose", "body"]).select(*docs.columns)


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    hashes, _, _, rows = hashed_words(*text_buffers(batch["text"]), BLANKS)
    return shingles(hashes, rows, size)


def _signed(x) -> pa.Array:
    return pa.array(np.asarray(x, np.uint64).view(np.int64))


def _mark(size: int):
    """Per row: set size, two hashes of the set, and its parity bits.

    Bit k of the parity tells whether an odd number of shingles hash to k, so two sets differ in at least as
    many shingles as their parities differ in bits.
    """
    width = 64 * SKETCH_LONGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = _sets(batch, size)
            bits = np.zeros((len(sets), width), np.uint8)
            for row, s in zip(bits, sets):
                row[:] = np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
            packed = np.packbits(bits, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["body"], pa.array([len(s) for s in sets], pa.int64()), _signed([s.sum(dtype=np.uint64) for s in sets]),
                 _signed([mix(s).sum(dtype=np.uint64) for s in sets]),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_LONGS, packed.ravel())],
                ["id", "body", "n", "a", "b", "bits"])
    return run


def _frequent_shingles(docs: DataFrame, classes: DataFrame, size: int) -> tuple[tuple[np.ndarray, np.ndarray], float]:
    """The most frequent shingles with their document counts, and how many sets a shingle meets on average.

    Counts cover all documents. Tasks exchange sorted runs of 32-bit remainders instead of one row per shingle;
    the number of hash ranges grows with the corpus, so each range fits in a task.
    """
    total = classes.agg(F.sum("n")).first()[0] or 0
    shift = 32 - max(4, math.ceil(math.log2(max(total, 1) / RANGE_SHINGLES) if total else 0))

    def runs(held: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(held) >> np.uint64(shift), return_counts=True)
        ranges = (tokens >> np.uint64(32)).astype(np.int32)
        cuts = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges))
        planes = lambda x: x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(ranges[cuts[:-1]]), pa.array([planes(tokens[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
             pa.array([planes(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], ["range", "tokens", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in small_batches(batches):
            for s in _sets(batch, size):
                held.append(s)
                n += len(s)
                if n >= RUN_SHINGLES:
                    yield runs(held)
                    held, n = [], 0
        if n:
            yield runs(held)

    def merge(table: pa.Table) -> pa.Table:
        back = lambda col: np.concatenate([np.frombuffer(x.as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                                           for x in table[col]])
        tokens, where = np.unique(back("tokens"), return_inverse=True)
        counts = np.bincount(where, back("counts")).astype(np.int64)
        often = counts >= 4
        token = tokens.astype(np.int64) + (table["range"][0].as_py() << 32)
        summary = float(np.square(counts[~often], dtype=float).sum())
        return pa.table({"token": np.append(token[often], -1), "df": np.append(counts[often], 0),
                         "pairs": np.append(np.zeros(often.sum()), summary)})

    counted = write_and_read(docs.mapInArrow(count, "range int, tokens binary, counts binary").groupBy("range")
                             .applyInArrow(merge, "token long, df long, pairs double"),
                             run_dir(docs.sparkSession, "shingle-counts"))
    met = (counted.agg(F.sum("pairs")).first()[0] or 0.0) / max(total, 1)
    top = counted.where("token >= 0").orderBy(F.desc("df"), "token").limit(FREQUENT).select("token", "df").toArrow()
    token, df = top["token"].to_numpy(), top["df"].to_numpy()
    by_token = np.argsort(token)
    return (token[by_token].astype(np.uint64), df[by_token], shift), met


def _prefix(n: int, percent: int) -> int:
    """Entries at the start of a set of ``n`` of which it shares one with every similar set."""
    return n - -(-n * percent // 100) + 1


def _boundary(classes: DataFrame, met: float, percent: int) -> int:
    """Largest set size for which pairs of entries are enumerated: the one of least estimated cost.

    A pair costs one row. A single entry costs one row plus the ``met`` sets that its list makes it meet, and
    sets just under the boundary need both kinds of keys, to be found by larger ones.
    """
    sizes = dict(classes.groupBy(F.least("n", F.lit(2 * LARGEST_SMALL_SET)).alias("n")).count().collect())
    pairs = lambda n: math.comb(_prefix(n, percent) + 1, 2)
    cost = {x: sum(c * (pairs(n) * (n <= x) + _prefix(n, percent) * (1 + met) * (n * 100 > x * percent))
                   for n, c in sizes.items()) for x in range(LARGEST_SMALL_SET + 1)}
    return min(cost, key=cost.get)


def _keys(order, boundary: int, size: int, percent: int):
    """Join keys of every set: single entries near its start, or pairs of them for small sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, df, shift = order.value
        for batch in small_batches(batches):
            sets = _sets(batch, size)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
            short = flat >> np.uint64(shift)
            found = np.searchsorted(frequent, short)
            found[found == len(frequent)] = 0
            rank = np.where(frequent[found] == short, df[found], 0) if len(frequent) else np.zeros(len(flat), np.int64)
            out, at = [], 0
            for doc, s in zip(batch["id"].to_pylist(), sets):
                n, f = len(s), rank[at:at + len(s)]
                at += n
                if not n:
                    continue
                keep = _prefix(n, percent) + 1
                common = np.flatnonzero(f)
                rare = np.flatnonzero(f == 0)[:keep] if len(common) else np.arange(min(keep, n))
                if len(rare) < keep:
                    common = common[np.lexsort((s[common], f[common]))][:keep - len(rare)]
                    rare = np.concatenate([rare, common])
                first = s[rare]
                if n <= boundary:
                    i, j = np.triu_indices(len(first), 1)
                    out.append((mix(first[i] * np.uint64(3) + mix(first[j])), doc, n, i))
                if n * 100 > boundary * percent:
                    out.append((first[:keep - 1], doc, n, np.arange(min(keep - 1, n))))
            if out:
                lengths = [len(k) for k, *_ in out]
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate([k for k, *_ in out])), pa.array(np.repeat([d for _, d, *_ in out], lengths)),
                     pa.array(np.repeat([n for *_, n, _ in out], lengths).astype(np.int32)),
                     pa.array(np.concatenate([i for *_, i in out]).astype(np.int32))], ["key", "class", "n", "at"])
    return run


def _across(lists: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x, y`` of one list but different components that could still be similar."""
    named = (lists.drop("first").join(components.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    key = Window.partitionBy("key")
    mixed = (named.withColumn("low", F.min("component").over(key)).withColumn("high", F.max("component").over(key))
             .where("low != high").drop("low", "high").join(classes.select("class", "n", "bits"), ["class", "n"]))
    x, y = (mixed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("class", "n", "at", "component", "bits")])
            for side in "xy")
    needed = F.ceil((F.col("n_x") + F.col("n_y")) * percent / (100 + percent) - 1e-6)
    apart = sum(F.bit_count(F.col("bits_x")[k].bitwiseXOR(F.col("bits_y")[k])) for k in range(SKETCH_LONGS))
    return (x.join(y, (x["key"] == y["key"]) & (F.col("component_x") < F.col("component_y"))
                   & (F.least("n_x", "n_y") * 100 >= F.greatest("n_x", "n_y") * percent)
                   & (F.least(F.col("n_x") - F.col("at_x"), F.col("n_y") - F.col("at_y")) >= needed)
                   & (apart <= F.col("n_x") + F.col("n_y") - 2 * needed))
            .select(F.col("class_x").alias("x"), F.col("class_y").alias("y")).distinct())


def _items(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id, body, items`` of the documents with these ids: their sets as bytes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["body"], pa.array([s.tobytes() for s in _sets(batch, size)], pa.binary())],
                ["id", "body", "items"])

    return _with_ids(docs, ids, "left_semi").mapInArrow(sets, "id long, body long, items binary")


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar, compared shingle by shingle."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"]):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                at = np.searchsorted(b, a)
                both = int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    # Stored, so that both sides of the join read them and no task holds two Python functions.
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "compared-sets")
    ids = pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    items = write_and_read(_items(docs, ids, size), f"{folder}/sets", **SMALL_FILES)
    a, b = (items.select(F.col("id").alias(k), F.col("items").alias(v)) for k, v in (("x", "a"), ("y", "b")))
    links = write_and_read(pairs.join(a, "x").join(b, "y").select("x", "y", "a", "b").mapInArrow(similar, "x long, y long"),
                           f"{folder}/links")
    drop_folder(spark, f"{folder}/sets")
    return links


def _shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``."""
    flat = [np.concatenate(side) for side in (a, b)]
    common = np.intersect1d(*flat)
    entries = []
    for side, tokens in zip((a, b), flat):
        at = np.searchsorted(common, tokens)
        held = np.flatnonzero(common[np.minimum(at, len(common) - 1)] == tokens) if len(common) else at[:0]
        held = held[np.argsort(at[held], kind="stable")]
        entries.append((np.repeat(np.arange(len(side)), [len(s) for s in side])[held], at[held]))
    both = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, len(common), TILE_SHINGLES):
        planes = []
        for side, (rows, at) in zip((a, b), entries):
            part = slice(*np.searchsorted(at, [start, start + TILE_SHINGLES]))
            planes.append(np.zeros((len(side), min(TILE_SHINGLES, len(common) - start)), np.float32))
            planes[-1][rows[part], at[part] - start] = 1
        both += (planes[0] @ planes[1].T).astype(np.int64)
    return both


def _count_links(percent: int):
    """Links of the sets in two blocks, or within one, each weighted by the documents that hold the other set."""
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["items"]]
        sizes, docs, block = np.array([len(s) for s in sets]), table["docs"].to_numpy(), table["block"].to_numpy()
        links = np.zeros(len(sets), np.int64)
        tiles = [[rows[k:k + TILE_SETS] for k in range(0, len(rows), TILE_SETS)]
                 for rows in (np.flatnonzero(block == table[side][0].as_py()) for side in "xy")]
        within = table["x"][0] == table["y"][0]
        for i, a in enumerate(tiles[0]):
            for j, b in enumerate(tiles[1]):
                if within and j < i:
                    continue
                both = _shared([sets[k] for k in a], [sets[k] for k in b])
                linked = 100 * both >= percent * (sizes[a][:, None] + sizes[b] - both)
                if within and i == j:
                    np.fill_diagonal(linked, False)
                else:
                    links[b] += docs[a] @ linked
                links[a] += linked @ docs[b]
        return table.select(["id", "body"]).append_column("links", pa.array(links))
    return run


def _link_counts(docs: DataFrame, marks: DataFrame, classes: DataFrame, components: DataFrame, size: int,
                 percent: int) -> DataFrame:
    """``n, a, b, links`` of every class in a component: how many other texts link with one of its own."""
    sets, folder = ["n", "a", "b"], run_dir(docs.sparkSession, "link-counts")
    held = (marks.where("id is not null").join(classes.where("rows > 1").select(*sets), sets)
            .groupBy(*sets).agg(F.count_distinct("id").alias("docs")))
    linked = write_and_read(
        classes.join(components, classes["class"] == components["node"]).join(held, sets, "left")
        .select("component", F.col("class").alias("id"), "body", *sets, F.coalesce("docs", F.lit(1)).alias("docs")),
        f"{folder}/classes")

    least, most = BLOCK_SHINGLES
    blocks = (linked.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("total")).where("sets > 1")
              .select("component", F.ceil(F.col("total") / F.greatest(F.lit(least), F.least(F.lit(most), F.col("total") / 16)))
                      .alias("blocks")))
    members = linked.join(blocks, "component").select(
        "component", "id", "body", "docs", F.pmod(F.xxhash64("id", "body"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    items = _items(docs, members.select("id").distinct(), size).dropDuplicates(["id", "body"])
    counts = (members.join(items, ["id", "body"])
              .select("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block",
                      "id", "body", "docs", "items")
              .groupBy("component", "x", "y").applyInArrow(_count_links(percent), "id long, body long, links long")
              .groupBy("id", "body").agg(F.sum("links").alias("links")))
    return linked.join(counts, ["id", "body"], "left").select(
        *sets, (F.col("docs") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
