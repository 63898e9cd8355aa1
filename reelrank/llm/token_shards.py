"""Corpora as binary token ids: raw id payloads with an index from document key to its place.

Documents are written in ascending key order, as shards. A shard is one stored row holding the ids of
its documents back to back, their bounds, and a minimal perfect hash from document key to document
number. The hash takes about 4 bits a key and no search: one look tells where a key would be, and a
stored 32-bit fingerprint tells whether it is there.

Shards are rows of a table, so Spark's writer commits them once however often a task is retried, on any
file system.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import mix
from reelrank.session import run_dir, ship_with_tasks, table_path

ship_with_tasks(__name__)

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: A shard is closed once its payload reaches this size.
SHARD_BYTES = 8 << 20
#: A word of Latin letters with the blank before it.
WORD = "[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+"
#: Encoded pieces that a worker keeps.
KEPT_PIECES = 250_000
SHARD = ("part int, number int, first_key long, last_key long, n_docs long, n_tokens long, id_bytes int, "
         "keys array<long>, bounds binary, index binary, payload binary")


class Encoder(dict):
    """Token ids of texts as little-endian bytes.

    Byte-level vocabularies never join characters across the gap before a word or between a word and a
    punctuation mark, so each distinct piece between them is encoded once and looked up afterwards. Texts with other white space or special
    tokens, and other kinds of vocabulary, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                    and not split.get("add_prefix_space") and not spec.get("normalizer"))
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.whole = re.compile("|".join([r"[^\S \n]", *special]) if by_piece else "")
        self.pieces = re.compile(rf"{WORD}(?![^\W\d_])|(?<![ \n])\n(?=[A-Za-z])|[ \n]*[^ \n]+|[ \n]+")
        self.word = re.compile(WORD)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        self.letters = {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.kind = "<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        self.code = {"<u2": "H", "<u4": "I"}[self.kind]
        self.end, self.model = np.array([end_id], self.kind).tobytes(), self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if self.whole.search(piece):
            raise LookupError(piece)
        if self.word.fullmatch(piece):  # one unit of the vocabulary's own splitting: no need to split again
            unit = piece.replace(" ", self.letters[32]) if piece.isascii() else (
                piece.encode().decode("latin-1").translate(self.letters))
            found = [t.id for t in self.model.tokenize(unit)]
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = array(self.code, found).tobytes()
        if len(piece) < 64:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, then the end id; a null text has only the latter."""
        try:
            return b"".join(map(self.__getitem__, self.pieces.findall(text or ""))) + self.end
        except LookupError:
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + self.end


class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys to 0..n-1, with fingerprints.

    Keys that have a bit of a level's bit array to themselves settle there and the rest go on to the next
    level (Limasset et al., 2017). A key's number is the count of set bits before its own.
    """

    SLACK = 2.0

    def __init__(self, sizes: np.ndarray, words: np.ndarray, prints: np.ndarray, values: np.ndarray):
        self.sizes, self.words, self.prints, self.values = sizes, words, prints, values
        self.before = np.concatenate([[0], np.bitwise_count(words).cumsum(dtype=np.int64)])

    @staticmethod
    def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        keys, sizes, levels = keys.astype(np.int64).view(np.uint64), [], []
        left = keys
        while len(left):
            size = -(-int(len(left) * cls.SLACK + 1) // 64) * 64
            spot = cls._spot(left, len(sizes), size)
            alone = np.bincount(spot, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[spot]]
        words = np.concatenate(levels) if levels else np.zeros(0, "<u8")
        index = cls(np.array(sizes, np.int64), words, np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4"))
        number = index._number(keys)
        index.prints[number], index.values[number] = cls._print(keys), values
        return index

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (mix(~keys) >> np.uint64(32)).astype(np.uint32)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out, base, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            bit = self._spot(keys[open_], level, size) + base
            word, rest = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> rest) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << rest) - np.uint64(1)))
            out[open_[hit]] = (self.before[bit >> 6] + below)[hit]
            open_, base = open_[~hit], base + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, -1 for keys that are not there."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        number = self._number(keys)
        there = (number >= 0) & (self.prints[number] == self._print(keys))
        return np.where(there, self.values[number].astype(np.int64), -1)

    def to_bytes(self) -> bytes:
        head = np.array([len(self.sizes), len(self.words), len(self.prints), *self.sizes], "<i8")
        return b"".join(x.tobytes() for x in (head, self.words, self.prints, self.values))

    @classmethod
    def from_bytes(cls, raw: bytes) -> KeyIndex:
        levels, words, n = np.frombuffer(raw, "<i8", 3).tolist()
        at = 8 * (3 + levels)
        return cls(np.frombuffer(raw, "<i8", levels, 24), np.frombuffer(raw, "<u8", words, at),
                   np.frombuffer(raw, "<u4", n, at + 8 * words), np.frombuffer(raw, "<u4", n, at + 8 * words + 4 * n))


def write_token_shards(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID,
                       id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every whole text and write the shards to ``folder``, in ascending key order.

    A null text has only the end id. Rows with a null key come first and are stored, but no key finds them;
    a repeated key finds its first row. An empty table gives an empty folder of shards.
    """
    worker = docs.sparkSession.sparkContext.broadcast({})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # A broadcast value is one object per worker process, so the next task finds the encoder warm.
        encoder = worker.value.get("encoder") or worker.value.setdefault("encoder", Encoder(tokenizer_json, end_id))
        part, number, keys, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                keys.append(key)
                texts.append(encoder.encode(text.as_py()))
                held += len(texts[-1])
                if held >= shard_bytes:
                    yield _shard(part, number, keys, texts, len(encoder.end))
                    number, keys, texts, held = number + 1, [], [], 0
        if keys:
            yield _shard(part, number, keys, texts, len(encoder.end))

    (docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key").mapInArrow(pack, SHARD)
     .write.mode("overwrite").option("compression", "none").parquet(folder))


def _shard(part: int, number: int, keys: list, texts: list[bytes], id_bytes: int) -> pa.RecordBatch:
    bounds = np.cumsum([0, *map(len, texts)], dtype="<i8") // id_bytes
    known = [i for i, k in enumerate(keys) if k is not None and (i == 0 or k != keys[i - 1])]
    index = KeyIndex.build(np.array([keys[i] for i in known], np.int64), np.array(known, np.uint32))
    row = [part, number, keys[known[0]] if known else None, keys[-1], len(keys), int(bounds[-1]), id_bytes,
           keys, bounds.tobytes(), index.to_bytes(), b"".join(texts)]
    kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 3]
    names = [c.split()[0] for c in SHARD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)


def _slices(batch: pa.RecordBatch, wanted: np.ndarray | None) -> Iterator[tuple]:
    """``key, first token in its shard, ids`` of the wanted documents of each shard, through its index."""
    for row in batch.to_pylist():
        index, bounds = KeyIndex.from_bytes(row["index"]), np.frombuffer(row["bounds"], "<i8")
        ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
        if wanted is None:
            keys, own = row["keys"], np.arange(len(row["keys"]))
            direct = np.array([k is not None and (i == 0 or k != keys[i - 1]) for i, k in enumerate(keys)])
            at = np.where(direct, index.find([k or 0 for k in keys]), own)
        else:
            keys, at = wanted.tolist(), index.find(wanted)
        for key, k in zip(keys, at.tolist()):
            if k >= 0:
                yield row, key, int(bounds[k]), ids[bounds[k]:bounds[k + 1]].astype("<u4")


def read_documents(spark: SparkSession, folder: str, keys: Iterable[int]) -> DataFrame:
    """``key, ids`` of the named documents. Only shards whose key range holds one of them are read."""
    wanted = np.unique(np.array(list(keys), np.int64))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, ids) for _, key, _, ids in _slices(batch, wanted)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()),
                                              pa.array([i for _, i in found], pa.list_(pa.int64()))], ["key", "ids"])

    near = F.lit(False)
    for k in wanted.tolist():
        near |= (F.col("first_key") <= k) & (F.col("last_key") >= k)
    return spark.read.schema(SHARD).parquet(folder).where(near).mapInArrow(pick, "key long, ids array<long>")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``key, start`` (tokens before it in the corpus), ``n_tokens, ids_crc32``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row["part"], row["number"], key, start, len(ids), zlib.crc32(ids.tobytes()))
                    for row, key, start, ids in _slices(batch, None)]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["part", "number", "key", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD).parquet(folder)
    # One row per shard, so this window stays small however large the corpus is.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    documents = shards.mapInArrow(check, "part int, number int, key long, start long, n_tokens long, ids_crc32 long")
    return documents.join(offsets, ["part", "number"]).select(
        "key", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards to a new folder of the shared directory and read them back:
    ``doc_id, start, n_tokens, ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        vocabulary = file.read()
    folder = run_dir(spark, "token-shards")
    write_token_shards(docs, folder, vocabulary)
    return token_table(spark, folder).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every stored document, written as shards and read back."""
    return tokenized(spark.read.parquet(table_path(data_dir, "documents")))
