"""Token counts of whole texts under a subword vocabulary, without producing the tokens.

A text is first cut wherever no piece of the vocabulary holds the two characters around the gap: no merge
can ever cross such a gap, so the stretches between are independent. The distinct stretches of many texts lie
in ragged arrays. In every round each of them applies its own lowest-ranked pair, all at the same time, until
no pair is left; the symbols that survive are the tokens. A worker remembers the stretches it has counted.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import mix, text_buffers
from reelrank.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: Bytes of text that are counted together.
BATCH = 2 << 20
#: Longer stretches (runs of one character, codes without blanks) are merged one by one.
LONGEST = 64
#: Counted stretches that a worker remembers, 16 bytes each.
REMEMBERED = 1 << 20
NONE = np.int64(1) << 62


class PieceCounter:
    """Counts the pieces of a byte-fallback BPE model given as the bytes of its file.

    Characters that occur in a piece are numbered first, then the longer pieces. ``pairs`` lists every way to put
    a piece together from two symbols, with its ``order`` (the rank of the piece; equal scores have equal ranks)
    and the symbol that it makes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = spec.SentencePiece
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in spec.pieces)):
            raise ValueError("only BPE models with byte fallback and without user-defined or unused pieces can be counted")
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        score = {p.piece: p.score for p in spec.pieces if p.type == kind.NORMAL}
        symbols = sorted({c for piece in score for c in piece})
        self.characters = np.array([ord(c) for c in symbols], np.uint32)
        self.whole = np.array([c in score for c in symbols] + [False])
        number = {s: k for k, s in enumerate([*symbols, *(p for p in score if len(p) > 1)])}
        ranks = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.width = len(number)
        pairs = sorted((number[p[:k]] * self.width + number[p[k:]], ranks[s], number[p]) for p, s in score.items()
                       for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pairs, self.order, self.made = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        self.beside = np.zeros((len(symbols) + 1, len(symbols) + 1), bool)  # the last row and column: any other character
        for piece in score:
            for a, b in zip(piece, piece[1:]):
                self.beside[number[a], number[b]] = True
        self.value = mix(np.arange(1, len(symbols) + 2, dtype=np.uint64))
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and place in ``pairs`` of neighbouring symbols; the rank is ``NONE`` where they don't merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], NONE), at

    def merged(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of symbols left in each sequence; ``symbols`` holds the sequences, none empty, back to back."""
        left, going = lengths.copy(), np.arange(len(lengths))
        while len(going):
            first = np.cumsum(lengths) - lengths
            rank, at = self._pair(symbols, np.append(symbols[1:], 0))
            rank[first + lengths - 1] = NONE
            # Among equal ranks the leftmost pair goes first.
            best = np.minimum.reduceat(np.where(rank < NONE, rank << 32 | np.arange(len(rank)), NONE), first)
            on = best < NONE
            spot = best[on] & 0xFFFFFFFF
            symbols[spot] = self.made[at[spot]]
            keep = np.repeat(on, lengths)
            keep[spot + 1] = False
            symbols, going, lengths = symbols[keep], going[on], lengths[on] - 1
            left[going] = lengths
        return left

    def merged_alone(self, symbols: np.ndarray) -> int:
        """The same for one long sequence, in time near-linear in its length."""
        last, left = len(symbols), len(symbols)
        symbols, before, after = symbols.tolist(), list(range(-1, last - 1)), list(range(1, last + 1))
        rank, at = self._pair(np.array(symbols[:-1]), np.array(symbols[1:]))
        waiting = [(int(rank[i]), i, symbols[i], symbols[i + 1], int(self.made[at[i]])) for i in np.flatnonzero(rank < NONE)]
        heapq.heapify(waiting)
        while waiting:
            _, i, a, b, made = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] != a or j >= last or symbols[j] != b:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j], after[i], left = made, -1, after[j], left - 1
            if after[j] < last:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < last:
                    rank, at = self._pair(np.array([symbols[x]]), np.array([symbols[y]]))
                    if rank[0] < NONE:
                        heapq.heappush(waiting, (int(rank[0]), x, symbols[x], symbols[y], int(self.made[at[0]])))
        return left

    def _count_new(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts, short = np.zeros(len(starts), np.int64), lengths <= LONGEST
        if short.any():
            first = np.cumsum(lengths[short]) - lengths[short]
            places = np.arange(lengths[short].sum()) + np.repeat(starts[short] - first, lengths[short])
            counts[short] = self.merged(symbols[places], lengths[short])
        for k in np.flatnonzero(~short):
            counts[k] = self.merged_alone(symbols[starts[k]:starts[k] + lengths[k]])
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of every text; an empty text has none."""
        texts = [self.normalize(t) for t in texts]
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if not len(ends) or not ends[-1]:
            return np.zeros(len(texts), np.int64)
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = np.minimum(np.searchsorted(self.characters, points), len(self.characters) - 1)
        symbols[self.characters[symbols] != points] = len(self.characters)
        cut = ~self.beside[symbols[:-1], symbols[1:]]
        cut[ends[(ends > 0) & (ends < len(points))] - 1] = True
        starts = np.append(0, np.flatnonzero(cut) + 1)
        lengths = np.diff(np.append(starts, len(points)))

        # Equal stretches have equal sums of their characters' values, weighted by powers of an odd number.
        up = np.full(max(int(lengths.max()), 1), np.uint64(0x9E3779B97F4A7C15))
        up[0] = 1
        inside = np.arange(len(points)) - np.repeat(starts, lengths)
        prints = mix(np.add.reduceat(self.value[symbols] * up.cumprod(dtype=np.uint64)[inside], starts))
        distinct, one, which = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known, self.counts = self.known[:0], self.counts[:0]
        new = ~np.isin(distinct, self.known)
        if new.any():
            found = self._count_new(symbols, starts[one[new]], lengths[one[new]])
            place = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, place, distinct[new])
            self.counts = np.insert(self.counts, place, found)
        tokens = self.counts[np.searchsorted(self.known, distinct)][which]
        # A character that is no piece becomes one token per byte of its UTF-8 form.
        odd = np.flatnonzero((lengths == 1) & ~self.whole[symbols[starts]])
        tokens[odd] = 1 + np.searchsorted([0x80, 0x800, 0x10000], points[starts[odd]], side="right")
        total = np.append(0, np.cumsum(tokens))[np.searchsorted(starts, np.append(0, ends))]
        return np.diff(total)


def token_count(text: str | Column, model: bytes) -> Column:
    """Number of tokens of a text column; 0 for null and empty texts. ``model`` holds the bytes of the model file."""
    worker = SparkSession.active().sparkContext.broadcast({})

    def count(texts: pa.Array) -> pa.Array:
        # A broadcast value is one object per worker process, so the next task finds the counter warm.
        counter = worker.value.get("counter") or worker.value.setdefault("counter", PieceCounter(model))
        _, offsets = text_buffers(texts)
        out, at = [np.zeros(0, np.int64)], 0
        while at < len(texts):
            end = max(int(np.searchsorted(offsets, offsets[at] + BATCH)), at + 1)
            out.append(counter.count([t or "" for t in texts.slice(at, end - at).to_pylist()]))
            at = end
        return pa.array(np.concatenate(out))

    return F.arrow_udf(count, "bigint").asNondeterministic()(text)  # evaluated once, not per use


def with_token_counts(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text",
                      limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null texts count as empty. Columns of these names are replaced; all others and all rows stay as they are.
    ``tokenizer_dir`` holds the model file and defaults to ``$TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = file.read()
    text = F.col(f"`{text_col}`")
    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                              "n_tokens": token_count(text, model)})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every stored document in bytes and tokens, and whether it is over 4096 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return with_token_counts(docs).drop("text")
