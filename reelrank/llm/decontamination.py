"""Benchmark decontamination: find passages of test questions and answers inside documents.

Texts are normalised to words of digits, letters and non-ASCII characters with A-Z in lower case. Every run
of ``window`` words of a benchmark item is a pattern. All patterns form one Aho-Corasick automaton, in which
each distinct benchmark word is one symbol, so a text is scanned once, word by word, whatever the number of
items, and a match tells its words' places in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

WINDOW_WORDS = 13
PERCENT = 5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOUND = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, contaminated: boolean, "
         "spans: array<struct<start: bigint, end: bigint>>>")


class Symbols(dict):
    """One character per benchmark word; every other word is a blank, which no pattern holds."""

    def __missing__(self, word: str) -> str:
        return self.get(word.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), " ")


def build_automaton(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
    """The symbols and automaton of ``(item_id, text)`` rows. A shorter item is one pattern, one without words none."""
    import ahocorasick

    symbols, owners = Symbols(), defaultdict(set)
    for item, text in items:
        words = [w.encode().lower().decode() for w in re.findall(WORD, text or "")]
        line = "".join(symbols.setdefault(w, chr(len(symbols) + 33)) for w in words)
        for k in range(max(len(line) - window + 1, min(len(line), 1))):
            owners[line[k:k + window]].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, owner in owners.items():
        automaton.add_word(pattern, (len(pattern), sorted(owner)))
    automaton.make_automaton()
    return dict(symbols), automaton if owners else None


def contamination(benchmark: DataFrame, text: str | Column, window: int = WINDOW_WORDS, percent: int = PERCENT,
                  item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """Struct column of what ``text`` shares with the benchmark.

    ``n_words``; ``n_hit``, the words inside any occurrence of a pattern; ``items``, the sorted ids of items with
    occurring patterns; ``contaminated``: words are hit, and they are at least ``percent`` of all; ``spans``: the
    hit stretches, in characters of the original text. A null or wordless text has no words, hits or spans, and
    neither has any text if the benchmark is empty. Items without an id or text are left out.

    The benchmark is a table of test questions, held in each worker; it may have up to a million distinct words.
    """
    rows = benchmark.select(F.col(item_col).cast("string"), item_text_col).dropna().collect()
    shared = benchmark.sparkSession.sparkContext.broadcast(build_automaton([tuple(r) for r in rows], window))

    def find(texts: pa.Array) -> pa.Array:
        symbols, automaton = shared.value
        symbols, split, out = Symbols(symbols), re.compile(WORD), []
        for text in texts:
            text = text.as_py() or ""
            words = split.findall(text)
            hit, items, spans = 0, set(), []
            found = list(automaton.iter("".join(map(symbols.__getitem__, words)))) if automaton and words else ()
            if found:
                edges = np.zeros(len(words) + 1, np.int64)
                for last, (length, owners) in found:
                    edges[last + 1 - length] += 1
                    edges[last + 1] -= 1
                    items.update(owners)
                inside = np.cumsum(edges) > 0
                hit = int(inside.sum())
                places = [m.span() for m in split.finditer(text)]
                turns = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0)).tolist()
                spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])]
            out.append({"n_words": len(words), "n_hit": hit, "items": sorted(items),
                        "contaminated": hit > 0 and 100 * hit >= percent * len(words), "spans": spans})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                        ("contaminated", pa.bool_()), ("spans", pa.list_(span))]))

    return F.arrow_udf(find, FOUND).asNondeterministic()(text)  # evaluated once, not per use


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    names = [F.col(f"row.{c}") for c in (f"`{c}`" for c in docs.columns)]
    return (docs.select(F.struct(*docs.columns).alias("row"), contamination(benchmark, text_col).alias("found"))
            .where("not found.contaminated").select(*names))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document shares with the stored benchmark."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return docs.select("doc_id", contamination(benchmark, "text").alias("f")).select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"), "f.contaminated", "f.spans")
