"""Fill-in-the-middle examples: a text's middle moves to its end, so that a model learns to write it from both sides.

All texts of a batch are rearranged at once, byte by byte. Their cuts are scanned first. Each piece between two
cuts moves by one distance, so the distances are stored as differences at the cuts alone; their cumulative sum
tells every byte where it goes, and one scatter writes all outputs. Restoring scans the outputs for the marks,
derives the same distances and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import BLANKS, text_buffers
from reelrank.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
FORMS = ("plain", "psm", "spm")
SEED = 42
#: Percentage of texts that are rearranged, and of those the percentage that start with their suffix.
RATE, SUFFIX_FIRST = 50, 80
#: Bytes that are moved at a time.
BLOCK = 1 << 20
EXAMPLE = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


def displaced(starts: np.ndarray, shifts: np.ndarray, total: int):
    """Blocks ``from, to, places``: where each byte of ``total`` goes if the pieces at ``starts`` move by ``shifts``.

    ``starts`` ascend from 0. Pieces may be empty: of those with one start, the last counts.
    """
    change, carried = np.diff(shifts, prepend=0), 0
    for at in range(0, total, BLOCK):
        end = min(at + BLOCK, total)
        here = slice(*np.searchsorted(starts, [at, end]))
        steps = np.zeros(end - at, np.int64)
        np.add.at(steps, starts[here] - at, change[here])
        steps[0] += carried
        moved = np.cumsum(steps)
        carried = moved[-1]
        yield at, end, moved + np.arange(at, end)


def mark_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, kind (0 to 2) and text of every mark in the texts between ``offsets``, in order."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[data[at + 2] == ord(">")]
    kind = np.full(256, -1)
    kind[[ord(m[1]) for m in MARKS]] = range(3)
    found, row = kind[data[at + 1]], np.searchsorted(offsets, at, side="right") - 1
    inside = (found >= 0) & (at + 3 <= offsets[row + 1])
    return at[inside], found[inside], row[inside]


def cut_tokens(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of every text, and the bytes at which its prefix and its middle end.

    A token is a word with the blanks before it, or the blanks at the end of a text. The cuts fall after ``draws``
    (two columns) modulo ``tokens + 1`` tokens.
    """
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    blank = blank[data]
    last = np.append(~blank[:-1] & blank[1:], False)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    first = np.searchsorted(ends, offsets, side="right")
    n = np.diff(first)
    units = np.sort(draws % (n[:, None] + 1), axis=1)
    at = np.append(ends, 0)[first[:-1, None] + units - 1]
    return n, *np.where(units > 0, at, offsets[:-1, None]).T


def rearranged(texts: pa.Array, draws: np.ndarray, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> pa.StructArray:
    """The ``EXAMPLE`` of every text, given four random numbers for each: two cuts, whether to rearrange, and the form."""
    data, offsets = text_buffers(texts)
    data, offsets = data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)
    n, cut, until = cut_tokens(data, offsets, draws[:, :2])
    form = np.where(draws[:, 3] % 100 < suffix_first, 2, 1)
    form[mark_places(data, offsets)[2]] = 0
    form[(draws[:, 2] % 100 >= rate) | (np.diff(offsets) == 0)] = 0

    size = np.diff(offsets) + 9 * (form > 0)
    out_offsets = np.append(0, np.cumsum(size))
    out, start = np.zeros(out_offsets[-1], np.uint8), out_offsets[:-1]
    prefix, suffix = cut - offsets[:-1], offsets[1:] - until
    psm, spm = form == 1, form == 2
    # Where the marks before the prefix, suffix and middle stand; the pieces follow them.
    marks = start + np.array([spm * (suffix + 3), psm * (prefix + 3), prefix + suffix + 6])
    pieces = np.where(form > 0, marks[[0, 2, 1]] + 3, start + [prefix * 0, prefix, until - offsets[:-1]])
    sources = np.array([offsets[:-1], cut, until])
    for at, end, places in displaced(sources.T.ravel(), (pieces - sources).T.ravel(), len(data)):
        out[places] = data[at:end]
    for place, mark in zip(marks, MARKS):
        out[place[form > 0, None] + np.arange(3)] = np.frombuffer(mark.encode(), np.uint8)

    chars = lambda a, b: np.array([np.count_nonzero(data[i:j] & 0xC0 != 0x80) if f else 0
                                   for i, j, f in zip(a.tolist(), b.tolist(), form)], np.int64)
    plain = form == 0
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(np.array(FORMS)[form].tolist(), pa.string()), pa.array(chars(offsets[:-1], cut), mask=plain),
         pa.array(chars(cut, until), mask=plain), _strings(out, out_offsets)],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts of rearranged ``outputs``, found by their marks; plain outputs are the texts themselves."""
    data, offsets = text_buffers(outputs)
    data, offsets = data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)
    moved = forms != FORMS[0]
    at, kind, row = mark_places(data, offsets)
    at, kind, row = (x[moved[row]] for x in (at, kind, row))
    # Each piece lasts from behind its mark to the next mark or the end; its mark's kind tells its place in the text.
    begins = np.tile(offsets[:-1, None], 3)
    lengths = np.stack([np.diff(offsets), *np.zeros((2, len(forms)), np.int64)], axis=1)
    order = np.array([0, 2, 1])[kind]
    begins[row, order] = at + 3
    ends = np.append(at[1:], 0)
    final = np.append(row[1:] != row[:-1], True)[:len(row)]
    lengths[row, order] = np.where(final, offsets[row + 1], ends[:len(row)]) - at - 3
    text_offsets = np.append(0, np.cumsum(lengths.sum(axis=1)))
    places = np.cumsum(lengths.ravel()) - lengths.ravel()
    out = np.zeros(text_offsets[-1], np.uint8)
    for a, b, source in displaced(places, begins.ravel() - places, len(out)):
        out[a:b] = data[source]
    return _strings(out, text_offsets)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``example``: ``n, form, prefix_chars, middle_chars, output``.

    ``rate`` per cent of the texts are cut in three at random gaps between tokens and rearranged: ``psm`` is prefix,
    suffix, middle, and ``spm`` is suffix, prefix, middle, each behind its mark. The others are ``plain``: their
    output is the text. So are null and empty texts, and texts that already hold a mark. What is drawn depends on
    the seed and the id alone: rows of one id are cut alike, and null ids count as an empty id.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(hashed, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])

    def make(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return rearranged(texts, numbers.flatten().to_numpy().reshape(-1, 4), rate, suffix_first)

    return docs.withColumn("example", F.arrow_udf(make, EXAMPLE).asNondeterministic()(F.col(f"`{text_col}`"), draws))


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    return F.arrow_udf(lambda o, f: restored(o, np.array(f.to_pylist(), object)), "string")(output, form)


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every stored document is rearranged, with checksums of the output and of the text restored from it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    made = fill_in_middle(docs).select("doc_id", "example.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
