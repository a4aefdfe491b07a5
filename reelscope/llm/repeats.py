"""Remove passages that occur more than once, byte by byte, from a corpus of any size.

A byte goes if a string of `min_bytes` bytes covers it that starts at another
place too, in the same or in another document. To find these strings without
comparing documents, every window of that length is filed under its anchor: the
short gram inside it with the smallest hash. Equal windows have equal anchors,
so only windows with a repeated anchor are looked at again:

* If all windows around an anchor occur elsewhere as one string, they repeat.
* At the edges of a passage they only partly do. There windows are cut down to
  the few bytes in which they can differ, gathered by the long string that they
  share, and a suffix array of each batch brings equal windows side by side.
  Where a string is so common that its windows would burden one task, they are
  counted over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelscope.llm.suffixes import suffix_array
from reelscope.llm.tables import stored, stored_meanwhile

BUFFER_BITS = 18
SEGMENT = 1 << 16
SYMBOLS_AT_ONCE = 200_000
#: Windows around an anchor with more surroundings than this are counted one by one, over all tasks.
SURROUNDINGS_AT_ONCE = 10_000
#: Number of neighbouring windows that are told apart by one suffix array entry each.
WIDTH = 12
_SPAN = "doc long, start int, end int"


class _RollingHash:
    """64-bit hashes of all substrings of a buffer, from one running sum."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        base = int(random.integers(1 << 62)) * 2 + 1
        size = (1 << BUFFER_BITS) + 1
        self.values = random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers, self.inverses = (np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
        for factors in (self.powers, self.inverses):
            factors[0] = 1
            np.cumprod(factors, out=factors)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out


def _anchors(data: np.ndarray, lengths: np.ndarray, min_bytes: int, gram: int, first: _RollingHash, second: _RollingHash):
    """Runs of windows with the same anchor: (text number, first window, further windows, anchor's distance, two hashes)."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    sums = first.sums(data)
    grams = (sums[gram:] - sums[:-gram]) * first.inverses[: len(data) - gram + 1]
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    low = np.uint64((1 << BUFFER_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    wide, size = min_bytes - gram + 1, 1
    while 2 * size <= wide:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if wide > size:
        least = np.minimum(least[: size - wide], least[wide - size :])
    windows = np.flatnonzero(owner[: len(least)] == owner[min_bytes - 1 :])
    anchors = (least[windows] & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(windows) else np.zeros(0, int)
    lo, hi, anchor = windows[starts], windows[np.append(starts[1:], len(windows)) - 1], anchors[starts]
    sums = second.sums(data)
    whole = (sums[hi + min_bytes] - sums[lo]) * second.inverses[lo]
    whole ^= ((anchor - lo) * 1_000_003 + hi - lo).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return owner[lo], lo, hi - lo, anchor - lo, grams[anchor].view(np.int64), whole.view(np.int64)


def anchor_rows(docs: DataFrame, min_bytes: int) -> DataFrame:
    """(doc, start, further, distance, gram, context) of every run of windows that share an anchor."""
    gram = max(1, min_bytes * 8 // 25)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = _RollingHash(1), _RollingHash(2)
        step = max(SEGMENT, min_bytes)

        def rows(held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
            docs_, offsets, parts = zip(*held)
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            text, lo, further, distance, hashed, context = _anchors(
                np.frombuffer(b"".join(parts), np.uint8), lengths, min_bytes, gram, first, second
            )
            starts = lo - (np.cumsum(lengths) - lengths)[text] + np.array(offsets)[text]
            columns = {"doc": np.array(docs_)[text], "start": starts, "further": further, "distance": distance}
            return pd.DataFrame(columns | {"gram": hashed, "context": context})

        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["bytes"]):
                for at in range(0, len(text) - min_bytes + 1, step):
                    part = text[at : at + step + min_bytes - 1]
                    if size + len(part) >= 1 << BUFFER_BITS:
                        yield rows(held)
                        held, size = [], 0
                    held.append((doc, at, part))
                    size += len(part)
        if held:
            yield rows(held)

    return docs.select("doc", "bytes").mapInPandas(find, "doc long, start int, further int, distance int, gram long, context long")


def _cores(samples: DataFrame, min_bytes: int) -> DataFrame:
    """Cut runs of windows into pieces of up to WIDTH windows around the string that they all hold."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, start, further, distance, text in batch.itertuples(index=False):
                for piece in range((distance - further) // WIDTH, distance // WIDTH + 1):
                    least, most = piece * WIDTH, piece * WIDTH + WIDTH - 1
                    far, near = min(most, distance), max(least, distance - further)
                    a, b = distance - least, distance - most + min_bytes
                    core = xxhash.xxh3_128_digest(text[a:b], piece)
                    rows.append((core, text[distance - far : a], text[b : distance - near + min_bytes], doc, start + distance - far))
            yield pd.DataFrame(rows, columns=["core", "left", "right", "doc", "start"])

    return samples.mapInPandas(cut, "core binary, left binary, right binary, doc long, start int")


def equal_windows(groups: list[list[tuple[bytes, bytes]]]) -> list[list[np.ndarray]]:
    """For groups of (left, right) around one shared string each: which windows of WIDTH symbols occur twice.

    The shared string counts as one symbol. Neighbours in the suffix array that
    agree on WIDTH symbols are equal windows.
    """
    symbols, starts = [np.zeros(1, np.int64)], []
    at = 1
    for number, group in enumerate(groups):
        for left, right in group:
            symbols += [np.frombuffer(left, np.uint8) + np.int64(1), np.array([257 + number]), np.frombuffer(right, np.uint8) + np.int64(1), np.zeros(1, np.int64)]
            starts.append((at, len(left) + len(right) + 2 - WIDTH))
            at += len(left) + len(right) + 2
    text = np.concatenate(symbols)
    is_window = np.zeros(len(text), bool)
    for first, n in starts:
        is_window[first : first + n] = True
    order = suffix_array(text)
    order = order[is_window[order]]
    same = np.ones(max(0, len(order) - 1), bool)
    for k in range(WIDTH):
        same &= text[order[:-1] + k] == text[order[1:] + k]
    twice = np.zeros(len(text), bool)
    twice[order[:-1][same]] = True
    twice[order[1:][same]] = True
    found = iter([twice[first : first + n] for first, n in starts])
    return [[next(found) for _ in group] for group in groups]


def _edge_spans(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Spans of repeated windows among pieces, which arrive sorted by core."""

    def spans(groups: list[dict]) -> pd.DataFrame:
        rows = []
        for group, repeated in zip(groups, equal_windows([list(g) for g in groups])):
            for places, windows in zip(group.values(), repeated):
                windows = windows | (len(places) > 1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], windows, [0]]))).tolist()
                for a, b in zip(edges[::2], edges[1::2]):
                    rows += [(doc, start + a, start + b - 1 + min_bytes) for doc, start in places]
        return pd.DataFrame(rows, columns=["doc", "start", "end"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        core, group, groups, size = None, {}, [], 0
        for batch in batches:
            for new, left, right, doc, start in batch.itertuples(index=False):
                if new != core:
                    if len(group) > 1 or any(len(places) > 1 for places in group.values()):
                        groups.append(group)
                        size += sum(len(a) + len(b) + 2 for a, b in group)
                    core, group = new, {}
                    if size > SYMBOLS_AT_ONCE:
                        yield spans(groups)
                        groups, size = [], 0
                group.setdefault((left, right), set()).add((doc, start))
        if len(group) > 1 or any(len(places) > 1 for places in group.values()):
            groups.append(group)
        if groups:
            yield spans(groups)

    return pieces.repartition("core").sortWithinPartitions("core").mapInPandas(find, _SPAN)


def _counted_spans(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """The same spans where too many pieces may share a core for one task: every window is counted by itself."""
    pieces = stored(pieces, "common-pieces")
    n_windows = F.octet_length("left") + F.octet_length("right") + 2 - WIDTH
    windows = pieces.withColumn("skip", F.explode(F.sequence(F.lit(0), n_windows - 1))).select(
        "core",
        F.expr("substring(left, skip + 1)").alias("left"),
        F.expr(f"substring(right, 1, {WIDTH - 1} - octet_length(left) + skip)").alias("right"),
        "doc",
        (F.col("start") + F.col("skip")).alias("start"),
    )
    key = ["core", "left", "right"]
    twice = stored(windows.groupBy(key).count().where("count > 1").select(key), "repeated-windows")
    return windows.join(twice, key).select("doc", "start", (F.col("start") + min_bytes).alias("end"))


def repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """(doc, start, end) of byte ranges made of repeated windows; ranges of a document may overlap or repeat.

    `docs` has doc (long) and bytes (binary); rows with the same doc are copies of each other.
    """
    # Lists of keys are written before they are joined, so that Spark can split a very common key over tasks.
    with stored_meanwhile(anchor_rows(docs, min_bytes), "anchors") as found:
        twice = stored(found.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
        anchors = stored(found.join(twice, "gram"), "repeated-anchors")
    place = F.struct("doc", "start", "further", "distance")
    contexts = stored(anchors.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(place).alias("place")), "contexts")
    whole = anchors.join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"])
    whole = whole.select("doc", "start", (F.col("start") + F.col("further") + min_bytes).alias("end"))
    mixed = stored(contexts.groupBy("gram").agg(F.count("*").alias("surroundings")).where("surroundings > 1"), "mixed-grams")
    cut = F.expr(f"substring(bytes, start + 1, further + {min_bytes})").alias("text")

    def pieces(grams: DataFrame) -> DataFrame:
        samples = contexts.join(grams.select("gram"), "gram").select("place.*")
        return _cores(docs.join(samples, "doc").select("doc", "start", "further", "distance", cut), min_bytes)

    common = F.col("surroundings") > SURROUNDINGS_AT_ONCE
    found = whole.unionByName(_edge_spans(pieces(mixed.where(~common)), min_bytes))
    if not mixed.where(common).isEmpty():
        found = found.unionByName(_counted_spans(pieces(mixed.where(common)), min_bytes))
    return found


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_bytes: int = 200, kept_col: str = "kept", removed_col: str = "removed"
) -> DataFrame:
    """Take every repeated passage of `min_bytes` or more bytes out of every document that has it.

    All rows and columns stay; added (or replaced) are `kept_col`, the UTF-8
    bytes that remain, and `removed_col`, the removed byte ranges as an array of
    (start, end) in order. Null texts count as empty and lose nothing. Repeated
    rows are repeats like any others. An empty table gives an empty result.
    """
    def data(text: Column) -> Column:
        return F.coalesce(F.encode(text, "utf-8"), F.lit(b""))

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"))
    found = repeated_spans(rows.select("doc", data(F.col("row").getField(text_col)).alias("bytes")), min_bytes)
    found = found.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc", "of")

    @pandas_udf("kept binary, removed array<struct<start: int, end: int>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, spans):
            merged: list[dict] = []
            for r in sorted(ranges if ranges is not None else (), key=lambda r: r["start"]):
                if merged and r["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                else:
                    merged.append(dict(r))
            edges = [0, *(x for r in merged for x in (r["start"], r["end"])), len(text)]
            out.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged))
        return pd.DataFrame(out, columns=["kept", "removed"])

    joined = rows.join(found, F.col("doc") == F.col("of"), "left")
    joined = joined.select("row", cut(data(F.col("row").getField(text_col)), "spans").alias("cut"))
    names = [c for c in docs.columns if c.lower() not in (kept_col.lower(), removed_col.lower())]
    return joined.select(*[F.col("row").getField(c).alias(c) for c in names], F.col("cut.kept").alias(kept_col), F.col("cut.removed").alias(removed_col))


def cut_at_characters(text: Column | str, removed: Column | str) -> Column:
    """`text` without the byte ranges of `removed`; a character that loses some of its bytes goes whole."""
    text = F.col(text) if isinstance(text, str) else text
    data = F.encode(text, "utf-8")

    def inside(place: Column) -> Column:
        """Whether the byte at `place` continues a character."""
        return F.substring(data, place + 1, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))

    def moved(place: Column, step: int) -> Column:
        """The nearest start of a character at or beyond `place`, which is at most three bytes away."""
        found = F.when(~inside(place), place)
        for far in (1, 2):
            found = found.when(~inside(place + far * step), place + far * step)
        return found.otherwise(place + 3 * step)

    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda span: moved(span["end"], 1)))
    ends = F.concat(F.transform(removed, lambda span: moved(span["start"], -1)), F.array(F.octet_length(text)))
    parts = F.zip_with(starts, ends, lambda start, end: F.substring(data, start + 1, F.greatest(end - start, F.lit(0))).cast("string"))
    return F.array_join(parts, "")
