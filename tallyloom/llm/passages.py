"""Remove passages that already stand earlier in the corpus, byte for byte.

Prefix-free parsing: rolling-hash triggers cut all texts into phrases, so that
equal passages are cut alike wherever they stand. The distinct phrases are the
dictionary, their places in the corpus the parse. A phrase whose trigger stands
nowhere else holds no repeat, which settles most of the text at the cost of one
count. Of an equal phrase all places but the first are repeats as a whole. Only
phrases that share a trigger and differ need a closer look: a suffix array of
the dictionary groups their equal windows, and the parse puts each group in
corpus order, so that all but the first window are repeats.

No group of places grows with the corpus alone. Places of a phrase that stands
earlier in the same slice of documents are settled there and then. A trigger
that very many different phrases share (a common line between ever different
neighbours) is no group at all: its phrases are taken apart into windows, and
each window is a phrase of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.phrases import cut, gram_hashes, range_hashes, wide_hashes
from tallyloom.llm.suffixes import suffix_ranks
from tallyloom.llm.text import slices, text_bytes
from tallyloom.sources.tables import read_table

# Bits of the table that says which triggers stand in several places. Its size
# is fixed: when it fills up, more phrases are compared and none is lost.
FILTER_BITS = 27
CHUNK_BITS = 19
# Crowded triggers known to every task, at most, in each chunk of that table.
CROWDED_PER_CHUNK = 4096
# A repeat is packed as start << LENGTH_BITS | length.
LENGTH_BITS = 12
PARSE = "settled boolean, trigger long, phrase long, doc long, start long, windows int, content binary"


class Parsed:
    """Phrases of a slice of documents."""

    def __init__(self, texts: list[bytes], window: int):
        self.data = b"".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.stops = np.cumsum(lengths)
        grams = gram_hashes(self.data)
        self.first, self.windows, at = cut(grams, np.repeat(self.stops, lengths), window)
        self.trigger = grams[at].view(np.int64)
        self.phrase = range_hashes(wide_hashes(grams, window), self.first, self.windows + window - 1).view(np.int64)


def shared_triggers(docs: DataFrame, window: int, crowd: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A bit table of the triggers that stand in more than one place, the
    triggers that over ``crowd`` phrases share, and the number of places."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            found = Parsed(frame["text"].tolist(), window)
            trigger, places = np.unique(found.trigger, return_counts=True)
            different = found.trigger[np.unique(found.phrase, return_index=True)[1]]
            phrases = np.bincount(np.searchsorted(trigger, different), minlength=len(trigger))
            yield pd.DataFrame({"trigger": trigger, "places": places, "phrases": phrases})

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << CHUNK_BITS, bool)
        bits[frame["place"].to_numpy() & ((1 << CHUNK_BITS) - 1)] = True
        crowded = frame[frame["phrases"] > crowd].nlargest(CROWDED_PER_CHUNK, "phrases")["trigger"]
        return pd.DataFrame({
            "chunk": frame["chunk"][:1], "bits": [np.packbits(bits).tobytes()],
            "crowded": [crowded.to_numpy()], "places": [frame["places"].sum()],
        })

    counts = docs.select("text").mapInPandas(find, "trigger long, places long, phrases long")
    counts = counts.groupBy("trigger").agg(F.sum("places").alias("places"), F.sum("phrases").alias("phrases"))
    place = F.col("trigger").bitwiseAND((1 << FILTER_BITS) - 1)
    several = counts.filter("places > 1").groupBy(place.alias("place")).agg(
        F.max_by("trigger", "phrases").alias("trigger"), F.max("phrases").alias("phrases"), F.sum("places").alias("places")
    )
    chunks = several.withColumn("chunk", F.shiftright("place", CHUNK_BITS)).groupBy("chunk")
    table = np.zeros((1 << (FILTER_BITS - CHUNK_BITS), 1 << (CHUNK_BITS - 3)), np.uint8)
    crowds, total = [np.zeros(0, np.int64)], 0
    for chunk, bits, crowded, places in chunks.applyInPandas(gather, "chunk long, bits binary, crowded array<long>, places long").collect():
        table[chunk] = np.frombuffer(bits, np.uint8)
        crowds.append(np.asarray(crowded, np.int64))
        total += places
    return table.reshape(-1), np.sort(np.concatenate(crowds)), total


def later_places(phrase: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which places of a phrase come after its first one."""
    order = np.lexsort((start, doc, phrase))
    fresh = np.ones(len(order), bool)
    fresh[1:] = phrase[order[1:]] != phrase[order[:-1]]
    origin = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    later = np.empty(len(order), bool)
    later[order] = (doc[order] != doc[origin]) | (start[order] != start[origin])
    return later


def runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single windows joined into runs: document, first window, windows."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    head = np.flatnonzero(fresh)
    last = np.append(head[1:], len(doc))[: len(head)] - 1
    return doc[head], start[head], start[last] - start[head] + 1


def phrase_places(frame: pd.DataFrame, window: int, table: np.ndarray, crowded: np.ndarray) -> Iterator[pd.DataFrame]:
    """Places of the phrases that may hold repeats, in a slice of documents.

    ``settled`` places are repeats for certain. The others are the first of
    their phrase in the slice and carry its bytes; single windows of crowded
    triggers are known by their hash and carry none.
    """
    found = Parsed(frame["text"].tolist(), window)
    place = found.trigger & ((1 << FILTER_BITS) - 1)
    hot = np.flatnonzero((table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1)
    first, windows, phrase, trigger = found.first[hot], found.windows[hot], found.phrase[hot], found.trigger[hot]
    owner = np.searchsorted(found.stops, first, side="right")
    doc, start = frame["doc"].to_numpy()[owner], first - np.concatenate(([0], found.stops))[owner]

    def settled(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"settled": True, "trigger": 0, "phrase": 0, "doc": doc, "start": start, "windows": windows, "content": b""})

    later = later_places(phrase, doc, start)
    yield settled(doc[later], start[later], windows[later])
    apart = ~later & np.isin(trigger, crowded)
    whole = np.flatnonzero(~later & ~apart)
    content = [found.data[a:b] for a, b in zip(first[whole].tolist(), (first + windows + window - 1)[whole].tolist())]
    yield pd.DataFrame({
        "settled": False, "trigger": trigger[whole], "phrase": phrase[whole], "doc": doc[whole],
        "start": start[whole], "windows": windows[whole], "content": content,
    })
    if apart.any():
        counts = windows[apart]
        pieces = [found.data[a:b] for a, b in zip(first[apart].tolist(), (first[apart] + counts + window - 1).tolist())]
        levels = wide_hashes(gram_hashes(b"".join(pieces)), window)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        doc, start = np.repeat(doc[apart], counts), np.repeat(start[apart], counts) + inside
        # Each piece is window - 1 bytes longer than it has windows.
        at = np.arange(counts.sum()) + np.repeat(np.arange(len(counts)) * (window - 1), counts)
        phrase = range_hashes(levels, at, np.full(len(at), window)).view(np.int64)
        later = later_places(phrase, doc, start)
        yield settled(*runs(doc[later], start[later]))
        yield pd.DataFrame({
            "settled": False, "trigger": phrase[~later], "phrase": phrase[~later], "doc": doc[~later],
            "start": start[~later], "windows": 1, "content": b"",
        })


def repeated_windows(frame: pd.DataFrame, window: int) -> Iterator[pd.DataFrame]:
    """Repeats among the phrases of some triggers, of which ``frame`` has all
    places: ``doc`` and packed ``span``."""
    settled = frame["settled"].to_numpy()
    yield spans(*(frame[name].to_numpy()[settled] for name in ("doc", "start", "windows")), window)
    frame = frame[~settled].reset_index(drop=True)
    doc, start, windows = (frame[name].to_numpy() for name in ("doc", "start", "windows"))
    later = later_places(frame["phrase"].to_numpy(), doc, start)
    yield spans(doc[later], start[later], windows[later], window)
    parse = frame[~later].drop_duplicates("phrase")
    parse = parse[parse.duplicated("trigger", keep=False)].sort_values("trigger")
    group = (parse["content"].str.len().cumsum() // (1 << 20)).groupby(parse["trigger"]).transform("min")
    for _, some in parse.groupby(group.to_numpy()):
        yield equal_windows(some, window)


def equal_windows(parse: pd.DataFrame, window: int) -> pd.DataFrame:
    """All but the first of each group of equal windows of distinct phrases."""
    lengths = parse["content"].str.len().to_numpy(np.int64)
    dictionary = np.frombuffer(b"".join(parse["content"]) + bytes(8), np.uint8)
    stops = np.cumsum(lengths)
    words = np.lib.stride_tricks.sliding_window_view(dictionary, 8)[: stops[-1]]
    codes = np.ascontiguousarray(words).view(">u8").reshape(-1).astype(np.uint64)
    half = 1 << (int(window).bit_length() - 1)
    _, levels = suffix_ranks(codes, np.repeat(stops, lengths), depth=half, width=8)
    counts = parse["windows"].to_numpy(np.int64)
    owner = np.repeat(np.arange(len(parse)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (stops - lengths)[owner] + inside
    doc, start = parse["doc"].to_numpy()[owner], parse["start"].to_numpy()[owner] + inside
    left, right = levels[-1][at], levels[-1][at + window - half]
    order = np.lexsort((start, doc, right, left))
    left, right, doc, start = left[order], right[order], doc[order], start[order]
    fresh = np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
    origin = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    copy = (doc != doc[origin]) | (start != start[origin])
    return spans(*runs(doc[copy], start[copy]), window)


def spans(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, window: int) -> pd.DataFrame:
    """Packed spans; long runs of windows are cut so that lengths fit."""
    most = (1 << LENGTH_BITS) - 1 - window
    parts = np.maximum(1, -(-windows // most))
    owner = np.repeat(np.arange(len(doc)), parts)
    skip = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    length = np.minimum(windows[owner] - skip, most) + window - 1
    return pd.DataFrame({"doc": doc[owner], "span": (start[owner] + skip) << LENGTH_BITS | length})


def remove_spans(text: bytes, packed: np.ndarray) -> tuple[bytes, int]:
    """The text without the packed spans, and the number of gaps."""
    gone = np.zeros(len(text) + 1, np.int32)
    np.add.at(gone, packed >> LENGTH_BITS, 1)
    np.add.at(gone, (packed >> LENGTH_BITS) + (packed & ((1 << LENGTH_BITS) - 1)), -1)
    keep = np.cumsum(gone)[:-1] == 0
    return np.frombuffer(text, np.uint8)[keep].tobytes(), int(np.count_nonzero(np.diff(keep.astype(np.int8), prepend=1) == -1))


def drop_repeats(docs: DataFrame, window: int = 100, group_rows: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` (bytes left over), ``n_bytes``, ``n_spans`` per row.

    Every byte covered by a string of ``window`` bytes that also starts earlier
    (smaller id, or same id and earlier start) is removed; strings are judged on
    the input. Null texts are empty; rows without an id come last, in an order of
    their own. Rows that share an id must share their text: they are one document,
    given several times, and so are equal texts without an id. Triggers that over
    ``group_rows`` phrases share are compared window by window.
    """
    # Rows without an id follow all others, each known by its text.
    unnamed = F.lit(1 << 62) + F.xxhash64(text_bytes(text_col)).bitwiseAND((1 << 62) - 1)
    key = F.col(id_col).cast("long")
    rows = docs.select(key.alias("id"), F.coalesce(key, unnamed).alias("doc"), text_bytes(text_col).alias("text"))
    table, crowded, places = shared_triggers(rows, window, group_rows)
    known = docs.sparkSession.sparkContext.broadcast((table, crowded))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield from phrase_places(frame, window, *known.value)

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(list(repeated_windows(frame, window)))

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left = [(t, 0) if s is None else remove_spans(t, np.asarray(s, np.int64)) for t, s in zip(frame["text"], frame["spans"])]
            yield pd.DataFrame({
                "id": frame["id"], "text": [t for t, _ in left], "n_bytes": frame["text"].str.len(), "n_spans": [n for _, n in left],
            })

    # Settled places only pass through, so they spread by document.
    spread = F.xxhash64(F.when(F.col("settled"), F.col("doc")).otherwise(F.col("trigger")))
    parsed = rows.mapInPandas(parse, PARSE).withColumn("part", F.pmod(spread, F.lit(places // group_rows + 1)))
    repeats = parsed.groupBy("part").applyInPandas(settle, "doc long, span long")
    lists = repeats.groupBy("doc").agg(F.collect_list("span").alias("spans"))
    return rows.join(lists, "doc", "left").mapInPandas(clean, "id long, text binary, n_bytes long, n_spans long")


def run_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    left = drop_repeats(read_table(spark, data_dir, "documents"), window=100)
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("text")).alias("n_removed"), "n_spans",
        F.sha2("text", 256).alias("kept_sha256"),
    )
