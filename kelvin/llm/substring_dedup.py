"""Removal of long strings that occur earlier in the corpus.

Every string of 100 bytes holds an anchor: a 32-byte gram whose hash is the
smallest among the string's grams. Equal strings have equal anchors, so only
anchors that occur twice matter, and only with the bytes around them that a
string through the anchor can reach (its surroundings). Where surroundings are
equal, all occurrences but the first are repeats. Where they differ, the distinct
ones of an anchor are sorted by their suffixes (see ``suffix_array``), which
brings equal strings together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm.storage import written
from kelvin.llm.suffix_array import suffix_array
from kelvin.llm.words import mix

GRAM = 32
_BYTES = np.random.default_rng(7).integers(0, 2 ** 64, 256, np.uint64)
_STEP = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C17, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                                    0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def gram_hashes(raw: np.ndarray, doublings: int) -> np.ndarray:
    """Hash of the ``2 ** doublings`` bytes from each position."""
    h = _BYTES[raw]
    for i in range(doublings):
        h = h[:-(1 << i)] * _STEP[i] + h[1 << i:] if len(h) > 1 << i else h[:0]
    return mix(h)


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[:len(x) - width + span], x[width - span:]) if width > span else x


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, surroundings' hash and position of each anchor of a text."""
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    grams, width = gram_hashes(raw, 5), length - GRAM + 1
    least = _sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    left, right = at - (length - GRAM), at + length
    inside = (left >= 0) & (right <= len(raw))
    around = np.empty(len(at), np.uint64)
    wide = gram_hashes(raw, 6)
    cover = [*range(0, right[0] - left[0] - 64, 64), int(right[0] - left[0]) - 64]
    around[inside] = sum((mix(wide[left[inside] + c] + np.uint64(i)) for i, c in enumerate(cover)), np.uint64(0))
    for i in np.flatnonzero(~inside):
        before = min(int(at[i]), length - GRAM)
        part = text[at[i] - before:right[i]]
        around[i] = int.from_bytes(hashlib.blake2b(part, digest_size=8, salt=before.to_bytes(8)).digest())
    return grams[at], around, at


def comparable(pieces: list[tuple[object, int, bytes, int]], length: int) -> list[tuple[object, int, bytes]]:
    """Pieces that could share a string through their anchor, which lies at the given place.

    Such a string reaches at least half of its other bytes to one side of the
    anchor, and these must be the same in another piece.
    """
    half = (length - GRAM) // 2
    sides = [(p[max(0, at - half):at], p[at + GRAM:at + GRAM + half]) for *_, p, at in pieces]
    counts = [Counter(side) for side in zip(*sides, strict=True)]
    alike = [piece[:3] for piece, (before, after) in zip(pieces, sides, strict=True)
             if len(before) == half and counts[0][before] > 1 or len(after) == half and counts[1][after] > 1]
    joined: list[tuple[object, int, bytes]] = []
    for doc, start, piece in sorted(alike):  # pieces of one text may overlap
        if joined and joined[-1][0] == doc and start <= joined[-1][1] + len(joined[-1][2]):
            _, first, before = joined.pop()
            joined.append((doc, first, before + piece[first + len(before) - start:]))
        else:
            joined.append((doc, start, piece))
    return joined


def repeated_pieces(pieces: list[tuple[object, int, bytes]], length: int) -> list[tuple[object, int, bytes]]:
    """What remains of pieces of text without the bytes whose strings of ``length`` occur only once."""
    raw = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    sizes = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(sizes)
    at = np.arange(len(raw) - length + 1)
    at = at[at + length <= np.repeat(ends, sizes)[at]]
    wide = gram_hashes(raw, 6)
    hashes = sum((mix(wide[at + c] + np.uint64(i)) for i, c in enumerate([*range(0, length - 64, 64), length - 64])), np.uint64(0))
    _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = at[times[place] > 1]
    if not len(starts):
        return []
    owner = np.searchsorted(ends, starts, "right")
    new = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > length) | (np.diff(owner) > 0))))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] + length
    offset = (ends - sizes)[owner[new]]
    return [(pieces[o][0], pieces[o][1] + a, pieces[o][2][a:b])
            for o, a, b in zip(owner[new].tolist(), (first - offset).tolist(), (last - offset).tolist(), strict=True)]


def repeated_parts(pieces: list[tuple[object, int, bytes]], length: int) -> list[tuple[object, int, int]]:
    """Parts of pieces of text (id, start, bytes) covered by strings that occur in an earlier piece."""
    text = b"\xff".join(p[2] for p in pieces)  # a byte that no text holds
    owner, start = np.repeat(np.arange(len(pieces)), [len(p[2]) + 1 for p in pieces]), np.cumsum([0, *(len(p[2]) + 1 for p in pieces)])
    where = lambda s: (pieces[owner[s]][0], pieces[owner[s]][1] + int(s - start[owner[s]]))
    found, last, run = [], None, []
    for s in [*(s for s in suffix_array(text) if s + length < start[owner[s] + 1]), None]:
        here = None if s is None else text[s:s + length]
        if here != last and run:
            if len(run) > 1:
                first = min(run)
                found += [r for r in run if r != first]
            run = []
        if s is not None:
            run.append(where(s))
        last = here
    parts: list[list] = []
    for doc, at in sorted(found):
        if parts and parts[-1][0] == doc and at <= parts[-1][2]:
            parts[-1][2] = at + length
        else:
            parts.append([doc, at, at + length])
    return [tuple(p) for p in parts]


def sorted_repeats(pieces: list[tuple[object, int, bytes]], length: int) -> list[tuple[object, int, int]]:
    """Like ``repeated_parts``, where equal pieces are sorted once: all but the first are repeats as a whole."""
    firsts: dict[bytes, tuple[object, int]] = {}
    parts = []
    for doc, start, piece in sorted(repeated_pieces(pieces, length)):
        if piece in firsts:
            parts.append((doc, start, start + len(piece)))
        else:
            firsts[piece] = doc, start
    differing = repeated_pieces([(*place, piece) for piece, place in firsts.items()], length) if firsts else []
    return parts + (repeated_parts(differing, length) if differing else [])


def cut_parts(text: bytes, parts: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without its parts, and how many separate runs were removed."""
    gone = np.zeros(len(text) + 2, np.int8)
    for start, end in parts:
        gone[start + 1:end + 1] = 1
    return np.frombuffer(text, np.uint8)[gone[1:-1] == 0].tobytes(), int((np.diff(gone) == 1).sum())


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts earlier too.

    Earlier means in a document with a smaller id, or further to the front of
    the same one; strings are judged on the texts as given, and overlaps count.
    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    runs) and ``remaining`` (the other bytes in order). A null text counts as
    empty. Rows with a null id stay whole and make no other row a repeat; rows
    that repeat an id count as one place. Other columns are ignored.
    """
    if length < 64:
        raise ValueError("strings must be at least 64 bytes long")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    reach = length - GRAM

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1), strict=True):
                key, around, at = anchors(text.as_py().encode(), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.astype(np.int64)), pa.array(around.astype(np.int64)),
                     pa.repeat(i, len(at)), pa.array(at.astype(np.int32))], ["key", "around", "id", "at"])

    marked = texts.where("id is not null").mapInArrow(mark, f"key bigint, around bigint, id {kind}, at int")
    alike = Window.partitionBy("key")
    members = written(marked.select("*", F.count(F.lit(1)).over(alike).alias("n"), (F.min("around").over(alike) != F.max("around").over(alike)).alias(
        "differ")).where("n > 1").drop("n"), "anchors")
    firsts = written(members.groupBy("key", "around").agg(
        F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"), F.first("differ").alias("differ")), "surroundings")
    same = members.join(firsts.where("n > 1").select("key", "around", "first"), ["key", "around"]).where(
        F.struct("id", "at") > F.col("first")).select("id", (F.col("at") - reach).alias("start"), (F.col("at") + length).alias("end"))

    # Fetch the bytes of surroundings that differ: of each distinct one, the first occurrence.
    wanted = firsts.where("differ").select(F.col("first.id").alias("of"), F.struct("key", "first.at").alias("place")).groupBy(
        "of").agg(F.collect_list("place").alias("places"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, places in zip(*(batch.column(c) for c in range(3)), strict=True):
                raw, places = text.as_py().encode(), places.as_py()
                starts = [max(0, p["at"] - reach) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["key"] for p in places], pa.int64()), pa.repeat(i, len(places)), pa.array(starts, pa.int32()),
                     pa.array([raw[s:p["at"] + length] for s, p in zip(starts, places, strict=True)], pa.binary()),
                     pa.array([p["at"] - s for s, p in zip(starts, places, strict=True)], pa.int32())],
                    ["key", "id", "start", "piece", "anchor"])

    pieces = texts.join(wanted, F.col("id") == F.col("of")).select("id", "text", "places").mapInArrow(
        fetch, f"key bigint, id {kind}, start int, piece binary, anchor int")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []

        def found() -> pa.RecordBatch:
            alike = comparable(group, length) if len(group) > 1 else []
            parts = sorted_repeats(alike, length) if alike else []
            columns = list(zip(*parts, strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (id_type, pa.int32(), pa.int32()), strict=True)], ["id", "start", "end"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column("id").type
            for k, *piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if k != key and group:
                    yield found()
                    group = []
                key = k
                group.append(tuple(piece))
        if group:
            yield found()

    partly = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"id {kind}, start int, end int")
    parts = same.union(partly).groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("start", "end")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(1), batch.column(2), strict=True):
                raw = text.as_py().encode()
                clipped = [(max(0, p["start"]), min(len(raw), p["end"])) for p in parts.as_py() or []]
                left, runs = cut_parts(raw, [p for p in clipped if p[1] - p[0] >= length])
                rows.append((len(raw), len(raw) - len(left), runs, left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True))],
                ["id", "n_bytes", "n_removed", "n_spans", "remaining"])

    return texts.join(parts, F.col("id") == F.col("of"), "left").select("id", "text", "parts").mapInArrow(
        cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, remaining binary").withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each row of ``documents``, and a digest of what remains."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
