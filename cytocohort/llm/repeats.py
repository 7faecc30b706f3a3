"""Remove passages that already occurred: long repeated byte strings, found with suffix arrays.

A byte goes if a string of `LENGTH` bytes over it also starts earlier, in a document of smaller id or further up in
its own.  Comparing all suffixes of a corpus would move every text many times, so the text is first cut down:

1. Each string of LENGTH bytes has an anchor, its shorter substring with the smallest hash.  Equal strings
   have equal anchors, so a string whose anchor occurs once in the corpus is unique.
2. The stretches around repeated anchors are dealt into shards by anchor, so equal strings meet.  Equal
   stretches of one task are settled there: all but the first go.
   An anchor of very many documents is dealt over several shards.
3. Each shard sorts the suffixes of its stretches by prefix doubling (only groups that are still tied are
   sorted again), and common prefixes of neighbours show which strings are equal.  Shards are of bounded size.
4. Where the stretches of one anchor fill several shards, each reports the first place of every string, and those
   places meet by the string's hash: all but the earliest repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm.words import mix, pieces, text_bytes, window_keys
from cytocohort.sources.stage import stage

LENGTH = 100
ANCHOR = 32
SHARD_BYTES = 2 << 20
#: Documents whose stretches around one anchor go to one shard.
SHARD_DOCUMENTS = 8192


def anchors(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Stretches of all texts whose LENGTH-byte strings share an anchor: text number, first
    string's start (byte of the piece), number of strings, anchor hash."""
    data, offsets = text_bytes(column)
    keys = window_keys(data, ANCHOR)
    reach = LENGTH - ANCHOR + 1
    if len(keys) < reach:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    # The leftmost smallest hash of each string: the hash's upper half with the position below it.
    low = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    n = len(keys) - reach + 1
    at = (np.minimum(low[:n], low[reach - span :][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that run over a text's end do not count.
    inside = np.zeros(n + 1, dtype=np.int8)
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:n], dtype=np.int8) > 0
    new = np.ones(n, dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    opening = np.zeros(n, dtype=bool)
    opening[offsets[long]] = True
    first = np.flatnonzero((new | opening) & inside)
    count = np.diff(np.append(np.cumsum(inside)[first] - 1, inside.sum()))
    return np.searchsorted(offsets, first, side="right") - 1, first, count, mix(keys[at[first]])


def _report_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every document.  One that repeats within the piece is settled: it is reported as such for each
    document, and once without a document for other tasks."""
    for piece in pieces(batches, "text"):
        text, _, _, key = anchors(piece.column("text"))
        order = np.argsort(key, kind="stable")
        text, key = text[order], key[order]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]]) if len(key) else np.zeros(1, bool)
        again = same[1:] | same[:-1] if len(key) else np.empty(0, bool)
        marks = key[again & ~same[:-1]] if len(key) else key
        ids = piece.column("id").take(pa.array(text))
        keys = np.concatenate([key, marks]).view(np.int64)
        settled = np.concatenate([again, np.zeros(len(marks), bool)])
        deal = np.where(settled, mix(np.arange(len(settled), dtype=np.uint64)).view(np.int64), keys)
        yield pa.RecordBatch.from_arrays([pa.array(deal), pa.array(keys), pa.concat_arrays([ids, pa.nulls(len(marks), pa.int64())]), pa.array(settled)], names=["deal", "key", "id", "settled"])


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """All rows of a task, which may have no batch at all."""
    held = list(batches)
    return pa.Table.from_batches(held) if held else pa.table({})


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _table(batches)
    if rows.num_rows:
        key, settled = rows.column("key").to_numpy(), rows.column("settled").to_numpy()
        marked = rows.column("id").is_null().to_numpy()
        ordered = np.sort(key[~settled])
        repeated = np.union1d(ordered[1:][ordered[1:] == ordered[:-1]], key[marked])
        found = repeated[np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)] == key if len(repeated) else np.zeros(len(key), bool)
        yield from rows.filter(pa.array((settled | found) & ~marked)).select(["id", "key"]).to_batches()


def _stretches(batches: Iterator[pa.RecordBatch], hot: np.ndarray, shards: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches around repeated anchors: key, id, start, n (strings), part (their bytes), split; part is null where an
    equal stretch of the same piece comes earlier.  The anchors `hot` (sorted) are split into as many keys as `shards` says."""
    for piece in pieces(batches, "text"):
        wanted = piece.column("keys")
        text, first, count, key = anchors(piece.column("text"))
        owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()) * wanted.is_valid().to_numpy(zero_copy_only=False))
        listed = np.unique(mix(wanted.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64))
        asked = mix(key) + text.astype(np.uint64)
        hit = listed[np.minimum(np.searchsorted(listed, asked), len(listed) - 1)] == asked if len(listed) else np.zeros(len(key), bool)
        text, first, count, key = text[hit], first[hit], count[hit], key[hit]
        data, offsets = text_bytes(piece.column("text"))
        ids = piece.column("id").to_numpy(zero_copy_only=False)
        start = first - offsets[text]
        raw, seen, parts = data.tobytes(), {}, [None] * len(text)
        for i in np.lexsort((start, ids[text])).tolist():
            part, place = raw[first[i] : first[i] + count[i] + LENGTH - 1], (ids[text[i]], start[i])
            if seen.setdefault(part, place) == place:  # the first, or the same place of a repeated row
                parts[i] = part
        settled = np.array([p is None for p in parts], dtype=bool)
        split = np.zeros(len(key), dtype=bool)
        if len(hot):
            at = np.minimum(np.searchsorted(hot, key), len(hot) - 1)
            split = hot[at] == key
            shard = mix(ids[text].astype(np.int64).view(np.uint64)) % shards[at]
            key = np.where(split, mix(key + shard), key)
        deal = np.where(settled, mix(np.arange(len(text), dtype=np.uint64)).view(np.int64), key.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(deal), pa.array(ids[text].astype(np.int64)), pa.array(start), pa.array(count), pa.array(parts, pa.binary()), pa.array(split)], names=["key", "id", "start", "n", "part", "split"])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `data` ordered by at least the first `depth` bytes from there on."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    head = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(n + 1, dtype=np.int64)  # the place behind the end ranks first
    group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank[order] = group + 1
    size = 8
    while size < depth:
        tied = np.flatnonzero(~head | ~np.append(head[1:], True))
        if not len(tied):
            break
        at = order[tied]
        key = (rank[at] << 32) | rank[np.minimum(at + size, n)]
        resorted = np.argsort(key, kind="stable")
        order[tied], key = at[resorted], key[resorted]
        head[tied] = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
        rank[order[tied]] = group[tied] + 1
        size *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, stride: int = 16) -> np.ndarray:
    """Common prefix length, up to `most`, of each suffix with the one before it in `order`.

    A suffix shares at most one byte less with its neighbour than the suffix one byte before it did with its own.  Only
    every stride-th suffix therefore starts from nothing; the others go on from their predecessor.
    """
    n = len(data)
    before = np.full(n, n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data.astype(np.int16), -1 - np.arange(most + 1, dtype=np.int16) % 2])
    length = np.zeros(n, dtype=np.int64)
    for step in range(min(stride, n)):
        at = np.arange(step, n, stride)
        if step:
            length[at] = np.maximum(length[at - 1] - 1, 0)
        at = at[before[at] < n]
        while len(at):
            mine, other = at + length[at], before[at] + length[at]
            at = at[(length[at] < most) & (np.maximum(mine, other) < n) & (padded[mine] == padded[np.minimum(other, n)])]
            length[at] += 1
    length[order[0]] = 0
    return length[order]


def _earliest(data: np.ndarray, where: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group number of each string that starts at `where`, and for each group its smallest place and one start; groups
    are in the order of their strings."""
    order = suffix_array(data, len(data))  # common prefixes need the full order
    number = np.empty(len(data), dtype=np.int64)
    number[order] = np.cumsum(common_prefixes(data, order, LENGTH) < LENGTH)
    used, group = np.unique(number[where], return_inverse=True)
    sort = np.lexsort((place, group))
    first = sort[np.searchsorted(group[sort], np.arange(len(used)))]
    return group, place[first], where[first]


def _ranges(ids: np.ndarray, start: np.ndarray, end: np.ndarray, string: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows deal, id, start, end, string; rows of one string are dealt to one task."""
    deal = mix(np.arange(len(ids), dtype=np.uint64)) if string is None else string
    strings = pa.nulls(len(ids), pa.int64()) if string is None else pa.array(string.view(np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(deal.view(np.int64)), pa.array(ids), pa.array(start), pa.array(end), strings], names=["deal", "id", "start", "end", "string"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges (id, start, end) that repeat an earlier string.  Those with a hash in `string` are the first place of
    a string in this shard, and other shards may hold the string too."""
    rows = _table(batches)
    if not rows.num_rows:
        return
    settled = rows.filter(rows.column("part").is_null())
    start = settled.column("start").to_numpy()
    yield from _ranges(settled.column("id").to_numpy(), start, start + settled.column("n").to_numpy() + LENGTH - 1)
    rows = rows.filter(rows.column("part").is_valid()).sort_by([("id", "ascending"), ("start", "ascending")])
    # Of equal stretches only the first stays.  Where one stretch is left around a whole anchor, its strings are unique.
    equal = rows.column("part").combine_chunks().dictionary_encode().indices.to_numpy()
    _, first, which = np.unique(equal, return_index=True, return_inverse=True)
    ids, start = rows.column("id").to_numpy(), rows.column("start").to_numpy()
    again = (ids != ids[first[which]]) | (start != start[first[which]])
    yield from _ranges(ids[again], start[again], (start + rows.column("n").to_numpy())[again] + LENGTH - 1)
    key = rows.column("key").to_numpy()
    first = first[np.lexsort((first, key[first]))]
    key = key[first]
    shared = np.concatenate([key[1:] == key[:-1], [False]]) | np.concatenate([[False], key[1:] == key[:-1]]) if len(key) else np.empty(0, bool)
    shared |= rows.column("split").to_numpy()[first]
    rows = rows.take(pa.array(first[shared]))
    split = rows.column("split").to_numpy()
    key, start, count = (rows.column(c).to_numpy() for c in ("key", "start", "n"))
    ids, document = np.unique(rows.column("id").to_numpy(), return_inverse=True)
    ends = np.cumsum(count + LENGTH - 1)
    begin = 0
    while begin < len(key):
        base = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, base + SHARD_BYTES, side="right")))
        whole = int(np.searchsorted(key, key[stop - 1]))  # the last key's stretches stay together if they can
        if stop < len(key) and key[stop] == key[stop - 1] and whole > begin:
            stop = whole
        data = np.frombuffer(b"".join(rows.column("part").slice(begin, stop - begin).to_pylist()), np.uint8)
        n = count[begin:stop]
        opening = np.concatenate([[0], ends[begin : stop - 1] - base])
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        where = np.repeat(opening, n) + within
        place = (np.repeat(document[begin:stop], n) << 40) | (np.repeat(start[begin:stop], n) + within)
        group, earliest, example = _earliest(data, where, place)
        # Strings around an anchor that has stretches in other shards.
        partial = split[begin:stop].copy()
        for edge, beyond in ((begin, begin - 1), (stop - 1, stop)):
            if 0 <= beyond < len(key) and key[beyond] == key[edge]:
                partial |= key[begin:stop] == key[edge]
        # Equal strings have equal anchors, so all places of a string are partial or none is.
        chosen = np.unique(group[np.repeat(partial, n)])
        at = earliest[chosen]
        strings = mix(window_keys(data, LENGTH)[example[chosen]]) if len(chosen) else np.empty(0, np.uint64)
        yield from _ranges(ids[at >> 40], at & ((1 << 40) - 1), (at & ((1 << 40) - 1)) + LENGTH, strings)
        gone = place > earliest[group]
        edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
        breaks = np.flatnonzero(within == 0)
        first = np.union1d(np.flatnonzero(edge == 1), breaks[gone[breaks]])
        last = np.union1d(np.flatnonzero(edge == -1), breaks[1:][gone[breaks[1:] - 1]])
        yield from _ranges(ids[place[first] >> 40], place[first] & ((1 << 40) - 1), (place[last - 1] & ((1 << 40) - 1)) + LENGTH)
        begin = stop


def _keep_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges without those that are the earliest place of their string."""
    rows = _table(batches)
    if rows.num_rows:
        yield from rows.filter(rows.column("string").is_null()).select(["id", "start", "end"]).to_batches()
        rows = rows.filter(rows.column("string").is_valid()).sort_by([("string", "ascending"), ("id", "ascending"), ("start", "ascending")])
        string, ids, start = (rows.column(c).to_numpy() for c in ("string", "id", "start"))
        head = np.concatenate([[True], string[1:] != string[:-1]])[: len(string)]
        first = np.maximum.accumulate(np.where(head, np.arange(len(string)), 0))
        # A repeated row of the same document names the same place again.
        yield from rows.filter(pa.array((ids != ids[first]) | (start != start[first]))).select(["id", "start", "end"]).to_batches()


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without its repeated passages: id, kept (binary), n_bytes, n_removed, n_spans.

    A null text is empty.  Rows with equal ids must have equal texts and count as one document, but each
    gives a row; rows without an id are kept whole.  What is left may end inside a character.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = documents.where("id IS NOT NULL").mapInArrow(_report_anchors, "deal long, key long, id long, settled boolean")
    repeated = stage(found.repartition("deal").mapInArrow(_keep_repeated, "id long, key long").groupBy("id").agg(F.collect_set("key").alias("keys")), "repeated-anchors")
    often = repeated.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > SHARD_DOCUMENTS).toArrow()
    hot, shards = often.column("key").to_numpy().view(np.uint64), -(-often.column("count").to_numpy() // SHARD_DOCUMENTS)
    order = np.argsort(hot)
    sent = documents.sparkSession.sparkContext.broadcast((hot[order], shards[order].astype(np.uint64)))
    # Both joins with the documents are left joins on the same columns, so the texts are shuffled once.
    around = documents.join(repeated.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left").select("id", "text", "keys")
    stretches = around.mapInArrow(lambda batches: _stretches(batches, *sent.value), "key long, id long, start long, n long, part binary, split boolean")
    ranges = stretches.repartition("key").mapInArrow(_find_repeats, "deal long, id long, start long, end long, string long")
    ranges = ranges.repartition("deal").mapInArrow(_keep_later, "id long, start long, end long")
    ranges = ranges.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            kept, figures = [], []
            data, offsets = text_bytes(piece.column("text"))
            for i, (first, last) in enumerate(zip(piece.column("starts").to_pylist(), piece.column("ends").to_pylist())):
                own = data[offsets[i] : offsets[i + 1]]
                change = np.bincount(first or [], minlength=len(own) + 1) - np.bincount(last or [], minlength=len(own) + 1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(own[~gone].tobytes())
                figures.append((len(own), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(kept, pa.binary()), *[pa.array(list(x), pa.int64()) for x in zip(*figures)]], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = documents.join(ranges.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left").select("id", "text", "starts", "ends")
    return joined.mapInArrow(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    done = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return done.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
