"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelflow.llm.minimizers import find_cells, prefix_sums, span_hash
from reelflow.llm.shared import binary_views, cut_lineage, read_documents
from reelflow.llm.suffixes import repeated_starts

#: Length in bytes from which a repeated string is removed, and the length of the grams that anchor such strings.
REPEAT_BYTES, ANCHOR_BYTES = 200, 64
#: Strings sorted at once, about; few enough for the processor's cache.
SORT_BLOCK = 1 << 16
#: Texts around one anchor that a single task sorts; the strings of more frequent anchors are counted by fingerprint.
ANCHOR_TEXTS = 10_000

_CELL = ["anchor", "content", "id", "start", "lead", "count"]


def _located(docs: DataFrame, *more: Column) -> DataFrame:
    """(id, body, ...); rows without an id are told apart by their text."""
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(body)).alias("id"), body.alias("body"), *more)


def _cells(located: DataFrame, length: int) -> DataFrame:
    gram = min(ANCHOR_BYTES, length // 2)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = find_cells(list(binary_views(batch.column("body"))), length, gram)
            yield pa.record_batch([pa.array(c.anchor), pa.array(c.content), batch.column("id").take(pa.array(c.text)),
                                   pa.array(c.start), pa.array(c.lead.astype(np.int32)),
                                   pa.array(c.count.astype(np.int32))], _CELL)

    return located.mapInArrow(cells, "anchor bigint, content bigint, id bigint, start bigint, lead int, count int")


def _snippets(located: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of each cell in ``wanted`` (id, cells): all bytes of the strings that start in it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cell | {"id": i, "snippet": bytes(body[cell["start"]:cell["start"] + cell["count"] + length - 1])}
                    for i, body, cells in zip(batch.column("id").to_pylist(), binary_views(batch.column("body")),
                                              batch.column("cells").to_pylist()) for cell in cells]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("anchor", pa.int64()), ("texts", pa.int64()), ("id", pa.int64()), ("start", pa.int64()),
                        ("lead", pa.int32()), ("count", pa.int32()), ("snippet", pa.binary())])
    return located.join(wanted, "id").select("id", "body", "cells").mapInArrow(
        cut, "anchor bigint, texts bigint, id bigint, start bigint, lead int, count int, snippet binary")


def _blocks(table: pa.Table) -> Iterator[pa.Table]:
    """Runs of whole anchors with about ``SORT_BLOCK`` strings each."""
    anchor = table["anchor"].to_numpy()
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    before = np.append(0, np.cumsum(table["count"].to_numpy(), dtype=np.int64))[starts]
    starts = starts[np.diff(before // SORT_BLOCK, prepend=-1) > 0]
    for first, stop in zip(starts, np.append(starts[1:], len(table))):
        yield table.slice(first, stop - first)


def _sorted_repeats(snippets: DataFrame, length: int) -> DataFrame:
    """Spans (id, start, stop) of strings that two snippets of an anchor share, by suffix sorting."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        number = {name: table[name].to_numpy() for name in ("anchor", "id", "start", "lead", "count")}
        which, offset = repeated_starts(number["anchor"], table["snippet"].to_pylist(), number["lead"].astype(np.int64),
                                        number["count"].astype(np.int64), length)
        order = np.lexsort([offset, which])
        which, offset = which[order], offset[order]
        new = np.ones(len(which) + 1, bool)
        new[1:-1] = (which[1:] != which[:-1]) | (offset[1:] != offset[:-1] + 1)
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        base = number["start"][which[first]]
        return pa.record_batch([pa.array(number["id"][which[first]]), pa.array(base + offset[first]),
                                pa.array(base + offset[last] + length)], ["id", "start", "stop"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        strings = 0
        for batch in batches:
            held.append(batch)
            strings += np.sum(batch.column("count").to_numpy(), dtype=np.int64)
            if strings < SORT_BLOCK:
                continue
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            done = int(np.searchsorted(anchor, anchor[-1]))  # the last bucket may go on in the next batch
            if done:
                yield from map(compare, _blocks(table.slice(0, done)))
                table = table.slice(done).combine_chunks()
            held, strings = table.to_batches(), np.sum(table["count"].to_numpy(), dtype=np.int64)
        if held:
            yield from map(compare, _blocks(pa.Table.from_batches(held)))

    return (snippets.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(scan, "id bigint, start bigint, stop bigint"))


def _counted_repeats(snippets: DataFrame, length: int) -> DataFrame:
    """The same spans for anchors with very many texts: one row per string, counted across all tasks."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i, start, count = (batch.column(c).to_numpy() for c in ("id", "start", "count"))
            hashes = [np.zeros(0, np.uint64)]
            for n, body in zip(count.tolist(), binary_views(batch.column("snippet"))):
                hashes.append(span_hash(prefix_sums(np.frombuffer(body, np.uint8)), slice(0, n), slice(length, length + n)))
            within = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
            yield pa.record_batch([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.repeat(i, count)),
                                   pa.array(np.repeat(start, count) + within)], ["string", "id", "start"])

    rows = snippets.mapInArrow(strings, "string bigint, id bigint, start bigint")
    twice = rows.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(twice, "string").select("id", "start", (F.col("start") + length).alias("stop"))


def spans_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, spans) from rows (id, start, stop) sorted by id and start; spans that overlap or touch become one.

    A text may go on in the next batch.
    """
    def merged(rows: pa.Table) -> pa.RecordBatch:
        i, start, stop = (rows[c].to_numpy() for c in ("id", "start", "stop"))
        text = np.cumsum(np.append(False, i[1:] != i[:-1])[:len(i)])
        shift = text << 40  # keeps the places of each text above those of the texts before it
        reach = np.maximum.accumulate(stop + shift)
        new = np.ones(len(i) + 1, bool)
        new[1:-1] = start[1:] + shift[1:] > reach[:-1]
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reach - shift)[last])], ["start", "stop"])
        edges = np.flatnonzero(np.diff(text[first], prepend=-1))
        offsets = pa.array(np.append(edges, len(first)).astype(np.int32))
        return pa.record_batch([pa.array(i[first[edges]]), pa.ListArray.from_arrays(offsets, spans)], ["id", "spans"])

    held = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        i = held["id"].to_numpy()
        if len(i) and (done := int(np.searchsorted(i, i[-1]))):
            yield merged(held.slice(0, done))
            held = held.slice(done)
    if held:
        yield merged(held)


def repeated_spans(located: DataFrame, length: int, anchor_texts: int = ANCHOR_TEXTS) -> DataFrame:
    """(id, spans): the byte ranges covered by repeated strings of each text in ``located`` (id, body)."""
    cells = _cells(located, length)
    # as a table of its own, so that the join can split the cells of a very frequent anchor
    shared = cut_lineage(cells.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    met = cut_lineage(cells.join(shared, "anchor"))
    # a table of its own for the same reason: a passage of very many texts is one content
    contents = cut_lineage(met.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "lead", "count")).alias("at")))
    # every string of a cell is repeated if the whole cell is; only differing cells of an anchor need sorting
    same = (met.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
            .select("id", "start", (F.col("start") + F.col("count") + (length - 1)).alias("stop")))
    several = contents.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    wanted = (contents.join(several, "anchor")
              .groupBy(F.col("at.id").alias("id"))
              .agg(F.collect_list(F.struct("anchor", "texts", "at.start", "at.lead", "at.count")).alias("cells")))
    snippets = cut_lineage(_snippets(located, wanted, length))
    parts = same.union(_sorted_repeats(snippets.where(F.col("texts") <= anchor_texts), length))
    if not snippets.where(F.col("texts") > anchor_texts).isEmpty():
        parts = parts.union(_counted_repeats(snippets.where(F.col("texts") > anchor_texts), length))
    return (parts.repartition("id").sortWithinPartitions("id", "start")
            .mapInArrow(spans_by_text, "id bigint, spans array<struct<start: bigint, stop: bigint>>"))


def _merged(spans: list[dict] | None, body: memoryview, whole_characters: bool) -> list[tuple[int, int]]:
    size = len(body)
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], min(s["stop"], size)) for s in spans or ()):
        while whole_characters and 0 < start < size and body[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and stop < size and body[stop] & 0xC0 == 0x80:
            stop += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        elif start < stop:
            merged.append((start, stop))
    return merged


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, anchor_texts: int = ANCHOR_TEXTS,
                   carry: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """(doc_id, n_bytes, removed, kept, row) of every document, without its repeated strings.

    Texts are UTF-8 bytes, null being empty. Each byte that lies in a string
    of ``length`` bytes (a multiple of 8) which also starts anywhere else, in
    the same text or another, is taken out; strings never cross texts and are
    judged on the input. ``removed`` lists the maximal removed byte ranges,
    ``kept`` is the rest. With ``whole_characters`` a range that ends inside a
    character takes all of it. ``row`` holds doc_id and the columns named in
    ``carry``, unchanged. Ids should be distinct: rows that share one lose
    the ranges found in any of them.
    """
    source = _located(docs, F.struct("doc_id", *carry).alias("row"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for body, spans in zip(binary_views(batch.column("body")), batch.column("spans").to_pylist()):
                ranges = _merged(spans, body, whole_characters)
                edges = [0, *(x for r in ranges for x in r), len(body)]
                sizes.append(len(body))
                removed.append([{"start": a, "stop": b} for a, b in ranges])
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([pa.array(sizes, pa.int64()), pa.array(removed, ranges_type),
                                   pa.array(kept, pa.binary()), batch.column("row")], ["n_bytes", "removed", "kept", "row"])

    ranges_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    result = StructType.fromDDL("n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary")
    result.add(source.schema["row"])
    spans = cut_lineage(repeated_spans(_located(docs), length, anchor_texts))
    return (source.join(spans, "id", "left").select("body", "spans", "row").mapInArrow(keep, result)
            .select("row.doc_id", "n_bytes", "removed", "kept", "row"))


def _removed_bytes(removed: Column) -> Column:
    return F.aggregate(removed, F.lit(0).cast("bigint"), lambda total, r: total + r["stop"] - r["start"])


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report what removing strings of 200 bytes that repeat takes from each document."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", _removed_bytes(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
