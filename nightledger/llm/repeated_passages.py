"""Find and cut every passage of a given length that occurs more than once in a corpus.

All windows of `length` bytes (one starts at every byte) are put in order by a radix sort that stops at that depth:
windows are dealt by their most significant digit, groups that a digit decides leave, and the others are sorted by the
next one. The groups left after the last digit are exactly the repeated windows.

The first digit deals windows to tasks. It is a run of bytes inside the window: of all runs of its depth, the one with
the smallest hash. Equal windows have equal digits, as with leading bytes, but neighbouring windows mostly share one, so
one row of fixed width stands for all of them. Such a row also has a hash of all bytes that its windows cover:

* if no other row has the digit, none of the windows is repeated;
* if another row covers the same bytes, all of them are (two independent 64-bit hashes agree);
* otherwise the distinct stretches of bytes with that digit are sorted in one task, eight bytes after eight.

Where a digit has more stretches than a task should sort, they are dealt again by a longer digit. The last one is the
whole window and leaves nothing to sort. All grouping before the sort is by hash and combined before it is shuffled, so
a passage in a third of all documents makes no large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.words import hash_runs, mix
from nightledger.session import temporary_results, with_known_size

#: Depths of the dealt digits as shares of the window.
DEPTHS = (0.2, 0.8, 1)
#: Bytes that one task sorts at once; it takes about 40 times as much memory.
SORTED_BYTES = 1 << 22
#: Bytes hashed at once. Places within them are packed into as many bits beside a hash.
SLICE_BITS = 20

_LETTERS = mix(np.arange(1, 513, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)).reshape(2, 256)


def _stretches(data: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int, depth: int):
    """Cut runs of windows where their digit changes.

    Run i has windows[i] windows, the first at byte first[i]. Returns run, first window, windows, digit and the hash of
    all bytes covered, for each stretch of windows with one digit.
    """
    size = len(data)
    digits = hash_runs(_LETTERS[0][data], slice(0, size - depth + 1), slice(depth, size + 1))
    # The smallest of `reach` digits from each place on, and where it is: doubled until one step completes the reach.
    places = np.uint64((1 << SLICE_BITS) - 1)
    least, reach, step = (digits & ~places) | np.arange(len(digits), dtype=np.uint64), length - depth + 1, 1
    while 2 * step <= reach:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    least = np.minimum(least[: size - length + 1], least[reach - step :])
    run = np.repeat(np.arange(len(first)), windows)
    at = np.arange(len(run)) + np.repeat(first - (np.cumsum(windows) - windows), windows)
    anchor = (least[at] & places).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])]))
    count = np.diff(np.append(starts, len(run)))
    begin = at[starts]
    covered = hash_runs(_LETTERS[1][data], begin, begin + count - 1 + length) ^ mix(count.astype(np.uint64))
    return run[starts], begin, count, digits[anchor[starts]], covered


def _digit_rows(length: int, depth: int):
    """Arrow function from (text, bytes, times) to one row for each stretch of windows with one digit."""
    most = (1 << SLICE_BITS) - length

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, at, pieces, held = [], [], [], 0

            def flush(batch=batch):
                sizes = np.array([len(p) for p in pieces])
                first = np.cumsum(sizes) - sizes
                run, begin, count, digit, covered = _stretches(np.concatenate(pieces), first, sizes - length + 1, length, depth)
                owners = pa.array(np.array(owner)[run])
                numbers = [begin - first[run] + np.array(at)[run], count, digit.view(np.int64), covered.view(np.int64)]
                columns = [batch["text"].take(owners), *map(pa.array, numbers), batch["times"].take(owners)]
                return pa.RecordBatch.from_arrays(columns, ["text", "at", "windows", "digit", "covered", "times"])

            for i, data in enumerate(batch["bytes"]):
                text = np.frombuffer(data.as_buffer(), np.uint8)
                for start in range(0, len(text) - length + 1, most):
                    piece = text[start : start + most + length - 1]
                    if held + len(piece) > 1 << SLICE_BITS:
                        yield flush()
                        owner, at, pieces, held = [], [], [], 0
                    owner.append(i), at.append(start), pieces.append(piece)
                    held += len(piece)
            if pieces:
                yield flush()

    return rows


def _sort(length: int):
    """Arrow function from the stretches of some digits to the runs of repeated windows in them."""

    def repeated(stretches: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(data.as_buffer(), np.uint8) for data in stretches["bytes"]]
        sizes = np.array([len(p) for p in pieces])
        first = np.cumsum(sizes) - sizes
        piece = np.repeat(np.arange(len(sizes)), sizes - length + 1)
        at = np.arange(len(piece)) + (length - 1) * piece
        width = min(8, length)
        flat = np.concatenate([*pieces, np.zeros(width, np.uint8)]).astype(np.uint64)
        digits = np.zeros(len(flat) - width, np.uint64)
        for k in range(width):
            digits = (digits << np.uint64(8)) | flat[k : len(digits) + k]
        times = stretches["times"].to_numpy()[piece]
        group = stretches["digit"].to_numpy()[piece]
        order = np.argsort(group, kind="stable")
        at, times, group = at[order], times[order], group[order]
        for depth in [*range(0, length - width, width), length - width]:
            if not len(at):
                break
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            digit = digits[at + depth]
            split = np.minimum.reduceat(digit, starts) != np.maximum.reduceat(digit, starts)
            places = np.flatnonzero(np.repeat(split, np.diff(np.append(starts, len(at)))))
            order = places[np.lexsort((digit[places], group[places]))]
            # Groups are contiguous, so sorting within them moves no window out of its group's places.
            at[places], times[places], digit[places] = at[order], times[order], digit[order]
            starts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])))
            length_of = np.diff(np.append(starts, len(at)))
            several = np.repeat(np.add.reduceat(times, starts) > 1, length_of)
            group = np.repeat(np.arange(len(starts)), length_of)[several]
            at, times = at[several], times[several]
        at = np.sort(at)
        piece = np.searchsorted(first, at, side="right") - 1
        starts = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(piece) != 0))[: len(at)])
        owners = pa.array(piece[starts])
        begin = at[starts] - first[piece[starts]] + stretches["start"].to_numpy()[piece[starts]]
        columns = [stretches["hash"].take(owners), stretches["size"].take(owners), begin, np.diff(np.append(starts, len(at)))]
        return pa.table(columns, ["hash", "size", "at", "windows"])

    return repeated


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """(hash, size, runs): for each text with repeated windows, their runs as (at, windows).

    `texts` has the columns text, a struct of hash, size, id and start (0), and bytes.
    """
    key = texts.schema["text"].dataType.simpleString()
    pieces, found = texts.withColumn("times", F.lit(1).cast("long")), []
    place = [F.col("text.hash"), F.col("text.size"), (F.col("text.start") + F.col("at")).alias("at"), F.col("windows")]
    with temporary_results(texts.sparkSession) as store:
        for depth in sorted({max(1, int(share * length)) for share in DEPTHS}):
            schema = f"text {key}, at long, windows long, digit long, covered long, times long"
            rows = pieces.where(F.octet_length("bytes") >= length).mapInArrow(_digit_rows(length, depth), schema)
            shared = store(rows.groupBy("digit").agg(F.sum("times").alias("rows")).where("rows > 1").select("digit"))
            met = store(rows.join(shared, "digit"))
            first = F.min(F.struct("text", "at", "windows")).alias("first")
            groups = store(met.groupBy("digit", "covered").agg(F.sum("times").alias("times"), first))
            repeated = store(groups.where("times > 1").select("digit", "covered"))
            found.append(met.join(repeated, ["digit", "covered"], "left_semi").select(place))
            load = F.sum(F.col("first.windows") + length - 1).alias("load")
            undecided = groups.groupBy("digit").agg(F.min("times").alias("least"), load, F.count("*").alias("n")).where("least = 1 and n > 1")
            runs = F.collect_list(F.struct("digit", "load", "first.at", "first.windows", "times")).alias("runs")
            wanted = store(groups.join(undecided.drop("n"), "digit").groupBy(F.col("first.text").alias("wanted")).agg(runs))
            same = [F.col(f"text.{c}").eqNullSafe(F.col(f"wanted.{c}")) for c in ("hash", "size", "id", "start")]
            taken = pieces.select("text", "bytes").join(wanted, same).select("text", "bytes", F.explode("runs").alias("run"))
            start = F.struct("text.hash", "text.size", "text.id", (F.col("text.start") + F.col("run.at")).alias("start"))
            data = F.substring("bytes", (F.col("run.at") + 1).cast("int"), (F.col("run.windows") + length - 1).cast("int"))
            taken = store(taken.select(start.alias("text"), data.alias("bytes"), "run.times", "run.digit", "run.load"))
            small = taken.where(F.col("load") <= SORTED_BYTES)
            total = small.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
            dealt = small.select(F.pmod("digit", F.lit(total // max(1, SORTED_BYTES) + 1)).alias("bucket"), "text.*", "bytes", "times", "digit")
            found.append(dealt.groupBy("bucket").applyInArrow(_sort(length), "hash long, size long, at long, windows long"))
            pieces = taken.where(F.col("load") > SORTED_BYTES)
            if pieces.isEmpty():
                break
        every = reduce(DataFrame.union, found)
        return with_known_size(every.groupBy("hash", "size").agg(F.collect_set(F.struct("at", "windows")).alias("runs")))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, runs in zip(batch["bytes"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                spans: list[dict] = []
                for start, stop in sorted((r["at"], r["at"] + r["windows"] - 1 + length) for r in runs or []):
                    if spans and start <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(stop, spans[-1]["stop"])
                    else:
                        spans.append({"start": start, "stop": stop})
                edges = [0, *(edge for span in spans for edge in span.values()), len(data)]
                removed.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["id", "removed", "kept"])

    return cut


def cut_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, removed (byte spans from start to before stop, in order) and kept (the other bytes).

    A byte goes if any window of `length` bytes over it also starts at another place, in the same text or another.
    Texts are taken as UTF-8, null as empty; one shorter than `length` keeps all. Copies of a text lose all of it, rows
    that repeat an id are judged each by its own text, and a cut may fall within a character.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).cast("long").alias("size"), F.col(id_col).alias("id"), F.lit(0).cast("long").alias("start"))
    texts = docs.select(key.alias("text"), text.cast("binary").alias("bytes"))
    runs = repeated_windows(texts, length)
    marked = texts.select("text.*", "bytes").join(runs, ["hash", "size"], "left").select("id", "bytes", "runs")
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, removed array<struct<start:bigint,stop:bigint>>, kept binary"
    return marked.mapInArrow(_cut(length), schema).withColumnRenamed("id", id_col)
