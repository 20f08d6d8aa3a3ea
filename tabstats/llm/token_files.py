"""Token ids of a corpus in flat binary files for training, and their reader.

A folder holds, for each part of the corpus, ``NAME.bin`` (token ids one after
another, as unsigned 16-bit integers where the vocabulary allows and 32-bit
ones otherwise) and ``NAME.idx`` (64-bit integers: the document ids, then where
each document starts in the part, then the part's length). ``parts.json`` lists
the parts in order, each with the number of ids before it. Documents lie in
ascending doc_id order over all parts, those without a doc_id first. All
integers are little-endian.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabstats.llm.storage import file_system, memory_mapped
from tabstats.llm.tokens import text_encoder

#: Stands for a null doc_id in the files.
NO_ID = np.iinfo(np.int64).min
READ_TOKENS = 1 << 22


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text (null: empty), append ``end_id`` and write the ids to a new ``folder``.

    A part is written by one task under a name of its own, so a task that runs
    twice leaves an unused file and no wrong one. The driver gets one row per
    part. Repeated doc_ids stay, in any order; other columns are ignored; an
    empty table gives a folder without parts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        kind = "<u2" if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        files, where = file_system(folder)
        files.create_dir(where, recursive=True)
        name, ids, lengths = f"part-{uuid.uuid4().hex}", [], []
        with files.open_output_stream(f"{where}/{name}.bin") as out:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for encoded in encoder.encode(batch.column(1)):
                    tokens = np.frombuffer(encoded + end, "<u4")
                    lengths.append(len(tokens))
                    out.write(tokens.astype(kind).tobytes())
        if lengths:
            with files.open_output_stream(f"{where}/{name}.idx") as out:
                out.write(np.concatenate([*ids, [0], np.cumsum(lengths)]).astype("<i8").tobytes())
            row = (TaskContext.get().partitionId(), name, kind, len(lengths), sum(lengths))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["place", "name", "kind", "docs", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInArrow(write, "place bigint, name string, kind string, docs bigint, tokens bigint").collect()
    parts.sort(key=lambda p: p.place)
    starts = accumulate((p.tokens for p in parts), initial=0)
    listed = [{"name": p.name, "kind": p.kind, "docs": p.docs, "start": s} for p, s in zip(parts, starts)]
    files, where = file_system(folder)
    files.create_dir(where, recursive=True)
    with files.open_output_stream(f"{where}/parts.json") as out:
        out.write(json.dumps(listed).encode())


def _read_part(folder: str, part: dict) -> Iterator[pa.RecordBatch]:
    """A part's documents, in batches of about ``READ_TOKENS`` ids."""
    with memory_mapped(f"{folder}/{part['name']}.idx") as index, memory_mapped(f"{folder}/{part['name']}.bin") as data:
        numbers, n = np.frombuffer(index.read(), "<i8"), part["docs"]
        doc_ids, offsets, first = numbers[:n], numbers[n:], 0
        width = np.dtype(part["kind"]).itemsize
        while first < n:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_TOKENS, "right")) - 1)
            data.seek(int(offsets[first]) * width)
            tokens = np.frombuffer(data.read((int(offsets[last]) - int(offsets[first])) * width), part["kind"]).astype("<u4")
            edges = offsets[first : last + 1] - offsets[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids[first:last], mask=doc_ids[first:last] == NO_ID),
                    pa.array(offsets[first:last] + part["start"]),
                    pa.array(np.diff(edges)),
                    pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((4 * edges).astype("<i4")), pa.py_buffer(tokens)]),
                ],
                names=["doc_id", "start", "n_tokens", "token_ids"],
            )
            first = last


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files: one row per document.

    Returns ``doc_id``, ``start`` (number of ids of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    Every part is a partition of its own.
    """
    with memory_mapped(f"{folder}/parts.json") as listed:
        parts = json.loads(listed.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield from _read_part(folder, parts[i])

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, schema)
