"""Token ids in binary files that can be read one document at a time.

A file is a series of independent zstandard frames: one frame of little-endian unsigned 32-bit
ids for each document, then a frame with the documents' ids (signed 64-bit). A seek table ends
the file, itself a skippable frame in zstandard's seekable format, so that ordinary zstandard
tools read the file too. It holds compressed size, content size and checksum (low 32 bits of
XXH64) of every frame. A reader needs the table and the frames it wants, nothing else.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.storage import stored
from carepath.llm.tokens import encoder
from carepath.plans.workspace import run_dir

SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Frame count, descriptor (bit 7: entries have checksums) and magic number.
FOOTER = np.dtype([("frames", "<u4"), ("descriptor", "u1"), ("magic", "<u4")])
#: A frame's sizes are 32-bit numbers.
LONGEST = (1 << 32) // 4 - 1


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_file(out, documents: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_id, token ids) pairs to the binary stream ``out``; documents and ids written."""
    pack = zstandard.ZstdCompressor(level=1)
    entries: list[tuple[int, int, int]] = []
    doc_ids: list[int] = []
    tokens = 0

    def frame(content: bytes) -> None:
        packed = pack.compress(content)
        out.write(packed)
        entries.append((len(packed), len(content), _checksum(content)))

    for doc_id, ids in documents:
        if len(ids) > LONGEST:
            raise ValueError(f"document {doc_id} has more than {LONGEST} ids, too many for one frame")
        frame(np.asarray(ids, dtype="<u4").tobytes())
        doc_ids.append(doc_id)
        tokens += len(ids)
    frame(np.array(doc_ids, dtype="<i8").tobytes())
    table = np.array(entries, dtype=ENTRY).tobytes()
    table += np.array((len(entries), 0x80, SEEK_TABLE_MAGIC), dtype=FOOTER).tobytes()
    out.write(np.array([SKIPPABLE_MAGIC, len(table)], dtype="<u4").tobytes() + table)
    return len(doc_ids), tokens


class TokenFile:
    """Reads documents from one file by position or doc_id, decompressing only their frames."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, 2)
        footer = np.frombuffer(self._at(end - FOOTER.itemsize, FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEK_TABLE_MAGIC:
            raise ValueError("the file has no seek table")
        size = int(footer["frames"]) * ENTRY.itemsize
        self.table = np.frombuffer(self._at(end - FOOTER.itemsize - size, size), ENTRY)
        self.starts = np.concatenate(([0], np.cumsum(self.table["packed"], dtype=np.int64)))
        self.doc_ids = np.frombuffer(self._frame(len(self.table) - 1), "<i8")

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(int(start))
        return self.file.read(int(size))

    def _frame(self, i: int) -> bytes:
        packed = self._at(self.starts[i], self.table["packed"][i])
        content = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.table["size"][i]))
        if _checksum(content) != self.table["checksum"][i]:
            raise ValueError(f"frame {i} is damaged: its checksum differs")
        return content

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, i: int) -> np.ndarray:
        """Token ids of the i-th document."""
        return np.frombuffer(self._frame(i), "<u4")

    def document(self, doc_id: int) -> np.ndarray:
        i = int(np.searchsorted(self.doc_ids, doc_id))
        if i == len(self) or self.doc_ids[i] != doc_id:
            raise KeyError(doc_id)
        return self.ids(i)


def write_token_files(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, out_dir: str | None = None
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files of ascending doc_id; list the files.

    Returns (path, first_doc_id, n_documents, n_tokens, start), start being the number of ids in
    all files before it. Every text, null as an empty one, gets ``end_id`` appended. Rows with a
    null doc_id are left out, other columns ignored; equal rows are all written. An attempt of a task writes a
    file of its own, and only files of attempts that counted are listed, so lost executors and
    repeated tasks do no harm. ``out_dir`` must be a folder that all executors share.
    """
    out = run_dir(spark, "llm/tokens", out_dir)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        first: list[int] = []

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].tolist(), texts.encode(batch["text"]), strict=True):
                    first or first.append(doc_id)
                    yield doc_id, np.concatenate((ids, end))

        store, folder = fs.FileSystem.from_uri(out)
        store.create_dir(folder)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as file:
            n, tokens = write_file(file, documents())
        if n:
            yield pd.DataFrame(
                {"path": [f"{out}/{name}"], "first_doc_id": first, "n_documents": [n], "n_tokens": [tokens]}
            )
        else:
            store.delete_file(f"{folder}/{name}")

    files = stored(
        spark,
        docs.where("doc_id is not null")
        .select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(write, "path string, first_doc_id long, n_documents long, n_tokens long"),
        "token_files",
    )
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files, read back from them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    file = TokenFile(f)
                    sizes = np.empty(len(file), np.int64)
                    crcs = np.empty(len(file), np.int64)
                    for i in range(len(file)):
                        ids = file.ids(i)
                        sizes[i], crcs[i] = len(ids), zlib.crc32(ids)
                    starts = start + np.concatenate(([0], np.cumsum(sizes)[:-1]))
                    yield pd.DataFrame(
                        {"doc_id": file.doc_ids, "start": starts, "n_tokens": sizes, "ids_crc32": crcs}
                    )

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("path", "start").repartition(tasks, "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
