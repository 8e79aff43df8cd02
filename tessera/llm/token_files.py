"""Token ids as Parquet files.

Each row is a document: ``doc_id``, ``n_tokens``, the list column ``ids`` and
``offset``, the number of ids before it in its file. Rows are in ascending order of
doc_id, or in an order that the caller gives, within and across the files, whose names sort in that order. A reader of
the other columns touches no token pages, and the page index lets a filter on ``doc_id`` read only the pages that
hold the wanted rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.words import few_rows_at_once, small_batches, value_bytes

#: Parquet writer settings by encoding: token ids as bit-packed places in a
#: dictionary, or as bit-packed differences.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}
#: Stands between the chunks of a text; no UTF-8 text holds this byte.
_CUT = b"\xff"
#: A space that a space or nothing follows belongs to white space that must stay whole.
_SPACES = re.compile(r" (?=\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
#: The mark after a word, and a line feed between other characters.
_WORD_END = re.compile(rb"[.,;:!?\n](?<=[A-Za-z].)", re.DOTALL)
_LINE_END = re.compile(rb"\n(?<=[!-~].)(?=[!-~])", re.DOTALL)


def _with_cuts(text: str) -> bytes:
    """The text with a cut before every word, between a word and the mark after it,
    and after a line feed. Tokens never reach over these places."""
    if _SPACES.search(text):
        data = _WORD_START.sub("\udcff ", text).encode("utf-8", "surrogateescape")
    else:
        data = text.encode().replace(b" ", _CUT + b" ")
    return _WORD_END.sub(_CUT + rb"\g<0>", _LINE_END.sub(b"\n" + _CUT, data))


class ChunkEncoder:
    """Encodes texts in chunks, mostly single words, and remembers the chunks' ids:
    a byte-level tokenizer gives them wherever the chunk stands."""

    def __init__(self, tokenizer_json: str, remembered: int = 400_000):
        # Spark gives a task one core; the library's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remembered = remembered
        self.ids: dict[bytes, bytes] = {}
        # In a byte-level vocabulary this letter stands for a space.
        starts = [i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]
        self.starts_chunk = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.starts_chunk[starts] = True

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0].tobytes()

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has.
        Each different chunk is looked up once."""
        pieces = pc.split_pattern(pa.array(map(_with_cuts, texts), pa.large_binary()), _CUT)
        chunks = pieces.flatten().dictionary_encode()
        ids = self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        by_chunk = pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), np.frombuffer(b"".join(ids), "<i4"))
        counts = np.add.reduceat(lengths[chunks.indices.to_numpy()], pieces.offsets.to_numpy()[:-1])
        return by_chunk.take(chunks.indices).flatten().to_numpy(), counts

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        ids = list(map(self.ids.get, chunks))
        places = [i for i, known in enumerate(ids) if known is None]
        if places:
            missing = [chunks[i] for i in places]
            new = self._encode_chunks(missing)
            for i, chunk in zip(places, missing, strict=True):
                ids[i] = new[chunk]
            if len(self.ids) + len(new) > self.remembered:
                # The chunks met first are the common ones.
                self.ids = dict(islice(self.ids.items(), self.remembered // 2))
            self.ids.update(islice(new.items(), self.remembered // 2))
        return ids

    def _encode_chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Encode words that follow a space as one text, which spares the library most
        of its work for each, and cut the ids where a token starts with a space."""
        words = [chunk for chunk in chunks if chunk.rfind(b" ") == 0]
        found = {}
        if words:
            ids = self._ids([b"".join(words)])[0]
            cuts = (4 * np.flatnonzero(self.starts_chunk[ids])).tolist()
            if len(cuts) == len(words):
                data = ids.tobytes()
                found = dict(zip(words, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)])), strict=True))
        others = [chunk for chunk in chunks if chunk not in found]
        found.update(zip(others, (ids.tobytes() for ids in self._ids(others)), strict=True))
        return found

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in found]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The worker process's encoder, kept from task to task."""
    return ChunkEncoder(tokenizer_json)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 0, encoding: str = "dictionary",
                      row_group_bytes: int = 64 << 20, page_rows: int = 2000, order: Column | None = None) -> None:
    """Encode every document, append ``end_id`` and write the files to the new
    folder ``path``. NULL texts are empty. The tokenizer must be a byte-level
    one that splits texts before a space, between a letter and the full stop, comma,
    colon, semicolon, question or exclamation mark or line feed after it, and after
    a single line feed. ``row_group_bytes`` bounds what a
    reader needs in memory, ``page_rows`` how many rows a page holds.
    Rows are in ascending order of ``order``, which is the id by default."""
    tokenizer = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        before = 0
        for batch in small_batches(batches):
            ids, counts = encoder.encode_all([value_bytes(text).decode("utf-8", "replace") for text in batch.column(1)])
            values = np.insert(ids, np.cumsum(counts), end_id)
            counts += 1
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts), pa.ListArray.from_arrays(offsets, values),
                 pa.array(before + offsets[:-1].astype(np.int64))], names=["doc_id", "n_tokens", "ids", "offset"])
            before += int(offsets[-1])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                            (F.col(id_column).cast("long") if order is None else order).alias("place"))
    encoded = (rows.repartitionByRange("place").sortWithinPartitions("place").select("doc_id", "text")
               .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, offset long"))
    with few_rows_at_once(documents.sparkSession):
        # Offsets count from the start of a task, so a task writes one file.
        (encoded.write.options(**ENCODINGS[encoding]).option("maxRecordsPerFile", 0)
         .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with the name of their ``file``."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before, to rows of
    ``read_token_files``. What the files before hold is one number for each file;
    there are at most ``spark.sql.shuffle.partitions`` files, so these numbers are
    broadcast and no ids are shuffled."""
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = files.select("file", F.coalesce(F.sum("held").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "file").withColumn("start", F.col("before") + F.col("offset")).drop("before")


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""
    place = rows.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(place)
            values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield batch.set_column(place, "ids_crc32", pa.array(sums, pa.int64()))

    schema = ", ".join("ids_crc32 long" if name == "ids" else f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, schema)
