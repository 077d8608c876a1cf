"""Token ids in binary files that give any token without decoding a block.

An id is cut into bytes. Level 0 holds the lowest byte of every id, and a
bitmap tells which ids go on in level 1, which holds their next bytes, and so
on. The place of an id's next byte is the number of set bits before it, which a
directory of counts per 512 bits gives at once. So common small ids take one
byte, and reading one token touches a few bytes of each level.

A file is a header of little-endian 64-bit integers (magic, documents, tokens,
levels), then document ids with a flag for null, the end of each document, and
per level its length, its bytes, and for all but the last level the bitmap and
its directory.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.bpe import byte_letters
from shopflow.llm.memory import Remembered, per_worker
from shopflow.session import scratch_path, written
from shopflow.sources.tables import table_path

MAGIC = 0x31304B4F54464853
RANK_BITS = 512
FILE_TOKENS = 8_000_000        # a file is closed at the document that reaches this
END_ID = 0
MOST_TASKS = 20_000

# The tokenizer never joins text across a blank that leads other text, so such
# blanks cut a text into pieces that can be encoded apart.
PIECE = re.compile(r" ?[^ ]*(?: (?!\S)[^ ]*)*")
LOOSE_BLANK = re.compile(r" (?!\S)")
# Nor does it join letters with the marks and line break behind them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKED = re.compile(rf"([{LETTERS}]+)(?:([.,;:!?]+)(?:\n([{LETTERS}]+))?)?")
BYTE_LETTERS = dict(enumerate(byte_letters()))


class PieceEncoder:
    """Encodes texts piece by piece with the tokenizers library, each recent piece once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # The library's own steps before its merges leave a word of letters whole, so it can go to them directly.
        direct = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
        self.model = self.tokenizer.model if direct else None
        self.led, self.plain = Remembered(self._led), Remembered(self.ids)

    def ids(self, piece: str) -> bytes:
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _led(self, piece: str) -> bytes:
        """Ids of a piece with a blank before it."""
        marked = MARKED.fullmatch(piece)
        if not marked:
            return self.ids(" " + piece)
        word, marks, next_line = marked.groups()
        if not marks:
            return self._word(" " + word)
        rest = self.plain["\n"] + self.plain[next_line] if next_line else b""
        return self.led[word] + self.plain[marks] + rest

    def _word(self, word: str) -> bytes:
        """Ids of letters with a blank before them."""
        if self.model is None:
            return self.ids(word)
        return array("I", [t.id for t in self.model.tokenize(
            word.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if LOOSE_BLANK.search(text):
            # The last match is empty; all others but the first may start with their blank.
            return b"".join(self.led[p[1:]] if p[0] == " " else self.ids(p) for p in PIECE.findall(text) if p)
        head, *pieces = text.split(" ")
        return self.ids(head) + b"".join(map(self.led.__getitem__, pieces))


def pack_levels(ids: np.ndarray) -> list[bytes]:
    """The level arrays of the ids, each led by its length."""
    out, rest = [], ids.astype(np.uint64)
    while True:
        more = rest > 0xFF
        out += [np.array([len(rest)], "<u8").tobytes(), (rest & np.uint64(0xFF)).astype(np.uint8).tobytes()]
        if not more.any():
            return out
        padded = np.zeros(-(-len(more) // RANK_BITS) * RANK_BITS, dtype=bool)
        padded[:len(more)] = more
        counts = padded.reshape(-1, RANK_BITS).sum(axis=1)
        out += [np.packbits(padded, bitorder="little").tobytes(),
                np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u8").tobytes()]
        rest = rest[more] >> np.uint64(8)


def pack_file(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    """The bytes of a token file."""
    levels = pack_levels(ids)
    # Per level: length and bytes, then bitmap and directory for all but the last.
    header = np.array([MAGIC, len(doc_ids), len(ids), (len(levels) + 2) // 4], "<u8").tobytes()
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8).tobytes()
    return b"".join([header, np.array([d or 0 for d in doc_ids], "<i8").tobytes(), known,
                     np.cumsum(counts, dtype="<u8").tobytes(), *levels])


class TokenFile:
    """Reads a token file; ``source`` is its bytes or a memory map."""

    def __init__(self, source):
        self.data, self.at = source, 0
        magic, docs, self.n_tokens, levels = (int(x) for x in self._take("<u8", 4))
        if magic != MAGIC:
            raise ValueError("not a token file")
        numbers, known = self._take("<i8", docs), self._take(np.uint8, docs)
        self.doc_ids = [int(n) if k else None for n, k in zip(numbers, known)]
        self.ends = self._take("<u8", docs).astype(np.int64)
        self.levels = []
        for level in range(levels):
            size = int(self._take("<u8", 1)[0])
            low, blocks = self._take(np.uint8, size), -(-size // RANK_BITS)
            bits, ranks = (self._take(np.uint8, blocks * RANK_BITS // 8), self._take("<u8", blocks)) \
                if level < levels - 1 else (None, None)
            self.levels.append((low, bits, ranks))

    def _take(self, kind, count: int) -> np.ndarray:
        out = np.frombuffer(self.data, dtype=kind, count=count, offset=self.at)
        self.at += out.nbytes
        return out

    def token(self, i: int) -> int:
        """Token i of the file, from one byte a level and the rank of its place."""
        value = 0
        for level, (low, bits, ranks) in enumerate(self.levels):
            value |= int(low[i]) << 8 * level
            if bits is None or not bits[i >> 3] >> (i & 7) & 1:
                return value
            block = i // RANK_BITS
            before = bits[block * RANK_BITS // 8:(i >> 3) + 1].copy()
            before[-1] &= (1 << (i & 7)) - 1
            i = int(ranks[block]) + int(np.bitwise_count(before).sum())
        return value

    def tokens(self) -> np.ndarray:
        """All tokens of the file."""
        value = np.zeros(0, dtype=np.uint32)
        for low, bits, _ in reversed(self.levels):
            wide = low.astype(np.uint32)
            if bits is not None:
                wide[np.unpackbits(bits, count=len(low), bitorder="little").astype(bool)] += value << np.uint32(8)
            value = wide
        return value


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write their ids in ascending id order to files under ``folder``.

    ``end_id`` follows each text. Returns the list of files in order: file,
    docs, tokens and start, the number of tokens in all files before. Files of
    failed or repeated task attempts have names of their own and are not in it.

    Null texts are empty, null ids come first, and repeated rows are written
    each. An empty table gives no files.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    end = np.array([end_id], "<u4").tobytes()

    def write(doc_ids, ids, part, number):
        counts = [len(x) // 4 for x in ids]
        name = f"{folder}/tokens-{part:06d}-{number:05d}-{uuid.uuid4().hex}.bin"
        store, path = _open(name)
        store.create_dir(os.path.dirname(path), recursive=True)
        with store.open_output_stream(path) as out:
            out.write(pack_file(doc_ids, counts, np.frombuffer(b"".join(ids), "<u4")))
        return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": name,
                                            "docs": len(doc_ids), "tokens": sum(counts)}])

    def run(batches):
        from pyspark import TaskContext

        encoder = per_worker(f"pieces of {tokenizer_file}", lambda: PieceEncoder(tokenizer_file))
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(encoder.encode(text) + end)
                doc_ids.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= FILE_TOKENS:
                    yield write(doc_ids, ids, part, number)
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if doc_ids:
            yield write(doc_ids, ids, part, number)

    files = written(ordered.mapInArrow(run, "part long, number long, file string, docs long, tokens long"), "token_files")
    # One short row per file of millions of tokens, so one task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens, and ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                store, path = _open(name)
                with store.open_input_file(path) as source:
                    file = TokenFile(source.read())
                tokens, ends = file.tokens().astype("<u4"), file.ends
                for i in range(0, len(ends), 1000):
                    e = ends[i:i + 1000]
                    s = np.concatenate([[ends[i - 1] if i else 0], e[:-1]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[i:i + 1000], pa.int64()), pa.array(s + start), pa.array(e - s),
                         pa.array([tokens[a:b].tobytes() for a, b in zip(s, e)], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    # A file is a few dozen MB: each gets a task of its own, up to a number of tasks that a driver can follow.
    tasks = max(1, min(files.count(), MOST_TASKS))
    return files.select("file", "start").repartition(tasks).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as token files, read back: place, length and checksum of each document's ids.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    files = write_token_files(docs, scratch_path(spark, "tokens"), tokenizer_file)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
