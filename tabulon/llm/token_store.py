"""Token ids in binary shards with constant-time access by document key.

A shard holds a contiguous range of keys in ascending order: the raw ids of all documents, then an
index. The index maps every key through a minimal perfect hash to its record, whose stored
fingerprint tells absent keys. Files are written and read through ``pyarrow.fs``, so any store that
it knows will do. A shard counts only once its row is in the manifest table, so the files of lost
or repeated tasks are never read.

Layout, little endian: ids (2 or 4 bytes each) | key hash levels | per slot: fingerprint, first
record, records | record offsets | keys | footer.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm.text import chunks, mix

MAGIC = b"IDS1"
FOOTER = struct.Struct("<4sBQQQQQ")
#: Hash slots per key that is still to be placed.
ROOM = 2
#: Characters of encoded words after which a process forgets those not seen again since last time.
REMEMBERED = 3_000_000
#: Characters of the texts that are encoded at once.
ENCODED_CHARS = 2_000_000
#: Words that are encoded as one text.
TOGETHER = 100
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: A Latin letter at the end.
LATIN_END = r"[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]$"
#: White space before a space.
WIDE_GAP = r"[\pZ\x09-\x0D\x1C-\x1F\x{85}] "
_WORD_START = re.compile(r" (?<=\S )")


def strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def word_lists(texts: list[str]) -> pa.ListArray:
    """The parts of each text between spaces that follow another character than white space."""
    column = pa.array(texts, pa.large_string())
    split = pc.split_pattern(column, " ")
    wide = np.flatnonzero(pc.match_substring_regex(column, WIDE_GAP))
    if not len(wide):
        return split
    rows = np.arange(len(texts))
    rows[wide] = len(texts) + np.arange(len(wide))
    parts = pa.array([_WORD_START.split(texts[i]) for i in wide], split.type)
    return pa.concat_arrays([split, parts]).take(pa.array(rows))


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0..n-1.

    Each level gives every key left over a random bit; keys alone on their bit are placed there.
    A key's slot is the number of placed bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        placed = [0]
        self.ranks = []
        for bits in levels:
            self.ranks.append(placed[-1] + np.cumsum(bits, dtype=np.int64) - bits)
            placed.append(placed[-1] + int(bits.sum()))

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = mix(keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        return (mix(salted) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys.astype(np.int64).view(np.uint64)
        while len(left):
            at = cls.place(left, len(levels), ROOM * len(left))
            hits = np.bincount(at, minlength=ROOM * len(left))
            levels.append((hits == 1).astype(np.uint8))
            left = left[hits[at] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys. An absent key gets -1 or the slot of another key."""
        left = keys.astype(np.int64).view(np.uint64)
        found, open_at = np.full(len(left), -1, np.int64), np.arange(len(left))
        for level, bits in enumerate(self.levels):
            at = self.place(left[open_at], level, len(bits))
            hit = bits[at] == 1
            found[open_at[hit]] = self.ranks[level][at[hit]]
            open_at = open_at[~hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) + np.uint64(7)) >> np.uint64(32)
            ).astype(np.uint32)


#: Bytes that are fetched at once when a whole shard is read.
PIECE_BYTES = 8_000_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the place in it. Spark's names for S3 storage are understood."""
    for scheme in ("s3a://", "s3n://"):
        if path.startswith(scheme):
            path = "s3://" + path.removeprefix(scheme)
    return fs.FileSystem.from_uri(path)


class ShardWriter:
    """Appends records in ascending key order and closes the shard with its index."""

    def __init__(self, path: str, width: int):
        store, self.place = open_store(path)
        self.out = store.open_output_stream(self.place)
        self.width, self.keys, self.sizes = width, [], []

    def add(self, key: int, ids: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.keys.append(key)
        self.sizes.append(len(ids))

    def close(self) -> None:
        keys = np.array(self.keys, np.int64)
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        index = PerfectHash.build(distinct)
        slots = index.slots(distinct)
        table = np.zeros(len(distinct), np.dtype([("print", "<u4"), ("first", "<u4"),
                                                  ("count", "<u4")]))
        table["print"][slots], table["first"][slots] = fingerprints(distinct), first
        table["count"][slots] = count
        offsets = np.concatenate([[0], np.cumsum(self.sizes)]).astype("<u8")
        levels = b"".join(struct.pack("<Q", len(b)) + np.packbits(b).tobytes()
                          for b in index.levels)
        for part in (levels, table.tobytes(), offsets.tobytes(), keys.astype("<i8").tobytes()):
            self.out.write(part)
        self.out.write(FOOTER.pack(MAGIC, self.width, int(offsets[-1]), len(levels),
                                   len(index.levels), len(distinct), len(keys)))
        self.out.close()


class Shard:
    """Keyed access to the ids of one shard; only the index is held in memory."""

    def __init__(self, path: str):
        store, place = open_store(path)
        self.file = store.open_input_file(place)
        self.piece_start, self.piece = 0, b""
        end = self.file.size() - FOOTER.size
        magic, self.width, ids, level_bytes, levels, distinct, records = FOOTER.unpack(
            self.file.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        start = ids * self.width
        data = self.file.read_at(end - start, start)
        bits, at = [], 0
        for _ in range(levels):
            size, = struct.unpack_from("<Q", data, at)
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at + 8)
            bits.append(np.unpackbits(packed)[:size])
            at += 8 + len(packed)
        self.index = PerfectHash(bits)
        self.table = np.frombuffer(data, [("print", "<u4"), ("first", "<u4"), ("count", "<u4")],
                                   distinct, level_bytes)
        at = level_bytes + self.table.nbytes
        self.offsets = np.frombuffer(data, "<u8", records + 1, at).astype(np.int64)
        self.keys = np.frombuffer(data, "<i8", records, at + self.offsets.nbytes)

    def records(self, keys: np.ndarray) -> list[range]:
        """Record numbers of each key; an empty range if the shard does not hold it."""
        if not len(self.table):
            return [range(0)] * len(keys)
        slots = self.index.slots(keys)
        entry = self.table[slots]
        held = (slots >= 0) & (entry["print"] == fingerprints(keys))
        return [range(int(e["first"]), int(e["first"]) + int(e["count"])) if h else range(0)
                for e, h in zip(entry, held, strict=True)]

    def read(self, record: int, ahead: int = 0) -> np.ndarray:
        """Ids of a record. With ``ahead``, at least so many bytes are fetched and kept for the next
        records, so reading a shard in order takes one request per piece."""
        start, end = (int(x) for x in self.offsets[record:record + 2] * self.width)
        if not self.piece_start <= start <= end <= self.piece_start + len(self.piece):
            rest = int(self.offsets[-1]) * self.width - start
            self.piece_start = start
            self.piece = self.file.read_at(max(end - start, min(ahead, rest)), start)
        at = start - self.piece_start
        return np.frombuffer(self.piece, f"<u{self.width}", (end - start) // self.width, at)

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of the documents with this key, in stored order."""
        return [self.read(r) for r in self.records(np.array([key], np.int64))[0]]


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words.

    A space after another character always starts a new piece of the tokenizer's split pattern, so
    the ids of a text are those of the parts between such spaces. Marks after a Latin letter are
    pieces of their own, so a word followed by marks is put together from both. New words are
    encoded as one text and told apart by the ids that begin with a space.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {}
        self.held = 0

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, f"<u{self.width}") for found in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, new: list[str]) -> list[bytes]:
        """The ids of different words, each standing after a space; they are remembered."""
        found = list(map(self.older.get, new))
        unseen = [w for w, ids in zip(new, found, strict=True) if ids is None]
        plain = [w for w in unseen if w and " " not in w and not w[-1].isspace()]
        learned = {}
        if plain:
            joined = np.concatenate(self.ids([" " + " ".join(plain[i:i + TOGETHER])
                                              for i in range(0, len(plain), TOGETHER)]))
            data, cuts = joined.tobytes(), np.flatnonzero(self.spaced[joined]) * self.width
            starts, ends = cuts.tolist(), [*cuts[1:].tolist(), len(data)]
            learned = dict(zip(plain, [data[a:b] for a, b in zip(starts, ends, strict=True)],
                               strict=True))
        if len(plain) < len(unseen):
            others = [w for w in unseen if w not in learned]
            learned.update(zip(others, (ids.tobytes() for ids in self.ids(
                [" " + word for word in others])), strict=True))
        found = [learned[w] if ids is None else ids for w, ids in zip(new, found, strict=True)]
        self.known.update(zip(new, found, strict=True))
        self.held += sum(map(len, new))
        return found

    def learn_first(self, new: set[str]) -> None:
        """Remember the ids of parts that stand after no space."""
        unseen = list(new.difference(self.first))
        self.held += sum(map(len, unseen))
        self.first.update(zip(unseen, (ids.tobytes() for ids in self.ids(unseen)), strict=True))

    def of_words(self, words: pa.Array) -> list[bytes]:
        """The ids of different words, each standing after a space."""
        cores = pc.utf8_rtrim(words, string.punctuation)
        cores = pc.if_else(pc.match_substring_regex(cores, LATIN_END), cores, words)
        marked = pc.not_equal(cores, words)
        cores = cores.dictionary_encode()
        different = strings(cores.dictionary)
        known = list(map(self.known.get, different))
        new = iter(self.learn([w for w, ids in zip(different, known, strict=True) if ids is None]))
        known = [next(new) if ids is None else ids for ids in known]
        found = [known[i] for i in cores.indices.to_numpy().tolist()]
        marks = [word[len(different[i]):] for word, i in zip(
            strings(words.filter(marked)), cores.indices.filter(marked).to_pylist(), strict=True)]
        self.learn_first(set(marks))
        for i, tail in zip(np.flatnonzero(marked).tolist(), marks, strict=True):
            found[i] += self.first[tail]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Each different word of the texts is looked up once."""
        if self.held > REMEMBERED:
            self.older, self.known, self.first, self.held = self.known, {}, {}, 0
        split = word_lists(texts)
        starts, words = split.offsets.to_numpy(), split.values
        heads = words.take(pa.array(starts[:-1])).to_pylist()
        self.learn_first(set(heads))
        after = np.ones(len(words), bool)
        after[starts[:-1]] = False
        words = words.filter(pa.array(after)).dictionary_encode()
        found, which = self.of_words(words.dictionary), words.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.width
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which])
        ids = np.frombuffer(b"".join(found), f"<u{self.width}")[places]
        cuts = ends[starts - np.arange(len(starts))].tolist()
        return [np.concatenate([np.frombuffer(self.first[head], ids.dtype), ids[start:end]])
                for head, start, end in zip(heads, cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python process. It uses one thread, as a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def write_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode (doc_id, text), write shards in ascending doc_id order, return the manifest.

    Every document's ids end with ``end_id``. A NULL text counts as empty; rows without a doc_id
    cannot be addressed and are left out. Documents with equal ids stand side by side. The
    manifest has a row per shard: path, first_id, documents, tokens. It is stored in ``folder``.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = word_encoder(definition), None, None
        for batch in batches:
            keys = iter(batch.column("doc_id").to_pylist())
            for chunk in chunks(batch.column("text").to_pylist(), ENCODED_CHARS):
                if writer is None:
                    path = f"{folder}/shards/{uuid.uuid4().hex}.ids"
                    store, place = open_store(f"{folder}/shards")
                    store.create_dir(place, recursive=True)
                    writer = ShardWriter(path, encode.width)
                for ids in encode.encode(chunk):
                    writer.add(next(keys), np.append(ids, ids.dtype.type(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "path": path, "first_id": writer.keys[0], "documents": len(writer.keys),
                "tokens": sum(writer.sizes)}])

    manifest = (docs.filter(F.col("doc_id").isNotNull())
                .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                .mapInArrow(run, "path string, first_id bigint, documents bigint, tokens bigint"))
    manifest.repartition(1).write.parquet(f"{folder}/manifest")  # a row per shard, not a file per shard
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of all stored documents, read by key.

    ``start`` counts the ids of all documents before this one, ``ids_crc32`` is the checksum of
    the ids as unsigned 32-bit little-endian integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("tokens").over(Window.orderBy("first_id").rowsBetween(
        Window.unboundedPreceding, -1))
    shards = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for frame in frames
                            for row in frame.itertuples(index=False, name=None)):
            shard = Shard(path)
            keys = np.unique(shard.keys)
            rows = [(key, start + int(shard.offsets[r]), ids.size,
                     zlib.crc32(ids.astype("<u4").tobytes()))
                    for key, held in zip(keys, shard.records(keys), strict=True)
                    for r in held for ids in [shard.read(r, PIECE_BYTES)]]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.repartition(max(1, manifest.count())).mapInPandas(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
