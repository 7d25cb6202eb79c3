"""Token ids in compact binary files.

The most frequent tokens get the smallest numbers, and each number takes one
to four bytes.  The byte counts stand apart, four to a control byte, so that
numpy finds every number of a document by table lookup instead of reading
byte by byte.

A folder of token files holds two Parquet datasets.  ``vocabulary`` lists the
token id behind each number.  ``documents`` has a row for each document in
ascending order of ``doc_id``: the control bytes, the data bytes, the number
of tokens, the ``part`` the document was written in, and how many tokens stand
before it in that part.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.shingles import word_bytes, word_hashes
from tillscope.llm.storage import written
from tillscope.llm.word_cache import WordCache

#: For each control byte, the byte counts of its four numbers.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers behind control and data bytes."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


#: Texts that are looked up together.
TEXTS_AT_ONCE = 1_024


class WordTokenizer:
    """Token ids of texts, word by word.

    Words are told apart by their hashes, and numpy looks up the ids of all
    known words of many texts together.  New words are split by the tokenizer's
    own pattern; parts of Latin script recur far more often than whole words,
    and go straight to the tokenizer's merges.  Any other word, and any
    tokenizer set up differently, takes the library's whole way.

    Memory is bounded: a word may displace another, long words are not kept,
    and a full store starts afresh.  All that costs time only.
    """

    #: Places for known words, and known words at which to start afresh.
    SLOTS, MOST_WORDS = 1 << 22, 1 << 21

    #: Up to here, characters are single and composed, so normalising only lowers their case.
    LAST_LATIN = "\u024f"

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pattern = self._own_pattern(json.loads(tokenizer_json))
        special = [regex.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(special) or r"(?!)")
        # Byte-level merges write printable bytes as themselves, the others as the characters from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [b for b in range(256) if b not in printable]
        self._letters = {chr(b): chr(0x100 + i) for i, b in enumerate(others)}
        self._parts: WordCache[str, bytes] = WordCache(self._merged)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(self.SLOTS, np.uint64)
        self._entries = np.full(self.SLOTS, -1, np.int32)
        self._ids, self._ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        hashes, bounds = word_hashes(texts)
        if len(self._ends) > self.MOST_WORDS:
            self._forget()
        slots = (hashes % np.uint64(self.SLOTS)).astype(np.int64)
        entries = np.where(self._hashes[slots] == hashes, self._entries[slots], -1)
        new = np.flatnonzero(entries < 0)
        if len(new):
            fresh, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            # In the order of the texts, as ``word_bytes`` reads them.
            order = np.argsort(first)
            words = word_bytes(texts, new[first[order]])
            ids = self._encoded(words)
            entry = np.empty(len(fresh), np.int64)
            entry[order] = len(self._ends) - 1 + np.arange(len(fresh))
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), "<u4")])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(own) // 4 for own in ids])])
            entries[new] = entry[same]
            kept = order[np.array([len(word) <= WordCache.LONGEST for word in words])]
            slots = (fresh[kept] % np.uint64(self.SLOTS)).astype(np.int64)
            self._hashes[slots], self._entries[slots] = fresh[kept], entry[kept]
        starts = self._ends[entries]
        ends = np.concatenate([[0], np.cumsum(self._ends[entries + 1] - starts)])
        at = np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
        return self._ids[at], ends[bounds]

    @staticmethod
    def _own_pattern(spec: dict) -> regex.Pattern | None:
        steps = lambda part, name: (part or {}).get(name) or [part or {}]
        before, cut = steps(spec["normalizer"], "normalizers"), steps(spec["pre_tokenizer"], "pretokenizers")
        known = [s.get("type") for s in before] == ["NFC", "Replace", "Lowercase"] and [s.get("type") for s in cut] == ["Split", "ByteLevel"]
        if not known or before[1]["pattern"] != {"Regex": r"\s+"} or cut[1]["add_prefix_space"] or cut[1]["use_regex"]:
            return None
        return regex.compile(cut[0]["pattern"]["Regex"]) if cut[0]["behavior"] == "Removed" and cut[0]["invert"] else None

    def _merged(self, parts: list[str]) -> list[bytes]:
        # No part holds a line break, so all can be rewritten together.
        letters = "\n".join(parts).encode().decode("latin-1")
        for byte in set(letters) & self._letters.keys():
            letters = letters.replace(byte, self._letters[byte])
        letters = letters.split(self._letters["\n"])
        tokens = list(map(self._tokenizer.model.tokenize, letters))
        ids = np.array([t.id for own in tokens for t in own], "<u4").tobytes()
        ends = [*accumulate(4 * len(own) for own in tokens)]
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _is_latin(self, text: str) -> bool:
        return max(text) <= self.LAST_LATIN and text.isprintable() and not self._special.search(text)

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        texts = b"\n".join(words).decode().split("\n")
        together = " ".join(texts)
        if self._pattern and self._is_latin(together):
            return self._by_parts(together.lower().split(" "))
        # Some words need the library's whole way.
        latin = [bool(self._pattern) and self._is_latin(word) for word in texts]
        by_parts = iter(self._by_parts([word.lower() for word, own in zip(texts, latin) if own]))
        whole = lambda word: np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return [next(by_parts) if own else whole(word) for word, own in zip(texts, latin)]

    def _by_parts(self, words: list[str]) -> list[bytes]:
        split = [[word] if word.isalpha() else self._pattern.findall(word) for word in words]
        ids = self._parts.values([*chain.from_iterable(split)])
        ends = [*accumulate(map(len, split))]
        return [ids[a] if b - a == 1 else b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer per Python worker, with its caches."""
    return WordTokenizer(tokenizer_json)


def _tokens(tokenizer: str, end_id: int, wide: bool):
    width = np.dtype("<u4" if wide else "<u2")
    end = np.array([end_id], width).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids, bounds = words.encode(part["text"])
                data, cuts = ids.astype(width).tobytes(), (bounds * width.itemsize).tolist()
                out = [data[a:b] + end for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(out, pa.binary())], ["doc_id", "ids"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode each whole text of ``docs(doc_id, text)``, append ``end_id`` and write token files.

    The tokenizer must drop white space and treat words between white space
    alone.  Null and empty texts hold only the end id; rows without a
    ``doc_id`` come first; repeated rows are written as often as they come, and
    rows that share a ``doc_id`` in the order of their ids' bytes.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(text).get_vocab_size(with_added_tokens=True), end_id + 1)
    width = np.dtype("<u4" if size > 1 << 16 else "<u2")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    run = _tokens(spark.sparkContext.broadcast(text), end_id, width.itemsize == 4)
    encoded = written(texts.mapInArrow(run, "doc_id bigint, ids binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    # As many rows as the vocabulary has tokens, however large the corpus.
    frequent = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [row.id for row in frequent.orderBy(F.desc("n"), "id").collect()]
    ranks = np.zeros(size, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(list(enumerate(by_rank)), "number int, id int").coalesce(1).write.parquet(f"{folder}/vocabulary")
    shared = spark.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            rows = []
            for ids in batch["ids"]:
                numbers = shared.value[np.frombuffer(ids.as_buffer(), width)]
                rows.append((before, len(numbers), *pack(numbers)))
                before += len(numbers)
            starts, lengths, controls, data = zip(*rows) if rows else ((), (), (), ())
            arrays = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(controls, pa.binary()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "before", "n_tokens", "control", "data"])

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    packed = ordered.mapInArrow(write, "doc_id bigint, before bigint, n_tokens bigint, control binary, data binary")
    packed.withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, decoded from token files.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    over the ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(f"{folder}/documents")
    ids = [row.id for row in spark.read.parquet(f"{folder}/vocabulary").orderBy("number").collect()]
    vocabulary = spark.sparkContext.broadcast(np.array(ids, "<u4"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [
                zlib.crc32(vocabulary.value[unpack(control.as_py(), data.as_py(), n)])
                for control, data, n in zip(batch["control"], batch["data"], batch["n_tokens"].to_pylist())
            ]
            kept = [batch[c] for c in ("doc_id", "part", "before", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], ["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    decoded = rows.mapInArrow(run, "doc_id bigint, part int, before bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per written part.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return decoded.join(starts, "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
