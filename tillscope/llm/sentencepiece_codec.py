"""Exact SentencePiece encoding (merge models) without building merges per text.

A merge model joins adjacent symbols, best score first.  A split of a text
into pieces is what the merges would give exactly if every two adjacent
pieces, merged anew from their characters, come out as the same two pieces.
So the encoder walks through the text taking the longest piece at each place
(found for all places at once by an Aho-Corasick automaton), checks it against
the piece before it, and otherwise tries shorter ones.  Places from which no
split can work are marked in a bit field and never tried again, which keeps
the walk linear.
"""

from __future__ import annotations

import ctypes
import functools
import hashlib
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.word_cache import WordCache

#: Stands for a space inside pieces.
SPACE = "▁"
#: Words, and as many parts of words, whose pieces a worker remembers.
WORDS = 500_000
_SEGMENT = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes texts with one merge model with byte fallback."""

    #: Remembered checks of adjacent pieces.
    CHECKS = 1_000_000

    def __init__(self, model: bytes, remembered: int = WORDS):
        self._library = sentencepiece.SentencePieceProcessor()
        self._library.LoadFromSerializedProto(model)
        sp = self._library
        ids = range(sp.get_piece_size())
        self._bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        if len(self._bytes) != 256:
            raise ValueError("the model has no byte fallback")
        special = lambda i: sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)
        self._ids = {sp.id_to_piece(i): i for i in ids if not special(i)}
        self._packed = {piece: array("i", [i]).tobytes() for piece, i in self._ids.items()}
        self._scores = {piece: sp.get_score(i) for piece, i in self._ids.items()}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._ids:
            self._automaton.add_word(piece[::-1])
        self._automaton.make_automaton()
        self._checked: dict[tuple[str, str], bool] = {}
        # No merge joins two characters that stand side by side in no piece.
        self._joined = {piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        self._by_word = not any(pair[1] == SPACE != pair[0] for pair in self._joined)
        self._words: WordCache[str, bytes] = WordCache(lambda words: self._encoded([SPACE + w for w in words]), remembered)
        self._parts: WordCache[str, bytes] = WordCache(lambda parts: list(map(self._segment, parts)), remembered)

    def encode(self, text: str) -> list[int]:
        """The ids of the text's pieces, without begin or end ids."""
        if not text:
            return []
        escaped = SPACE + text.replace(" ", SPACE)
        if not self._by_word:
            return array("i", self._encoded([escaped])[0]).tolist()
        if SPACE * 2 in escaped or escaped[-1] == SPACE:
            parts: list[bytes] = []
            for segment in _SEGMENT.findall(escaped):
                single = segment[0] == SPACE and segment[1:2] != SPACE
                parts += self._words.values([segment[1:]]) if single else [self._encoded([segment])[0]]
        else:
            parts = self._words.values(escaped[1:].split(SPACE))
        return array("i", b"".join(parts)).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces."""
        return self._library.decode(ids)

    def _encoded(self, words: list[str]) -> list[bytes]:
        """Ids, as 4-byte numbers, of each run of characters, cut first where no merge can join it."""
        joined, parts, ends = self._joined, [], []
        for word in words:
            start = 0
            for i in range(1, len(word)):
                if word[i - 1 : i + 1] not in joined:
                    parts.append(word[start:i])
                    start = i
            parts.append(word[start:])
            ends.append(len(parts))
        ids = self._parts.values(parts)
        return [ids[a] if b - a == 1 else b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _segment(self, text: str) -> bytes:
        """Ids of a run of characters, by longest matches and backtracking."""
        n = len(text)
        longest = [1] * n
        for end, length in self._automaton.iter(text[::-1]):
            if length > longest[n - 1 - end]:
                longest[n - 1 - end] = length
        checked, failed = self._checked, 0  # a bit for each place from which no split works
        pieces: list[str] = []
        before, at, length = "", 0, longest[0]
        while True:
            while length:
                end = at + length
                piece = text[at:end]
                fits = checked.get((before, piece))
                if fits is None:
                    fits = self._fits(before, piece)
                if fits and not (failed and failed >> end & 1):
                    break
                length = self._shorter(text, at, length)
            if length:
                pieces.append(piece)
                if end == n:
                    break
                before, at, length = piece, end, longest[end]
            else:
                failed |= 1 << at
                length = len(pieces.pop())
                before = pieces[-1] if pieces else ""
                at -= length
                length = self._shorter(text, at, length)
        packed = self._packed
        return b"".join([packed[piece] if piece in packed else self._as_bytes(piece) for piece in pieces])

    def _as_bytes(self, character: str) -> bytes:
        """A character without a piece of its own becomes its bytes' pieces."""
        return array("i", [self._bytes[b] for b in character.encode()]).tobytes()

    def _shorter(self, text: str, at: int, length: int) -> int:
        """The length of the next shorter piece at this place; 0 when there is none."""
        for shorter in range(length - 1, 1, -1):
            if text[at : at + shorter] in self._ids:
                return shorter
        return 1 if length > 1 else 0

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both anew gives both pieces back."""
        if len(self._checked) >= self.CHECKS:
            self._checked.clear()
        fits = self._checked[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return fits

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while True:
            best, place = None, 0
            for i in range(len(symbols) - 1):
                score = self._scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return symbols
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]


@functools.lru_cache(maxsize=1)
def _codec(model: bytes, remembered: int = WORDS) -> PieceCodec:
    """One codec per Python worker, with its caches."""
    _return_freed_memory()
    return PieceCodec(model, remembered)


def _return_freed_memory() -> None:
    """Give the system back what earlier tasks of this worker have freed, which the C library holds otherwise."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def encode_documents(docs: DataFrame, model_file: str, remembered: int = WORDS) -> DataFrame:
    """``docs`` with ``ids array<int>``, the piece ids of each whole ``text``.

    Null and empty texts have no ids.  All other columns stay; an existing
    column ``ids`` is replaced.  Each worker remembers the pieces of up to
    ``remembered`` words and as many parts of words; fewer take less memory
    and more time, and the ids are the same.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read(model_file))
    docs = docs.drop("ids")
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema), "ids array<int>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value, remembered)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = pa.array([codec.encode(t or "") for t in part["text"].to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return docs.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: each whole text encoded, then decoded.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text.  Null and empty texts have no tokens and decode to
    the empty text.  Only ``doc_id`` and ``text`` are read.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        digits = {i: str(i) for i in range(codec._library.get_piece_size())}
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                of_texts.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_texts)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
