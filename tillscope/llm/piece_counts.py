"""Token counts under greedy longest-match word pieces, in linear time.

The vocabulary becomes a trie with two roots: one for pieces that begin a
word, one for pieces that continue it.  As in an Aho-Corasick automaton, each
node has a failure link for when the next character does not fit; here it
leads to what remains after greedily taking pieces off the front of the
node's text, and the node stores how many pieces that takes.  So a word is
read once, character by character, and its pieces are counted, never built.

The start of a word may be a piece of its own, before pieces that continue it.
With byte pieces, a character where no piece fits counts as its UTF-8 bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.word_cache import WordCache

#: Added to the count of a word that no pieces can spell.
_UNKNOWN = 1 << 40
#: Stands for the start of a word in the pieces of a model.
_MARK = "\u2581"


class PieceCounter:
    """Counts the greedy longest-match pieces of words.

    An empty text in ``starting`` is the piece that only marks a word's start.
    """

    START, INSIDE = 0, 1

    def __init__(self, starting: set[str], continuing: set[str], byte_pieces: bool = False):
        self._bytes = byte_pieces
        self._next: list[dict[str, int]] = [{}, {}]
        self._link: list[int] = [-1, -1]
        self._popped: list[int] = [0, 0]
        whole = {self._node(self.START, p) for p in starting} | {self._node(self.INSIDE, p) for p in continuing}
        if self.START in whole or byte_pieces:
            self._link[self.START], self._popped[self.START] = self.INSIDE, 1 if self.START in whole else len(_MARK.encode())
        level = [(root, c, node) for root in (self.START, self.INSIDE) for c, node in self._next[root].items()]
        while level:
            for parent, character, node in level:
                if node in whole:
                    self._link[node], self._popped[node] = self.INSIDE, 1
                    continue
                if parent == self.INSIDE:
                    if byte_pieces:
                        self._link[node], self._popped[node] = self.INSIDE, len(character.encode())
                    continue
                at, taken = self._read(self._link[parent], self._popped[parent], character)
                if at >= 0:
                    self._link[node], self._popped[node] = at, taken
            level = [(node, c, child) for _, _, node in level for c, child in self._next[node].items()]

    def _node(self, root: int, piece: str) -> int:
        for character in piece:
            if character not in self._next[root]:
                self._next[root][character] = len(self._next)
                self._next.append({})
                self._link.append(-1)
                self._popped.append(0)
            root = self._next[root][character]
        return root

    def _read(self, at: int, taken: int, character: str) -> tuple[int, int]:
        """The node after one more character and the pieces taken by then; -1 if no pieces fit."""
        while at >= 0 and character not in self._next[at]:
            if at == self.INSIDE and self._bytes:
                return at, taken + len(character.encode())
            taken += self._popped[at]
            at = self._link[at]
        return (self._next[at][character] if at >= 0 else at), taken

    def count(self, word: str) -> int | None:
        """The number of pieces; None if the pieces cannot spell the word."""
        at, taken = self.START, 0
        for character in word:
            at, taken = self._read(at, taken, character)
            if at < 0:
                return None
        while at != self.INSIDE:
            if self._link[at] < 0:
                return None
            taken += self._popped[at]
            at = self._link[at]
        return taken


def read_pieces(model_file: str) -> tuple[set[str], set[str], bool]:
    """The pieces of a SentencePiece model that begin a word, those that continue one, and whether it has byte pieces.

    A word that holds the start mark itself continues with pieces that have it.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)
    ids = range(sp.get_piece_size())
    pieces = {sp.id_to_piece(i) for i in ids if not special(i)}
    return {p[1:] for p in pieces if p[0] == _MARK}, pieces, any(map(sp.is_byte, ids))


@functools.lru_cache(maxsize=1)
def _counts(starting: frozenset[str], continuing: frozenset[str], byte_pieces: bool) -> WordCache[bytes, int]:
    counter = PieceCounter(starting, continuing, byte_pieces)

    def of(words: list[bytes]) -> list[int]:
        counts = (counter.count(w.decode()) for w in words)
        return [1 + _UNKNOWN if n is None else n for n in counts]

    return WordCache(of)


def piece_counts(docs: DataFrame, starting: set[str], continuing: set[str], byte_pieces: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` for each row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space.  ``n_tokens`` counts the pieces
    found by taking the longest piece again and again; a word that this cannot
    spell counts as one token and as ``n_unknown``; with byte pieces there is
    none.  Null and empty texts have no words.  Every row gives one row; other columns are ignored.
    """
    pieces = docs.sparkSession.sparkContext.broadcast((frozenset(starting), frozenset(continuing), byte_pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(*pieces.value)
        for batch in batches:
            words, totals = [], []
            for text in batch["text"].cast(pa.binary()):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                totals.append(sum(counts.values(own)))
            columns = [words, [t % _UNKNOWN for t in totals], [t // _UNKNOWN for t in totals]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_tokens", "n_unknown"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint")
