"""Exact byte-pair encoding and decoding of whole texts with a sentencepiece vocabulary.

A text is right when every adjacent pair of its pieces would survive merging on its
own, so the encoder never replays the merges of a text. At each position it takes the
longest piece that an Aho-Corasick automaton finds there, checks the pair it forms
with the piece before it (by merging just those two again, remembered per pair), and
steps back to a shorter piece when the check fails. A bit per position marks starts
from which no encoding exists, so no position is explored twice.

No piece joins text across a space or a line break, so texts are encoded word by word
and each task remembers the words it has met, within a bound on their bytes.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how the vocabulary writes a space
WORD = re.compile(r" *[^ \n]+|\n| +")
REMEMBERED_BYTES = 56 << 20  # of words in one generation; a task keeps two, and drops the older one after a text that filled the newer
ENTRY_BYTES = 200  # what Python adds to a remembered word and its ids
KEPT_WORDS = 50_000  # between tasks, about 12 MB
REMEMBERED_PAIRS = 300_000  # about 40 MB; emptied when full
LONGEST_REMEMBERED = 64
OUTPUT_BYTES = 16 << 20  # text handed back to Spark at once


class PieceEncoder:
    """Encodes and decodes with one byte-pair vocabulary that has byte fallback."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.begin, self.end = self.processor.bos_id(), self.processor.eos_id()
        self.pieces = [self.processor.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if self.processor.is_control(i) or self.processor.is_unknown(i)}
        raw = {int(self.pieces[i][3:5], 16): i for i in range(size) if self.processor.is_byte(i)}
        self.byte_ids = [raw[b] for b in range(256)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special and i not in raw.values()}
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.longest = max(map(len, self.ids))
        joining = [p for p in self.ids if SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n")]
        if joining:
            raise ValueError(f"words are encoded one by one, but this vocabulary has pieces across words, such as {joining[0]!r}")
        self.scores = {p: self.processor.get_score(i) for p, i in self.ids.items()}
        self.surface = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in raw.items():
            self.surface[i] = bytes([byte])
        for i in special:
            self.surface[i] = b""
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, int] = {}  # the longest piece within each beginning of a piece, itself included
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        for piece in self.ids:
            within = -1
            for n in range(1, len(piece) + 1):
                within = self.shorter[piece[:n]] = self.ids.get(piece[:n], within)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def settle(self) -> None:
        """Forgets most words: Python workers outlive their tasks, and other jobs need the room.

        The words met first stay for the next task, since frequent ones are among them.
        """
        kept = itertools.islice((self.older or self.words).items(), KEPT_WORDS)
        self.words, self.older = dict(kept), {}
        self.held = sum(len(w) + len(ids) + ENTRY_BYTES for w, ids in self.words.items())

    def merged(self, text: str) -> list[str]:
        """The pieces left after joining the best-scored adjacent pair, leftmost first, until none can be joined."""
        parts, scores = list(text), self.scores
        if len(parts) > 48:
            return self._merged_long(parts)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _merged_long(self, parts: list[str]) -> list[str]:
        """The same with a heap of candidate pairs, for long runs."""
        scores, after, before = self.scores, list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(parts) and (score := scores.get(parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (-score, i, parts[i] + parts[j]))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two pieces stay as they are when their joined text is merged again."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self.pairs[pair] = self.merged(a + b) == [a, b]
        return known

    def _step_back(self, text: str, chosen: list[int], piece: int) -> list[int]:
        """Goes on after the pieces ``chosen``, which cannot be followed by ``piece``, and tries shorter ones.

        The vocabulary has all characters of ``text``.
        """
        pieces, shorter, longest, pairs = self.pieces, self.shorter, self.automaton.longest_prefix, self.pairs
        position, size, failed = sum(len(pieces[p]) for p in chosen), len(text), 0
        piece = shorter.get(pieces[piece][:-1], -1)
        while position < size:
            while piece >= 0:
                end = position + len(pieces[piece])
                if not failed >> end & 1:
                    fits = pairs.get(chosen[-1] << 32 | piece) if chosen else True
                    if fits or fits is None and self.compatible(chosen[-1], piece):
                        break
                piece = shorter.get(pieces[piece][:-1], -1)
            if piece >= 0:
                chosen.append(piece)
                position = end
                rest = text[position : position + self.longest]
                piece = shorter[rest[: longest(rest)]] if rest else -1
            else:
                failed |= 1 << position
                piece = chosen.pop()
                position -= len(pieces[piece])
                piece = shorter.get(pieces[piece][:-1], -1)
        return chosen

    def _covered(self, text: str) -> list[int]:
        """The longest matches from left to right where every pair of them is compatible, else by stepping back."""
        chosen = [piece for _, piece in self.automaton.iter_long(text)]
        pairs = self.pairs
        for i, (left, right) in enumerate(itertools.pairwise(chosen), 1):
            fits = pairs.get(left << 32 | right)
            if fits is False or fits is None and not self.compatible(left, right):
                return self._step_back(text, chosen[:i], right)
        return chosen

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word with the spaces before it (``word`` writes spaces as the vocabulary does)."""
        if word.startswith(SPACE * 2):  # runs of spaces have pieces of equal score, which pairs alone cannot settle
            out: list[int] = []
            for p in self.merged(word):
                out += [self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()]
            return out
        if self.characters.issuperset(word):
            return self._covered(word)
        out, begin = [], 0
        for i, char in enumerate(word):
            if char not in self.ids:  # written as bytes, which join with nothing
                if begin < i:
                    out += self._covered(word[begin:i])
                out += [self.byte_ids[b] for b in char.encode()]
                begin = i + 1
        if begin < len(word):
            out += self._covered(word[begin:])
        return out

    def _remember(self, word: str) -> bytes:
        ids = self.older.get(word) or b"".join(map(self.packed.__getitem__, self.encode_word(word.replace(" ", SPACE))))
        if len(word) <= LONGEST_REMEMBERED and self.held < REMEMBERED_BYTES:
            self.words[word] = ids
            self.held += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, with the begin and end ids around them."""
        parts = [self.begin.to_bytes(4, "little")]
        if text:
            if self.held >= REMEMBERED_BYTES:
                self.older, self.words, self.held = self.words, {}, 0
            known, remember = self.words.get, self._remember
            parts += [known(w) or remember(w) for w in WORD.findall(" " + text.replace(SPACE, " "))]
        parts.append(self.end.to_bytes(4, "little"))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: pieces joined, the space put before the text taken off again."""
        numbers = memoryview(ids).cast("I")
        joined = b"".join(map(self.surface.__getitem__, numbers))
        try:
            return joined.decode()[1:] if joined[:1] == b" " else joined.decode()
        except UnicodeDecodeError:  # ids that no text encodes to; the library defines what stands for stray bytes
            return self.processor.decode(list(numbers))


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def default_model() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Adds nothing and drops nothing: one row (doc_id, ids, decoded) for each row of ``docs``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, begin and end ids included.
    A null text counts as empty and encodes to those two ids; a null doc_id stays null;
    repeated rows are encoded each; further columns are left out.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])
        try:
            for batch in batches:
                keys, texts = batch.column(0), batch.column(1)
                begin, size, ids, decoded = 0, 0, [], []
                for i in range(batch.num_rows):
                    packed = encoder.encode(texts[i].as_py() or "")
                    ids.append(packed)
                    decoded.append(encoder.decode(packed))
                    size += len(packed)
                    if size >= OUTPUT_BYTES or i + 1 == batch.num_rows:
                        yield pa.record_batch([keys[begin : i + 1], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], schema=schema)
                        begin, size, ids, decoded = i + 1, 0, [], []
        finally:
            encoder.settle()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, decoded string"
    )


def encoding_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document the number of ids and the digests of the packed ids and of the decoded text."""
    return encode_texts(docs, model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document with the 32,000-piece vocabulary."""
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"))
