"""Packing tokenized documents into sequences of a fixed length.

Documents are dealt over partitions, and each is packed by best-fit
decreasing: the longest first, each into the sequence with the least room
that still holds it. Dual-feasible functions give a lower bound on how many
sequences a partition needs. A partition that meets it is certified: no other
packing of it is shorter, and only its emptiest sequence can still be filled up
by others. Partitions with a gap hand out more of their emptiest sequences.
What is handed out is dealt over fewer partitions and packed again, until one
is left.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocklens.llm.corpus import ddl, per_batch, stored, text_rows

#: Pieces that a partition packs on average.
PARTITION = 50_000
#: Partitions whose handed-out sequences meet in one of the next round.
MEETING = 16
#: Sequences that a partition with a gap hands out for each one it has too many.
HANDED_OUT = 32
#: Words whose ids a worker process remembers, twice over.
REMEMBERED = 300_000
#: Words that it keeps from one task to the next.
KEPT = 100_000
#: Words that are tokenized at once.
WORDS = 2_000
#: What often follows a word, and is never part of it.
SIGNS = ".,;:!?"


class WordIds:
    """Token ids of texts, from the ids of their words.

    The tokenizer never joins what white space separates, so the ids of a text
    are those of its words in order. Most words come again and again. Those
    used lately are remembered; when they become too many, the ones not used
    since the last time are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.lately: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        #: Which ids end a word, if the tokenizer marks them.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        if suffix:
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def of(self, texts: list[str]) -> list[bytes]:
        """For each text its ids, as unsigned 32-bit little-endian numbers."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.lately) > REMEMBERED:
            self.lately, self.before = {}, self.lately
        self.learn(set().union(*words))
        return [b"".join(map(self.lately.__getitem__, own)) for own in words]

    def rest(self) -> None:
        """Forget most words at the end of a task: the memory may be needed for
        other work. Those learnt first are kept, which are frequent ones."""
        self.lately, self.before = dict(islice(self.lately.items(), KEPT)), {}

    def recalled(self, words: set[str]) -> set[str]:
        """Those of ``words`` that are not remembered."""
        new = words.difference(self.lately)
        if self.before:
            known = {w: self.before[w] for w in new if w in self.before}
            self.lately.update(known)
            new.difference_update(known)
        return new

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``. Letters and the signs after them are
        tokenized apart, so a word need not be learnt with each sign."""
        letters, whole, parts = set(), set(), {}
        for word in self.recalled(words):
            core = word.rstrip(SIGNS)
            if core.isascii() and core.isalpha() or normalize("NFC", core.lower()).isalpha():
                plain = core.lower() if core.isascii() else core
                letters.add(plain)
                if plain != word:
                    parts[word] = plain
                    whole.add(word[len(core) :])
            else:
                whole.add(word)
        self.tokenize_letters(list(self.recalled(letters)))
        self.tokenize(list(self.recalled(whole)))
        for word, core in parts.items():
            self.lately[word] = self.lately[core] + self.lately[word[len(core) :]]

    def tokenize(self, words: list[str]) -> None:
        for i in range(0, len(words), WORDS):
            some = words[i : i + WORDS]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.lately[word] = np.array(found.ids, "<u4").tobytes()

    def tokenize_letters(self, words: list[str]) -> None:
        """The same for words of letters, as one text that is cut where words
        end. Should a letter be taken for something else, the words don't come
        out even and are tokenized one by one."""
        for i in range(0, len(words), WORDS):
            some = words[i : i + WORDS]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4") if self.last is not None else np.zeros(0, "<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist() if len(ids) else []
            if len(ends) != len(some):
                self.tokenize(some)
                continue
            all_ids, start = ids.tobytes(), 0
            for word, end in zip(some, ends, strict=True):
                self.lately[word] = all_ids[start:end]
                start = end


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One for each worker process, which keeps what it has learnt between tasks."""
    return WordIds(path)


PIECES = pa.schema([("doc_id", pa.int64()), ("row", pa.int32()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def pieces(documents: DataFrame, tokenizer: str, size: int, end: int) -> DataFrame:
    """Each document's token ids and the id ``end``, cut into pieces of
    ``size``: (doc_id, row, piece, start, length, ids_crc32)."""
    last = np.array([end], "<u4").tobytes()

    def work(batch: pa.RecordBatch) -> dict:
        out = []
        ids = word_ids(tokenizer).of(batch["text"].to_pylist())
        for doc_id, row, own in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), ids, strict=True):
            own += last
            for i in range(0, len(own), 4 * size):
                cut = own[i : i + 4 * size]
                out.append((doc_id, row, i // (4 * size), i // 4, len(cut) // 4, zlib.crc32(cut)))
        return dict(zip(PIECES.names, map(list, zip(*out, strict=True)), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from per_batch(work, PIECES)(batches)
        word_ids(tokenizer).rest()

    return text_rows(documents).mapInArrow(run, ddl(PIECES))


def fewest(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences of ``size`` that hold ``lengths``.

    A dual-feasible function maps any lengths that fit into one sequence to
    values that sum to at most one. The first kind takes lengths over ``size``
    - t as full and drops those under t; the second rounds lengths down to
    multiples of 1 / k.
    """
    count = np.bincount(lengths, minlength=size + 1)
    length = np.arange(size + 1)
    total = int((count * length).sum())
    at_least = np.cumsum(count[::-1])[::-1]
    tokens_from = np.cumsum((count * length)[::-1])[::-1]
    t = np.arange(1, size // 2 + 1)
    full = at_least[size - t + 1]
    between = tokens_from[t] - tokens_from[size - t + 1]
    bounds = [-(-total // size), int((full + -(-between // size)).max(initial=0))]
    for k in range(2, 21):
        parts = length * (k + 1)
        value = np.where(parts % size == 0, length * k, parts // size * size)
        bounds.append(-(-int((count * value).sum()) // (k * size)))
    return max(bounds)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each length its sequence and its place there,
    and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    having: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r more
    left: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            s = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, s = size, len(left)
            left.append(size)
        sequence[i], offset[i] = s, size - room
        left[s] = room - n
        if left[s]:
            having[left[s]].append(s)
            rooms |= 1 << left[s]
    return sequence, offset, np.array(left, np.int64)


PACKED = pa.schema([*PIECES, ("part", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])


def pack_part(size: int, final: bool, round_no: int):
    """Pack one partition; ``open`` marks pieces of sequences handed out."""

    def work(table: pa.Table) -> pa.Table:
        # The same rows always come out the same, in whatever order they arrive.
        table = table.sort_by([(name, "ascending") for name in ("length", "doc_id", "row", "piece", "start")])
        sequence, offset, left = best_fit(np.asarray(table["length"]), size)
        gap = len(left) - fewest(np.asarray(table["length"]), size)
        out = np.argsort(-left, kind="stable")[: 1 + HANDED_OUT * gap]
        handed = np.zeros(len(left), bool)
        handed[out] = (left[out] > 0) & (not final)
        part = table["part"][0].as_py()
        values = [*(table[name] for name in PIECES.names), table["part"], (round_no << 56) + (part << 28) + sequence, offset, handed[sequence]]
        return pa.Table.from_arrays([v.combine_chunks() if isinstance(v, pa.ChunkedArray) else pa.array(v) for v in values], schema=PACKED)

    return work


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096, end: int = 1, partition: int = PARTITION) -> DataFrame:
    """Pack all ``documents`` into few sequences of at most ``size`` tokens.

    A document is its ids under the tokenizer file ``tokenizer``, which every
    executor can read, followed by the id ``end``; a null text is empty. Only
    documents over ``size`` are cut, into pieces of ``size`` and a rest.

    Returns one row per piece: doc_id, row (a hash that tells rows of one id
    apart), piece, start (ids of the document before it), length, ids_crc32
    (of the ids as unsigned 32-bit little-endian numbers), sequence_id and
    offset, its place in the sequence, without gaps. Equal rows are packed
    once each. ``partition`` is the number of pieces packed in one task.
    """
    waiting = stored(pieces(documents, tokenizer, size, end), "pieces")
    parts = max(1, round(waiting.count() / partition))
    waiting = waiting.withColumn("part", F.pmod(F.xxhash64("doc_id", "row", "piece"), F.lit(parts)))
    done, round_no = [], 0
    while True:
        packed = stored(waiting.groupBy("part").applyInArrow(pack_part(size, parts == 1, round_no), ddl(PACKED)), "packed")
        done.append(packed.where("not open"))
        if parts == 1:
            break
        parts, round_no = -(-parts // MEETING), round_no + 1
        waiting = packed.where("open").select(*PIECES.names, F.pmod("part", F.lit(parts)).alias("part"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("part", "open")
