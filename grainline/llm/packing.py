"""Packing tokenised documents into training sequences of limited size.

A sequence is a bin with three limits at once: tokens, segments (pieces of
documents) and loss-bearing tokens (those a model learns to predict; prompt
tokens are only read). A bin is filled with the waiting pieces whose needs
point most in the direction of its free room, by the largest dot product of
the two. What room is left then is filled by cutting a piece.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.llm.text import per_worker, ship_by_value

# Pieces that wait in a task for a sequence that suits them.
WAITING_PIECES = 256
# Sequences' worth of tokens that may wait.
WAITING_SEQUENCES = 64
# Words whose ids a Python worker remembers. Frequent words come early, so
# that a full memory still serves nearly all of them.
REMEMBERED_WORDS = 600_000
# Documents are handed back in batches of about this many bytes of ids.
BATCH_BYTES = 1 << 23

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
    "sequence_id long, offset long"
)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, computed at first use.

    Works for vocabularies that drop white space and never join words, so that
    a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.direct = "Lowercase" in json.dumps(settings["normalizer"]) and all(
            whole(f"{word}.,") == self._of_letters(word) + whole(".,") for word in ("Straße", "Zoë", "abc")
        )

    def _of_letters(self, word: str) -> list[int]:
        """Ids of a word of letters, by the model alone: much faster than a whole encoding."""
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(word)]

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(".,") if self.direct else ""
        if body and len(body) < len(word) and body.isalpha():
            ids = self[body] + self[word[len(body) :]]
        elif body and body.lower().isalpha() and max(body) < "ɐ":
            ids = np.array(self._of_letters(body), "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join([self[word] for word in (text or "").replace("\n", " ").split(" ") if word])


class Packer:
    """Packs the documents of one task; every sequence is full or has a power of two of tokens."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int, first_sequence: int):
        self.limits = np.array([max_tokens, max_segments, max_loss_tokens], float)
        self.next_sequence = first_sequence
        self.taken = 0
        self.waiting: list[tuple] = []  # (number, doc_id, ids, prompt tokens, start)
        self.needs = np.empty((0, 3))

    @staticmethod
    def _need(piece: tuple) -> tuple[int, int, int]:
        *_, ids, prompt, start = piece
        end = len(ids) // 4
        return end - start, 1, end - max(start, min(prompt, end))

    def add(self, doc_id, ids: bytes, prompt: int) -> list[tuple]:
        """Take in a document; give the pieces of the sequences that became ready."""
        self.taken += 1
        self.waiting.append((self.taken, doc_id, ids, prompt, 0))
        self.needs = np.vstack([self.needs, self._need(self.waiting[-1])])
        ready = []
        while len(self.waiting) >= WAITING_PIECES or self.needs[:, 0].sum() > WAITING_SEQUENCES * self.limits[0]:
            ready += self._sequence()
        return ready

    def finish(self) -> list[tuple]:
        """The pieces of the last sequences."""
        ready = []
        while self.waiting:
            ready += self._sequence()
        return ready

    def _sequence(self) -> list[tuple]:
        room = self.limits.copy()
        chosen: list[tuple] = []  # (piece, its tokens here)
        while self.waiting and room.min() >= 0 and room[0] > 0 and room[1] > 0:
            match = (self.needs / self.limits) @ (room / self.limits)
            match[(self.needs > room).any(axis=1)] = -1
            best = int(match.argmax())
            if match[best] < 0:  # nothing fits whole: cut the largest
                best = int(self.needs[:, 0].argmax())
            piece = self.waiting[best]
            *_, prompt, start = piece
            tokens = int(min(self.needs[best, 0], room[0], room[2] + max(0, prompt - start)))
            if tokens == 0:
                break
            chosen.append((piece, tokens))
            room -= (tokens, 1, start + tokens - max(start, min(prompt, start + tokens)))
            self._wait(best, piece, start + tokens)
        length = int(self.limits[0] - room[0])
        surplus = 0 if length == self.limits[0] else length - (1 << (length.bit_length() - 1))
        while surplus:  # shorten to a power of two, which needs no padding
            piece, tokens = chosen.pop()
            back = min(surplus, tokens)
            self._put_back(piece, piece[-1] + tokens - back)
            surplus -= back
            if tokens > back:
                chosen.append((piece, tokens - back))
        out, offset = [], 0
        for (_, doc_id, ids, prompt, start), tokens in chosen:
            loss = start + tokens - max(start, min(prompt, start + tokens))
            out.append((doc_id, start, tokens, ids[4 * start : 4 * (start + tokens)], loss, len(ids) // 4, self.next_sequence, offset))
            offset += tokens
        self.next_sequence += 1
        return out

    def _wait(self, at: int, piece: tuple, start: int) -> None:
        """Leave what follows ``start`` of a waiting piece, or nothing."""
        rest = (*piece[:-1], start)
        if start < len(piece[2]) // 4:
            self.waiting[at] = rest
            self.needs[at] = self._need(rest)
        else:
            self.waiting[at] = self.waiting[-1]
            self.needs[at] = self.needs[-1]
            self.waiting.pop()
            self.needs = self.needs[:-1]

    def _put_back(self, piece: tuple, start: int) -> None:
        """Let the end of a chosen piece wait again, joined to its rest if that still waits."""
        for at, (number, *_) in enumerate(self.waiting):
            if number == piece[0]:
                self.waiting[at] = (*piece[:-1], start)
                self.needs[at] = self._need(self.waiting[at])
                return
        self.waiting.append((*piece[:-1], start))
        self.needs = np.vstack([self.needs, self._need(self.waiting[-1])])


def _pack_task(tokenizer_json: str, end_id: int, limits: tuple[int, int, int], has_prompt: bool):
    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        schema = pa.schema(
            [(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in PIECES_SCHEMA.split(", "))]
        )
        words = per_worker(f"words {hash(tokenizer_json)}", lambda: WordIds(tokenizer_json))
        packer = Packer(*limits, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        out, size = [], 0

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        for rows in batches:
            ids, texts = rows.column(0), rows.column(1)
            for i in range(rows.num_rows):
                prompt = words.of_text(rows.column(2)[i].as_py()) if has_prompt else b""
                tokens = prompt + words.of_text(texts[i].as_py()) + end
                out += packer.add(ids[i].as_py(), tokens, len(prompt) // 4)
                size += len(tokens)
                if size > BATCH_BYTES and out:
                    yield batch()
                    out, size = [], 0
        out += packer.finish()
        if out:
            yield batch()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Pieces of documents, each with its place in a sequence (see ``PIECES_SCHEMA``).

    A document's ids are those of its ``prompt`` column, if one is named, and
    its ``text``, followed by ``end_id``; a null text is empty. Each id lies in
    exactly one piece. ``ids`` holds little-endian unsigned 32-bit numbers.
    Every task packs its own documents as it reads them, so nothing is
    shuffled; ``sequence_id`` is unique over tasks. A sequence has
    ``max_tokens`` ids or a power of two, so batches need no padding.
    Repeated rows are packed each for itself; other columns are not read.

    ``tokenizer_file`` must drop white space and keep words apart.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    columns = ["doc_id", "text", *([prompt] if prompt else [])]
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    return docs.select(F.col("doc_id").cast("long"), *columns[1:]).mapInArrow(
        _pack_task(settings, end_id, limits, bool(prompt)), PIECES_SCHEMA
    )


ship_by_value(__name__)
