"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. Among all adjacent pairs whose joined
string is in the vocabulary, the one with the best score merges first (the
leftmost among equals), and so on until no pair is left. Characters outside the
vocabulary become the pieces of their UTF-8 bytes.

No piece of such a vocabulary continues past a word into the next space mark,
so a text's chunks (space marks and the word after them) merge independently. Each
task encodes a distinct chunk once, and compares what it gets with the
sentencepiece library before it is used.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Chunks whose encoding a task keeps at once, and their longest kept length.
KEPT_CHUNKS, KEPT_LENGTH = 600_000, 64


class Codec:
    """Encodes and decodes with the vocabulary of a sentencepiece model file.

    Needs a model of type BPE with byte fallback, a space before the text and no
    rewriting of characters; others raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.rank = {p: (-self.library.get_score(i)) for p, i in self.ids.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(pieces, special)]
        for b, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([b])
        if not all(map(self.library.is_byte, self.byte_ids)) or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary needs byte pieces, and no piece may reach into a next word")
        probe = " Aﬁ  ½\t"
        if self.library.decode(self.encode(probe)) != probe or self.library.encode(probe) != self.encode(probe):
            raise ValueError("the model is not of type BPE, or changes characters before encoding")

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk, by an agenda of adjacent pairs in the order of their scores."""
        rank = self.rank.get
        symbols, size = list(chunk), len(chunk)
        before, after = list(range(-1, size)), list(range(1, size + 1))
        pairs = map(add, symbols, symbols[1:])
        agenda = [(score, i, i + 1, joined) for i, joined in enumerate(pairs) if (score := rank(joined)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            # an entry is out of date once either symbol has merged elsewhere
            if after[left] != right or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (score := rank(wider := joined + symbols[following])) is not None:
                    heapq.heappush(agenda, (score, left, following, wider))
            if (previous := before[left]) >= 0 and (score := rank(wider := symbols[previous] + joined)) is not None:
                heapq.heappush(agenda, (score, previous, left, wider))
        out: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return out

    def chunks(self, text: str) -> list[str]:
        return CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return [i for chunk in self.chunks(text) for i in self.merge(chunk)]

    def checked(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk, each checked against the library's."""
        own = [self.merge(c) for c in chunks]
        # the library puts one space mark before what it encodes
        marked = [c[1:] if c[0] == SPACE else None for c in chunks]
        theirs = self.library.encode([m for m in marked if m], num_threads=1)
        if theirs != [ids for ids, m in zip(own, marked) if m]:
            raise RuntimeError("the encoding differs from the sentencepiece library's")
        return own

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no valid UTF-8 become U+FFFD each."""
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _of_worker(model: bytes) -> tuple[Codec, pa.Array, dict[str, bytes]]:
    """The codec, its pieces and the encoded chunks (ids of four bytes) that a Python worker keeps from task to task.

    After all pieces come the same ones without their first byte, as the first piece of a text has
    the space that encoding puts before it.
    """
    codec = Codec(model)
    return codec, pa.array(codec.raw + [r[1:] for r in codec.raw], pa.binary()), {}


def tokenize(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every whole text, without begin or end ids.

    ``ids`` are what the sentencepiece library gives for the text, ``decoded``
    what they decode to. A null text counts as empty and has no ids. Repeated
    rows return as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, pieces, kept = _of_worker(model)
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = batch.slice(at, 64)
                texts = [codec.chunks(t or "") for t in rows["text"].to_pylist()]
                seen = set(chain.from_iterable(texts))
                new = list(seen.difference(kept))
                if len(kept) + len(new) > KEPT_CHUNKS:
                    kept.clear()
                    new = list(seen)
                kept.update(zip(new, [np.array(i, np.int32).tobytes() for i in codec.checked(new)]))
                packed = [b"".join(map(kept.__getitem__, t)) for t in texts]
                for c in new:
                    if len(c) > KEPT_LENGTH:
                        del kept[c]
                sizes = np.array([len(p) // 4 for p in packed])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = np.frombuffer(b"".join(packed), np.int32)
                shown = ids.copy()
                shown[ends[:-1][sizes > 0]] += len(codec.raw)
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends, pieces.take(pa.array(shown))), b"").cast(pa.string())
                yield pa.record_batch([rows["doc_id"], pa.ListArray.from_arrays(ends, ids), decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``tokenize``'s rows as counts and SHA-256 digests of the ids (decimal, comma-joined) and of the decoded text."""
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
