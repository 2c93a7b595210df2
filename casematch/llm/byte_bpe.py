"""Byte-level BPE encoding and decoding of a text column.

The vocabulary is a file of byte strings with ranks. Its merges are recovered
once on the driver, and the resulting ``tokenizers`` model travels to the tasks
as a string of a few megabytes. Texts are cut at places that are always a boundary
of the split pattern (see ``CUTS``), and a worker remembers the ids of the pieces. Byte-level models write every byte as one printable character;
decoding reverses that table, so tokens that hold part of a character rejoin.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casematch.llm.text_arrays import small_batches
from casematch.session import ship_package

MEMO_PIECES = 1_000_000   # pieces a worker remembers before it starts afresh, about 150 MB
#: Before a space with a visible ASCII character behind it, and between a letter and a full stop, comma or line end.
CUTS = re.compile(r"(?= [!-~])|(?<=[a-z])(?=[.,\n])")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else 256 and up in byte order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of ``base64 rank`` lines."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``, by applying all merges of lower rank first."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A serialized ``tokenizers`` model with exactly these tokens and ids and no special tokens."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers
    chars = byte_characters()
    shown = {t: "".join(chars[b] for b in t) for t in ranks}
    pairs = [last_merge(t, ranks) for t, _ in sorted(ranks.items(), key=lambda x: x[1]) if len(t) > 1]
    model = Tokenizer(models.BPE(vocab={shown[t]: i for t, i in ranks.items()},
                                 merges=[(shown[a], shown[b]) for a, b in pairs]))
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    model.decoder = decoders.ByteLevel()
    return model.to_str()


class Codec:
    """Encodes and decodes with a serialized model, remembering pieces."""

    def __init__(self, model: str):
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_str(model)
        value = {c: b for b, c in enumerate(byte_characters())}
        vocab = self.model.get_vocab()
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(value[c] for c in token)
        self.memo: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        pieces = CUTS.split(text)
        memo = self.memo
        new = [p for p in set(pieces) if p not in memo]
        if new:
            if len(memo) > MEMO_PIECES:
                memo.clear()
                new = list(set(pieces))
            for p, e in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False)):
                memo[p] = np.array(e.ids, "<u4").tobytes()
        return b"".join(map(memo.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For each token the characters it touches, [start, end): tokens that share a character overlap."""
        tokens = np.frombuffer(ids, "<u4")
        ends = np.cumsum([len(self.token_bytes[i]) for i in tokens]).astype(np.int64)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        lead = np.cumsum((np.frombuffer(self.decode(ids), np.uint8) & 0xC0) != 0x80)   # character of each byte, from 1
        return (lead[begins] - 1, lead[ends - 1]) if len(ends) else (ends, ends)


_codecs: dict[str, Codec] = {}


def codec(model: str) -> Codec:
    """The worker's codec for a model, made once."""
    key = hashlib.sha256(model.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(model)
    return _codecs[key]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 offsets: bool = False) -> DataFrame:
    """``id_col``, tokens (ids as little-endian unsigned 32-bit integers), decoded (the bytes of the decoded ids).

    With ``offsets``, char_start and char_end (arrays) say which characters each
    token touches. Null and empty texts have no tokens.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for b in small_batches(batches, "text"):
            ids = [own.encode(t or "") for t in b.column("text").to_pylist()]
            out = {"id": b.column("id"), "tokens": pa.array(ids, pa.binary()),
                   "decoded": pa.array(map(own.decode, ids), pa.binary())}
            if offsets:
                spans = [own.offsets(x) for x in ids]
                out |= {name: pa.array([s[k] for s in spans], pa.list_(pa.int64()))
                        for k, name in enumerate(("char_start", "char_end"))}
            yield pa.RecordBatch.from_pydict(out)

    schema = "id long, tokens binary, decoded binary" + ", char_start array<long>, char_end array<long>" * offsets
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))
