"""Texts are cut before they are encoded; the ids must be those of the uncut text."""

import base64
import os
import random

import numpy as np
import tiktoken

from casematch.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_cut_texts_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    cut = byte_bpe.Codec(byte_bpe.tokenizer_json(byte_bpe.read_ranks(path)))
    rng = random.Random(3)
    parts = [" ", " ", "\n", ".", ",", "'", "s", "ll", "the", "a", "Q", "é", "語", "7", "\t", "\r", " ", "　", "\x1c", "́", "😀", "<"]
    for text in ("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)):
        ids = cut.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode_ordinary(text), repr(text)
        assert cut.decode(ids) == text.encode()
