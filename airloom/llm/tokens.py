"""Token counts of whole texts, with huge texts encoded in overlapping chunks that are spliced exactly.

A byte-level BPE splits text into words before it merges bytes. Between a visible
ASCII character and an ASCII white space there is always a word boundary, whatever
surrounds them, so every encoding that covers such a place has a token boundary
there and agrees with all others on both sides. Chunks are spliced at these places.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import read

CHUNK_BYTES = 1 << 20
OVERLAP_BYTES = 1 << 10
#: How the byte-level vocabularies split text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Blanks in a row that the pattern above may lack the stack for. All but the last of them are one word if text follows.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Merge ranks by token bytes, if the file is a plain byte-level BPE whose ids follow its merge order; else None."""
    model, words = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type", "BPE") == "BPE" and not spec.get("normalizer") and not spec.get("post_processor")
        and words.get("type") == "ByteLevel" and not words.get("add_prefix_space") and words.get("use_regex", True)
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not spec.get("truncation") and not spec.get("padding")
        and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        return None
    # printable bytes stand for themselves in the file, all others for code points from 256 on
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


@lru_cache(maxsize=4)
def library(path: str):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return model


def library_ids(path: str, text: str) -> np.ndarray:
    return np.array(library(path).encode(text, add_special_tokens=False).ids, np.uint32)


def around_blanks(text: str, short: Callable[[str], np.ndarray], path: str, special: tuple[str, ...]) -> np.ndarray:
    """Ids of a text of which very long runs of blanks go to the file's own library."""
    parts, start = [], 0
    for run in LONG_BLANK.finditer(text):
        # the last blank belongs to what follows, unless nothing or a special token does
        end = run.end() if run.end() == len(text) or special and text.startswith(special, run.end()) else run.end() - 1
        parts += [short(text[start : run.start()]), library_ids(path, text[run.start() : end])]
        start = end
    return np.concatenate([*parts, short(text[start:])])


class Encoder:
    """Ids of whole texts as the vocabulary file's own library gives them, without added special tokens.

    A plain byte-level BPE file (.json) is run from its merge ranks, which gives the
    same ids several times faster; other .json files by tokenizers, .model files by
    sentencepiece.
    """

    def __init__(self, path: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        self.chunk, self.overlap, self.widths = chunk, overlap, None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda text: np.array(model.encode(text), np.uint32)
            return
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if ranks := byte_ranks(spec):
            import tiktoken

            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            fast = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
            short = lambda text: fast.encode_to_numpy(text, allowed_special="all")
            self.encode = lambda text: short(text) if len(text) < 100_000 else around_blanks(text, short, path, tuple(special))
            self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
            for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
                self.widths[i] = len(token)
        else:
            self.encode = lambda text: library_ids(path, text)

    def pieces(self, text: str) -> Iterator[np.ndarray]:
        """Arrays of ids that together are the encoding of the text."""
        if self.widths is None or len(text) * 4 <= self.chunk or len(data := text.encode()) <= self.chunk:
            yield self.encode(text)
            return
        begin, overlap = 0, self.overlap
        ids, ends = self._chunk(data, 0, self.chunk + overlap)
        while (reach := ends[-1] if len(ends) else len(data)) < len(data):
            start = self._char_start(data, begin + self.chunk)
            following, following_ends = self._chunk(data, start, start + self.chunk + overlap)
            common = np.intersect1d(ends, following_ends, assume_unique=False)
            common = common[(common > start) & (common < reach)]
            stable = common[[0x20 < data[p - 1] < 0x7F and data[p] in b" \t\n\r" for p in common]]
            if not len(stable):  # no safe place in the overlap: encode again with a wider one
                overlap *= 2
                kept = self._chunk(data, begin, begin + self.chunk + overlap)
                ids, ends = kept
                continue
            yield ids[: np.searchsorted(ends, stable[0], "right")]
            after = np.searchsorted(following_ends, stable[0], "right")
            ids, ends, overlap = following[after:], following_ends[after:], self.overlap
            begin = int(stable[0])
        yield ids

    def _chunk(self, data: bytes, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        stop = self._char_start(data, stop)
        ids = self.encode(data[start:stop].decode())
        return ids, start + np.cumsum(self.widths[ids])

    @staticmethod
    def _char_start(data: bytes, at: int) -> int:
        at = min(at, len(data))
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        return at

    def count(self, text: str) -> int:
        return sum(map(len, self.pieces(text)))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add n_bytes, n_tokens and over_limit to each row; a null text counts as empty, and every row is kept."""

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = encoder(vocabulary).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": tokens(whole)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
