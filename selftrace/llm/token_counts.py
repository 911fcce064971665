"""Token counts of whole texts, huge ones included, by overlap resynchronisation.

A text longer than a chunk is encoded chunk by chunk, each chunk reaching into the next
one.  Two neighbours are spliced where both start a token, right after a letter or digit
and before another kind of character.  Such a position is proven: the split pattern never
joins the two characters, and it reads from left to right without looking back, so from
there both encodings go on as the encoding of the whole text does.  Positions so close to a
chunk's end that the cut could have changed the split, or broken an added token, are not
used.  If the overlap holds no such position, it is doubled until there is one or the
chunk reaches the end of the text.

Null texts count as empty: no bytes, no tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import table, tokenizer_file

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
MAX_TOKENS = 512
#: The split pattern of byte-level vocabularies that name none of their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(content: str):
    """An encoder for a byte-level BPE vocabulary in the JSON format, with its added tokens."""
    import tiktoken

    spec = json.loads(content)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    made = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in spec["model"]["merges"]]
    if spec["normalizer"] or any(a >= b for a, b in zip(made, made[1:])):
        raise ValueError("needs a vocabulary without normalizer whose ids follow the order of its merges")
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): at for token, at in vocab.items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def n_chars(token: bytes) -> int:
    """Characters that start in a token (it may hold only a part of one)."""
    return sum(byte & 0xC0 != 0x80 for byte in token)


def count_spliced(
    text: str, encode: Callable[[str], list[int]], token_bytes: Callable[[int], bytes], margin: int,
    chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
) -> int:
    """Tokens of ``text``, encoded in chunks; ``margin``: characters at a cut that prove nothing."""
    total, start, skipped = 0, 0, 0  # skipped: tokens of this chunk that the last one has counted
    while True:
        end, reach = start + chunk, overlap
        while True:
            stop = min(len(text), end + reach)
            left = encode(text[start:stop])
            if stop == len(text):
                return total + len(left) - skipped
            ahead = encode(text[end:stop])
            before, at = {}, end  # of the next chunk: where its tokens start -> tokens before
            for k, token in enumerate(ahead):
                before[at] = k
                at += n_chars(token_bytes(token))
            splice, at, k = None, stop, len(left)
            while at > end:
                k -= 1
                at -= n_chars(token_bytes(left[k]))
                if end < at < stop - margin and at in before and text[at - 1].isalnum() and not text[at].isalnum():
                    splice = at, k
                    break
            if splice:
                break
            reach *= 2
        total += splice[1] - skipped
        start, skipped = end, before[splice[0]]


def token_counter(path: str):
    """A column function that counts tokens with the vocabulary file at ``path``.

    The file is read once, here; executors get its content, not its path.
    """
    with open(path, encoding="utf-8") as file:
        shared = SparkSession.getActiveSession().sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_level_encoding(shared.value)
        margin = 2 + max([0, *map(len, encoding.special_tokens_set)])
        encode = lambda text: encoding.encode(text, allowed_special="all")
        for batch in texts:
            counts = [count_spliced(t, encode, encoding.decode_single_token_bytes, margin) if t else 0 for t in batch]
            yield pd.Series(counts, dtype="int64")

    return count


def with_token_counts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of the column ``text``."""
    size: Column = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": size, "n_tokens": token_counter(path)(text)})


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
