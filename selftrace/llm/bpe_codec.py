"""BPE encoding and decoding with a pair occurrence index.

The distinct words of a batch of texts are laid out as one long array of symbols.  An index
maps every adjacent pair that the vocabulary can merge to all its positions; merges are
applied in ascending order of their rank, each to all its positions at once, and only the
lists of the pairs next to a merged position change.  This gives the ids that merging
word by word gives, as a merge never depends on other words.

Text becomes words as the vocabulary file says: added tokens are cut out first, the rest
is composed (NFC), lower-cased and split by the file's pattern, white space dropped.
Decoding joins the vocabulary's strings with spaces, as for any file without a decoder.
Null texts count as empty and have no ids.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import small_batches, table, tokenizer_file
from selftrace.llm.token_counts import byte_letters

#: Texts of this many characters share one index; bounds its memory.
INDEX_CHARS = 1_000_000
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Up to here, case mapping and character classes are the same in every Unicode version, and all text is composed.
LATIN_END = 0x24F


class Numbering(dict):
    """Numbers its keys in the order of their first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class WordCodec:
    """Encodes and decodes with a vocabulary file of the kind "BPE with word ends"."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if split["pattern"] != {"Regex": WORD_SPLIT} or spec["decoder"] or spec["post_processor"]:
            raise ValueError("the vocabulary file asks for steps that are not supported")
        self.suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = np.full(max([*vocab.values(), *self.added.values()]) + 1, "", dtype=object)
        for token, at in [*vocab.items(), *self.added.items()]:
            self.strings[at] = token
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.final = np.array([vocab[letters[b] + self.suffix] for b in range(256)])
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.lefts, self.rights = keys >> 32, keys & 0xFFFFFFFF
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        # The library's own steps serve the texts beyond Latin letters.
        self.library = Tokenizer.from_str(content)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        kinds = {c: unicodedata.category(c)[0] for c in map(chr, range(LATIN_END + 1))}
        chars = lambda test: "".join(re.escape(c) for c, kind in kinds.items() if test(c, kind))
        letter, number = chars(lambda c, k: k == "L"), chars(lambda c, k: k == "N")
        space = re.escape("\t\n\x0b\x0c\r \x85\xa0")
        self.words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{space}{letter}{number}]+")
        self.beyond = re.compile(f"[^\x00-{chr(LATIN_END)}]|İ")

    def split(self, text: str) -> list[str]:
        """Words of a text without added tokens; byte-level letters stand for the words that the library splits."""
        if not self.beyond.search(text):
            return self.words.findall(text.lower())
        normal = self.library.normalizer.normalize_str(text)
        alphabet = byte_letters()
        return [bytes(alphabet[c] for c in word).decode() for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where the vocabulary has no merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word starts in it (with the end last)."""
        raw = [word.encode() for word in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        if not len(data):
            return np.zeros(0, np.int64), starts
        symbol = self.inner[data]
        symbol[starts[1:] - 1] = self.final[data[starts[1:] - 1]]
        n = len(symbol)
        # Neighbours by position; n stands for none. A position that a merge has taken in has symbol -1.
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[starts[1:] - 1], before[starts[:-1]] = n, n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray) -> None:
            """Enter the pairs that start at these positions."""
            rank = self.rank(symbol[left], symbol[after[left]])
            left, rank = left[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            left, rank = left[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            firsts = rank[np.concatenate([[0], cuts])].tolist() if len(rank) else []
            for one, part in zip(firsts, np.split(left, cuts)):
                if one not in index:
                    index[one] = []
                    heapq.heappush(active, one)
                index[one].append(part)

        add(np.flatnonzero(after < n))
        while active:
            rank = heapq.heappop(active)
            parts = index.pop(rank)
            a, b = self.lefts[rank], self.rights[rank]
            left = parts[0]
            if len(parts) > 1 or a == b:
                left = np.sort(np.concatenate(parts))
                left = left[np.concatenate([[True], left[1:] != left[:-1]])]
            left = left[(symbol[left] == a) & (after[left] < n)]
            left = left[symbol[after[left]] == b]
            if a == b and len(left) > 1:  # in a run of one symbol, every other pair counts from the left
                new_run = np.concatenate([[True], after[left[:-1]] != left[1:]])
                first = np.maximum.accumulate(np.where(new_run, np.arange(len(left)), 0))
                left = left[(np.arange(len(left)) - first) % 2 == 0]
            if not len(left):
                continue
            right = after[left]
            beyond = after[right]
            symbol[left], symbol[right], after[left] = self.merged[rank], -1, beyond
            inside = beyond < n
            before[beyond[inside]] = left[inside]
            previous = before[left]
            add(np.concatenate([left[inside], previous[previous < n]]))
        left_over = symbol >= 0
        return symbol[left_over], np.concatenate([[0], np.cumsum(left_over)])[starts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        numbers, rows = Numbering(), []
        for text in texts:
            parts = self.cut.split(text) if self.cut else [text]
            if len(parts) == 1:
                words = self.split(text)
                rows.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
                continue
            row: list[int] = []
            for k, part in enumerate(parts):
                if k % 2:
                    row.append(-1 - self.added[part])
                elif part:
                    row.extend(map(numbers.__getitem__, self.split(part)))
            rows.append(np.array(row, dtype=np.int64))
        ids, starts = self.encode_words(list(numbers))
        # Added tokens follow the words in the array of ids.
        extra = np.arange(len(self.strings))
        ids, first = np.concatenate([ids, extra]), len(ids)
        encoded = []
        for row in rows:
            if not len(row):
                encoded.append(row)
                continue
            word = np.maximum(row, 0)
            added = row < 0
            at = np.where(added, first - 1 - row, starts[word] if len(starts) > 1 else 0)
            size = np.where(added, 1, (starts[np.minimum(word + 1, len(starts) - 1)] - starts[word]))
            offset = np.repeat(at - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
            encoded.append(ids[offset + np.arange(len(offset))])
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.strings[ids])


def with_token_ids(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (four bytes a token, little-endian, as training shards store them) and ``decoded``."""
    small_batches(docs.sparkSession)
    with open(path, encoding="utf-8") as file:
        shared = SparkSession.getActiveSession().sparkContext.broadcast(file.read())

    @F.pandas_udf("ids binary, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = WordCodec(shared.value)
        for batch in batches:
            held, chars = [], 0
            for k, one in enumerate(batch):
                held.append(one or "")
                chars += len(held[-1])
                if chars >= INDEX_CHARS or k == len(batch) - 1:
                    rows = [(ids.astype("<u4").tobytes(), codec.decode(ids)) for ids in codec.encode(held)]
                    yield pd.DataFrame(rows, columns=["ids", "decoded"])
                    held, chars = [], 0

    own = [F.col(c) for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*own, encoded(text).alias("encoded")).select(*own, "encoded.*")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = with_token_ids(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """The documents with their token ids and decoded text."""
    return with_token_ids(docs, tokenizer_file("word_bpe_49k.json"))
