"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves at places where the tokenizer's split pattern always
begins a new pre-token, so the leaves' counts add up to the text's.  A segment
tree over the leaves holds characters and tokens of every subtree.  An edit
encodes the leaves that it touches anew, with the next leaf where it comes close
to the cut between them, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from quarry.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512

# One space between a visible character and a letter: a pre-token ends before it.
CUT = re.compile(r"(?<=\S) (?=[^\W\d_])")


class Edit(NamedTuple):
    """Replaces ``text[start:end]``; edits of a text are in order and don't overlap."""

    start: int
    end: int
    text: str


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def leaves(text: str, most: int = LEAF_CHARS) -> list[str]:
    """Pieces of ``most`` characters and up to the next cut."""
    out, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + most)
        end = cut.start() if cut else len(text)
        out.append(text[start:end])
        start = end
    return out


class TokenTree:
    """Characters and tokens of every subtree, as heaps with the root at 1 and leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = len(chars) // 2
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        pieces = leaves(text)
        size = 1 << max(0, len(pieces) - 1).bit_length()
        rest = [0] * (size - len(pieces))
        tree = cls([0] * size + [len(p) for p in pieces] + rest, [0] * size + [count(p) for p in pieces] + rest)
        for k in range(size - 1, 0, -1):
            tree.add_up(k)
        return tree

    def add_up(self, k: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[k] = sums[2 * k] + sums[2 * k + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts; the last one for places beyond the end."""
        k, start = 1, 0
        place = max(0, min(place, self.chars[1] - 1))
        while k < self.size:
            k *= 2
            if place - start >= self.chars[k]:
                start += self.chars[k]
                k += 1
        return k - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        k = leaf + self.size
        self.chars[k], self.tokens[k] = chars, tokens
        while k := k // 2:
            self.add_up(k)

    def apply(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> int:
        """Follow ``edits`` of ``text``; returns how many characters were encoded."""
        regions: list[list] = []  # first leaf, its start, last leaf, its end, edits
        for edit in edits:
            first, start = self.leaf_at(edit.start - 2)
            last, end = self.leaf_at(edit.end + 2)
            end += self.chars[last + self.size]
            if regions and first <= regions[-1][2]:
                regions[-1][2:4] = max((last, end), tuple(regions[-1][2:4]))
                regions[-1][4].append(edit)
            else:
                regions.append([first, start, last, end, [edit]])
        encoded = 0
        for first, start, last, end, inside in regions:
            piece = edited(text, inside, start, end)
            self.put(first, len(piece), count(piece))
            for leaf in range(first + 1, last + 1):
                self.put(leaf, 0, 0)
            encoded += len(piece)
        return encoded


def edited(text: str, edits: list[Edit], start: int = 0, end: int | None = None) -> str:
    """``text[start:end]`` after ``edits``."""
    out = []
    for edit in edits:
        out += (text[start:edit.start], edit.text)
        start = edit.end
    return "".join([*out, text[start:end]])


# Runs of marks that conversion leaves behind, and white space around line breaks or repeated.
RESIDUE = re.compile(r"([#*$%&|<>!])\1+|[ \t]{2,}|[ \t]+(?=\n)|\n{3,}")


def cleaning_edits(text: str) -> list[Edit]:
    """Edits that drop repeated marks and superfluous white space."""
    return [Edit(m.start(), m.end(), "\n\n" if m[0][0] == "\n" else " " if m[0].isspace() and text[m.end():m.end() + 1] != "\n"
                 else "") for m in RESIDUE.finditer(text)]


def with_token_trees(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``char_tree`` and ``token_tree``; an empty or null text has one empty leaf.

    ``ranks`` is the tokenizer's file on this machine; Spark sends it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(SparkFiles.get(name)).encode_ordinary
        for batch in batches:
            built = [TokenTree.of(t.as_py() or "", lambda piece: len(encode(piece))) for t in batch.column(text_col)]
            yield pa.record_batch([*batch.columns, pa.array([t.chars for t in built], pa.list_(pa.int32())),
                                   pa.array([t.tokens for t in built], pa.list_(pa.int32()))], names)

    docs = docs.drop("char_tree", "token_tree")
    names = [*docs.columns, "char_tree", "token_tree"]
    trees = ArrayType(IntegerType())
    schema = docs.select("*").schema.add("char_tree", trees).add("token_tree", trees)
    return docs.mapInArrow(rows, schema)


def recounted(docs: DataFrame, edits: Callable[[str], list[Edit]], ranks: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Tokens of every row of ``docs``, which has token trees, before and after ``edits``."""
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(SparkFiles.get(name)).encode_ordinary
        for batch in batches:
            out = []
            for text, chars, tokens in zip(*(batch.column(k) for k in (1, 2, 3))):
                text, tree = text.as_py() or "", TokenTree(chars.as_py(), tokens.as_py())
                before, changes = tree.tokens[1], edits(text)
                encoded = tree.apply(text, changes, lambda piece: len(encode(piece)))
                out.append((before, tree.tokens[1], len(changes), len(text), encoded))
            yield pa.record_batch([batch.column(0), *(pa.array([r[k] for r in out], pa.int64()) for k in range(5))],
                                  [id_col, *counts])

    counts = ("n_tokens", "n_tokens_after", "n_edits", "n_chars", "n_chars_encoded")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, "char_tree", "token_tree").mapInArrow(
        rows, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in counts))


def count_cleaned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after cleaning; the tokenizer's folder is ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = with_token_trees(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return recounted(docs, cleaning_edits, ranks)
