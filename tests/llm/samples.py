"""Texts that the tests make up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, n string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int, syllables: str = "ka lo mi ne tu ra so vi") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def with_edits(rng: random.Random, text: str, n: int) -> str:
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = prose(rng, 1, "xa xo xu")
    return " ".join(words)


def frame(spark, texts, lang="en", source="a"):
    """A row for each text; the last columns only carry names that operators use themselves."""
    rows = [(k, t, lang, source, None if t is None else len(t), "x", "y", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def groups_of_copies(seed: int = 1) -> list[str | None]:
    """Near-copies in groups of several sizes, exact copies, short, empty and null texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "one two three", "One two  three", "\x1c", "é É"]
    passage = prose(rng, 12)
    for size in (1, 2, 3, 40):
        base = prose(rng, 120)
        texts += [with_edits(rng, base, rng.randint(0, 5)) for _ in range(size)]
    texts += [f"{passage} {prose(rng, 60)}" for _ in range(15)]
    texts += [texts[-1]] * 3 + [prose(rng, 5000)]
    return texts
