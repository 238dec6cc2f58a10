import os
import random

from quarry.llm.token_counts import (RANKS_FILE, Edit, TokenTree, cleaning_edits, edited, encoding, recounted,
                                     with_token_trees)
from tests.llm.samples import frame, groups_of_copies, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def count(text):
    return len(encoding(RANKS).encode_ordinary(text))


def test_random_edits_follow_whole_encoding():
    rng = random.Random(8)
    for _ in range(150):
        text = "".join(rng.choice([" ", "  ", "\n", " é", "'s ", " 12", "!! "]) + prose(rng, 1) for _ in range(rng.randint(0, 600)))
        tree = TokenTree.of(text, count)
        assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))
        places = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(0, 5))))
        edits = [Edit(a, b, rng.choice(["", " ", "x", " new words", "\n"])) for a, b in zip(places[::2], places[1::2])]
        tree.apply(text, edits, count)
        after = edited(text, edits)
        assert (tree.tokens[1], tree.chars[1]) == (count(after), len(after))


def test_documents(spark):
    texts = [*groups_of_copies(9), "a  b ### c\n\n\n\nd", "x" * 5000]
    rows = recounted(with_token_trees(frame(spark, texts), RANKS), cleaning_edits, RANKS).collect()
    for row, text in zip(sorted(rows, key=lambda r: r["doc_id"]), texts):
        text = text or ""
        assert row["n_tokens"] == count(text)
        assert row["n_tokens_after"] == count(edited(text, cleaning_edits(text)))
