"""Small made-up corpora with the oddities that text jobs must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n_words string, shard int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ba", "to", "mi", "Ré", "su", "ne"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows of SCHEMA: texts, exact and edited copies, repeated rows, null and empty texts, and columns whose names operators use too."""
    rng = random.Random(seed)
    texts = ["\n".join(" ".join(words(rng, rng.randint(5, 30))) + "." for _ in range(rng.randint(1, 8))) for _ in range(n)]
    for i in range(0, n, 6):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        texts += [texts[i], texts[i].upper(), " ".join(copy)]
    texts += [None, None, "", " \n\t ", "one", "two words", "x" * 3000, " ".join(words(rng, 5000)), "same line\n" * 300]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", "clash", 9) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], rows[60]]
