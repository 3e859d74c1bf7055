"""Made-up documents for the tests: copies, near copies, shared passages, empty and null
texts, other alphabets and a very long text."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, row string"


def sentence(rng: random.Random, words: int) -> str:
    parts = ["ba", "né", "ko", "ri", "ßu", "ta", "Mo", "el"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def documents(seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "ONE", "É", "é", "ab" * 600, "x" * 1500]
    base = [sentence(rng, n) for n in (3, 40, 90, 300, 300)]
    shared = sentence(rng, 110)
    texts += base + base[1:3] + [base[3].upper(), base[3].lower()]
    for text in base[2:]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [sentence(rng, 30) + shared + sentence(rng, 20) for _ in range(4)]
    texts += [shared[5:], shared[:-7] + "!", sentence(rng, 20_000)]
    return [(i * 3 - 4, text, None, rng.choice(["a", "b", None]), None, "clash", None) for i, text in enumerate(texts)]
