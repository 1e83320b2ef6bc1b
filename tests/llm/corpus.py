"""Small corpora that the tests build, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, address string, statistics int, masked string"
BLANKS = re.compile(r"[\x20\x09-\x0D]+")
WORDS = ["stone", "river", "light", "Market", "glass", "winter", "paper", "house", "garden", "copper", "silver", "morning",
         "bridge", "engine", "letter", "forest", "island", "window", "thunder", "harbour", "été", "größe"]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (rng.choice(WORDS) if rng.random() < 0.5 else "") for _ in range(n))


def words(text: str | None) -> list[str]:
    return [w for w in BLANKS.split(text or "") if w]


def rows() -> list[tuple]:
    """Texts with copies, near copies, shared passages, repeats, nulls, empty texts, and a very long one."""
    base, passage = [prose(120, i) for i in range(12)], prose(60, 99)
    texts = [*base, base[0], base[0].replace(" ", "\n", 5), base[1] + " end", base[2].replace("stone", "rock", 1),
             f"{base[3][:300]} {passage} {base[4][:200]}", f"{passage} tail", "", None, " \t\n", "one two three", "One two  three",
             prose(20_000, 7), "a" * 300, "a" * 300 + "b", "x\n" * 40]
    out = [(i, t, "en" if i % 5 else None, None, len(t or ""), "taken", 1, None) for i, t in enumerate(texts)]
    return [*out, out[5], out[5], (None, base[6], None, None, None, None, None, None), (None, "no id", None, None, None, None, None, None)]
