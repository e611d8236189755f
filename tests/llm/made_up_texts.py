"""Texts made up for the tests."""

from __future__ import annotations

import random

WORDS = "the cat sat on a mat while it rained and every dog in town slept near warm doors".split()


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


def odd_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\n\x0b\f\r ",
        "one",
        "ONE",
        "two words",
        "naïve Ünïcode – 日本語 🙂🙂 text here\x1cthere",
        "it's 12345 don't   stop\n\n\nNOW!!!  <|endoftext|> ",
        "a" * 3000,
        "́" * 50 + "x",
        sentence(1, 20_000),
        sentence(2, 60),
        sentence(2, 60),
        sentence(2, 60).replace(" ", "\n"),
        sentence(2, 60) + " end",
        "0 1 2 3",
    ]
