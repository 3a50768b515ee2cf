"""Synthetic edge-case texts that every operator must handle."""

import random

_random = random.Random(7)


def generate_text(n_words: int, rng: random.Random = _random) -> str:
    """Generate a text of random words with negligible overlap between calls."""
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two  spaces\n\nand a blank line \n",
    "Tie tie TIE",
    "Tie tie TIE",
    "no break and\x1cother\x85spaces",
    "Ünïcödé İstanbul ΟΔΟΣ straße 日本語のテキスト 🙂 é ▁mark ▁▁ � \x00 𓀀",
    "<s> </s> <unk> <0x41> <|endoftext|> it's ##ing",
    "12345 67.89 #*$%&|<> !!! ...",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a b c d e f a b c d e x " * 3,
    "a" * 3000,
    "x" + " " * 3000 + "y",
    generate_text(30_000),
]
