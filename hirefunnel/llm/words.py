"""Simple word tokenization: words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

import re

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
