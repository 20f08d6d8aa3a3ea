from __future__ import annotations

import pytest

#: Made-up texts with odd white space, signs, scripts and special-token strings.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  \n\n  x",
    "a  b   c \n d\t\te ",
    "It's  fine, it is\r\n ok!!  ",
    "tail   ",
    "é ̈ ẛ̣ ΑΣ ΣΑΣ İstanbul",
    "日本語 テキスト 12345 ½ ²",
    "a<|endoftext|> b <|startoftext|>c <|endoftext|>",
    "control \x1c\x1d x!\x1f \x85 y",
    "🙂🙃 👩‍👩‍👧 #$%^&*()",
    "word " * 3000,
    "x" * 5000,
    "ab" * 700 + " " + "!?" * 400,
    "word " * 3000,
    "It's  fine, it is\r\n ok!!  ",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
