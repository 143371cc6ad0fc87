"""Texts every operator has to take: missing, empty, blank, tiny, without breaks, outside the basic plane, very long."""

ODD_TEXTS = [None, "", " ", "\n\t\n", "word", "two words", "x" * 3000, "naïve 漢字 \U0001F600 text", "a b c\rd", "la " * 60_000]
