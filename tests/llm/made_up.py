"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double"


def prose(seed: int, words: int) -> str:
    """Made-up prose: the same seed gives the same text."""
    rng = random.Random(seed)
    stems = ["ban", "dor", "mil", "ket", "sol", "ver", "pan", "tig", "lum", "ras"]
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) + rng.choice(["", "", "", ",", "."])
                    for _ in range(words))
