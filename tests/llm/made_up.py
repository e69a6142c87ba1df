"""Invented text for the tests."""

import random


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n)]
