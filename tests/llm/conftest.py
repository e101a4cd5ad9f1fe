"""Small tables for the text operators, made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(id, text) rows with shared passages, near and exact copies, runs of one word, nulls and empties."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, rows = prose(90), []
    for i in range(60):
        own = prose(rng.choice([0, 3, 30, 120, 400]))
        if i % 4 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage[rng.randint(0, 20) : rng.randint(60, 90)]
        if i % 7 == 3 and rows:
            own = (rows[-1][1] or "").split()
            if own:
                own[rng.randrange(len(own))] = "changed"
        rows.append((i, rng.choice([" ", "\n", "  "]).join(own)))
    rows += [(100, rows[5][1]), (101, "na " * 300), (102, "na " * 80), (103, None), (104, ""), (105, " \n "), (None, rows[8][1])]
    return rows + [rows[9]]
