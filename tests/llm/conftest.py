import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, n)`` gives ``n`` words drawn from a small vocabulary."""

    def words(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(n))

    return words


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Rows ``(doc_id, text)`` with a null, an empty, a blank and a repeated text, and a column that clashes."""

    def table(*texts):
        rows = [(k, t) for k, t in enumerate([*texts, None, "", " \n ", texts[0] if texts else None])]
        return spark.createDataFrame([(k, t, "own", -1) for k, t in rows], "doc_id long, text string, document string, n long")

    return table
