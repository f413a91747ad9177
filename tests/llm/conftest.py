from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators, plus one name that requires quoting.
CLASHING_NAMES = """key row doc _key _salt _slice content start end score hits items n_words repeats kept pii size taken
    node block keeper group place slot host path rule page shape unwanted word count edit part a.b""".split()


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts. IDs start at 0 unless `ids` is given."""

    def build(
        texts: Iterable[str | None], ids: Iterable[int | None] | None = None
    ) -> DataFrame:
        return table(
            zip(ids, texts, strict=True) if ids else enumerate(texts),
            "doc_id long, text string",
        )

    return build


@pytest.fixture
def clashing() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a string column for each of `CLASHING_NAMES`, to test for name collisions."""
    return lambda df: df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))
