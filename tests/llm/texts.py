"""Synthetic text generators and sample data helpers for tests."""

import random
from hashlib import sha256

import pyarrow.parquet as pq

SYLLABLES = "ba be di do fu ga ke la li ma mo ne pa ra ri so ta tu vé za".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
