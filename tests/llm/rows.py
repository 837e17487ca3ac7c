"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, KEPT string"
WORDS = "river stone window garden letter music winter market paper silver orange table cloud".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)).capitalize() + "."


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    long = "\n".join(sentence(rng, 12) for _ in range(40))
    return [None, "", " \t\r\n", "one", "two words", long, long, long + " Tail.", long.replace("stone", "rock", 2),
            "Émile said\x0bhello\x1fthere " * 30, "a b c " * 40, "\n".join(["same line here."] * 30),
            "MARKS!! " * 60, "x | y | z | w\n" * 20, "😀 " * 60, sentence(rng, 200), sentence(rng, 49),
            "word " * 250_000]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """Documents with ids in order, null other columns and names that operators use themselves."""
    rows = [(i, t, None, None, None, "old", "old") for i, t in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA)
