"""Small corpora that the tests make up, odd rows included."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")

#: Made-up texts: nulls, blanks, repeats, odd white space, marks, special strings.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "One two\tthree  four   five\r\nsix",
    "a b c a b c a b c\na b c\na b c\n",
    "Ça va? L'été, déjà!! <|endoftext|> end",
    "x" * 5000,
    "zero\x00byte #tag $5 | pipe <b>",
    "日本語 テキスト e\u0301 🙂 ß ΑΣ",
    "lone end \n",
]


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{rng.randrange(words)}".translate(letters) for _ in range(n))


def odd_documents(spark: SparkSession, extra: list[tuple] = ()) -> DataFrame:
    """``doc_id, text, lang, source, n_chars`` and columns whose names
    operators also use; some rows repeat, and some ids are null."""
    rng = random.Random(7)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randrange(1, 200)) for _ in range(40))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (20, texts[20]), (None, "no id"), (None, None), *extra]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string, traits int, found int, n_tokens int"
    full = [(i, t, "en" if (i or 0) % 2 else None, f"s{(i or 0) % 3}" if i != 4 else None, None, "x", 1, 2, 3) for i, t in rows]
    return spark.createDataFrame(full, schema).repartition(3)


def pairs(df: DataFrame) -> list[tuple]:
    """Rows as sorted tuples, nulls first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, str(type(v)), v) for v in r])
