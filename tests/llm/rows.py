"""Small document tables for the tests; all text is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"
WORDS = "the of and a to in is was he for it with as his on be at by had not are but from or have".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_documents(spark):
    """Nulls, empty and wordless texts, copies, near copies, a very long text and a clashing column name."""
    base = sentence(1, 300)
    texts = [
        None, "", " \n\t ", "one", "one two three", "ONE two three", base, base, base.replace("was", "wasn't", 2), sentence(2, 60_000),
        sentence(3, 90) + "\n" + sentence(4, 90), sentence(3, 90) + "\n" + sentence(5, 90), "¿señor? é ü 日本 🙂 <|endoftext|> x", "12345 ...", "w " * 3_000,
    ]
    rows = [(i, t, None if i % 5 == 4 else ("en", "fr")[i % 2], None if i % 4 == 3 else f"s{i % 4}", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
