"""Small made-up documents for the tests, odd ones included."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, start long, run string"


def invented(rng, words):
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(words))


def odd_documents(seed=1):
    """Rows with shared passages, exact and near copies, nulls, empty and periodic texts; two columns
    are named like ones the operators use inside."""
    rng = random.Random(seed)
    shared = [invented(rng, n) for n in (30, 60, 90)]
    texts = [None, "", " \n\t", "x", "one two three", "ab " * 300, "ab " * 300 + "c", "z" * 900]
    for i in range(40):
        parts = [invented(rng, rng.randint(0, 60)), rng.choice(shared), invented(rng, rng.randint(0, 60))]
        texts.append("\n".join(parts))
        if i % 5 == 0:
            texts.append(texts[-1])
        if i % 7 == 0:
            texts.append(texts[-1].replace("a", "e", 1))
    rows = [(i, text, None, "s", 7, "r") for i, text in enumerate(texts)]
    return rows + [rows[10], rows[20]]
