"""Small tables of made-up documents for the tests, odd rows included."""

import random

WORDS = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nü") for b in ("ra", "ste", "n", "tion", "日")]
SCHEMA = "doc_id long, text string, n_words string, offset string"


def documents(spark, seed=1, count=60):
    """Documents with copies, shared lines and passages, nulls and long texts.

    The columns ``n_words`` and ``offset`` clash with names that operators add.
    """
    r = random.Random(seed)

    def prose(n):
        return " ".join(r.choice(WORDS) for _ in range(n))

    shared = [prose(30) for _ in range(3)]
    texts = [None, None, "", " ", "\n\n", "one", "x " * 3000, prose(4000), "a\tb\x0bc\u00a0d \x1c e"]
    for _ in range(count):
        parts = [prose(r.randint(1, 40)) for _ in range(r.randint(1, 4))]
        if r.random() < 0.6:
            parts.insert(r.randrange(len(parts) + 1), r.choice(shared))
        texts.append(r.choice(["\n", " ", "  \n"]).join(parts))
    texts += texts[12:18] + [texts[20] + " changed", texts[20].upper()]
    rows = [(i, t, "kept", None) for i, t in enumerate(texts)]
    rows += [rows[15], rows[15], (16, "another text with one id", None, "kept"), (None, texts[22], None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
