"""Small made-up corpora for the tests: random words, copies, edited copies and odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, n_words string, text_id string, row string"
WORDS = [f"{a}{b}{c}" for a in "bdkmt" for b in ("a", "é", "u") for c in ("l", "n", "rs", "x,")]


def passage(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def corpus(seed=1, n=40):
    """Rows of SCHEMA; its last three columns clash with names that operators use."""
    rng = random.Random(seed)
    shared = [passage(rng, 30) for _ in range(3)]
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.2:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.4:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        else:
            texts.append("\n".join(rng.choice([shared[0], shared[1], shared[2], passage(rng, rng.randint(1, 60))]) for _ in range(3)))
    texts += [None, "", " \n\t ", "one", "One two", "la " * 3000, "123 !!", "a\x0bb\x1cc\xa0d " * 5, "日本語のテキスト"]
    rows = [(i * 7, t, "x" if i % 2 else None, "own", "mine", None) for i, t in enumerate(texts)]
    return rows + [rows[0], (rows[1][0], "another text under an id in use", None, None, None, None), (None, passage(rng, 20), "x", None, None, None)]


def ascii_words(text, lower=False):
    text = text or ""
    return re.findall("[^\x20\t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text)
