"""Made-up documents for the tests of the corpus operators."""

import random

WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "ma", "ne", "pi") for b in ("r", "st", "lan", "mo", "ve", "ti", "sk", "no")]
DOCUMENTS = "doc_id bigint, text string, lang string, kept string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, and odd rows: nulls, blanks, few words, one very long text, a repeated row."""
    base, passage = prose(1, 120), prose(2, 40)
    words = base.split()
    near = " ".join(words[:60] + ["CHANGED"] + words[61:])
    texts = {
        3: base, 5: near, 8: base.upper(), 11: base,
        20: f"{prose(3, 50)}\n{passage} {prose(4, 30)}", 21: f"{prose(5, 20)} {passage}\t{prose(6, 25)}", 22: passage,
        30: None, 31: "", 32: " \n\t ", 33: "two words", 34: "two words", 35: "élan Ünder one 東京 東京",
        40: prose(7, 30_000), 50: "tick " * 60,
    }
    rows = [(i, text, "en", "extra") for i, text in texts.items()]
    return rows + [rows[0], (None, prose(8, 30), None, None), (None, base, None, None)]
