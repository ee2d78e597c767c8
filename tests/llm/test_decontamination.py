"""Benchmark items inside documents against a search by plain sets and lists."""

import random
import re

from ticklens.llm import decontamination


def split(text):
    return [w for w in re.split(r"[\x00-/:-`{-\x7F]+", (text or "").lower()) if w]


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def leaks(doc, item, least_words):
    doc, item = split(doc), split(item)
    if not doc or not item:
        return False
    if least_words <= len(item) < 5:
        return any(doc[i:i + len(item)] == item for i in range(len(doc)))
    own = shingles(item)
    return 100 * len(own & shingles(doc)) >= 75 * len(own)


def test_items_of_any_length(spark):
    # Made-up words; every third document holds an item, some with a changed end.
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(12)] + ["Ärger", "naïve"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [text(n) for n in (1, 2, 3, 3, 4, 4, 5, 6, 9, 14, 30, 60)] + ["", None, "w1, W2; w3!"]
    docs = [None, "", "w1", "w1 w2", "w1 w2 w3", "w11 w2 w33"]
    for k in range(60):
        inside = (items[k % 13] or "").split()
        docs.append(" ".join([text(rng.randrange(8)), *inside[:len(inside) - k % 2], text(rng.randrange(40))])
                    if k % 3 else text(rng.randrange(30)))
    docs += ["v " * 30_000 + (items[11] or "") + " v" * 30_000, docs[-1]]
    doc_rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    item_rows = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    for least_words in (1, 3):
        found = [(r.doc_id, r.item_id) for r in
                 decontamination.contaminated(doc_rows, item_rows, least_words).collect()]
        expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                    if leaks(doc, item, least_words)}
        assert len(found) == len(set(found)) and set(found) == expected
        assert {i for _, i in expected} >= set(range(2, 12))
