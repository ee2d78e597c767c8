"""The filter audit against removing documents one by one, on made-up rows with odd ones among them."""

from itertools import permutations

from ticklens.llm.filter_audit import failed_filters, order_audit, removal_intervals

WORDS = " ".join(f"w{k}" for k in range(120))
DOCS = [
    (1, WORDS, "en"), (2, WORDS, "de"), (3, WORDS + " #", "en"), (4, "short text", "en"), (5, None, None),
    (6, "", "en"), (7, "a " * 150, "en"), (8, "A " * 150 + "%", "de"), (9, WORDS.upper(), None),
    (10, "\x0bAa b |\x1f", "en"), (11, "short text", "de"), (11, "short text", "de"), (None, WORDS, "en"),
    (12, "é" * 50_000, "fr"), (0, WORDS.upper(), "de"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (4, 0, None), (7, 1, 0), (7, 0, 1), (99, 1, 1), (None, 1, 1)]


def one_by_one(docs, labels):
    def words(text):
        return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]

    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        own = words(text)
        fails = {name for name, failed in {
            "A": len(own) < 100, "B": 100 * len(set(own)) < 80 * len(own),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }.items() if failed}
        known = [row for row in labels if row[0] == doc_id and doc_id is not None]
        parts.setdefault(lang or "", []).append((fails, any(r[1] == 1 for r in known), any(r[2] == 1 for r in known)))
    rows = {}
    for part, found in parts.items():
        ever = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                ever[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in found) - len(gone),
                    sum(d[0] == {name} for d in found), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (own, order, step), row in rows.items():
            if own == part:
                row.append(ever[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_audit_matches_removing_one_by_one(spark):
    docs = spark.createDataFrame([(*d, 5) for d in DOCS], "doc_id long, text string, lang string, mask int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = order_audit(failed_filters(docs, labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == one_by_one(DOCS, LABELS)
    assert len(found) == 4 * 600


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert order_audit(failed_filters(docs, labels)).count() == 0


def test_every_mask_is_removed_once_in_every_order():
    for mask in range(1, 16):
        ranks = [rank for own, _, first, behind in removal_intervals(4) if own == mask for rank in range(first, behind)]
        assert sorted(ranks) == list(range(24))
