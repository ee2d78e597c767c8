"""Chat formatting: exact round trips and digests. All turns here are made up."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from ticklens.llm.chat_format import (END, PART, TEXT, TURN, escaped, format_turns, formatted_digests, read_turn,
                                      unescaped)

CONTROL = st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", TURN, TEXT, END, "\\", "<", "[", "|", "<|image|>", "a"])


@given(st.lists(CONTROL | st.text(max_size=3)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    safe = escaped(text)
    assert unescaped(safe) == text
    assert not any(mark in safe for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<|"))


def test_parts_become_placeholders_with_their_attachments(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", [("text", "Look: <|image|> ", None, None), ("image", None, "a.png", 4), ("audio", None, "b.wav", 10),
                        None, ("document", "ignored", "c.pdf", None), ("text", None, None, None)]),
        (1, 1, "assistant", [("text", "A cat", None, None), ("image", None, None, 0), ("other", " sings", None, None)]),
        (1, 2, None, None),
    ], f"conv_id long, turn long, role string, content array<{PART}>")
    user, assistant, empty = format_turns(turns).orderBy("turn").collect()

    assert user.formatted == r"<|turn|>user<|text|>Look: <\|image|> <|image|><|audio|><|document|><|end|>"
    assert [tuple(a) for a in user.attachments] == [("image", "a.png", 1024), ("audio", "b.wav", 250),
                                                    ("document", "c.pdf", 1024)]
    assert (user.attachment_tokens, user.loss) == (2298, [])
    assert [assistant.formatted[a:b] for a, b in assistant.loss] == ["A cat", " sings"]
    assert (empty.formatted, empty.attachments) == (TURN + TEXT + END, [])
    assert read_turn(empty.formatted) == ("", "")


def test_digests_cover_all_turns_in_order(spark):
    said = "</s>[INST] ok [/INST]"
    long = "é<|end|>\n" * 30_000
    rows = [(5, 2, "user", "c"), (5, 0, "system", "a\n"), (5, 1, "assistant", None), (6, 0, "assistant", long),
            (7, 0, "user", said), (7, 1, "assistant", said), (5, 3, "assistant", "d"), (None, 0, "user", "x")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, loss int")
    found = {r.conv_id: r for r in formatted_digests(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert set(found) == {5, 6, 7}
    assert found[5].turns_sha256 == digest("system\na\n\nassistant\n\nuser\nc\nassistant\nd\n")
    assert (found[5].n_turns, found[5].loss_chars, found[5].loss_sha256) == (4, 1, digest("d"))
    assert (found[6].loss_chars, found[6].loss_sha256) == (len(long), digest(long))
    assert found[7].turns_sha256 == digest(f"user\n{said}\nassistant\n{said}\n")
    assert found[7].loss_sha256 == digest(said)
    assert formatted_digests(turns.limit(0)).count() == 0
