import hashlib

from ledgerloom.llm.chat_format import conversation_digests, fold_messages, render_conversations

SCHEMA = "conv_id long, turn int, message_id long, seq long, kind string, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_deltas_edits_and_regenerations_fold_into_final_texts(spark):
    # Made-up events.
    events = [
        (1, 0, 0, 0, "delta", "user", "Helo"), (1, 0, 0, 1, "edit", None, "Hello"), (1, 0, 0, 2, "delta", None, " there"),
        (1, 1, 1, 3, "delta", "assistant", "Bad "), (1, 1, 1, 4, "delta", None, "draft"),
        (1, 1, 1, 5, "regenerate", None, "ignored"), (1, 1, 1, 7, "delta", None, "day"), (1, 1, 1, 6, None, None, "Good "),
        (2, None, 0, 0, "delta", None, None), (2, 4, 1, 1, "regenerate", "assistant", None),
    ]
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in fold_messages(spark.createDataFrame(events, SCHEMA).repartition(4)).collect()}
    assert got == {
        (1, 0): ("user", "Hello there"), (1, 1): ("assistant", "Good day"), (2, None): ("", ""), (2, 4): ("assistant", ""),
    }


def test_every_text_and_role_reads_back_unchanged(spark):
    # Made-up texts that imitate the template and its escapes.
    texts = [
        "\\### Assistant: </turn> ok", "<turn assistant>\nx</turn>\n", "<\\turn", "<\\\\/turn <\\", "</turn", "<", "",
        "a<b\n\n", "\n", "é" * 20_000, "</turn>\n</turn>\n", "<<turn <<\\turn $1 \\1",
    ]
    roles = ["user", "assistant", "", "a>\nb\\n\\s</turn>", "assistant"]
    events, want = [], {}
    for c in range(len(roles)):
        turns = [(roles[(c + i) % len(roles)], t) for i, t in enumerate(texts)]
        want[c] = turns
        events += [(c, i, 100 - i, 0, "delta", r, t) for i, (r, t) in enumerate(turns)]
    got = conversation_digests(render_conversations(spark.createDataFrame(events, SCHEMA).repartition(5))).collect()
    assert len(got) == len(want)
    for r in got:
        turns = want[r.conv_id]
        trained = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained))


def test_empty_log(spark):
    assert conversation_digests(render_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
