"""Chat windows read back. All conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

from shelfledger.llm.chat import escape, format_conversations, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, window int"
PIECES = ["</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>\n", "<\\|im_end|>", "<\\\\s>", "\\", "hi", " é ", "\n", "%0A"]


def made_up_turns():
    rnd = random.Random(2)
    rows = []
    for conv in range(40):
        n = rnd.choice([1, 2, 7, 60])
        for turn in range(n):
            role = "system" if turn == 0 and conv % 2 else ["user", "assistant"][turn % 2]
            text = "".join(rnd.choice(PIECES) for _ in range(rnd.choice([0, 3, 40])))
            rows.append((conv, turn, role, text, 9))
    return rows + [(None, 0, "assistant", "lost", 1), (99, 0, None, None, 1), (99, None, "a\nb", "first", 1),
                   (98, 0, "user", "same", 1), (98, 0, "user", "same", 1), (97, 0, "assistant", "long " * 900, 1)]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_escape_is_reversible():
    for row in made_up_turns():
        text = row[3] or ""
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]"))


def test_round_trip(spark):
    rows = made_up_turns()
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), budget=200)
    got = {r.conv_id: r for r in read_conversations(windows).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])):
        turns[conv].append((role or "", text or ""))
    assert got.keys() == turns.keys()
    for conv, expected in turns.items():
        learnt = [t for role, t in expected if role == "assistant"]
        r = got[conv]
        assert r.n_turns == len(expected)
        assert r.turns_sha256 == digest(f"{role}\n{text}\n" for role, text in expected)
        assert (r.loss_chars, r.loss_sha256) == (len("".join(learnt)), digest(learnt))
    by_conv = defaultdict(list)
    for w in windows.collect():
        by_conv[w.conv_id].append(w)
        assert w.n_tokens <= 200 or w.text.count("<|im_start|>") - w.n_repeated == 1
    for conv, parts in by_conv.items():
        if conv is not None and conv % 2 and conv < 40:
            assert all(w.text.startswith("<|im_start|>system\n") for w in parts)
    assert any(w.n_repeated > 1 for parts in by_conv.values() for w in parts)


def test_empty_table(spark):
    windows = format_conversations(spark.createDataFrame([], SCHEMA))
    assert read_conversations(windows).count() == 0
