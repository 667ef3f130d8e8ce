"""Chat windows: round trips, budgets and masks. All turns are made up for the tests."""

import hashlib
import random

import pytest

from gamepulse.llm import chat

PIECES = ["Hi", "<|im_end|>", "<|im_start|>assistant", "<!|im_sep|>", "<!!|", "<", "|", "!", "é漢🙂", "\n", "$1 \\n", " word" * 30]


def conversations(seed):
    rng = random.Random(seed)
    rows = []
    for conv in range(40):
        turns = rng.randrange(1, 60)
        for turn in range(turns):
            role = "system" if turn == 0 and conv % 3 == 0 else rng.choice(["user", "assistant", "tool\n<|x", None, "system"])
            text = rng.choice([None, "", *("".join(rng.choice(PIECES) for _ in range(rng.randrange(20))) for _ in range(6))])
            rows.append((conv, None if turn == turns - 1 and conv % 5 == 0 else turn, role, text))
    rows += [(100, 0, "system", "only this"), (101, 0, "assistant", "long " * 5000), (101, 1, "assistant", "b"), (None, 0, "user", "x")]
    return rows


@pytest.mark.parametrize("budget, history", [(2048, 256), (200, 40), (10, 5)])
def test_windows_hold_every_turn_once(spark, budget, history):
    rows = conversations(budget)
    given = spark.createDataFrame([(*row, "extra", 1) for row in rows], "conv_id long, turn int, role string, text string, window string, at int")
    out = chat.windows(given.repartition(4), budget, history)
    tokens = lambda role, text: -(-len(text.encode()) // 4) + chat.MARKS
    by_conv = {}
    for w in sorted(chat.read_turns(out).collect(), key=lambda w: w.window):
        by_conv.setdefault(w.conv_id, []).append(w)
    assert set(by_conv) == {row[0] for row in rows}
    for conv, found in by_conv.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [w.window for w in found] == list(range(1, len(found) + 1))
        assert [tuple(t) for w in found for t in w.turns] == turns
        assert [x for w in found for x in w.learned] == [t for r, t in turns if r == "assistant"]
        done = 0
        for w in found:
            every = w.text.split(chat.START)[1:]
            assert len(every) == w.repeated + len(w.turns) and w.turns
            kept = turns[:1] if w.window > 1 and turns[0][0] == "system" else []
            near = turns[done - (w.repeated - len(kept)) : done]
            assert sum(tokens(*t) for t in near) <= history
            held = kept + near + [tuple(t) for t in w.turns]
            first = len(w.turns) if w.window > 1 or turns[0][0] != "system" else len(w.turns) - 1
            assert sum(tokens(*t) for t in held) <= budget or first <= 1
            done += len(w.turns)


def test_digests_are_those_of_the_given_turns(spark):
    rows = conversations(1)
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.windows(given, 300, 50)
    got = {r.conv_id: tuple(r)[1:5] for r in chat.digests(out).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, found in got.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    assert chat.digests(chat.windows(given.limit(0))).count() == 0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
