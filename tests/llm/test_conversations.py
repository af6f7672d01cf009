"""Repair and formatting of conversations against plain Python, on turns made up for the tests."""

import hashlib
import heapq
import random

from ovenbird.llm import chat_format, conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, section string"  # section: a name that the operators use themselves


def made_up_turns(seed, conversations=40):
    """Conversations with unknown roles, nulls, repeats, gaps and turns that break off."""
    draw = random.Random(seed)
    rows = []
    for conv_id in [None, *range(conversations)]:
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = draw.choice([f"Say {draw.randint(1, 3)}.", f"It is {turn}", "Ünd so!\n ", " \t", None, "[INST] </s> <\\/s> <|im_end|>\n."])
            rows.append((conv_id, None if draw.random() < 0.05 else turn + (turn > 5), role, text, "x"))
    return rows


def conversations_of(rows, order):
    found = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is None:
            continue
        found.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, order(t))) for c, turns in found.items()}


def cheapest_repair(turns):
    """Cost, edits and repaired turns by Dijkstra's search over cost and edits."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    names, todo, done = {"u": "user", "a": "assistant"}, [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(todo)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return faults, cost, edits, out
        due = "a" if last == "u" else "u"
        heapq.heappush(todo, (cost + 2, edits + "I", i, due, (*out, f"{names[due]}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(todo, (cost + 3, edits + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = cost + (faults[i] == "truncated")
                heapq.heappush(todo, (more + 2, edits + "R", i + 1, due, (*out, f"{names[due]}:{text}")))
                if role[:1] == due or (role[:1] == "s" and last == ""):
                    heapq.heappush(todo, (more, edits + "K", i + 1, role[:1], (*out, f"{role}:{text}")))


def test_repairs_are_the_cheapest_in_any_sections(spark):
    rows = made_up_turns(1)
    want = {}
    for conv_id, turns in conversations_of(rows, lambda t: hashlib.md5(f"{len(t[1])}:{t[1]}{t[2]}".encode()).hexdigest()).items():
        faults, cost, edits, out = cheapest_repair(turns)
        numbers = [t for t, _, _ in turns if t is not None]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        want[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())
    frame = spark.createDataFrame(rows, SCHEMA)
    for section in (2, 4096):
        assert {r.conv_id: tuple(r)[1:] for r in conversation_repair.audit(spark, frame, section).collect()} == want


def test_repaired_turns_need_no_more_repair(spark):
    repaired = conversation_repair.repair(spark, spark.createDataFrame(made_up_turns(2), SCHEMA)).collect()
    found = {}
    for r in sorted(repaired, key=lambda r: r.place):
        found.setdefault(r.conv_id, []).append(r.role[0])
    for roles in found.values():
        pairs = "".join(roles[roles[0] == "s" :])
        assert pairs and pairs == "ua" * (len(pairs) // 2)


def test_checkpoints_change_no_step():
    draw = random.Random(3)
    for n in (0, 1, 2, 50, 400):
        turns = "".join(draw.choice("suaSUA-_x") for _ in range(n))
        steps = conversation_repair.cheapest_steps(turns)
        assert len(steps) == n + 1
        state = conversation_repair.AFTER_LAST
        for turn in reversed(turns):
            state = conversation_repair._costs_before(turn, state)
        assert conversation_repair._steps_cost(turns, steps) == state[0]


def test_formatted_conversations_read_back(spark):
    rows = made_up_turns(4)
    rows.append((99, 0, "assistant", "long answer. " * 20_000, "x"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv_id, turns in conversations_of(rows, lambda t: t[1:]).items():
        learned = "".join(text for _, role, text in turns if role == "assistant")
        want[conv_id] = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), sha(learned))
    frame = spark.createDataFrame(rows, SCHEMA)
    for budget, section in ((4096, 4096), (60, 3)):
        got = {r.conv_id: tuple(r)[1:5] for r in chat_format.digest(spark, frame, budget, section).collect()}
        assert got == want


def test_windows_keep_the_budget_and_repeat_the_system_turn(spark):
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], f"{i} " + "word " * (i % 7), "x") for i in range(60)]
    found = chat_format.windows(spark, spark.createDataFrame(rows, SCHEMA), budget=80, section=25).orderBy("section", "window").collect()
    assert len(found) > 5 and all(r.n_tokens <= 80 for r in found)
    assert all(r.text.startswith("<|im_start|>system\n0 ") for r in found)
    assert sum(r.n_turns - r.repeated for r in found) == 60 and all(r.repeated > 0 for r in found[1:])


def test_escaped_control_strings_come_back(spark):
    texts = ["</s>", "<\\/s>", "<\\\\|im_end|>", "[INST]<s>[/INST]", "<nl>", "a < b [c]", "<<s>>", "\\<s>"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", chat_format.escape("text")).withColumn("back", chat_format.unescape("safe")).collect()
    for r in rows:
        assert r.back == r.text and not any(c in r.safe for c in ("</s>", "<s>", "[INST]", "<|im_end|>", "<nl>"))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.audit(spark, none).count() == 0 == chat_format.digest(spark, none).count()
