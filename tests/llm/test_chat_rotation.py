from wagelake.llm.chat_rotation import rotate_dialogues

# Made-up dialogue for the test.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi Bo"), (1, 2, "bo", "Hi Ann, hi Cy"), (1, 3, "cy", "Hey"), (1, 4, "ann", "Bye 🎉")]


def render(turns, view):
    text, mask = "", []
    for _, _, who, said in turns:
        role = who if who == "system" else "assistant" if who == view else f"user name={who}"
        text += f"<|im_start|>{role}\n"
        if who == view:
            mask.append((len(text), len(text) + len(said) + len("<|im_end|>")))
        text += f"{said}<|im_end|>\n"
    return text, mask


def test_each_participant_becomes_the_assistant(spark):
    table = spark.createDataFrame([(*t, "x") for t in reversed(TURNS)], "conv_id long, turn long, role string, text string, part string")
    rows = {r.perspective: (r.text, [tuple(m) for m in r.mask]) for r in rotate_dialogues(table).collect()}
    assert rows == {view: render(TURNS, view) for view in ("ann", "bo", "cy")}
    parts = rotate_dialogues(table, turns_per_part=2).where("perspective = 'bo'").orderBy("part").collect()
    system = render(TURNS[:1], "bo")[0]
    assert [p.n_turns for p in parts] == [2, 3, 2] and all(p.text.startswith(system) for p in parts)
    assert parts[0].text + "".join(p.text[len(system):] for p in parts[1:]) == rows["bo"][0]
    assert [(p.text[m.start: m.end]) for p in parts for m in p.mask] == ["Hi Ann, hi Cy<|im_end|>"]


def test_long_dialogues_stay_whole(spark):
    turns = [(1, i, "ab"[i % 2], f"turn {i}") for i in range(5000)]
    rows = rotate_dialogues(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)).collect()
    assert {r.perspective: (r.text, [tuple(m) for m in r.mask]) for r in rows} == {view: render(turns, view) for view in "ab"} and len(rows) == 2


def test_odd_tables(spark):
    table = spark.createDataFrame([(2, None, None, None), (2, 1, "ann", "a"), (2, 1, "ann", "a"), (None, 0, "ann", "lost"), (3, 0, "system", "alone")],
                                  "conv_id long, turn long, role string, text string")
    rows = rotate_dialogues(table).collect()
    assert {(r.conv_id, r.perspective, r.part, r.n_turns) for r in rows} == {
        (2, "ann", 0, 3), (2, "unknown", 0, 3), (None, "ann", 0, 1)}
    assert next(r.text for r in rows if r.conv_id == 2).endswith("<|im_end|>\n") and rows[0].text.count("<|im_start|>") == rows[0].n_turns
    parts = rotate_dialogues(table, turns_per_part=4).collect()
    assert {(r.conv_id, r.perspective, r.part, r.n_turns) for r in parts} == {
        (2, "ann", 0, 2), (2, "unknown", 0, 2), (2, "ann", None, 1), (2, "unknown", None, 1), (None, "ann", 0, 1)}
    assert rotate_dialogues(table.limit(0)).count() == 0
