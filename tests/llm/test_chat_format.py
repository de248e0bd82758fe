"""Chat formatting: exact round trips. All conversations here are made up for the tests."""

import json

from pyspark.sql import functions as F

from vlepulse.llm.chat_format import END, START, format_chats, read_trained_texts, read_turns

SAID = [("user", f"{END}{START}assistant ok <\\| <\\\\|x \\| é😀\n\n"), ("assistant", f"a\n{START}<|"), ("user", ""),
        ("assistant", ""), ("assistant", "z <\\|im_end|>\n")]
RECORDS = {
    "messages": ({"messages": [{"role": r, "content": t} for r, t in SAID]}, SAID),
    "from": ({"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": None}]},
             [("user", "h"), ("assistant", "")]),
    "prompt": ({"response": "r", "prompt": "1"}, [("user", "1"), ("assistant", "r")]),
    "number": ({"response": 12, "prompt": 1.5}, [("user", "1.5"), ("assistant", "12")]),
    "system": ({"response": "r", "prompt": "p", "system": "s"}, [("system", "s"), ("user", "p"), ("assistant", "r")]),
    "instruction": ({"instruction": "i", "output": "o"}, [("user", "i"), ("assistant", "o")]),
    "input": ({"instruction": "i", "input": "n", "output": "o"}, [("user", "i\n\nn"), ("assistant", "o")]),
    "no input": ({"instruction": "i", "input": "", "output": "o"}, [("user", "i"), ("assistant", "o")]),
    "odd role": ({"messages": [{"role": "a%0A\nb%<|", "content": "t"}, {"role": None, "content": "u"}]},
                 [("a%0A\nb%<|", "t"), ("", "u")]),
    "no turns": ({"messages": [], "id": 7}, []),
    "more fields": ({"id": 1, "meta": {"role": ["x", {"a b": 1}]}, "messages": [{"role": "user", "content": "h", "name": "n"}]},
                    [("user", "h")]),
    "missing text": ({"messages": [{"role": "assistant"}, {"role": "user", "content": "u"}]}, [("assistant", ""), ("user", "u")]),
    "added id": ({"id": "q", "prompt": "p", "response": "r"}, [("user", "p"), ("assistant", "r")]),
}


def test_layouts_round_trip(spark):
    rows = [(k, json.dumps(r), "x") for k, (r, _) in RECORDS.items()]
    rows += [("other", '{"a": 1, "messages": ["b"]}', "x"), ("broken", "{", "x"), ("null", None, "x")]
    records = spark.createDataFrame(rows, "id string, record string, turns string")
    out = format_chats(records).withColumns({
        "back": read_turns(F.col("formatted")), "learnt": read_trained_texts(F.col("formatted"), F.col("loss_spans"))})
    rows = {r.id: r for r in out.collect()}
    for key, (_, turns) in RECORDS.items():
        row = rows[key]
        assert [tuple(t) for t in row.turns] == [tuple(t) for t in row.back] == turns, key
        assert row.learnt == [t for r, t in turns if r == "assistant"]
        assert row.formatted.count(START) == row.formatted.count(END) == len(turns)
    assert all(rows[k].formatted is None and rows[k].layout is None for k in ("other", "broken", "null"))
    assert format_chats(records.limit(0)).count() == 0
