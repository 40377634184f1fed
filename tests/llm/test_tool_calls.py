import json

from bookline.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, turn long, tool string, arguments string, after string, status string"
RESULTS = "conv_id long, call_id string, content string"
TOOLS = "tool string, parameters array<struct<name: string, type: string, required: boolean>>"


def test_calls_are_linked_ordered_and_checked(spark):
    # Calls, results and tools made up for the test.
    good = '{"q": "x", "n": 3}'
    calls = [
        (1, "a", 5, "find", ' {"n": 3,\n "q": "x"} ', None), (1, "b", 1, "find", good, "a"), (1, "c", 0, "find", good, "b"),
        (1, "d", 9, "find", good, "gone"), (1, "d", 12, "find", "repeated", None),
        (2, "a", 0, "find", '{"n": "3", "z": 1}', None), (2, "b", 1, "none", good, None), (2, "c", 2, "find", "{broken", None),
        (2, "d", 3, "find", None, None), (2, "e", 4, "find", good, None), (2, "f", 5, "find", "[1]", None),
        (3, "a", 0, "find", good, "b"), (3, "b", 1, "find", good, "a"), (3, "c", 2, "find", good, "a"), (None, "x", 0, "find", good, None),
        *((4, f"k{i}", 100 - i, "find", good, f"k{i - 1}" if i else None) for i in range(40)),
    ]
    answered = [(c[0], c[1], "yes") for c in calls if (c[0], c[1]) != (2, "e")] + [(9, "z", "no call"), (1, "a", "zzz"), (None, None, None)]
    tools = [("find", [("q", "string", True), ("n", "integer", False)])]
    linked = link_tool_calls(
        spark.createDataFrame([(*c, "x") for c in calls], CALLS), spark.createDataFrame(answered, RESULTS), spark.createDataFrame(tools, TOOLS)
    ).collect()
    found = {(row.conv_id, row.call_id): row for row in linked}
    assert len(found) == len(linked) == 53
    order = [row.call_id for row in sorted(linked, key=lambda row: row.place) if row.conv_id == 1]
    assert order == ["a", "d", "b", "c"]
    assert [found[4, f"k{i}"].place for i in range(40)] == list(range(40))
    assert {key: row.status for key, row in found.items() if row.status != "ok"} == {
        (2, "a"): "invalid_arguments", (2, "b"): "unknown_tool", (2, "c"): "invalid_json", (2, "d"): "invalid_json",
        (2, "e"): "no_result", (2, "f"): "invalid_json", (3, "a"): "circular", (3, "b"): "circular", (3, "c"): "circular",
    }
    assert found[2, "a"].errors == ["missing q", "n is not integer", "unknown z"]
    assert found[1, "a"].message == '{"arguments":{"n":3,"q":"x"},"id":"a","result":"yes","tool":"find"}'
    assert json.loads(found[1, "b"].message)["arguments"] == json.loads(good)


def test_empty_tables(spark):
    empty = [spark.createDataFrame([], schema) for schema in (CALLS, RESULTS, TOOLS)]
    assert link_tool_calls(*empty).count() == 0
