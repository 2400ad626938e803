"""Preference pairs on made-up conversations."""

from msglake.llm.chat import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_shared_prompt_and_masked_completions(spark):
    # Invented chat turns.
    start = [(1, 0, "system", "be kind", "x"), (1, 1, "user", "hi", "x")]
    chosen = [*start, (1, 2, "assistant", "hello!", "x"), (2, 0, "user", "same", "x"), (3, 0, "assistant", None, "x"),
              (4, 0, "user", "a", "x"), (4, 0, "user", "a", "x"), (4, None, None, "b", "x")]
    rejected = [*start, (1, 2, "assistant", "what?", "x"), (1, 3, "user", "oh", "x"), (2, 0, "user", "same", "x"),
                (4, 0, "user", "a", "x"), (4, None, "", "b", "x")]
    rows = format_preferences(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: (r.conv_id, r.part, r.turn)):
        parts.setdefault((r.conv_id, r.part), []).append(r)
    text = {key: "".join(r.text for r in turns) for key, turns in parts.items()}
    assert text[1, "prompt"] == "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
    assert text[1, "rejected"] == "<|im_start|>assistant\nwhat?<|im_end|>\n<|im_start|>user\noh<|im_end|>\n"
    trained = [r.text[r.train_from:r.train_to] for r in rows if r.train_from is not None]
    assert sorted(trained) == ["<|im_end|>\n", "hello!<|im_end|>\n", "what?<|im_end|>\n"]
    assert {part for conv, part in parts if conv == 2} == {"prompt"} and {part for conv, part in parts if conv == 3} == {"chosen"}
    assert len(parts[4, "chosen"]) == 2 and len(parts[4, "rejected"]) == 1 and len(parts[4, "prompt"]) == 1
    none = spark.createDataFrame([], SCHEMA)
    assert format_preferences(none, none).count() == 0
