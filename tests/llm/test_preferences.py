from editatlas.literals import small_table
from editatlas.llm.preferences import format_preferences
from tests.llm.corpus import add_conflicting_columns

# All chat turns in this module are synthetic test data.
PROMPT_MESSAGES = [
    (0, "system", "Be brief."),
    (1, "user", "Hi 😀"),
    (2, "assistant", "Hello."),
]
RENDERED_PROMPT = "<|system|>\nBe brief.<|end|>\n<|user|>\nHi 😀<|end|>\n<|assistant|>\nHello.<|end|>\n"


def turns(spark, conversations):
    rows = [
        (conv_id, *turn)
        for conv_id, messages in conversations.items()
        for turn in messages
    ]
    return add_conflicting_columns(
        small_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def get_masked_segments(row, column):
    return [row[column][span.start : span.end] for span in row[f"{column}_mask"]]


def test_formats_prompts_completions_and_masks(spark):
    follow_up = [
        (3, "user", "2+2?"),
        (4, "assistant", "😀 4"),
        (5, "user", "Ok"),
        (6, "assistant", "Bye"),
    ]
    edge_cases = [(None, None, None), (0, "assistant", None), (0, "assistant", "tie")]
    chosen = {
        1: PROMPT_MESSAGES + follow_up,
        2: PROMPT_MESSAGES * 2,
        3: PROMPT_MESSAGES,
        4: PROMPT_MESSAGES,
        5: edge_cases,
        None: PROMPT_MESSAGES,
    }
    rejected = {
        1: [*PROMPT_MESSAGES, follow_up[0], (4, "assistant", "5"), *follow_up[2:]],
        2: PROMPT_MESSAGES,
        3: PROMPT_MESSAGES[:2],
        5: edge_cases[:2],
        None: PROMPT_MESSAGES,
    }
    pairs_df = format_preferences(turns(spark, chosen), turns(spark, rejected))
    actual = {row.conv_id: row for row in pairs_df.collect()}
    assert {i: (r.fork_turn, r.prompt_turns) for i, r in actual.items()} == {
        1: (4, 4),
        2: (None, 3),
        3: (2, 2),
        4: (0, 0),
        5: (0, 1),
    }
    assert actual[1].prompt == RENDERED_PROMPT + "<|user|>\n2+2?<|end|>\n"
    assert actual[1].rejected == (
        "<|assistant|>\n5<|end|>\n<|user|>\nOk<|end|>\n<|assistant|>\nBye<|end|>\n"
    )
    assert get_masked_segments(actual[1], "chosen") == ["😀 4<|end|>\n", "Bye<|end|>\n"]
    assert get_masked_segments(actual[1], "rejected") == ["5<|end|>\n", "Bye<|end|>\n"]
    assert actual[2][4:] == (RENDERED_PROMPT, "", [], "", [])
    assert (get_masked_segments(actual[3], "chosen"), actual[3].rejected) == (
        ["Hello.<|end|>\n"],
        "",
    )
    assert (actual[4].prompt, actual[4].chosen, actual[4].rejected) == (
        "",
        RENDERED_PROMPT,
        "",
    )
    assert actual[5].prompt == "<|unknown|>\n<|end|>\n"
    assert get_masked_segments(actual[5], "chosen") == ["<|end|>\n", "tie<|end|>\n"]


def test_splits_long_conversation_into_bounded_parts(spark):
    chosen = [
        (n, ("user", "assistant")[n % 2], "x" * (200_000 if n == 71 else n))
        for n in range(95)
    ]
    rejected = [(n, role, "other" if n == 37 else text) for n, role, text in chosen]
    pairs_df = format_preferences(
        turns(spark, {1: chosen}), turns(spark, {1: rejected}), turns_per_part=10
    )
    parts = sorted(pairs_df.collect())
    assert [row.part for row in parts] == list(range(10))
    for column, messages in (
        ("prompt", chosen[:37]),
        ("chosen", chosen[37:]),
        ("rejected", rejected[37:]),
    ):
        expected = "".join(f"<|{role}|>\n{text}<|end|>\n" for _, role, text in messages)
        assert "".join(row[column] for row in parts) == expected
    answers = [f"{text}<|end|>\n" for _, _, text in chosen[37::2]]
    assert [
        text for row in parts for text in get_masked_segments(row, "chosen")
    ] == answers


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(turns(spark, {}), turns(spark, {})).collect() == []
