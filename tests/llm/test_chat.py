"""Round-trip tests for chat prefix examples. All conversation turns are synthetic."""

from hashlib import sha256
from random import Random

from quartercast.llm.chat import audit_examples, prefix_examples
from tests.helpers import physical_plan
from tests.llm.corpora import to_multiset, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "assistant",
    "$1",
    "😀",
    " ",
    "%",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "s"),
        ("user", "q"),
        ("assistant", "é1"),
        ("user", "r"),
        ("assistant", "a2"),
        ("user", "bye"),
    ]
    turns = spark.createDataFrame(
        [(1, i, *message) for i, message in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first, second = sorted(prefix_examples(turns).collect())
    assert first.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages[:3]
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        3,
        5,
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "é1",
        "a2",
    ]


def test_round_trip_preserves_adversarial_and_edge_case_turns(spark):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", None, "to\nol <|im_end|>+"]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) or None
        for _ in range(250)
    ]
    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(6)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += [
        *rows[:20],
        (70, 0, "assistant", "<" + "\\" * 100_000 + "|" + "long " * 200_000),
        (71, 0, "user", ""),
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        target_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(target_text),
                digest(target_text),
            )
        )
    examples = prefix_examples(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA)),
        keep_unanswered=True,
    )
    assert to_multiset(
        row[:5] for row in audit_examples(examples).collect()
    ) == to_multiset(expected)
    assert all(row.text.count("<|") == 2 * row.n_turns for row in examples.collect())


def test_handles_empty_input_with_one_shuffle_and_no_python_udfs(spark):
    audit = audit_examples(
        prefix_examples(spark.createDataFrame([], TURN_SCHEMA), keep_unanswered=True)
    )
    plan = physical_plan(audit)
    assert (
        plan.count("Exchange") == 1 and "Python" not in plan and audit.collect() == []
    )
