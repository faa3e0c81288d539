"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

from lanemart.llm.preferences import ChatTemplate, format_preferences

TEMPLATE = ChatTemplate(opening="[", separator="]", closing=";", trained_role="bot")


def make_turns_df(spark, rows):
    schema = (
        "conv_id long, turn long, role string, text string, side string, part string"
    )
    return spark.createDataFrame(
        [(*row, "own", "own") for row in rows], schema
    ).coalesce(2)


def collect_formatted_pairs(spark, chosen, rejected, **options):
    turn_dfs = make_turns_df(spark, chosen), make_turns_df(spark, rejected)
    result_df = format_preferences(*turn_dfs, template=TEMPLATE, **options)
    return result_df.orderBy("conv_id", "part").collect()


def test_formats_pair_with_expected_prompt_and_masks(spark):
    shared = [
        (1, 0, "me", "hi"),
        (1, 1, "bot", "yo"),
        (1, 2, "me", "2+2?"),
        (1, 4, "me", "ok"),
    ]
    [row] = collect_formatted_pairs(
        spark,
        [*shared, (1, 3, "bot", "4🙂"), (1, 5, "bot", "bye")],
        [*shared, (1, 3, "bot", "5")],
    )
    assert row.asDict() == {
        "conv_id": 1,
        "part": 0,
        "fork_turn": 3,
        "prompt": "[me]hi;[bot]yo;[me]2+2?;",
        "chosen": "[bot]4🙂;[me]ok;[bot]bye;",
        "rejected": "[bot]5;[me]ok;",
        "chosen_mask": [(5, 8), (20, 24)],
        "rejected_mask": [(5, 7)],
    }


def test_concatenated_parts_match_reference_for_random_pairs(spark):
    rng, pairs = random.Random(0), []

    def generate_turns() -> list[tuple]:
        return [
            (rng.choice(["me", "bot"]), rng.choice("ab"))
            for _ in range(rng.randrange(9))
        ]

    def render(turns) -> str:
        return "".join(f"[{role}]{text};" for role, text in turns)

    for _ in range(150):
        shared = [("me", "go"), *generate_turns()]
        pairs.append((shared + generate_turns(), shared + generate_turns()))
    rows_by_side = [
        [
            (conv_id, i, *turn)
            for conv_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    rows = collect_formatted_pairs(spark, *rows_by_side, turns_per_part=3)
    for conv_id, pair in enumerate(pairs):
        parts, prefix = [row for row in rows if row.conv_id == conv_id], commonprefix(
            pair
        )
        assert "".join(row.prompt for row in parts) == render(prefix)
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(prefix) :]
            assert "".join(row[side] for row in parts) == render(completion)
            masked = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert masked == [f"{text};" for role, text in completion if role == "bot"]


def test_handles_edge_case_conversations(spark):
    long_text = "x" * 1_000_000
    shared = [
        (1, 0, None, None),
        (3, 0, "me", "b"),
        (3, 0, "me", "a"),
        (None, 0, "me", "lost"),
    ]
    chosen = [
        *shared,
        *shared,
        (2, 0, "bot", long_text),
        (3, 1, "bot", ""),
        (3, None, "me", "lost"),
    ]
    rows = collect_formatted_pairs(spark, chosen, [*shared, (4, 7, "me", "alone")])
    assert [
        (row.conv_id, row.fork_turn, row.prompt, row.chosen, row.rejected)
        for row in rows
    ] == [
        (1, None, "[unknown];", "", ""),
        (2, 0, "", f"[bot]{long_text};", ""),
        (3, 1, "[me]a;[me]b;", "[bot];", ""),
        (4, 7, "", "", "[me]alone;"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_pairs(spark, [], []) == []


def test_query_plan_has_no_python_udfs_or_rdds(spark, samples, capsys):
    turns_df = spark.read.parquet(str(samples / "sf0.001" / "conversations.parquet"))
    format_preferences(turns_df, turns_df).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "RDD"))
