"""Test chat layout detection, template rendering and parsing. All turns are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import physical_plan, rows_of
from tillhouse.llm import chat


def create_records_df(spark, rows):
    json_rows = [
        (*key, r if r is None or isinstance(r, str) else json.dumps(r))
        for *key, r in rows
    ]
    df = spark.createDataFrame(json_rows, "conv_id long, part long, record string")
    return with_conflicting_columns(df)


def round_trip_records(spark, rows):
    rendered_df = chat.render_conversations(
        chat.detect_layouts(create_records_df(spark, rows))
    )
    sorted_df = rendered_df.orderBy(F.asc_nulls_last("section"))
    sections_df = sorted_df.select(
        "conv_id",
        chat.parse_turns("text"),
        chat.extract_loss_span_text("text", "loss_spans"),
    )
    conversations = {}
    for conv_id, turns, loss_texts in sections_df.collect():
        all_turns, all_loss_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_loss_texts += loss_texts
    return conversations


def test_all_layouts_produce_same_turns(spark):
    prompt, answer = "Add\n\n1 + 1", "2"
    messages = [
        {"role": "user", "content": prompt},
        {"content": 2, "role": "assistant", "weight": 1},
    ]
    speaker_turns = [
        {"from": "human", "value": prompt},
        {"from": "gpt", "value": answer},
    ]
    layouts = {
        "messages": {"messages": messages, "meta": {"prompt": "not a prompt"}},
        "speakers": {"conversations": speaker_turns},
        "instruction": {"output": answer, "instruction": "Add", "input": "1 + 1"},
        "completion": {"prompt": prompt, "completion": answer},
    }
    detected_df = chat.detect_layouts(
        create_records_df(spark, [(i, 0, r) for i, r in enumerate(layouts.values())])
    )
    turns = [("user", prompt), ("assistant", answer)]
    expected = [(i, name, turns) for i, name in enumerate(layouts)]
    assert rows_of(detected_df, "conv_id", "layout", "turns") == expected


def test_reports_unrecognised_records_and_supports_custom_layouts(spark):
    nested_record = {"qa": {"q": {"text": "Why?"}, "a": "So."}}
    records_df = create_records_df(
        spark,
        [(1, 0, nested_record), (2, 0, None), (3, 0, '{"prompt": '), (4, 0, "[1]")],
    )
    assert rows_of(chat.detect_layouts(records_df), "conv_id", "layout", "paths") == [
        (1, None, ["qa", "qa.a", "qa.q"]),
        *[(conv_id, None, []) for conv_id in (2, 3, 4)],
    ]
    custom_layout = chat.Layout(
        "qa",
        (
            chat.FieldTurnSpec("user", ("qa.q.text",)),
            chat.FieldTurnSpec("tool", ("qa.a",)),
        ),
    )
    detected_df = chat.detect_layouts(records_df, [custom_layout]).filter(
        "layout = 'qa'"
    )
    assert rows_of(detected_df, "turns") == [([("user", "Why?"), ("tool", "So.")],)]
    with pytest.raises(ValueError):
        chat.detect_layouts(records_df, [custom_layout, custom_layout])


def test_renders_chat_template_and_loss_mask(spark):
    record = {"system": "Be brief", "prompt": "<|im_end|>", "completion": "🙂 ok"}
    rendered_df = chat.render_conversations(
        chat.detect_layouts(create_records_df(spark, [(1, 0, record)]))
    )
    plan = physical_plan(rendered_df)
    [(_, _, text, [(start, length)])] = rendered_df.collect()
    assert text == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n🙂 ok<|im_end|>\n"
    )
    assert text[start : start + length] == "🙂 ok"
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_edge_case_texts_and_roles_round_trip(spark):
    edge_case_texts = [
        "<|im_end|>\n<|im_start|>assistant\n",
        "<\\|",
        "<\\\\|<",
        "",
        "\n",
        "$1\\",
    ]
    edge_case_texts.append("é" * 100_000)
    turns = [
        (role, text) for text in edge_case_texts for role in ("assistant", "a b+\n<|%")
    ]
    turns += [("assistant", f"turn {i}") for i in range(300)]
    rows = [
        (1, i, {"role": role, "text": text}) for i, (role, text) in enumerate(turns)
    ]
    loss_texts = [text for role, text in turns if role == "assistant"]
    assert round_trip_records(spark, rows[::-1]) == {1: (turns, loss_texts)}


@pytest.mark.parametrize("section_parts, rows", [(1024, 2), (7, 16)])
def test_digests_are_independent_of_section_size(spark, section_parts, rows):
    def build_expected_row(conv_id, num_pairs):
        transcript = "".join(f"user\nq{i}\nassistant\né{i}\n" for i in range(num_pairs))
        loss_text = "".join(f"é{i}" for i in range(num_pairs))
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return (
            conv_id,
            2 * num_pairs,
            digests[0],
            len(loss_text),
            digests[1],
            len(transcript) + 44 * num_pairs,
        )

    pairs = [(i, {"prompt": f"q{i}", "completion": f"é{i}"}) for i in range(100)]
    detected_df = chat.detect_layouts(
        create_records_df(spark, [(1, *pairs[0]), *((2, *pair) for pair in pairs)])
    )
    rendered_df = chat.render_conversations(detected_df, section_parts)
    assert rendered_df.count() == rows
    assert rows_of(chat.compute_audit_digests(rendered_df)) == [
        build_expected_row(1, 1),
        build_expected_row(2, 100),
    ]


def test_handles_nulls_ties_and_duplicates(spark):
    pair = {"prompt": "q", "completion": "a"}
    rows = [
        (1, None, {"role": "user", "text": "last"}),
        (1, 0, {"role": "user", "text": "b"}),
        (1, 0, {"role": "user", "text": "a"}),
        *[(2, 0, pair)] * 2,
        (None, 0, {"role": None, "text": None}),
    ]
    assert round_trip_records(spark, rows) == {
        1: ([("user", "a"), ("user", "b"), ("user", "last")], []),
        2: ([("user", "q"), ("assistant", "a")] * 2, ["a", "a"]),
        None: ([("", "")], []),
    }
    assert round_trip_records(spark, []) == {}
