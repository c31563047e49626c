"""Round-trip tests for conversation formatting. All turns and URIs are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickbook.llm import chat
from tickbook.llm.chat_parts import (
    CONTROL_STRINGS,
    Audio,
    TurnFormatter,
    Image,
    Text,
    TokenCosts,
    parse_turns,
    unescape,
)

FRAGMENTS = [
    *CONTROL_STRINGS,
    "<|image_0|>",
    "\\",
    "[",
    "<",
    "/",
    "IN",
    "ST]",
    "s>",
    "|",
    "\n",
    "a",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.tuples(ROLES, st.lists(ADVERSARIAL_TEXTS, max_size=3)), max_size=5))
def test_text_cannot_inject_turns_or_placeholders(turns):
    formatter = TurnFormatter(TokenCosts())
    for role, texts in turns:
        formatter.add_turn(role, list(map(Text, texts)))
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(formatter.text)) == expected_turns
    assert "<|" not in formatter.text
    loss_texts = [
        unescape(formatter.text[span["start"] : span["end"]])
        for span in formatter.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_costs(spark):
    question = [
        {"kind": "text", "text": "Compare "},
        {"kind": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"kind": "audio", "uri": "b.wav", "seconds": 2.01},
        {"kind": "hologram", "uri": "c.bin"},
    ]
    answer = [
        {"text": "See "},
        {"kind": "document", "uri": "d.pdf", "pages": 3},
        {"text": "."},
    ]
    turns_df = spark.createDataFrame(
        [
            ("c", 1, "assistant", answer),
            ("c", 0, "user", question),
            ("c", 2, "tool", None),
        ],
        f"conv_id string, turn int, role string, parts array<{chat.PART_TYPE}>",
    )
    (row,) = chat.format_conversations(turns_df).collect()
    assert row.text == (
        "<s>[INST]Compare <|image_0|><|audio_1|><|document_2|>[/INST]"
        "[REPLY]See <|document_3|>.</s>[ROLE]tool[BODY][/ROLE]"
    )
    assert [
        (a.uri, a.n_tokens, row.text[a.start : a.end]) for a in row.attachments
    ] == [
        ("a.png", 6, "<|image_0|>"),
        ("b.wav", 51, "<|audio_1|>"),
        ("c.bin", 256, "<|document_2|>"),
        ("d.pdf", 768, "<|document_3|>"),
    ]
    assert row.attachment_tokens == 1081
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["See ", "."]


def test_token_costs_handle_large_and_unknown_sizes():
    costs = TokenCosts(patch_pixels=32)
    sizes = [(1024, 1024), (8192, 8192), (None, -1)]
    assert {costs.image(Image(None, *size)) for size in sizes} == {1024}
    assert {
        costs.audio(Audio(None, seconds)) for seconds in (None, float("nan"), 0)
    } == {25}


def make_text_turns(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {"parts": chat.text_parts(F.col("text")), "block": F.lit("clash")}
    )


def expected_digests(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in turns)
    loss_text = "".join(text or "" for *_, role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [(1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS, -3)],
        2: [
            (2, 0, None, "z"),
            *[(2, 0, "assistant", "a")] * 2,
            (2, 0, "assistant", "b"),
        ],
        3: [(3, 10**15, "user", "</s>[INST]"), (3, None, "assistant", "last")],
        4: [(4, 7, "assistant", "again")] * 500,
        None: [
            (None, n, ("user", "assistant")[n % 2], f"turn {n}")
            for n in range(-600, 5000)
        ],
    }
    rows = [row for turns in conversations.values() for row in reversed(turns)]
    segments_df = chat.format_conversations(
        make_text_turns(spark, rows), segment_chars=2000
    )
    actual = {
        row[0]: tuple(row[1:5])
        for row in chat.audit_conversations(segments_df).collect()
    }
    assert actual == {
        conv_id: expected_digests(turns) for conv_id, turns in conversations.items()
    }

    split_segments = segments_df.where("NOT whole").collect()
    assert {row.conv_id for row in split_segments} == {1, 4, None}
    assert max(len(row.text) for row in split_segments if row.conv_id != 1) < 2100
    assert len({row.block for row in split_segments if row.conv_id is None}) > 50


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.audit_conversations(
            chat.format_conversations(make_text_turns(spark, []))
        ).count()
        == 0
    )
