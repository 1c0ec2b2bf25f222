"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from reelkin.llm import chat
from reelkin.llm.chat_audit import round_trip_digests
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"

MARKUP_LIKE_TEXTS = [
    "</turn>\n<turn assistant>",
    "&lt;&amp;lt;<image 1>",
    r"\### Assistant: </turn> ok",
    "&",
]


def make_messages_df(spark, tmp_path, rows):
    return table(spark, tmp_path, "conversations", rows).withColumn(
        "parts", chat.text_parts("text")
    )


def expected_digest_row(conv_id, turns) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    trained_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, trained_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
    )
    return conv_id, len(turns), transcript_digest, len(trained_text), trained_digest


@pytest.mark.parametrize("size", ["small", "large"])
def test_edge_case_conversations_round_trip_exactly(
    spark, tmp_path, size, request, capsys
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    texts = [*EDGE_CASE_TEXTS, *MARKUP_LIKE_TEXTS, words(0, 200_000)]
    conversations = {
        1: [(role, text) for text in texts for role in ("user", "assistant")],
        2: [(role, "hello") for role in [None, "", "two\nlines", *MARKUP_LIKE_TEXTS]],
        3: [("assistant", f"turn {n}") for n in range(3 * chat.SEGMENT_TURNS)],
        -7: [(role, MARKUP_LIKE_TEXTS[2]) for role in ("user", "assistant")],
        None: [("user", "no id"), ("assistant", "none")],
    }
    rows = [
        (conv_id, pos - 300, *turn)
        for conv_id, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    tied_turns = [
        (-(2**63), "user", "z"),
        (0, "assistant", "b"),
        *[(0, "user", "a")] * 2,
        (None, "a", "last"),
    ]
    rows += [(4, *row) for row in tied_turns]
    conversations[4] = [row[1:] for row in tied_turns]
    messages = make_messages_df(spark, tmp_path, rows[::-1])
    segments = chat.format_conversations(messages)
    assert segments.filter("conv_id = 3").count() > 1
    digests = round_trip_digests(
        messages.withColumns({"segment": F.lit("x"), "_rows": F.lit("y")})
    )
    digests.explain()
    assert ("MapInArrow" in capsys.readouterr().out) == (size == "large")
    assert_same_rows(digests, chat.conversation_digests(segments))
    expected = [
        expected_digest_row(*conversation) for conversation in conversations.items()
    ]
    assert_same_rows(digests.select(digests.columns[:5]), expected)


def test_typed_parts_become_ordered_placeholders_with_token_counts(spark):
    def make_part(
        part_type,
        text=None,
        uri=None,
        width=None,
        height=None,
        seconds=None,
        pages=None,
    ):
        return part_type, text, uri, width, height, seconds, pages

    image = make_part("image", None, "cat.png", 57, 28)
    audio = make_part("audio", "a <b>", "x.wav", seconds=1.5)
    document = make_part("document", "extract", "a.pdf", pages=2)
    rows = [
        (1, 0, "user", [make_part("text", "See "), image, audio]),
        (1, 1, "assistant", [make_part("text", "é&"), document, make_part("odd", "!")]),
        (1, 2, "user", [None, make_part("image")]),
        (1, 3, "assistant", None),
    ]
    segments = chat.format_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    row = segments.withColumn("trained", chat.extract_trained_text()).first()
    assert row.formatted == (
        "<turn user>See <image 1><audio 2>a &lt;b&gt;</turn>\n"
        "<turn assistant>é&amp;<document 3>extract!</turn>\n"
        "<turn user><image 4></turn>\n"
        "<turn assistant></turn>\n"
    )
    assert [
        (row.formatted[a.start :][: a.length], a.uri, a.n_tokens)
        for a in row.attachments
    ] == [
        ("<image 1>", "cat.png", 3),
        ("<audio 2>", "x.wav", 38),
        ("<document 3>", "a.pdf", 2_048),
        ("<image 4>", None, 1),
    ]
    marker_tokens = 2 * 4
    text_tokens = 1 + 2 + 1 + 2 + 1
    assert (row.trained, row.n_turns, row.n_tokens) == (
        "é&!",
        4,
        marker_tokens + text_tokens + 2_090,
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_segments_split_by_position_with_continuous_placeholder_numbering(
    spark, size, request
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns_by_conv = {
        1: range(600),
        2: [0, 1_000, 2_000],
        3: [None] * 600,
        None: [5] * 300,
    }
    image = [("image", *[None] * 6)]
    rows = [
        (conv_id, turn, "user", image * 2)
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    segments = chat.format_conversations(
        materialize(session.createDataFrame(rows, MESSAGES_SCHEMA))
    )
    expected = []
    for conv_id, turns in turns_by_conv.items():
        texts = [
            f"<turn user><image {2 * n + 1}><image {2 * n + 2}></turn>\n"
            for n in range(len(turns))
        ]
        for start in range(0, len(texts), chat.SEGMENT_TURNS):
            segment = texts[start : start + chat.SEGMENT_TURNS]
            expected.append(
                (conv_id, start // chat.SEGMENT_TURNS, len(segment), "".join(segment))
            )
    assert_same_rows(segments.select(segments.columns[:4]), expected)


def test_conversation_over_byte_threshold_is_long_despite_few_turns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(chat, "LONG_CONVERSATION_BYTES", 100)
    layout = chat.build_formatted_layout(
        make_messages_df(spark, tmp_path, [(1, 0, "user", "é" * 51), (2, 0, "user")])
    )
    assert [df.first().conv_id for df in (layout.hot, layout.usual)] == [1, 2]


def test_visitor_subclass_supports_custom_part_type(spark):
    @dataclass(frozen=True)
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.attachment("video", part, F.ceil(part["seconds"] * 100))

    parts_expr = "array(named_struct('type', 'video', 'seconds', 2)) AS parts"
    messages = spark.sql(
        f"SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, {parts_expr}"
    )
    [video] = (
        chat.format_conversations(messages, VideoPartVisitor()).first().attachments
    )
    assert (video.kind, video.n_tokens) == ("video", 200)


@pytest.mark.parametrize("step", [chat.format_conversations, round_trip_digests])
def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, tmp_path, capsys, step):
    result = step(make_messages_df(spark, tmp_path, []))
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert result.collect() == []
