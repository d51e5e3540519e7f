"""Chat transcripts: folding an event log, and reading every text back.  All chat turns are made up for the tests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.chat import final_messages, learnt_text, parsed_turns, rendered, transcript, transcript_digests

EVENT = "conv_id long, message long, seq long, kind string, role string, text string, segments string, log string"


def events(spark, rows):
    """Events with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], EVENT)


def test_events_fold_into_final_messages(spark):
    log = [(1, 0, 1, "delta", "user", "Hi"), (1, 1, 3, "delta", "assistant", "Hel"), (1, 1, 4, "delta", None, "lo"),
           (1, 0, 2, "edit", None, "Hey"), (1, 1, 5, "regenerate", None, None), (1, 1, 7, None, None, "!"), (1, 1, 6, "delta", None, "Hey there"),
           (1, 1, 6, "delta", None, "Hey there"), (1, 2, 9, "delta", None, None), (None, 0, 1, "delta", "system", "Be brief")]
    got = {(r.conv_id, r.message): (r.role, r.text) for r in final_messages(events(spark, log)).collect()}
    assert got == {(1, 0): ("user", "Hey"), (1, 1): ("assistant", "Hey there!"), (1, 2): ("", ""), (None, 0): ("system", "Be brief")}
    assert final_messages(events(spark, [])).count() == 0


ODD_TEXTS = [r"\### Assistant: </turn> ok", "</turn>\n", "<turn user>\n", r"<\turn", r"<\\/turn>", "<", "a <", "\\", "", None, "é\n\n😀", "x" * 50_000]


def check_round_trip(spark, texts):
    turns = [(i % 3, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows = rendered(spark.createDataFrame(turns, "conv_id int, message int, role string, text string")).select(
        "conv_id", parsed_turns(transcript(rendered_segments())).alias("turns"), learnt_text(rendered_segments()).alias("learnt")).collect()
    for r in rows:
        own = [(role, t or "") for c, _, role, t in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own and r.learnt == "".join(t for role, t in own if role == "assistant")
    assert len(rows) == len({t[0] for t in turns})


def rendered_segments():
    from pyspark.sql import functions as F
    return F.col("segments")


def test_every_text_is_read_back(spark):
    check_round_trip(spark, ODD_TEXTS * 2)


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(["<", "\\", "/", "turn", "turn ", ">", "\n", "a"])).map("".join), min_size=1, max_size=60))
def test_random_markers_are_read_back(spark, texts):
    check_round_trip(spark, texts)


def test_odd_roles_and_digests(spark):
    turns = [(1, 0, "a > b\n</turn>", "x"), (1, 1, None, "y"), (1, 1, None, "y")]
    chats = rendered(spark.createDataFrame(turns, "conv_id int, message int, role string, text string"))
    row = transcript_digests(chats).first()
    assert [tuple(t) for t in chats.select(parsed_turns(transcript(rendered_segments()))).first()[0]] == [
        ("a > b\n</turn>", "x"), ("", "y"), ("", "y")]
    assert (row.n_turns, row.loss_chars) == (3, 0)
