from ledgerlens.llm.transcripts import parse, parse_transcripts

# Made-up transcripts.
CHAT = """System: Be brief.
User: How far is the moon?
Give it in km.

Assistant: About 384,400.
Note: it varies.
That is an average.
User: Thanks!"""
UNMARKED = """### Human:
What is a fjord?

A long narrow inlet with steep sides.
Glaciers carve them.

### Human:
Name one?"""


def roles(text):
    return [t["role"] for t in parse(text)]


def test_markers_are_read_and_removed():
    assert parse(CHAT) == [
        {"role": "system", "text": "Be brief."},
        {"role": "user", "text": "How far is the moon?\nGive it in km."},
        {"role": "assistant", "text": "About 384,400.\nNote: it varies.\nThat is an average."},
        {"role": "user", "text": "Thanks!"}]


def test_a_missing_marker_is_made_good():
    assert roles(UNMARKED) == ["user", "assistant", "user"]


def test_unknown_names_take_turns():
    assert roles("Mia: Is it open?\nTom: Yes, until six.\nMia: On Sunday too?\nTom: No.") == [
        "user", "assistant", "user", "assistant"]


def test_words_before_a_colon_stay():
    assert parse("User: Is the lamp on?\n\nYes: the lamp is lit.\n\nUser: And now?\n\nWarning: unplug it first."
                 "\n\nUser: Thanks.") == [
        {"role": "user", "text": "Is the lamp on?"}, {"role": "assistant", "text": "Yes: the lamp is lit."},
        {"role": "user", "text": "And now?"}, {"role": "assistant", "text": "Warning: unplug it first."},
        {"role": "user", "text": "Thanks."}]


def test_rows_with_odd_texts(spark):
    texts = [(1, CHAT), (1, CHAT), (2, None), (3, ""), (4, "\n \n"), (None, "User: hi"), (5, "User: a\n" + "word\n" * 20_000)]
    df = spark.createDataFrame(texts, "transcript_id long, text string").selectExpr("*", "1 AS turns", "2 AS rendered")
    found = sorted(((r.transcript_id or 0, len(r.turns), r.rendered) for r in parse_transcripts(df).collect()))
    assert [x[:2] for x in found] == [(0, 1), (1, 4), (1, 4), (2, 0), (3, 0), (4, 0), (5, 1)]
    assert found[0][2] == "<|user|>\nhi" and found[3][2] == ""
    assert parse_transcripts(df.limit(0)).count() == 0
