from pyspark.sql import functions as F

from tessera.llm.quotes import link_quotes, quote_lines

MESSAGES = "conv_id long, turn long, role string, text string"

# Made-up mail threads.
THREAD = [
    (1, 0, "user", "How do I sort  a table?\nThanks"),
    (1, 1, "assistant", "> how do I sort a table?\nWith orderBy."),
    (1, 2, "user", "> > How do I sort a table?\n> With orderBy.\n\nAnd backwards?"),
    (1, 3, "user", "A new question"),
    (1, 4, "assistant", ">> With orderBy.\r\n> And backwards?\nUse desc.\n>A new question"),
    (1, 5, "user", "> nobody wrote this\nHello"),
    (2, 7, "user", "> With orderBy.\nother thread"),
]


def test_replies(spark):
    got = {(r.thread, r.message): (r.parent, r.conversation, r.depth, r.text) for r in link_quotes(spark.createDataFrame(THREAD, MESSAGES).withColumn("depth", F.lit("clash"))).collect()}
    assert got == {
        (1, 0): (None, 0, 0, "How do I sort  a table?\nThanks"),
        (1, 1): (0, 0, 1, "With orderBy."),
        (1, 2): (1, 0, 2, "And backwards?"),
        (1, 3): (None, 3, 0, "A new question"),
        (1, 4): (3, 3, 1, "Use desc."),
        (1, 5): (None, 5, 0, "Hello"),
        (2, 7): (None, 7, 0, "other thread"),
    }


def test_replies_to_messages_that_repeat_lines(spark):
    # A made-up mail thread with the same greeting and signature in every mail.
    mails = ["Hello,\nMonday?\nBest,\nAnn", "Hello,\nNo.\nBest,\nBob", "Hello,\nTuesday?\n\nBest,\nAnn"]
    replies = {
        3: (2, "> Hello,\n> Tuesday?\n>\n> Best,\n> Ann\nYes"),
        4: (0, "> Hello,\n> Monday?\nNo, see above"),
        5: (2, "> Hello,\nHi\n> Tuesday?\nFine\n> Best,\n> Ann\nSee you"),
        6: (0, "> Hello,\n> Monday? [cut]\n> Best,\n> Ann\n> Monday?\nLate"),
        7: (2, "> Best,\n> Ann\nWho?"),
        8: (1, "> No.\n> Best,\nWhy?"),
    }
    rows = [(1, i, "user", t) for i, t in enumerate(mails)] + [(1, i, "user", t) for i, (_, t) in replies.items()]
    rows.append((1, 9, "user", "Hello,\nTuesday?\nBest,\nAnn"))
    got = {r.message: r.parent for r in link_quotes(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {0: None, 1: None, 2: None, 9: None} | {i: p for i, (p, _) in replies.items()}


def test_long_chain_odd_rows_and_empty_table(spark):
    chain = [(5, i, "user", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(70)]
    odd = [(5, 3, "user", "> line 2\nline 3"), (None, 1, None, "> line 1\nx"), (5, None, "user", None), (6, 0, "user", "")]
    rows = link_quotes(spark.createDataFrame(chain + odd, MESSAGES)).collect()
    assert len(rows) == 74
    assert all((r.conversation, r.depth) == (0, r.message) for r in rows if r.thread == 5 and r.message is not None)
    assert sorted(str(r.text) for r in rows if r.thread != 5 or r.message is None) == ["", "None", "x"]
    assert link_quotes(spark.createDataFrame([], MESSAGES)).count() == 0


def test_levels(spark):
    df = spark.createDataFrame([("a\n> b\n> > c\n>>> d\n  > e\n a > b",)], "t string")
    lines = df.select(quote_lines(F.col("t")).alias("l")).first().l
    assert [tuple(x) for x in lines] == [(0, "a"), (1, "b"), (2, "c"), (3, "d"), (1, "e"), (0, " a > b")]
