"""The audit finds exactly the damaged records; preferences equal a plain version, turn by turn."""

from pyspark.sql import functions as F

from printstock.llm import fixity, preferences
from printstock.llm.preferences import format_preferences


def test_audit(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 4096)
    monkeypatch.setattr(fixity, "FANOUT", 4)
    records = fixity.archive_records(spark.read.parquet(f"{mid_dir}/pages.parquet"))
    places = [r.offset for r in records.orderBy("offset").collect()]
    missing, changed, added = places[7], places[100], places[-1] + 10**6
    # A made-up replica with one missing, one changed and one added record.
    replica = records.where(F.col("offset") != missing).withColumn(
        "record", F.when(F.col("offset") == changed, F.lit(b"x")).otherwise(F.col("record")))
    replica = replica.union(spark.createDataFrame([("pages-00000000.warc", added, bytearray(b"y"))], records.schema))
    found = {(r.offset, r.finding) for r in fixity.audit_replica(records, replica).collect()}
    assert found == {(missing, "missing"), (changed, "changed"), (added, "added")}
    assert fixity.audit_replica(records, records).count() == 0
    assert fixity.audit_replica(records.limit(0), records.limit(0)).count() == 0


SCHEMA = "conv_id long, turn int, role string, text string, part string"


def plain_pair(ours, theirs):
    """Prompt and completions of two lists of (role, text), turn by turn."""
    shared = 0
    while shared < min(len(ours), len(theirs)) and ours[shared] == theirs[shared]:
        shared += 1
    prompt = "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in ours[:shared])
    return prompt, *([x for role, text in side[shared:] for x in ((f"<|{role}|>\n", False), (f"{text}<|end|>\n", role == "assistant"))]
                     for side in (ours, theirs))


def joined(rows):
    """(prompt, chosen, rejected) per conversation, its rows put together."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.conv_id, r.part)):
        prompt, ours, theirs = found.get(r.conv_id, ("", [], []))
        found[r.conv_id] = prompt + r.prompt, ours + [tuple(x) for x in r.chosen], theirs + [tuple(x) for x in r.rejected]
    return found


def test_preferences(spark, monkeypatch):
    # Made-up conversations: they part at a turn, one continues the other, they part at once, a very long text.
    pairs = {1: ([("user", "hi"), ("assistant", "good"), ("user", "more")], [("user", "hi"), ("assistant", "bad")]),
             2: ([("user", "a"), ("assistant", "b")], [("user", "a")]),
             3: ([("user", "x")], [("user", "y"), ("assistant", "z")]),
             4: ([("user", "q"), ("assistant", "long " * 400_000)], [("user", "q"), ("assistant", "")]),
             5: ([("user", f"{i}") for i in range(40)], [("user", f"{i}") for i in range(30)] + [("assistant", "end")])}
    sides = [spark.createDataFrame([(c, i, *turn, "") for c, pair in pairs.items() for i, turn in enumerate(pair[side])] * 2, SCHEMA)
             for side in (0, 1)]
    expected = {c: plain_pair(*pair) for c, pair in pairs.items()}
    rows = format_preferences(*sides).collect()
    assert len(rows) == len(pairs) and joined(rows) == expected
    monkeypatch.setattr(preferences, "SPAN", 7)
    rows = format_preferences(*sides).collect()
    assert len(rows) == 4 + 6 and joined(rows) == expected


def test_odd_conversations(spark):
    # Made-up: equal ones, one side only, null turns, roles, texts and ids, a turn numbered -1.
    chosen = spark.createDataFrame([(2, 0, "user", "same", ""), (3, 0, "user", "only here", ""), (None, 0, "user", "x", ""),
                                    (4, None, None, None, ""), (4, -1, "user", "first", ""), (4, 1, "assistant", "a", "")], SCHEMA)
    rejected = spark.createDataFrame([(2, 0, "user", "same", ""), (4, None, None, None, ""), (4, -1, "user", "first", "")], SCHEMA)
    assert joined(format_preferences(chosen, rejected).collect()) == {4: plain_pair(
        [("user", ""), ("user", "first"), ("assistant", "a")], [("user", ""), ("user", "first")])}
    assert format_preferences(chosen.limit(0), rejected).count() == 0
