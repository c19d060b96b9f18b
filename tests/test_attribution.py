"""Credit rules on hand-made leads (names and dates are made up for the test)."""

import datetime as dt

from funnelspark.operators.attribution import as_of_attribution, live_attribution, tag_advisor_map

T = dt.datetime


def _inputs(spark):
    td = spark.createDataFrame([
        (104, "ANA SOL", 1, T(2026, 9, 2)), (104, "LUIS PEÑA", 3, T(2026, 9, 30)),
        (105, "ANA SOL", 1, None), (105, "LUIS PEÑA", 3, None),
        (106, "ANA SOL", 1, T(2026, 9, 10)), (106, "LUIS PEÑA", 3, T(2026, 9, 2)),
        (107, "JULIANA SOL", 2, None),
        (111, "ANA SOL", 1, T(2026, 10, 5)),
    ], "lead_id long, advisor_name string, advisor_position int, tagged_at timestamp_ntz")
    cards = spark.createDataFrame([(104, "SUCURSAL 3"), (105, None), (106, "luis"), (107, "SUCURSAL 3"),
                                   (111, None)], "lead_id long, mailbox string")
    return td, cards


def test_live_rules(spark):
    td, cards = _inputs(spark)
    got = {r.lead_id: (r.advisors, r.criterion) for r in live_attribution(td, cards).collect()}
    assert got == {104: (["LUIS PEÑA"], "latest_tag"), 105: (["ANA SOL", "LUIS PEÑA"], "tie"),
                   106: (["LUIS PEÑA"], "mailbox")}


def test_cutoff_rules(spark):
    td, cards = _inputs(spark)
    got = {r.lead_id: (r.allowed, r.criterion)
           for r in as_of_attribution(td, cards, T(2026, 9, 29, 23, 59, 59)).collect()}
    assert got[104] == (["ANA SOL"], "single")
    assert got[105] == (["ANA SOL", "LUIS PEÑA"], "tie")
    assert got[106] == (["LUIS PEÑA"], "mailbox")
    assert got[107] == (["JULIANA SOL"], "single")
    assert got[111] == ([], "none")


def test_longest_tag_match_wins(spark):
    roster = spark.createDataFrame([(1, "ANA SOL"), (2, "JULIANA SOL")], "position int, advisor_name string")
    tags = spark.createDataFrame([("juliana sol cierres",), ("Asesor: Ana Sol",), ("",), (None,)], "tag string")
    got = sorted((r.tag, r.advisor_name) for r in tag_advisor_map(tags, roster).collect())
    assert got == [("Asesor: Ana Sol", "ANA SOL"), ("juliana sol cierres", "JULIANA SOL")]
