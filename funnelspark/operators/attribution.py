"""Which advisors a lead's tags name, when each tag was added, and who gets the credit.

Advisors come from a configured roster, a bounded dimension, so matching tag
text against every advisor is a broadcast join on ``contains`` evaluated once
per *distinct* tag.  Per-lead decisions work on the lead's own advisor list,
which is never longer than the roster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions import fold, ntz


def roster_dim(roster: DataFrame) -> DataFrame:
    return roster.select("advisor_name", F.col("position").cast("int").alias("advisor_position"),
                         fold(F.col("advisor_name")).alias("_fa"))


def tag_advisor_map(tags: DataFrame, roster: DataFrame) -> DataFrame:
    """(tag, advisor_name, advisor_position) for each distinct non-empty tag.

    An advisor matches when its folded name is inside the folded tag; a match
    whose folded name is inside another match of the same tag is dropped.
    """
    t = tags.select("tag").where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct() \
        .withColumn("_ft", fold(F.col("tag")))
    r = roster_dim(roster).where(F.col("_fa") != "")
    hits = t.join(F.broadcast(r), F.col("_ft").contains(F.col("_fa")))
    grouped = hits.groupBy("tag").agg(
        F.collect_list(F.struct("advisor_name", "advisor_position", "_fa")).alias("m"))
    kept = F.filter(F.col("m"), lambda a: ~F.exists(
        F.col("m"), lambda b: (b["advisor_name"] != a["advisor_name"]) & b["_fa"].contains(a["_fa"])))
    return grouped.select("tag", F.explode(kept).alias("a")).select(
        "tag", F.col("a.advisor_name").alias("advisor_name"), F.col("a.advisor_position").alias("advisor_position"))


def card_tags(leads: DataFrame) -> DataFrame:
    """All tag names on all card records."""
    return leads.select(F.explode(F.coalesce(F.col("tags"), F.array())).alias("t")).select(F.col("t.name").alias("tag"))


def tag_dates(decoded: DataFrame, fevents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Per lead and advisor its card names today: the latest matching tag-added time, or null."""
    card_adv = (decoded.select("lead_id", F.explode("tags").alias("tag"))
                .join(tag_map, "tag")
                .select("lead_id", "advisor_name", "advisor_position").distinct())
    tag_ev = fevents.where((F.col("type") == "entity_tag_added") & F.col("tag_name").isNotNull()) \
        .select("lead_id", F.col("tag_name").alias("tag"), "event_ts")
    ev_adv = (tag_ev.join(tag_map, "tag")
              .groupBy("lead_id", "advisor_name").agg(F.max("event_ts").alias("tagged_at")))
    return card_adv.join(ev_adv, ["lead_id", "advisor_name"], "left")


def advisor_lists(td: DataFrame, decoded: DataFrame) -> DataFrame:
    lists = td.groupBy("lead_id").agg(F.collect_list(F.struct(
        F.col("advisor_position").alias("pos"), F.col("advisor_name").alias("name"),
        fold(F.col("advisor_name")).alias("f"), F.col("tagged_at").alias("at"))).alias("a"))
    return lists.join(decoded.select("lead_id", "mailbox"), "lead_id", "left")


def _names_by_position(arr: Column) -> Column:
    return F.transform(F.array_sort(arr), lambda x: x["name"])


def _decide(arr: Column, mailbox: Column) -> tuple[Column, Column]:
    """Mailbox rule, then the single latest dated tag, else a tie over all of ``arr``."""
    fm = fold(mailbox)
    by_mail = F.filter(arr, lambda x: fm.isNotNull() & (fm != "") & x["f"].contains(fm))
    latest = F.array_max(F.transform(arr, lambda x: x["at"]))
    top = F.filter(arr, lambda x: x["at"] == latest)
    chosen = (F.when(F.size(by_mail) == 1, by_mail)
              .when(latest.isNotNull() & (F.size(top) == 1), top)
              .otherwise(arr))
    criterion = (F.when(F.size(by_mail) == 1, F.lit("mailbox"))
                 .when(latest.isNotNull() & (F.size(top) == 1), F.lit("latest_tag"))
                 .otherwise(F.lit("tie")))
    return _names_by_position(chosen), criterion


def live_attribution(td: DataFrame, decoded: DataFrame) -> DataFrame:
    """Credited advisors for leads whose card names two or more advisors."""
    lists = advisor_lists(td, decoded).where(F.size("a") >= 2)
    adv, crit = _decide(F.col("a"), F.col("mailbox"))
    return lists.select("lead_id", adv.alias("advisors"), crit.alias("criterion"))


def allowed_at(lists: DataFrame, cut: Column, keys: list[str]) -> DataFrame:
    """Allowed advisors per row of ``lists`` at the cutoff ``cut`` (a column or literal)."""
    left = F.filter(F.col("a"), lambda x: x["at"].isNull() | (x["at"] <= cut))
    adv, crit = _decide(left, F.col("mailbox"))
    n = F.size(left)
    return lists.select(
        *keys,
        F.when(n == 0, F.array().cast("array<string>")).when(n == 1, _names_by_position(left))
        .otherwise(adv).alias("allowed"),
        F.when(n == 0, F.lit("none")).when(n == 1, F.lit("single")).otherwise(crit).alias("criterion"),
    )


def as_of_attribution(td: DataFrame, decoded: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Advisors allowed at a cutoff: tags undated or added by then, then the live rule."""
    return allowed_at(advisor_lists(td, decoded), ntz(cutoff), ["lead_id"])


def win_credit(state: DataFrame, rows: DataFrame, fevents: DataFrame, tag_map: DataFrame, roster: DataFrame) -> DataFrame:
    """Won leads that are credited to other advisors than those last tagged when they were won.

    ``state`` and ``rows`` are the live lead states and advisors' rows.  Tags that the card has lost since
    still count here, and those added after the win never do.
    """
    wins = state.where("first_won_ts IS NOT NULL").select("lead_id", "first_won_ts", "amount")
    place = F.broadcast(roster.select("advisor_name", F.col("position").cast("int").alias("pos")))

    def in_order(named: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(named)), lambda x: x["advisor_name"])

    credited = rows.select("lead_id", "advisor_name").join(place, "advisor_name").groupBy("lead_id").agg(
        F.collect_set(F.struct("pos", "advisor_name")).alias("credited"))
    named = F.broadcast(tag_map.groupBy("tag").agg(F.collect_set(F.struct(F.col("advisor_position").alias("pos"), "advisor_name")).alias("named")))
    tagged = fevents.where("type = 'entity_tag_added'").select("lead_id", F.col("tag_name").alias("tag"), "event_ts").join(
        wins.select("lead_id", "first_won_ts"), "lead_id").where("event_ts <= first_won_ts").join(named, "tag")
    # the advisors of one second first, so that a lead's many tags never meet in one list
    held = tagged.groupBy("lead_id", "event_ts").agg(F.array_distinct(F.flatten(F.collect_set("named"))).alias("held")) \
        .groupBy("lead_id").agg(F.max_by("held", "event_ts").alias("held"))
    nobody = F.array().cast("array<string>")
    return (wins.join(held, "lead_id", "left").join(credited, "lead_id", "left")
            .select("lead_id", "first_won_ts", "amount", F.coalesce(in_order(F.col("held")), nobody).alias("held_by"),
                    F.coalesce(in_order(F.col("credited")), nobody).alias("credited"))
            .where("held_by <> credited"))


def mailbox_match(td: DataFrame, decoded: DataFrame) -> DataFrame:
    lists = advisor_lists(td, decoded).where(F.size("a") >= 2)
    fm = fold(F.col("mailbox"))
    hits = F.filter(F.col("a"), lambda x: fm.isNotNull() & (fm != "") & x["f"].contains(fm))
    return lists.where(F.size(hits) == 1).select(
        "lead_id", "mailbox", F.get(hits, 0)["name"].alias("advisor_name"))


def tag_text_matches(leads_tags: DataFrame, roster: DataFrame, text_col: str = "tags_text") -> DataFrame:
    """(advisor_name, advisor_position, lead_id, matcher) under the exact and folded matchers."""
    r = roster_dim(roster)
    exact = leads_tags.join(F.broadcast(r), F.coalesce(F.col(text_col).contains(F.col("advisor_name")), F.lit(False))) \
        .select("advisor_name", "lead_id", F.lit("exact").alias("matcher"))
    folded = leads_tags.withColumn("_ft", fold(F.col(text_col))) \
        .join(F.broadcast(r), F.coalesce(F.col("_ft").contains(F.col("_fa")), F.lit(False))) \
        .select("advisor_name", "lead_id", F.lit("folded").alias("matcher"))
    return exact.unionByName(folded)
