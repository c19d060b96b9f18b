"""CRM exports: latest cards, de-duplicated funnel events and the stage catalog.

Exports are paged files; a card or event exported twice keeps the copy with the
greatest ``(export_file, record_pos)``.  Both de-duplications are ``max``
aggregates over records that begin with these two columns, which Spark combines
map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import config as C
from funnelspark.functions import fold, fold_py, money, ruling_date, wall_time
from funnelspark.functions.time import NTZ_EPOCH

EXPORT_ORDER = ["export_file", "record_pos"]

# ---------------------------------------------------------------- cards


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One record for each key: the one that is greatest by ``order``.

    The record itself begins with ``order``, so that nothing is shuffled twice.
    """
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("r"))
    return best.select(*(c if c in keys else F.col("r")[c].alias(c) for c in rows.columns))


def latest_cards(leads: DataFrame) -> DataFrame:
    """One record per lead id: the copy with the greatest (export_file, record_pos)."""
    return newest(leads, ["lead_id"], EXPORT_ORDER)


def _field(name: str) -> Column:
    """The last entry of ``_fields`` whose folded name equals ``name`` (folded)."""
    return F.try_element_at(F.filter("_fields", lambda cf: cf["folded"] == F.lit(fold_py(name))), F.lit(-1))


def _field_values(entry: Column) -> Column:
    """Non-blank values of a field entry; booleans read as Si / No."""
    vals = F.transform(F.coalesce(entry["values"], F.array()), lambda v: v["value"])
    vals = F.filter(vals, lambda v: v.isNotNull() & (F.trim(v) != ""))
    is_check = entry["field_type"] == "checkbox"
    return F.transform(vals, lambda v: F.when(is_check & (F.lower(F.trim(v)) == "true"), F.lit("Si"))
                       .when(is_check & (F.lower(F.trim(v)) == "false"), F.lit("No")).otherwise(v))


def _joined(entry: Column) -> Column:
    # no value is blank, so only a field without values joins to an empty text
    return F.nullif(F.array_join(_field_values(entry), " | "), F.lit(""))


def _decoded_fields(cards: DataFrame, offset_hours: int) -> DataFrame:
    """The business fields and tag names of each card record, with its other plain columns.

    Each field name is folded once, and each field looked up once.
    """
    folded = F.transform(F.coalesce("custom_fields_values", F.array()), lambda cf: F.struct(
        fold(cf["field_name"]).alias("folded"), cf["field_type"].alias("field_type"), cf["values"].alias("values")))
    named = {"_status": C.FIELD_BUSINESS_STATUS, "_ruling": C.FIELD_RULING_DATE, "_amount": C.FIELD_AMOUNT, "_loss": C.FIELD_LOSS_REASON}
    cards = cards.withColumn("_fields", folded).withColumns({c: _field(name) for c, name in named.items()})
    status_e, ruling_e, amount_e, loss_e = (F.col(c) for c in named)
    tag_names = F.filter(F.transform(F.coalesce(F.col("tags"), F.array()), lambda t: t["name"]),
                         lambda n: n.isNotNull() & (n != ""))
    base = cards.select(
        "lead_id", *EXPORT_ORDER,
        wall_time(F.col("created_at"), offset_hours).alias("created_ts"),
        "pipeline_id", "status_id", "responsible_user_id",
        _joined(status_e).alias("business_status"),
        _joined(ruling_e).alias("ruling_raw"),
        ruling_e["field_type"].alias("ruling_type"),
        _joined(amount_e).alias("amount_raw"),
        amount_e["field_type"].alias("amount_type"),
        _joined(loss_e).alias("loss_reason"),
        tag_names.alias("tags"),
    )
    base = base.withColumn("ruling_date", ruling_date(F.col("ruling_raw"), F.col("ruling_type"), offset_hours))
    return base.withColumn("amount", money(F.col("amount_raw")))


def decode_cards(cards: DataFrame, users: DataFrame, offset_hours: int = -6) -> DataFrame:
    """Business fields of the latest card of each lead, its mailbox name and its tag names.

    Records are decoded before the latest is chosen, as their few business fields are much smaller than
    all they hold.  ``users`` is the CRM user list, a bounded dimension joined by broadcast.
    """
    base = latest_cards(_decoded_fields(cards, offset_hours)).drop(*EXPORT_ORDER)
    u = F.broadcast(users.select(F.col("user_id").alias("responsible_user_id"), F.col("name").alias("mailbox")))
    return base.join(u, "responsible_user_id", "left")


def lead_cards_view(decoded: DataFrame) -> DataFrame:
    return decoded.select("lead_id", "created_ts", "pipeline_id", "status_id", "mailbox",
                          "business_status", "ruling_date", "amount_raw", "amount", "loss_reason", "tags")


def card_parse_issues(decoded: DataFrame) -> DataFrame:
    """Ruling dates and amounts that are present but unreadable."""
    ruling = decoded.where(F.col("ruling_raw").isNotNull() & F.col("ruling_date").isNull()).select(
        "lead_id", F.lit(C.FIELD_RULING_DATE).alias("field"), F.col("ruling_type").alias("field_type"),
        F.col("ruling_raw").alias("raw"))
    amount = decoded.where(F.col("amount_raw").isNotNull() & F.col("amount").isNull()).select(
        "lead_id", F.lit(C.FIELD_AMOUNT).alias("field"), F.col("amount_type").alias("field_type"),
        F.col("amount_raw").alias("raw"))
    return ruling.unionByName(amount)


def typed_fields(cards: DataFrame, fields: tuple[str, ...] = C.CARD_FIELDS, offset_hours: int = -6) -> DataFrame:
    """Each configured field of each card as a date, time, number or text, whichever its type and value allow.

    One row for each field with a value, and one of the four value columns filled.  Several values are
    joined as text.  What can't be read by its type stays text as stored.  Money is read from any type.
    """
    entries = F.transform(F.coalesce("custom_fields_values", F.array()), lambda cf: F.struct(
        fold(cf["field_name"]).alias("folded"), cf["field_type"].alias("field_type"),
        F.filter(F.transform(F.coalesce(cf["values"], F.array()), lambda v: v["value"]),
                 lambda v: v.isNotNull() & (F.trim(v) != "")).alias("texts")))

    def last(name: str) -> Column:
        own = F.filter("entries", lambda e: e["folded"] == fold_py(name))
        return F.struct(F.lit(name).alias("field"), F.try_element_at(own, F.lit(-1)).alias("e"))

    found = (cards.select("lead_id", entries.alias("entries")).select("lead_id", F.inline(F.array(*map(last, fields))))
             .select("lead_id", "field", "e.field_type", "e.texts").where(F.size("texts") > 0))

    kind = F.col("field_type")
    is_time, is_day = kind == "date_time", kind.isin("date", "birthday")

    def read(text: Column) -> Column:
        t = F.trim(text)
        seconds = F.when((is_time | is_day) & t.rlike(r"^-?\d{1,11}(\.0+)?$"), t.try_cast("double").cast("long"))
        at = F.timestamp_add("SECOND", seconds + offset_hours * 3600, F.expr(NTZ_EPOCH))
        number = F.when(F.col("field") == C.FIELD_AMOUNT, money(text).cast("double")).when(
            (kind == "numeric") & t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))
        word = F.when(kind == "checkbox", F.when(F.lower(t) == "true", "Si").when(F.lower(t) == "false", "No"))
        written = F.coalesce(F.date_format(at, "yyyy-MM-dd HH:mm:ss"), word, text)
        return F.struct(
            F.when(is_day, F.to_date(at)).alias("date_value"), F.when(is_time, at).alias("ts_value"), number.alias("number_value"),
            F.when(is_day & at.isNotNull(), F.substring(written, 1, 10)).otherwise(written).alias("text_value"))

    one, v = F.size("texts") == 1, F.col("values")[0]
    typed = F.coalesce(v["date_value"].isNotNull() | v["ts_value"].isNotNull() | v["number_value"].isNotNull(), F.lit(False))
    return found.withColumn("values", F.transform("texts", read)).select(
        "lead_id", "field", "field_type", *(F.when(one, v[c]).alias(c) for c in ("date_value", "ts_value", "number_value")),
        F.when(~one | ~typed, F.array_join(F.transform("values", lambda x: x["text_value"]), " | ")).alias("text_value"))


# ---------------------------------------------------------------- events


def flat_events(events: DataFrame, types: tuple[str, ...] = C.FUNNEL_EVENT_TYPES, offset_hours: int = -6) -> DataFrame:
    """Funnel event records with their statuses and tag as columns; the type filter is pushed to the scan."""
    ev = events.where(F.col("type").isin(list(types)))
    first_b = F.get(F.col("value_before"), 0)
    first_a = F.get(F.col("value_after"), 0)
    return ev.select(
        "event_id", F.col("entity_id").alias("lead_id"), "type", "created_at", "export_file", "record_pos",
        first_b["lead_status"]["id"].alias("before_status_id"),
        first_b["lead_status"]["pipeline_id"].alias("before_pipeline_id"),
        first_a["lead_status"]["id"].alias("after_status_id"),
        first_a["lead_status"]["pipeline_id"].alias("after_pipeline_id"),
        first_a["tag"]["name"].alias("tag_name"),
        wall_time(F.col("created_at"), offset_hours).alias("event_ts"),
    )


def dedup_events(events: DataFrame, types: tuple[str, ...] = C.FUNNEL_EVENT_TYPES,
                 offset_hours: int = -6) -> DataFrame:
    """Funnel events, one per event id (greatest export position), by a partial aggregate on the event id."""
    flat = flat_events(events, types, offset_hours)
    # the wall time follows from the epoch, so it isn't shuffled
    return newest(flat.drop("event_ts"), ["event_id"], EXPORT_ORDER).withColumn("event_ts", wall_time(F.col("created_at"), offset_hours))


def known_lead_ids(leads: DataFrame) -> DataFrame:
    return leads.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()


def funnel_events(events: DataFrame, leads: DataFrame, offset_hours: int = -6) -> DataFrame:
    """De-duplicated funnel events whose lead has a card."""
    return dedup_events(events, offset_hours=offset_hours).join(known_lead_ids(leads), "lead_id", "left_semi")


def orphan_events(events: DataFrame, leads: DataFrame, offset_hours: int = -6) -> DataFrame:
    """Funnel events naming a lead absent from the card export."""
    return (dedup_events(events, offset_hours=offset_hours)
            .join(known_lead_ids(leads), "lead_id", "left_anti")
            .select("event_id", F.col("lead_id").alias("entity_id"), "type", "event_ts"))


def same_second_moves(fevents: DataFrame) -> DataFrame:
    moves = fevents.where(F.col("type") == "lead_status_changed")
    return (moves.groupBy("lead_id", "event_ts")
            .agg(F.count_distinct("event_id").cast("int").alias("moves"),
                 F.array_sort(F.collect_set("event_id")).alias("event_ids"))
            .where(F.col("moves") >= 2))


# ---------------------------------------------------------------- catalog


def stage_catalog(pipelines: DataFrame) -> DataFrame:
    """One row per pipeline and status with catalog positions.

    The catalog is a bounded dimension (a handful of pipelines), so the rank of
    pipelines is a window over the whole (tiny) table.
    """
    ranked = pipelines.withColumn(
        "pipeline_pos", F.row_number().over(Window.orderBy("sort", "pipeline_id")).cast("int"))
    return ranked.select(
        "pipeline_id", F.col("name").alias("pipeline_name"), "pipeline_pos",
        F.posexplode("statuses").alias("p", "st"),
    ).select(
        "pipeline_id", "pipeline_name", "pipeline_pos",
        F.col("st.id").alias("status_id"), F.col("st.name").alias("stage_name"),
        F.col("st.sort").alias("status_sort"), (F.col("p") + 1).cast("int").alias("status_pos"),
    )


def stage_lookup(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact (pipeline, status) entries, and the first entry of each status id alone."""
    exact = catalog.select("pipeline_id", "status_id", "stage_name", "pipeline_pos", "status_pos",
                           F.lit(True).alias("_found"))
    by_status = catalog.groupBy("status_id").agg(
        F.min_by(F.struct("stage_name", "pipeline_id", "pipeline_pos", "status_pos"),
                 F.struct("pipeline_pos", "status_pos")).alias("fb"))
    return exact, by_status


def name_stages(df: DataFrame, catalog: DataFrame, status_col: str, pipeline_col: str, prefix: str) -> DataFrame:
    """Attach ``{prefix}stage``, ``{prefix}pipeline_pos`` and ``{prefix}status_pos``.

    The name comes from the exact (pipeline, status) entry when one exists (even
    if its name is null), else from the first catalog entry with that status.
    Both lookups are broadcast joins against the bounded catalog.
    """
    exact, by_status = stage_lookup(catalog)
    e = exact.select(F.col("pipeline_id").alias("_e_p"), F.col("status_id").alias("_e_s"),
                     F.col("stage_name").alias("_e_name"), F.col("pipeline_pos").alias("_e_pp"),
                     F.col("status_pos").alias("_e_sp"), F.col("_found").alias("_e_found"))
    b = by_status.select(F.col("status_id").alias("_b_s"), F.col("fb").alias("_b"))
    out = (df.join(F.broadcast(e), (F.col(pipeline_col) == F.col("_e_p")) & (F.col(status_col) == F.col("_e_s")), "left")
           .join(F.broadcast(b), F.col(status_col) == F.col("_b_s"), "left"))
    found = F.coalesce(F.col("_e_found"), F.lit(False))
    out = out.withColumn(f"{prefix}stage", F.when(found, F.col("_e_name")).otherwise(F.col("_b.stage_name")))
    out = out.withColumn(f"{prefix}pipeline_pos", F.when(found, F.col("_e_pp")).otherwise(F.col("_b.pipeline_pos")))
    out = out.withColumn(f"{prefix}status_pos", F.when(found, F.col("_e_sp")).otherwise(F.col("_b.status_pos")))
    out = out.withColumn(f"{prefix}known", found | F.col("_b").isNotNull())
    return out.drop("_e_p", "_e_s", "_e_name", "_e_pp", "_e_sp", "_e_found", "_b_s", "_b")


def pipeline_names(pipelines: DataFrame, configured: tuple | dict | None = None) -> DataFrame:
    """Display name of each catalog pipeline: configured alias, else the CRM name."""
    out = pipelines.select("pipeline_id", F.col("name").alias("pipeline_name"))
    if configured:
        alias = None
        for pid, nm in dict(configured).items():
            cond = F.col("pipeline_id") == F.lit(int(pid))
            alias = F.when(cond, F.lit(nm)) if alias is None else alias.when(cond, F.lit(nm))
        out = out.withColumn("pipeline_name", F.coalesce(alias, F.col("pipeline_name")))
    return out


def unknown_stage_events(fevents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status sides of status-change and lead-added events the catalog cannot name."""
    ev = fevents.where(F.col("type").isin("lead_status_changed", "lead_added"))
    sides = ev.select("event_id", "lead_id", F.explode(F.array(
        F.struct(F.lit("before").alias("side"), F.col("before_status_id").alias("status_id"),
                 F.col("before_pipeline_id").alias("pipeline_id")),
        F.struct(F.lit("after").alias("side"), F.col("after_status_id").alias("status_id"),
                 F.col("after_pipeline_id").alias("pipeline_id")))).alias("s")
    ).select("event_id", "lead_id", "s.*").where(F.col("status_id").isNotNull())
    named = name_stages(sides, catalog, "status_id", "pipeline_id", "x_")
    return named.where(F.col("x_stage").isNull()).select("event_id", "side", "lead_id", "status_id", "pipeline_id")


def stage_drift(cards: DataFrame, fevents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Leads whose card shows another stage than their latest status change (else their first creation event)."""
    after = F.struct("event_ts", "event_id", "after_status_id", "after_pipeline_id")
    events = fevents.groupBy("lead_id").agg(
        F.max(F.when(F.col("type") == "lead_status_changed", after)).alias("moved"),
        F.min(F.when(F.col("type") == "lead_added", after)).alias("added"))
    events = events.select("lead_id", F.coalesce("moved", "added").alias("e")).where("e.after_status_id IS NOT NULL")
    both = cards.select("lead_id", F.col("pipeline_id").alias("card_pipeline_id"), F.col("status_id").alias("card_status_id")).join(
        events.select("lead_id", F.col("e.after_pipeline_id").alias("event_pipeline_id"),
                      F.col("e.after_status_id").alias("event_status_id"), "e.event_ts"), "lead_id")
    other = ~F.col("card_status_id").eqNullSafe(F.col("event_status_id")) | (
        F.col("event_pipeline_id").isNotNull() & ~F.col("card_pipeline_id").eqNullSafe(F.col("event_pipeline_id")))
    named = name_stages(both.where(other), catalog, "card_status_id", "card_pipeline_id", "card_")
    named = name_stages(named, catalog, "event_status_id", "event_pipeline_id", "event_")
    return named.select("lead_id", "card_pipeline_id", "card_status_id", "card_stage", "event_pipeline_id", "event_status_id",
                        "event_stage", "event_ts")
