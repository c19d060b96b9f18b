"""A small funnel whose every report was worked out by hand.

All leads, names and amounts are made up for the test.  The period is September 2026; one card (111) says that
it was created after its first move.
"""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT, IA
from funnelspark.functions import fold_py
from funnelspark.operators import crm
from funnelspark.plans import queries as q
from funnelspark.plans.funnel import funnel

CFG = dataclasses.replace(
    DEFAULT, period_from=dt.date(2026, 9, 1), period_to=dt.date(2026, 9, 29), cutoff=dt.datetime(2026, 9, 29, 23, 59, 59),
    as_of=dt.datetime(2026, 10, 5), sales_day=dt.date(2026, 9, 29), chosen_statuses=("NUEVO MENOR",),
    ruling_from=dt.date(2026, 9, 5), ruling_to=dt.date(2026, 9, 6))
V, C = 1, 2
NEW, OFFER, LATER, WON, LOST = 10, 20, 21, 142, 143
PIPELINES = [(V, "VENTAS", 1, [(NEW, "Nuevo"), (WON, "OTORGADO"), (LOST, "LEAD PERDIDO")]),
             (C, "CIERRES", 2, [(OFFER, "Oferta"), (LATER, "ENERO 2027"), (WON, "Leads ganados"), (LOST, "Lead perdido")])]
ANA, JULIANA, LUIS = "ANA SOL", "JULIANA SOL", "LUIS PEÑA"


def day(text):
    """September's ``dd [HH:MM]``, or any ``MM-dd [HH:MM]``, as wall time."""
    date, _, time = text.partition(" ")
    month, _, number = date.rpartition("-")
    return dt.datetime(2026, int(month or 9), int(number), *map(int, (time or "00:00").split(":")))


def epoch(text):
    return int((day(text) + dt.timedelta(hours=6)).replace(tzinfo=dt.UTC).timestamp())


# lead: tags with their dates, moves as (day, pipeline, status), and card fields that differ from the usual ones
LEADS = {
    101: ([(ANA, None)], [("2 12:00", C, OFFER), ("29 10:00", C, WON)], {"MONTO OTORGADO": ["$10,000.50"]}),
    102: ([(ANA, None)], [("3", V, LOST)], {"MOTIVO LEAD PERDIDO": ["PRECIO", "LEY 97"]}),
    103: ([(LUIS, None)], [("4", C, OFFER), ("10-1", C, WON)], {}),
    104: ([(ANA, "2"), (LUIS, "30")], [("5", C, LATER)], {}),
    105: ([(ANA, None), (LUIS, None)], [("6", V, LOST)], {"MOTIVO LEAD PERDIDO": ["PRECIO"]}),
    106: ([(ANA, "10"), (LUIS, "2")], [("29 08:00", V, WON), ("29 20:00", V, LOST)], {"mailbox": 2, "MONTO OTORGADO": ["500"]}),
    107: ([(JULIANA, None)], [], {}),
    108: ([(ANA, None)], [], {"FECHA DICTAMEN": ["30/09/2026"]}),
    110: ([(ANA, None)], [], {"ESTATUS DE NEGOCIO": [" "]}),
    111: ([(LUIS, None)], [("5", C, OFFER), ("12", C, LATER)], {"created": "10"}),
}
HEADS = {1: ["FECHA", "Estatus ", "LEAD"], 2: ["ID Lead", "fecha", "FECHA  ASIG", "ESTATUS"], 3: ["FECHA", "LEAD"]}


def cell(value):
    if isinstance(value, (int, float)):
        return ("number", None, float(value), None)
    return ("text", value, None, None) if value else ("empty", None, None, None)


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    """The landed tables of the scenario, in the columns and types of the real ones."""
    out = tmp_path_factory.mktemp("scenario")

    def land(name, rows):
        schema = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
        full = [tuple(row.get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{out}/{name}.parquet")

    def move(status, pipeline):
        return [((status, pipeline), None)]

    cards, events = [], []
    for lead, (tags, moves, own) in LEADS.items():
        fields = {"ESTATUS DE NEGOCIO": ["NUEVO MENOR"], "FECHA DICTAMEN": ["05/09/2026"]} | {k: v for k, v in own.items() if k.isupper()}
        cards.append({
            "lead_id": lead, "name": "x", "created_at": epoch(own.get("created", "1")), "updated_at": 1, "pipeline_id": V, "status_id": NEW,
            "responsible_user_id": own.get("mailbox", 1), "export_file": "leads/export_001", "record_pos": lead,
            "custom_fields_values": [(1, name, None, "text", [(v, None) for v in values]) for name, values in fields.items()],
            "tags": [(1, tag) for tag, _ in tags]})
        before = (NEW, V)
        for at, pipeline, status in moves:
            events.append(("lead_status_changed", lead, at, move(*before), move(status, pipeline)))
            before = (status, pipeline)
        events += [("entity_tag_added", lead, at, [], [(None, (tag,))]) for tag, at in tags if at]
    events = [{"event_id": f"e{i:03}", "type": kind, "entity_id": lead, "entity_type": "lead", "created_by": 1, "created_at": epoch(at),
               "export_file": f"events/export_{1 + (day(at) > day('29')):03}", "record_pos": i, "value_before": before, "value_after": after}
              for i, (kind, lead, at, before, after) in enumerate(events)]
    land("crm_leads", [*cards, cards[0] | {"status_id": WON, "pipeline_id": C, "record_pos": 999}])
    land("crm_events", [*events, events[0] | {"export_file": "events/export_002"}])  # one event is exported twice
    land("crm_pipelines", [{"pipeline_id": i, "name": n, "sort": s, "is_main": i == V, "is_archive": False,
                            "statuses": [(k, name, p, 0) for p, (k, name) in enumerate(stages)]} for i, n, s, stages in PIPELINES])
    land("crm_users", [{"user_id": 1, "name": "SUCURSAL 3", "is_active": True, "role": "x"}, {"user_id": 2, "name": "LUIS", "is_active": True, "role": "x"}])
    land("advisor_roster", [{"position": i, "advisor_name": n, "team": "x", "active": True} for i, n in enumerate((ANA, JULIANA, LUIS), 1)])
    land("intake_files", [
        {"file_id": i, "source": source, "path": f"{i}.xlsx", "landed_at": day("1"), "size_bytes": 1, "head_bytes": head, "sheet_names": sheets}
        for i, source, head, sheets in [(1, "CONTACTACION", b"PK\3\4", ["otra", "SHEET1 "]), (2, "IA", b"PK\3\4", ["Hoja1"]),
                                        (3, "CONTACTACION", b"PK\3\4", ["Sheet1"]), (4, "IA", b"<html>", None)]])
    rows = {1: [[None], HEADS[1]] + [[46266, " nuevo  MENOR", lead] for lead in range(101, 106)] + [["1/9/2026", "NUEVO MENOR", "1"]],
            2: [HEADS[2]] + [[f"{lead}.0", "2026-9-1 10:00:00", "31/02/2026", "RESTRINGIDA"] for lead in range(106, 112)] + [[120, "1/8/2026", "", "COMPRA MAYOR"]],
            3: [HEADS[3], ["1/9/2026", 130]]}
    land("intake_cells", [{"file_id": i, "sheet": {1: "SHEET1 ", 2: "Hoja1", 3: "Sheet1"}[i], "row_no": n, "cells": [cell(v) for v in row]}
                          for i, sheet in rows.items() for n, row in enumerate(sheet, 1)])
    return str(out)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_cohort_has_every_readable_row(spark, root):
    assert rows(q.cohort_build(spark, root, CFG), "lead_id", "cohort_ts", "origin") == [
        (i, day("1"), "CONTACTACION") for i in range(101, 106)] + [(i, day("1 10:00"), "IA") for i in range(106, 112)]
    assert rows(funnel(spark, root, CFG).rejected_files, "file_id", "reason") == [(3, "missing_column: ESTATUS"), (4, "not_workbook")]
    assert rows(q.cohort_daily_intake(spark, root, CFG), "day", "origin", "leads") == [
        (dt.date(2026, 9, 1), "CONTACTACION", 5), (dt.date(2026, 9, 1), "IA", 6)]


def test_configured_columns_are_found_or_named_as_missing(spark, root):
    found = {r[:2]: r[2:] for r in rows(q.intake_schema_audit(spark, root, CFG), "file_id", "column_name", "column_no", "text_cells", "number_cells")}
    assert len(found) == 2 * 18 + 20
    assert found[1, "FECHA"] == (1, 1, 5) and found[1, "ESTATUS"] == (2, 6, 0) and found[1, "NSS"] == (None, 0, 0)
    assert found[2, "FECHA ASIG"] == (3, 6, 0) and found[2, "ID Lead"] == (1, 6, 1) and found[3, "ESTATUS"] == (None, 0, 0)
    assert IA.output_columns[0] == "ID Lead"


def test_cutoff_between_a_creation_and_its_moves(spark, root):
    early = dataclasses.replace(CFG, cutoff=day("11"))
    kept = rows(q.event_cutoff(spark, root, early).where("lead_id IN (101, 111)"), "lead_id", "seq", "tags")
    assert kept == [(101, 0, None), (101, 1, ANA), (111, 0, LUIS), (111, 1, None)]
    state = rows(q.lead_state_cutoff(spark, root, early).where("lead_id = 111"), "current_stage", "pipeline", "last_move_ts", "total_moves", "route")
    assert state == [("Oferta", "CIERRES", day("5"), 2, "(sin etapa previa) → VENTAS: Nuevo (10/09/2026 00:00) → CIERRES: Oferta (05/09/2026 00:00)")]


def test_first_entries(spark, root):
    pivot = rows(q.stage_first_entry_pivot(spark, root, CFG).where("lead_id IN (106, 111)"),
                 "lead_id", "label_pos", "stage_label", "first_ts", "current_pipeline", "pipeline_changes")
    change = "VENTAS → CIERRES (05/09/2026 00:00)"
    assert pivot == [
        (106, 1, "VENTAS - Nuevo", day("1"), "VENTAS", None), (106, 2, "VENTAS - OTORGADO", day("29 08:00"), "VENTAS", None),
        (106, 3, "VENTAS - LEAD PERDIDO", day("29 20:00"), "VENTAS", None), (111, 1, "VENTAS - Nuevo", day("10"), "CIERRES", change),
        (111, 4, "CIERRES - Oferta", day("5"), "CIERRES", change), (111, 5, "CIERRES - ENERO 2027", day("12"), "CIERRES", change)]


def test_states(spark, root):
    state = {r.lead_id: r for r in q.lead_state_live(spark, root, CFG).collect()}
    assert set(state) == set(LEADS) - {108}
    assert {i: r.category for i, r in state.items()} == {
        101: "GANADOS", 102: "SIN CAPACIDAD", 103: "GANADOS", 104: "BIMESTRE", 105: "LEAD PERDIDO", 106: "LEAD PERDIDO", 107: "SIN CAPACIDAD",
        110: "SIN CAPACIDAD", 111: "BIMESTRE"}
    assert (state[106].first_won_ts, state[106].is_won, state[111].is_deferred, state[111].current_stage) == (day("29 08:00"), False, True, "ENERO 2027")
    then = {r.lead_id: r for r in q.lead_state_cutoff(spark, root, CFG).collect()}
    assert (then[101].idle_days, then[101].elapsed_text, then[103].category, then[103].total_moves) == (0.58, "0 d 14 h", "OFERTA", 2)


def test_credit(spark, root):
    assert rows(q.tag_dates(spark, root, CFG).where("lead_id IN (104, 107)"), "lead_id", "advisor_name", "tagged_at") == [
        (104, ANA, day("2")), (104, LUIS, day("30")), (107, JULIANA, None)]
    assert rows(q.live_attribution(spark, root, CFG), "lead_id", "advisors") == [(104, [LUIS]), (105, [ANA, LUIS]), (106, [LUIS])]
    allowed = {r[0]: r[1:] for r in rows(q.as_of_attribution(spark, root, CFG), "lead_id", "allowed", "criterion")}
    assert allowed[104] == ([ANA], "single") and allowed[106] == ([LUIS], "mailbox") and allowed[105] == ([ANA, LUIS], "tie")
    assert rows(q.mailbox_advisor_match(spark, root, CFG), "lead_id", "advisor_name") == [(106, LUIS)]
    assert rows(q.double_counted_leads(spark, root, CFG), "lead_id", "advisors") == [(105, [ANA, LUIS]), (107, [ANA, JULIANA])]


def test_leaderboards(spark, root):
    columns = "rank", "advisor_name", "won", "closable", "total", "net_rate", "gross_rate"
    assert rows(q.advisor_effectiveness_live(spark, root, CFG), *columns) == [
        (1, ANA, 1, 2, 5, 1 / 2, 1 / 5), (2, LUIS, 1, 3, 5, 1 / 3, 1 / 5), (3, JULIANA, 0, 0, 1, 0.0, 0.0), (None, "TOTAL", 2, 5, 11, 2 / 5, 2 / 11)]
    assert rows(q.advisor_effectiveness_cutoff(spark, root, CFG), *columns) == [
        (1, ANA, 1, 2, 5, 1 / 2, 1 / 5), (2, JULIANA, 0, 0, 1, 0.0, 0.0), (3, LUIS, 0, 3, 4, 0.0, 0.0), (None, "TOTAL", 1, 5, 10, 1 / 5, 1 / 10)]


def test_changes_since_the_cutoff(spark, root):
    assert rows(q.report_changes(spark, root, CFG), "advisor_name", "lead_id", "change", "category_before", "category_now", "stage_before", "stage_now") == [
        (ANA, 104, "left", "BIMESTRE", None, "ENERO 2027", None), (ANA, 107, "entered", None, "SIN CAPACIDAD", None, "Nuevo"), (LUIS, 103, "moved", "OFERTA", "GANADOS", "Oferta", "Leads ganados"),
        (LUIS, 104, "entered", None, "BIMESTRE", None, "ENERO 2027")]
    # the second export brought the last moves and the tag that moves lead 104
    assert rows(q.late_event_restatement(spark, root, CFG, "events/export_002"), "advisor_name", "lead_id", "change", "published_category",
                "restated_category", "published_idle_days", "restated_first_won_ts") == [
        (ANA, 101, "changed", "OFERTA", "GANADOS", 27.5, day("29 10:00")), (LUIS, 106, "changed", "SIN CAPACIDAD", "LEAD PERDIDO", 29.0, day("29 08:00"))]
    assert q.late_event_restatement(spark, root, CFG, "events/export_003").count() == 0


def test_wide_stages_equal_the_long_form(spark, root):
    wide = q.stage_wide_table(spark, root, CFG)
    assert wide.columns[:3] == ["lead_id", "current_pipeline", "pipeline_changes"]
    assert wide.columns[3:] == [f"{name} - {stage}" for _, name, _, stages in PIPELINES for _, stage in stages]
    found = {(r.lead_id, c): r[c] for r in wide.collect() for c in wide.columns[3:] if r[c]}
    assert found == {(r.lead_id, r.stage_label): r.first_ts for r in q.stage_first_entry_pivot(spark, root, CFG).collect()}
    assert wide.count() == len(LEADS) - 1


def test_card_fields_by_type(spark):
    # made-up fields, each with the value that it should give
    noon = epoch("2 12:00")
    fields = [("Fecha  Dictamen", "date", [str(noon)], day("2").date()), ("FECHA CITA", "date_time", [f"{noon}.0"], day("2 12:00")),
              ("NOTAS", "numeric", ["12.5"], 12.5), ("monto otorgado", "text", ["$1,000"], 1000.0), ("ACEPTA AVISO", "checkbox", ["TRUE"], "Si"),
              ("TELEFONO", "multitext", ["55", " ", "66"], "55 | 66"), ("MOTIVO LEAD PERDIDO", "date", ["soon"], "soon"),
              ("ESTATUS DE NEGOCIO", "date", ["0", str(noon)], "1969-12-31 | 2026-09-02")]
    cards = [(1, [("NOTAS", "text", [("overwritten",)]), *((n, t, [(v,) for v in values]) for n, t, values, _ in fields)]), (2, None), (3, [("NOTAS", "text", None)])]
    frame = spark.createDataFrame(cards, "lead_id long, custom_fields_values array<struct<field_name string, field_type string, values array<struct<value string>>>>")
    typed = crm.typed_fields(frame).collect()
    values = {fold_py(r.field): [v for v in r[3:] if v is not None] for r in typed}
    assert values == {fold_py(n): [v] for n, _, _, v in fields} and {r.lead_id for r in typed} == {1}
