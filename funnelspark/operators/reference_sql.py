"""Plain SQL statements of what some queries return, over the landed tables as views.

They state the same results in another engine's dialect (DuckDB) and serve
as independent checks in the tests.
"""

# One row per pipeline and status, pipelines ranked by (sort, id), statuses by array position.
STAGE_CATALOG_SQL = """
with p as (
  select *, row_number() over (order by sort, pipeline_id) as pipeline_pos from crm_pipelines
), s as (
  select pipeline_id, name as pipeline_name, pipeline_pos,
         unnest(statuses) as st, generate_subscripts(statuses, 1) as status_pos
  from p
)
select pipeline_id, pipeline_name, cast(pipeline_pos as integer) as pipeline_pos, st.id as status_id,
       st.name as stage_name, st.sort as status_sort, cast(status_pos as integer) as status_pos
from s
"""

# Funnel events of known leads, one per event id (latest export position), at UTC-6 wall time.
FUNNEL_EVENTS_SQL = """
with e as (
  select *, row_number() over (partition by event_id order by export_file desc, record_pos desc) as rn
  from crm_events
  where type in ('lead_added', 'lead_status_changed', 'entity_tag_added')
)
select event_id, entity_id as lead_id, type,
       timestamp '1970-01-01' + to_seconds(created_at - 21600) as event_ts,
       value_before[1].lead_status.id as before_status_id,
       value_before[1].lead_status.pipeline_id as before_pipeline_id,
       value_after[1].lead_status.id as after_status_id,
       value_after[1].lead_status.pipeline_id as after_pipeline_id,
       value_after[1].tag.name as tag_name
from e
where rn = 1 and entity_id in (select lead_id from crm_leads)
"""

# Funnel events naming a lead that has no card.
ORPHAN_EVENTS_SQL = """
with e as (
  select *, row_number() over (partition by event_id order by export_file desc, record_pos desc) as rn
  from crm_events
  where type in ('lead_added', 'lead_status_changed', 'entity_tag_added')
)
select event_id, entity_id, type, timestamp '1970-01-01' + to_seconds(created_at - 21600) as event_ts
from e
where rn = 1 and entity_id not in (select lead_id from crm_leads where lead_id is not null)
"""

# Landed files that are not workbooks or lack their source's sheet (exact, then folded name).
INTAKE_FILE_REJECT_SQL = """
with f as (
  select *, case source when 'CONTACTACION' then 'Sheet1' when 'IA' then 'Hoja1' end as wanted
  from intake_files
), m as (
  select *,
    len(list_filter(coalesce(sheet_names, []), lambda s: s = wanted)) > 0
    or len(list_filter(coalesce(sheet_names, []),
           lambda s: lower(trim(regexp_replace(strip_accents(s), '\\s+', ' ', 'g')))
              = lower(trim(regexp_replace(strip_accents(wanted), '\\s+', ' ', 'g'))))) > 0 as has_sheet
  from f
)
select file_id, source, path,
       case when substr(hex(head_bytes), 1, 4) <> '504B' or head_bytes is null then 'not_workbook'
            else 'missing_sheet' end as reason
from m
where substr(hex(head_bytes), 1, 4) <> '504B' or head_bytes is null or not has_sheet
"""
