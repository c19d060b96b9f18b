"""Run settings: intake sources, status lists, report period, cutoff and category rules.

The defaults are the shipped preset of the funnel this library reports on; a data
team changes them per run with :func:`dataclasses.replace`.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class IntakeSource:
    """One intake workbook family and how its rows are filtered and dated."""

    name: str
    order: int
    sheet: str
    status_column: str
    date_column: str
    fallback_date_column: str | None
    cohort_date_column: str
    lead_column: str
    excluded_leads: tuple[str, ...]
    apply_exclusions: bool
    output_columns: tuple[str, ...]


CONTACTACION = IntakeSource(
    name="CONTACTACION",
    order=1,
    sheet="Sheet1",
    status_column="ESTATUS",
    date_column="FECHA",
    fallback_date_column=None,
    cohort_date_column="FECHA",
    lead_column="LEAD",
    excluded_leads=("1", "2"),
    apply_exclusions=True,
    output_columns=(
        "FECHA", "FECHA CRM", "Asesor", "NOMBRE CLIENTE", "NSS", "CURP", "LEAD", "TELEFONO",
        "ESTATUS", "INFORMEDEPAGO", "DESCUENTOS", "$0.30", "CAPACIDAD", "VENCIMIENTO",
        "FINANCIERA", "Monto compra", "Asignado", "Fecha asignacion",
    ),
)

IA = IntakeSource(
    name="IA",
    order=2,
    sheet="Hoja1",
    status_column="ESTATUS",
    date_column="FECHA ASIG",
    fallback_date_column="fecha",
    cohort_date_column="fecha",
    lead_column="ID Lead",
    excluded_leads=(),
    apply_exclusions=False,
    output_columns=(
        "ID Lead", "fecha", "Hora", "Nombre", "Telefono", "telefono2", "CURP", "NSS",
        "Fecha_de_nac", "Estado_de_nac", "ESTATUS", "INFORMEDEPAGO", "DESCUENTOS", "$0.30",
        "CAPACIDAD", "VENCIMIENTO", "FINANCIERA", "MONTO COMPRA", "ASIGNADO A", "FECHA ASIG",
    ),
)

# Intake statuses that put a row in the cohort (compared folded).
ALLOWED_STATUSES = ("COMPRA MAYOR", "COMPRA MENOR", "NUEVO MAYOR", "NUEVO MENOR", "RESTRINGIDA")

# Report categories in report order.
CATEGORY_ORDER = (
    "GANADOS", "OFERTA", "OFERTA EN ESPERA", "DOCUMENTACION", "CAPTURADO",
    "LEAD PERDIDO", "SIN CAPACIDAD", "BIMESTRE",
)

# Folded stage name -> report category.
STAGE_ALIASES = {
    "otorgado": "GANADOS",
    "leads ganados": "GANADOS",
    "oferta": "OFERTA",
    "oferta en espera": "OFERTA EN ESPERA",
    "documentacion": "DOCUMENTACION",
    "capturado": "CAPTURADO",
    "lead perdido": "LEAD PERDIDO",
    "no interesado": "LEAD PERDIDO",
    "sin capacidad": "SIN CAPACIDAD",
    "sin capacidad (cartera)": "SIN CAPACIDAD",
}

# Folded loss-reason fragments that turn a lost lead into SIN CAPACIDAD.
NO_CAPACITY_REASONS = ("sin capacidad", "ley 97", "sin nomina/no vigente")

# A raw stage name containing this marks a lead deferred to a later period.
DEFERRED_MARK = "20"
DEFAULT_CATEGORY = "SIN CAPACIDAD"
# Categories in which an advisor still has work to do.
OPEN_CATEGORIES = ("OFERTA", "OFERTA EN ESPERA", "DOCUMENTACION", "CAPTURADO")
NOT_CLOSABLE = ("SIN CAPACIDAD", "BIMESTRE")

# Card custom fields the funnel reads.
FIELD_BUSINESS_STATUS = "ESTATUS DE NEGOCIO"
FIELD_RULING_DATE = "FECHA DICTAMEN"
FIELD_AMOUNT = "MONTO OTORGADO"
FIELD_LOSS_REASON = "MOTIVO LEAD PERDIDO"

# Card fields that are decoded by their type, as they are listed.
CARD_FIELDS = (
    FIELD_BUSINESS_STATUS, FIELD_RULING_DATE, FIELD_AMOUNT, FIELD_LOSS_REASON,
    "TELÉFONO", "ACEPTA AVISO", "NOTAS", "FECHA CITA",
)

FUNNEL_EVENT_TYPES = ("lead_added", "lead_status_changed", "entity_tag_added")


@dataclass(frozen=True)
class FunnelConfig:
    """Everything a run needs besides the tables."""

    sources: tuple[IntakeSource, ...] = (CONTACTACION, IA)
    allowed_statuses: tuple[str, ...] = ALLOWED_STATUSES
    period_from: _dt.date = _dt.date(2026, 3, 2)
    #: Last intake day; None leaves the period open, and it is recorded as ending on the day of ``as_of``.
    period_to: _dt.date | None = _dt.date(2026, 3, 30)
    cutoff: _dt.datetime = _dt.datetime(2026, 3, 30, 23, 59, 59)
    as_of: _dt.datetime = _dt.datetime(2026, 8, 1, 0, 0, 0)
    sales_day: _dt.date = _dt.date(2026, 3, 16)
    chosen_statuses: tuple[str, ...] = ("COMPRA MAYOR", "NUEVO MENOR")
    ruling_from: _dt.date = _dt.date(2026, 3, 9)
    ruling_to: _dt.date = _dt.date(2026, 3, 22)
    report_prefix: str = "A"
    utc_offset_hours: int = -6
    # configured pipelines as (id, display name) pairs; empty means CRM names for all
    pipelines: tuple = ()
    flag_gross_rate: float = 0.20

    @property
    def last_day(self) -> _dt.date:
        """The period's last day as later jobs use it."""
        return self.period_to or self.as_of.date()


DEFAULT = FunnelConfig()
