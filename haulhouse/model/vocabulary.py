"""Domain constants: the Spanish values and labels used in the carrier's data and reports."""

from typing import NamedTuple

# Crew roles supported by the warehouse: main driver and assistant.
MAIN_DRIVER = "Conductor Principal"
ASSISTANT = "Acompañante"
CREW_ROLES = (MAIN_DRIVER, ASSISTANT)

# Shipment statuses.
BOOKED = "Agendado"
UNDER_WAY = "En Camino"
DELIVERED = "Entregado"
CANCELLED = "Anulado"

# Change feed operation codes.
INSERT = "I"
UPDATE = "U"
DELETE = "D"

# Month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


class DestinationLabels(NamedTuple):
    """Labels for a destination that has a customer, only a distribution center, or neither."""

    customer: str
    center: str
    neither: str


# The source model and the star schema use different labels for destination types.
SOURCE_DESTINATIONS = DestinationLabels(
    "Cliente Final", "Centro de Distribucion", "Otro / No identificado"
)
STAR_DESTINATIONS = DestinationLabels(
    "Cliente", "Centro de Distribucion", "Desconocido"
)
