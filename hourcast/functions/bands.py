"""Derived hourly columns: Fahrenheit, bands, labels and precipitation flags.

Band edges are inclusive and leave gaps (10 to 10.01, 20 to 20.01, 25 to
25.01) that are harmless because the inputs already have two decimals. Any
value outside every band, NULL included, falls into the last label.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Temperature band labels, coldest first.
TEMPERATURE_LABELS = ["Gel", "Froid", "Doux", "Chaud", "Très Chaud"]

# Wind band labels, calmest first.
WIND_LABELS = ["Calme", "Brise", "Venté", "Fort Vent / Bourrasque"]

# WMO weather codes and their labels; any other code, or NULL, is the fallback.
WEATHER_CODE_LABELS = [
    ([0], "Ciel Dégagé"),
    ([1, 2, 3], "Partiellement Nuageux"),
    ([45, 48], "Brouillard"),
    ([51, 53, 55], "Bruine"),
    ([61, 63, 65], "Pluie"),
    ([71, 73, 75], "Neige"),
    ([80, 81, 82], "Averses"),
    ([95, 96, 99], "Orage"),
]
WEATHER_CODE_FALLBACK = "Indéterminé"


def _d(text: str) -> Column:
    return F.lit(Decimal(text))


def fahrenheit(celsius: Column) -> Column:
    """Celsius times 9/5 plus 32, rounded half away from zero to 2 places."""
    return F.round(celsius * _d("1.8") + _d("32"), 2).cast(T.DecimalType(38, 2))


def temperature_category(celsius: Column) -> Column:
    gel, froid, doux, chaud, tres_chaud = TEMPERATURE_LABELS
    return (
        F.when(celsius < 0, gel)
        .when(celsius.between(_d("0"), _d("10")), froid)
        .when(celsius.between(_d("10.01"), _d("20")), doux)
        .when(celsius.between(_d("20.01"), _d("30")), chaud)
        .otherwise(tres_chaud)
    )


def wind_category(kmh: Column) -> Column:
    calme, brise, vente, fort = WIND_LABELS
    return (
        F.when(kmh < 10, calme)
        .when(kmh.between(_d("10"), _d("25")), brise)
        .when(kmh.between(_d("25.01"), _d("45")), vente)
        .otherwise(fort)
    )


def weather_condition_label(code: Column) -> Column:
    expr = None
    for codes, label in WEATHER_CODE_LABELS:
        cond = code.isin(codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(WEATHER_CODE_FALLBACK)


def is_precipitating(mm: Column) -> Column:
    """Strictly above 0 mm; NULL counts as dry."""
    return F.coalesce(mm > 0, F.lit(False))


def is_heavy_precipitation(mm: Column) -> Column:
    """Strictly above 5 mm; NULL counts as dry."""
    return F.coalesce(mm > 5, F.lit(False))
