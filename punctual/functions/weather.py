"""Weather-derived flags and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather codes per class used by the risk flags and the weather classes.
DRIZZLE_CODES = (51, 53, 55)
RAIN_CODES = (61, 63, 65)
SNOW_CODES = (71, 73, 75)

# Default weather classes: code -> label; other codes keep their decimal text.
WEATHER_CLASSES = {0: "clear", 1: "cloudy", 2: "cloudy", 3: "cloudy",
                   51: "drizzle", 53: "drizzle", 55: "drizzle",
                   61: "rain", 63: "rain", 65: "rain",
                   71: "snow", 73: "snow", 75: "snow"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def risk_flags_by_code(temp, code) -> dict[str, Column]:
    """Frost-risk flags from temperature and weather code; NULL inputs give 0."""
    t, c = _col(temp), _col(code)
    return {
        "risque_gel_pluie": _flag((t <= 0) & c.isin(*RAIN_CODES)),
        "risque_gel_neige": _flag((t <= 0) & c.isin(*SNOW_CODES)),
        "neige_fondue": _flag((t > 0) & c.isin(*SNOW_CODES)),
    }


def risk_flags_by_amount(temp, precipitation, snowfall) -> dict[str, Column]:
    """The earlier amount-based rule: precipitation or snowfall above zero."""
    t, p, s = _col(temp), _col(precipitation), _col(snowfall)
    return {
        "risque_gel_pluie_amount": _flag((t <= 0) & (p > 0)),
        "risque_gel_neige_amount": _flag((t <= 0) & (s > 0)),
        "neige_fondue_amount": _flag((t > 0) & (s > 0)),
    }


def daylight_flag(ts, sunrise, sunset) -> Column:
    """1 when sunrise <= ts <= sunset, else 0 (also when either bound is missing)."""
    return _flag(_col(ts).between(_col(sunrise), _col(sunset)))


def weather_class(code, classes: dict[int, str] | None = None) -> Column:
    """Label of a weather code; codes outside the mapping keep their decimal text."""
    code = _col(code)
    classes = WEATHER_CLASSES if classes is None else classes
    expr = None
    for value, label in classes.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    fallback = code.cast("string")
    return fallback if expr is None else expr.otherwise(fallback)
