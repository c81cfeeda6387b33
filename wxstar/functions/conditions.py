"""WMO weather-code descriptions used by the condition dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# WMO weather codes and their descriptions; any other code, and NULL, is Unknown.
CONDITION_TEXT = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
}


def condition_map() -> Column:
    pairs = []
    for code, text in CONDITION_TEXT.items():
        pairs += [F.lit(code), F.lit(text)]
    return F.create_map(*pairs)


def describe_condition(code: Column) -> Column:
    """Description of a weather code; 'Unknown' for unlisted codes and NULL."""
    return F.coalesce(F.try_element_at(condition_map(), code), F.lit(UNKNOWN))
