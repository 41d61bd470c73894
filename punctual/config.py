"""Constants shared by the jobs."""

# Wall-clock zone of the timetables, the weather documents and the requests.
LOCAL_TZ = "Europe/Stockholm"

# Public line used by the analysis and training jobs unless another is given.
DEFAULT_LINE = "541"

# Route types: 700 is bus, 401 is metro.
BUS_ROUTE_TYPE = 700
METRO_ROUTE_TYPE = 401

# Quantile models: name -> alpha.
QUANTILE_MODELS = {"P50": 0.5, "P80": 0.8, "P90": 0.9}

# First day that archive weather documents cover.
ARCHIVE_WEATHER_START = "2024-01-01"
