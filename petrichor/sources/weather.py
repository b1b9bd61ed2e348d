"""Column layout of the weather observation table."""

from __future__ import annotations

# The 16 numeric readings, in table order.
NUMERIC_COLUMNS = [
    "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustSpeed",
    "WindSpeed9am", "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am",
    "Pressure3pm", "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm",
]

# Compass-point columns that are one-hot encoded.
WIND_COLUMNS = ["WindGustDir", "WindDir9am", "WindDir3pm"]

# Yes/No rain flags; RainTomorrow is the target.
RAIN_FLAG_COLUMNS = ["RainToday", "RainTomorrow"]
TARGET = "RainTomorrow"

# The 23 columns of a weather export, Date to RainTomorrow, in file order.
EXPORT_COLUMNS = [
    "Date", "Location", "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustDir", "WindGustSpeed", "WindDir9am", "WindDir3pm", "WindSpeed9am",
    "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday", "RainTomorrow",
]

# The 21 measurement columns, MinTemp to RainTomorrow.
MEASUREMENT_COLUMNS = EXPORT_COLUMNS[2:]

# Identifier columns removed before modelling.
IDENTIFIER_COLUMNS = ["Date", "Location"]

KEY = "obs_id"
STATION_DAY = ["station_id", "Date"]

# Every column of the observation table with its Spark SQL type name.
TABLE_COLUMNS = [
    ("obs_id", "bigint"), ("station_id", "bigint"), ("Date", "date"), ("Location", "string"),
    ("MinTemp", "double"), ("MaxTemp", "double"), ("Rainfall", "double"), ("Evaporation", "double"),
    ("Sunshine", "double"), ("WindGustDir", "string"), ("WindGustSpeed", "double"),
    ("WindDir9am", "string"), ("WindDir3pm", "string"), ("WindSpeed9am", "double"),
    ("WindSpeed3pm", "double"), ("Humidity9am", "double"), ("Humidity3pm", "double"),
    ("Pressure9am", "double"), ("Pressure3pm", "double"), ("Cloud9am", "double"),
    ("Cloud3pm", "double"), ("Temp9am", "double"), ("Temp3pm", "double"),
    ("RainToday", "string"), ("RainTomorrow", "string"), ("ingested_at", "timestamp"),
]

# The 16 compass points, in ascending byte order.
COMPASS_POINTS = ["E", "ENE", "ESE", "N", "NE", "NNE", "NNW", "NW", "S", "SE", "SSE", "SSW", "SW", "W", "WNW", "WSW"]

# Columns shown by the pair-plot density, in plot order.
PAIR_PLOT_COLUMNS = ["Humidity3pm", "Pressure9am", "Rainfall", "MaxTemp", "WindGustSpeed"]
