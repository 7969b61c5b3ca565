"""agrolake: farm, weather, soil and satellite data loads and reports on Spark."""
