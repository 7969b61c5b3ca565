"""DataFrame -> DataFrame operators: loads, joins, weather, soil, scenes, vegetation, farm reports."""
