"""Reports run on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from agrolake.plans import reports

KEYED = {
    "hourly_weather_latest": ["meteo_location_id", "meteo_time"],
    "daily_weather_by_location": ["meteo_location_id", "day"],
    "field_task_totals": ["field_id", "season_id", "agrotechnical_operation_id"],
    "crop_season_inputs": ["crop_id", "season_id"],
    "scene_band_counts": ["image_path"],
    "processed_scenes": ["field_id", "image_path"],
    "latest_vegetation_per_field": ["field_id"],
    "field_ndvi_monthly": ["field_id", "month"],
    "weekly_task_workload": ["week_start", "agrotechnical_operation_group_id"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keys_unique_on_odd_tables(spark, data_dir, name):
    df = getattr(reports, name)(spark, f"{data_dir}/odd")
    keys = KEYED[name]
    assert df.count() == df.select(*keys).distinct().count()
