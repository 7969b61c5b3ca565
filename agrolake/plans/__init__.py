"""Jobs and entry points composed from operators: zone loads, daily runs, reports."""
