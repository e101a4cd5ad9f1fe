"""Jobs: the daily model and pipeline, rule registration, event loads, runnable jobs."""
