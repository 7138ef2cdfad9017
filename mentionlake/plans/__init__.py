"""Reports: functions that transform the stored tables into a result DataFrame."""
