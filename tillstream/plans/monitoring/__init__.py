"""Pipeline health monitoring, based on the time series that the collectors expose."""
