"""Pipeline health monitoring: data arrivals, validation events and publication times."""
