"""Data sources and sinks: table folders, report files, models and databases."""
