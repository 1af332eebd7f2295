-- An empty download leaves no file, so it replaces nothing.
WITH race_reports AS (FROM race_reports WHERE body <> '')
-- include: race_report_load
