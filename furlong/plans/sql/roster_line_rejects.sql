-- uses: roster_lines
SELECT kind, meet, report_date, line_number, line, reason FROM roster_lines WHERE reason IS NOT NULL
