-- uses: download_starts
SELECT * EXCLUDE (is_current, entry_line) FROM download_starts WHERE is_current
