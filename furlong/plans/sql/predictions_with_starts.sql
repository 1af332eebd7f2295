-- uses: scored_starts
SELECT * EXCLUDE (field_size, split) FROM scored_starts WHERE split = 'test'
