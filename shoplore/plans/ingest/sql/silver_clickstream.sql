-- uses: typed_events
SELECT * EXCLUDE (is_kept) FROM typed_events WHERE is_kept
