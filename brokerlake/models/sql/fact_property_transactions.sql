-- uses: stamped_fact
SELECT * EXCLUDE (last_updated_at_utc, feed, area) FROM stamped_fact
