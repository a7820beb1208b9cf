-- uses: stamped_fact
SELECT * EXCLUDE (feed, area) FROM stamped_fact
