-- uses: enriched_fact
SELECT * EXCLUDE (feed, area) FROM enriched_fact
