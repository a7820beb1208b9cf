-- uses: agent_listings
WITH compared AS (
    SELECT coalesce(n.step, o.step + 1) AS step,
           coalesce(n.registrationnumber, o.registrationnumber) AS registrationnumber,
           CASE WHEN o.step IS NULL THEN 'added' WHEN n.step IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           CASE change_type WHEN 'changed' THEN concat_ws(
               ',',
               CASE WHEN o.licensenumber IS DISTINCT FROM n.licensenumber THEN 'licensenumber' END,
               CASE WHEN o.currentea IS DISTINCT FROM n.currentea THEN 'currentea' END,
               CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
               CASE WHEN o.contactnumber IS DISTINCT FROM n.contactnumber THEN 'contactnumber' END
           ) END AS changed_columns,
           o.licensenumber AS old_licensenumber,
           n.licensenumber AS new_licensenumber
    FROM agent_listings AS o
    FULL JOIN agent_listings AS n ON n.registrationnumber = o.registrationnumber AND n.step = o.step + 1
)
SELECT snapshot_date, compared.* EXCLUDE (step)
FROM compared
JOIN snapshot_calendar USING (step)
WHERE step > 1 AND changed_columns IS DISTINCT FROM ''
