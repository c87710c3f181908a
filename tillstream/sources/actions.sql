-- The shop's actions with their time as a UTC wall-clock value.
SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM site_actions
