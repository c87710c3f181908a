SELECT scraped::DATE AS scrape_date, job, instance,
       count(*) AS scrapes,
       count(*) - count(body) AS failures,
       avg((body IS NOT NULL)::INT) AS uptime,
       max(scraped) FILTER (body IS NULL) AS last_failure
FROM (SELECT *, timezone('UTC', scraped_at) AS scraped FROM scrape_pages)
GROUP BY ALL
