-- with: counter_steps
-- Each point's rate over the steps that lie wholly within the minute up to it.
SELECT here.metric, here.series, here.ts, here.component_id,
       sum(past.step) / ((epoch_us(here.ts) - epoch_us(min(past.previous_ts))) / 1e6) AS rate
FROM counter_steps here
LEFT JOIN counter_steps past
       ON past.metric = here.metric AND past.series = here.series
      AND past.ts <= here.ts AND past.previous_ts >= here.ts - INTERVAL 60 SECOND
GROUP BY 1, 2, 3, 4
