-- with: page_links
WITH RECURSIVE levels (depth, frontier, seen) AS (
    SELECT 0, ['/'], ['/']
    UNION ALL
    SELECT depth + 1, list(DISTINCT target), list_concat(seen, list(DISTINCT target))
    FROM (SELECT depth, seen, unnest(frontier) AS source FROM levels) JOIN page_links USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY depth, seen
), reached AS (
    SELECT unnest(frontier) AS page, depth FROM levels
)
SELECT page, depth, (
    SELECT min(source) FROM page_links JOIN reached before ON before.page = source
    WHERE target = pages.page AND before.depth = reached.depth - 1) AS via
FROM (
    SELECT source AS page FROM page_links
    UNION
    SELECT target FROM page_links
) pages LEFT JOIN reached USING (page)
