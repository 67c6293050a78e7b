WITH page_views AS (
    SELECT mid, ts, page ->> 'page_id' AS from_page, min(seq) AS seq
    FROM $log_events
    WHERE from_page IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lead(from_page) OVER journey AS next_page, (lead(ts) OVER journey)::HUGEINT - ts AS gap,
           count(*) OVER (PARTITION BY from_page) AS page_total
    FROM page_views
    WINDOW journey AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT from_page, CASE WHEN gap <= 1800000 THEN next_page END AS to_page,
       count(*) AS moves, count(DISTINCT mid) AS devices, moves / page_total AS share,
       avg(gap) FILTER (gap <= 1800000) AS mean_gap_ms
FROM steps
GROUP BY from_page, to_page, page_total
