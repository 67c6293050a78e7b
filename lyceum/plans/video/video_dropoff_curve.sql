WITH watched AS (
    SELECT video_id, mid, unnest(range(greatest(reached - played, 0), least(reached, video_length))) AS moment
    FROM $reports
    WHERE COLUMNS(['mid', 'played', 'reached', 'video_length']) IS NOT NULL
),
audiences AS (SELECT video_id, count(DISTINCT mid) AS audience FROM watched GROUP BY ALL)
SELECT video_id, moment // 30 * 30 AS segment_start, count(*) AS watched_sec,
       count(DISTINCT mid) AS viewers, viewers / audience AS viewer_share
FROM watched JOIN audiences USING (video_id)
GROUP BY video_id, segment_start, audience
