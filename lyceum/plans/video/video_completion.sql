SELECT uid, video_id, sum(played)::BIGINT AS played_sec,
       list_unique(flatten(list(range(greatest(reached - played, 0), least(reached, video_length)))))::BIGINT
           AS covered_sec,
       covered_sec / video_length AS covered_share,
       10 * covered_sec >= 9 * video_length AS completed
FROM $reports
WHERE video_length > 0 AND COLUMNS(['uid', 'played', 'reached']) IS NOT NULL
GROUP BY uid, video_id, video_length
