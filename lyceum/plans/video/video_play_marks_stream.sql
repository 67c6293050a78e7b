SELECT seq, mid, video_id, signed_played AS play_sec,
       CASE WHEN signed_played > 20 THEN 1
            WHEN max(signed_played) OVER device > 20
                 AND lag(video_id) OVER device <> video_id AND lag(signed_played) OVER device <= 20 THEN 1
            ELSE 0
       END AS play
FROM $reports
WHERE COLUMNS(['mid', 'video_id', 'signed_played']) IS NOT NULL
WINDOW device AS (PARTITION BY mid ORDER BY seq)
