WITH events AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, epoch_ms(ts))::VARCHAR AS stt,
           count(DISTINCT mid) OVER (PARTITION BY stt) AS active_devices
    FROM $dated_events
)
SELECT stt, err ->> 'code' AS error_code, count(DISTINCT mid) AS error_devices, active_devices,
       error_devices / active_devices AS device_share, min(ts) AS first_ts
FROM events
WHERE error_code IS NOT NULL
GROUP BY stt, error_code, active_devices
HAVING error_devices >= 2 AND 4 * error_devices >= active_devices
